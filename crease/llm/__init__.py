"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames of documents (or of logged
conversations); ``queries`` applies them to the tables of a data folder.
"""
