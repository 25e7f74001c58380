"""The corpus operators over the tables of a data folder, as functions of (spark, folder).

Digests stand for values that are too long for a report: texts, ids, spans.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import (
    chat,
    exact_dedup,
    kneser_ney,
    language_id,
    merge_replay,
    packing,
    repeated_passages,
    secret_scan,
    simhash,
    token_files,
    whitening,
)
from crease.tables import load, scratch_path


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that is not the beginning of a longer one, as a training text."""
    return chat.format_conversations(load(spark, folder, "conversations"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them, by id hash, is held out from training."""
    docs = load(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_letters")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(load(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words or more that earlier documents have too."""
    left = repeated_passages.remove_repeated_passages(load(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(load(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, token ids and decoded bytes of every document, the last two as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = merge_replay.decode(merge_replay.encode(load(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The perplexity of every document under a model of the documents labelled as good."""
    trusted = load(spark, folder, "labels").where("quality = 1")
    return kneser_ney.classify_quality(load(spark, folder, "documents"), trusted)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one stays of those with the same text."""
    marked = exact_dedup.deduplicate(load(spark, folder, "documents"), exact_dedup.temporary_index(spark))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and where they are."""
    found = secret_scan.scan_secrets(load(spark, folder, "documents"))
    patterns = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(patterns), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token ids of every document lie in the binary files, as read back from these."""
    place = scratch_path(spark, "token_files")
    token_files.write_token_files(load(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), place)
    summary = lambda ids: (len(ids), zlib.crc32(np.asarray(ids, dtype="<u4").tobytes()))
    return token_files.map_documents(spark, place, summary, "n_tokens bigint, ids_crc32 bigint")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the strongest uncorrelated components, in units of their deviation."""
    found = whitening.whiten(load(spark, folder, "embeddings"))
    # beyond about a million vectors a deviation may outgrow a long; it is null then
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
