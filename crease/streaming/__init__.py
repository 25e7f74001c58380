"""Structured Streaming jobs over the ball feed and the match change feed."""
