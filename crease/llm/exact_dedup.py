"""Exact de-duplication against a persistent index of text digests.

The index is a table of (digest, keep_id), bucketed and sorted by digest, that
outlives the batch: every new batch is reduced to its distinct digests, those
already indexed are removed with a sort-merge anti-join that reads the index
without shuffling it, and the rest is appended. Running a batch again changes
nothing.

Texts are equal when they are identical after every run of white space
(space, tab, line feed, vertical tab, form feed, carriage return) is replaced
by one space; a null text counts as an empty one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.tables import reliable_checkpoint

INDEX_BUCKETS = 64


def text_digest(text: str) -> F.Column:
    """SHA-256 of the text in column ``text`` with white space normalised, as 32 bytes."""
    normalised = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(normalised, 256))


def open_index(spark: SparkSession, table: str, buckets: int = INDEX_BUCKETS, location: str | None = None) -> str:
    """Create the digest index ``table`` unless it exists; returns its name.

    With ``location`` the index lives in that shared folder and can be opened
    again by another session with the same name, buckets and location.
    """
    place = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS{place}"
    )
    return table


def deduplicate(docs: DataFrame, index: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Mark the documents of a batch as kept or as copies, and index the new ones.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the document that
    stays for this text: the indexed one, or else the smallest id of the
    batch), ``group_size`` (rows of the batch with this text), ``kept`` and
    ``digest``. Rows repeated with the same id and text are all marked alike.
    Ids that are null sort after all others; a text that only such rows hold
    has a null ``keep_id`` and its rows are kept. An empty batch gives no rows.
    """
    spark = docs.sparkSession
    digests = reliable_checkpoint(
        docs.select(F.col(id_column).cast("long").alias("doc_id"), text_digest(text_column).alias("digest"))
    )
    groups = reliable_checkpoint(
        digests.groupBy("digest").agg(F.min("doc_id").alias("batch_id"), F.count(F.lit(1)).alias("group_size"))
    )
    buckets = int(spark.sql(f"DESCRIBE FORMATTED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    fresh = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    # one file per bucket and batch: the rows arrive dealt by the bucketing hash
    fresh.select("digest", F.col("batch_id").alias("keep_id")).repartition(buckets, "digest").write.insertInto(index)

    # saved, so that the join below shuffles both sides and may split a text that very many rows hold
    resolved = reliable_checkpoint(groups.join(spark.table(index).hint("merge"), "digest").drop("batch_id"))
    return digests.join(resolved, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def distinct_documents(docs: DataFrame, index: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of repeated rows, one."""
    marked = deduplicate(docs, index, id_column, text_column)
    kept = marked.where("kept").select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("row_id"))
    rows = rows.withColumn("row_digest", text_digest(f"row.{text_column}"))
    # an id may be null or stand for several texts, of which only some stay
    same = rows["row_id"].eqNullSafe(kept["kept_id"]) & (rows["row_digest"] == kept["kept_digest"])
    chosen = rows.join(kept, same, "left_semi")
    repeats = chosen.groupBy("row_id", "row_digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if repeats.isEmpty():
        return chosen.select("row.*")
    return chosen.dropDuplicates(["row_id", "row_digest"]).select("row.*")


def temporary_index(spark: SparkSession) -> str:
    """An empty index under a new name, for de-duplicating one table on its own."""
    return open_index(spark, f"digest_index_{uuid.uuid4().hex}")
