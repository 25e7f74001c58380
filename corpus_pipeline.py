"""A corpus pipeline: documents in, packed training sequences out.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents. All stages but the
last return the columns of the documents. Rows with nulls pass every stage
unless its rule removes them; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import exact_dedup, language_id, packing, secret_scan, simhash
from crease.llm.queries import tokenizer_file
from crease.tables import load, scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language, null texts and texts without a letter; fill in languages that are null."""
    model = language_id.train(docs, tokenizer_file("piece_bpe_32k.model"))
    # whole rows take the place of ids, which may be null or repeated
    found = language_id.identify(docs.select(F.struct("*").alias("row"), "text"), model, "row")
    # without any labelled text nothing can be predicted, and a null stays
    lang = F.coalesce("doc_id.lang", F.nullif("lang_pred", F.lit(language_id.UNDETERMINED)))
    columns = [lang.alias(c) if c == "lang" else F.col("doc_id")[c].alias(c) for c in docs.columns]
    return found.where("n_letters > 0").select(columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the smallest id."""
    return exact_dedup.distinct_documents(docs, exact_dedup.temporary_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each near-duplicate group, keep the document with the smallest id; null ids come last.

    Documents that share an id, or have none, are told apart by their texts.
    """
    digest = F.unhex(F.sha2("text", 256))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", digest.alias("digest"))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), id_column="key")
    gone = groups.where("doc_id != component_id").select(
        F.col("doc_id.doc_id").alias("gone_id"), F.col("doc_id.digest").alias("gone_digest")
    )
    same = docs["doc_id"].eqNullSafe(gone["gone_id"]) & digest.eqNullSafe(gone["gone_digest"])
    return docs.join(gone, same, "left_anti")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences: one row per piece."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
