"""Text quality by the perplexity of an n-gram model of trusted text.

The model is interpolated modified Kneser-Ney over characters (UTF-16 units):
three discounts per order, lower orders built from the number of different
characters that precede an n-gram. It is trained on trusted text.
Documents whose perplexity lies clearly above a quantile of trusted texts in
their language are marked as poor; those texts are left out of the model, which
would find them too familiar.

An n-gram of four characters is one 64-bit number, so its beginning and its
end are bit operations, and counts, discounts and probabilities are joins and
groupings of numbers. They give the probability of every n-gram that occurs in
the documents at all.

Documents are first packed into blocks of bounded size, each saved with its
compressed texts and the counts of its n-grams. These counts train the model;
joined with the table of probabilities, they also bring each block just what
its texts need to be scored. No table is ever held whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from crease.llm.batches import BATCH_ROWS
from crease.tables import broadcast_if_small, reliable_checkpoint, scratch_path

ORDER = 4
UNIT_BITS = 16
# a block is full once its texts have this many characters
BLOCK_CHARACTERS = 1_000_000
# one in so many trusted texts is left out of the model and sets the limits instead
HELD_OUT = 5
# the limit of a language: this quantile of the perplexities of those texts, and some room above it for other topics
QUANTILE = 0.99
TOLERANCE = 1.25
# short texts vary more: their limit grows by a factor of exp(SHORT_TEXTS / sqrt(characters))
SHORT_TEXTS = 4.0


def ngrams_of(text: str | None) -> np.ndarray:
    """The n-gram that ends at each character, earlier characters in higher bits; zeros precede the text."""
    units = np.frombuffer((text or "").lower().encode("utf-16-le", "surrogatepass"), dtype="<u2").astype(np.uint64)
    padded = np.concatenate([np.zeros(ORDER - 1, dtype=np.uint64), units])
    codes = np.zeros(len(units), dtype=np.uint64)
    for i in range(ORDER):
        codes |= padded[i : i + len(units)] << np.uint64(UNIT_BITS * (ORDER - 1 - i))
    return codes.view(np.int64)


def in_blocks(docs: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """Blocks of documents, saved: (place, texts, grams, counts).

    ``docs`` has doc_id, text and trusted. ``texts`` holds the ids and texts of
    a block, compressed; ``grams`` the different n-grams of these and
    ``counts`` how often each occurs in the trusted ones. Blocks that one task
    made share a ``place``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            full = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // block_characters)) + 1
            edges = [0, *full.tolist(), batch.num_rows]
            for first, last in zip(edges[:-1], edges[1:], strict=True):
                if first == last:
                    continue
                part = batch.slice(first, last - first)
                grams = [ngrams_of(text) for text in part.column(1).to_pylist()]
                weight = np.repeat(part.column(2).to_numpy(zero_copy_only=False).astype(float), [len(g) for g in grams])
                found, where = np.unique(np.concatenate(grams), return_inverse=True)
                counts = np.bincount(where, weights=weight, minlength=len(found)).astype(np.int64)
                texts, sink = part.select([0, 1]), pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_batch(texts)
                row = [pa.array([sink.getvalue().to_pybytes()]), pa.array([found]), pa.array([counts])]
                yield pa.RecordBatch.from_arrays(row, names=["texts", "grams", "counts"])

    wanted = docs.select("doc_id", F.col("text").cast("string").alias("text"), "trusted")
    packed = wanted.mapInArrow(pack, "texts binary, grams array<bigint>, counts array<bigint>")
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "text_blocks")
    name = os.path.basename(path).replace("-", "_")
    # bucketed, so that the texts stay where they are when their probabilities come
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = packed.select(F.spark_partition_id().alias("place"), "*")
    placed.write.bucketBy(buckets, "place").option("path", path).saveAsTable(name)
    return spark.table(name)


def count_ngrams(blocks: DataFrame) -> DataFrame:
    """(gram, n): how often each n-gram of any document occurs in the trusted ones."""
    counted = blocks.select(F.inline(F.arrays_zip(F.col("grams").alias("gram"), F.col("counts").alias("n"))))
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def _ending(order: int) -> F.Column:
    """The last ``order`` characters of column ``gram``."""
    return F.col("gram").bitwiseAND(F.lit((1 << UNIT_BITS * order) - 1)) if order < ORDER else F.col("gram")


def _discounts(counts: DataFrame) -> list[float]:
    """The discounts of n-grams counted once, twice and more often, from how many there are of each."""
    once, twice, three, four = counts.agg(*[F.count(F.when(F.col("n") == i, 1)) for i in range(1, 5)]).first()
    if not (once and twice and three and four):
        return [0.5, 1.0, 1.5]  # too little text to estimate them
    y = once / (once + 2 * twice)
    found = [1 - 2 * y * twice / once, 2 - 3 * y * three / twice, 3 - 4 * y * four / three]
    return [min(max(d, 0.05), i + 0.95) for i, d in enumerate(found)]


def probabilities(grams: DataFrame) -> DataFrame:
    """(gram, logp): the model's log probability of the last character of each n-gram after the others.

    ``grams`` is the table of ``count_ngrams``; n-grams with count 0 get what
    the lower orders give them.
    """
    orders = {ORDER: grams.where("n > 0")}
    for order in range(ORDER - 1, 0, -1):
        # an n-gram of a lower order counts once for every character that precedes it
        orders[order] = reliable_checkpoint(orders[order + 1].groupBy(_ending(order).alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    symbols = orders[1].count() + 1
    lower = None
    for order in range(1, ORDER + 1):
        one, two, more = _discounts(orders[order])
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        seen = orders[order].select("gram", F.shiftrightunsigned("gram", UNIT_BITS).alias("context"), "n", discount.alias("d"))
        contexts = seen.groupBy("context").agg(F.sum("n").alias("total"), F.sum("d").alias("left_over"))
        wanted = grams.select(_ending(order).alias("gram")).distinct()
        wanted = wanted.withColumn("context", F.shiftrightunsigned("gram", UNIT_BITS))
        found = wanted.join(seen.select("gram", (F.col("n") - F.col("d")).alias("own")), "gram", "left").join(contexts, "context", "left")
        if lower is None:
            found = found.withColumn("p_lower", F.lit(1 / symbols))
        else:
            found = found.withColumn("shorter", _ending(order - 1)).join(
                lower.select(F.col("gram").alias("shorter"), F.col("p").alias("p_lower")), "shorter"
            )
        p = (F.coalesce("own", F.lit(0.0)) + F.col("left_over") * F.col("p_lower")) / F.col("total")
        lower = reliable_checkpoint(found.select("gram", F.coalesce(p, "p_lower").alias("p")))
    return lower.select("gram", F.log("p").alias("logp"))


def log_probabilities(blocks: DataFrame, table: DataFrame, id_type: T.DataType) -> DataFrame:
    """(doc_id, n_symbols, logp): the sum over all n-grams of each document.

    ``blocks`` comes from ``in_blocks``, where the ids had type ``id_type``;
    ``table`` from ``probabilities``. N-grams that the table lacks add nothing.
    Repeated rows give repeated results.
    """
    needed = blocks.select("place", F.explode("grams").alias("gram")).distinct().join(table, "gram")
    # bounded by what one task reads
    models = needed.groupBy("place").agg(F.collect_list(F.struct("gram", "logp")).alias("model"))
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("n_symbols", T.LongType()), T.StructField("logp", T.DoubleType())])
    arrow = to_arrow_schema(schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                model = batch.column(1).slice(i, 1).flatten()
                grams, logp = (np.append(c.to_numpy(zero_copy_only=False), 0) for c in model.flatten())
                order = np.argsort(grams[:-1])
                grams[:-1], logp[:-1] = grams[order], logp[order]
                texts = pa.ipc.open_stream(batch.column(0)[i].as_buffer()).read_all().combine_chunks().to_batches()[0]
                for start in range(0, texts.num_rows, BATCH_ROWS):
                    part = texts.slice(start, BATCH_ROWS)
                    sizes, sums = [], []
                    for codes in map(ngrams_of, part.column(1).to_pylist()):
                        at = np.searchsorted(grams[:-1], codes)
                        sizes.append(len(codes))
                        sums.append(float(np.where(grams[at] == codes, logp[at], 0.0).sum()))
                    yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow.field(0).type), pa.array(sizes, pa.int64()), pa.array(sums, pa.float64())], schema=arrow)

    # a block of empty texts needs no probabilities
    nothing = F.array().cast(models.schema["model"].dataType)
    together = blocks.select("place", "texts").join(models, "place", "left")
    return together.select("texts", F.coalesce("model", nothing).alias("model")).mapInArrow(score, schema)


def classify_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Whether each document reads like the trusted ones of its language.

    ``docs`` has doc_id, text and lang; ``trusted_ids`` the doc_id of trusted
    documents. Returns doc_id, lang, n_symbols, perplexity (per character),
    perplexity_limit and keep. Empty and null texts have no perplexity and are
    not kept. A language without trusted text, null included, takes the limit
    of all trusted texts; without any trusted text there is no limit and every
    text with characters is kept.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), "lang")
    ids = broadcast_if_small(trusted_ids.select(F.col("doc_id").alias("trusted_id")).dropna().distinct())
    marked = docs.join(ids, docs["doc_id"] == ids["trusted_id"], "left")
    marked = marked.withColumn("trusted", F.coalesce(F.pmod(F.xxhash64("trusted_id"), F.lit(HELD_OUT)) != 0, F.lit(False)) & F.col("trusted_id").isNotNull())
    blocks = in_blocks(marked.select(F.struct("doc_id", "lang").alias("doc_id"), "text", "trusted"))
    id_type = docs.select("doc_id", "lang").schema
    scores = log_probabilities(blocks, probabilities(reliable_checkpoint(count_ngrams(blocks))), id_type)
    scored = reliable_checkpoint(
        scores.select("doc_id.doc_id", "doc_id.lang", "n_symbols", F.when(F.col("n_symbols") > 0, F.exp(-F.col("logp") / F.col("n_symbols"))).alias("perplexity"))
    )
    known = scored.join(ids, scored["doc_id"] == ids["trusted_id"], "left_semi").where(
        F.col("perplexity").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0)
    )
    limit = F.percentile_approx("perplexity", quantile, 10_000) * TOLERANCE
    overall = known.agg(limit).first()[0]
    limits = broadcast_if_small(known.groupBy(F.col("lang").alias("limit_lang")).agg(limit.alias("own_limit")))
    joined = scored.join(limits, scored["lang"] == limits["limit_lang"], "left")
    bound = F.coalesce("own_limit", F.lit(overall).cast("double")) * F.exp(SHORT_TEXTS / F.sqrt(F.greatest("n_symbols", F.lit(1))))
    keep = F.coalesce(F.col("perplexity") <= F.coalesce(bound, F.lit(float("inf"))), F.lit(False))
    return joined.select("doc_id", "lang", "n_symbols", "perplexity", bound.alias("perplexity_limit"), keep.alias("keep"))
