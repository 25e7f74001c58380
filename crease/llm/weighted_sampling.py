"""Document fingerprints by consistent weighted sampling.

A text is a set of terms, its words, weighted by how often they occur. For
each of ``SAMPLES`` samples every term draws from gamma distributions that
depend on the term and the sample alone, and the smallest draw wins. Two texts
have the same winner, with the same quantised weight, with a probability equal
to their generalised Jaccard similarity: the sum of the smaller weights of all
terms divided by the sum of the larger ones. The share of equal samples
therefore estimates it.

Everything is built from column expressions. A draw is one number, its value
in the upper bits and a hash of the winner in the lower ones, so that a
minimum per sample is all there is to aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 32
# hex digits of one sample in a fingerprint
DIGITS = 6


def _uniform(bits: str, shift: int, width: int = 24) -> str:
    """A number between 0 and 1, ends excluded, from ``width`` bits of a hash."""
    return f"(((shiftrightunsigned({bits}, {shift}) & {(1 << width) - 1}) + 0.5D) / {1 << width}D)"


def _draw(sample: int) -> F.Column:
    """The draw of column ``term`` with weight ``n``.

    With r and c from Gamma(2, 1) and b uniform, t = floor(ln(n) / r + b) is the
    quantised weight, and ln(c) - r * (t - b + 1) is the value to minimise. It
    lies between -100 and 28, so 39 bits hold it in steps of 2 to the power -32.
    """
    first, second = f"xxhash64(term, {2 * sample})", f"xxhash64(term, {2 * sample + 1})"
    r = f"(-ln({_uniform(first, 0)} * {_uniform(first, 24)}))"
    c = f"(-ln({_uniform(second, 0)} * {_uniform(second, 24)}))"
    b = _uniform(first, 48, 16)
    t = f"floor(ln(n) / {r} + {b})"
    value = f"ln({c}) - {r} * ({t} - {b} + 1)"
    winner = f"(xxhash64(term, {t}, {sample}) & {(1 << 4 * DIGITS) - 1})"
    return F.expr(f"shiftleft(cast(({value} + 100) * {1 << 32}D AS bigint), {4 * DIGITS}) | {winner}")


def _count_in_rows(rows: DataFrame, by: list[str]) -> DataFrame:
    """(by..., term, n): how often each term occurs in its row, whose ``terms`` are in order."""
    # equal terms stand together; the places, counted from 1, at which such a run ends
    last = F.filter(F.sequence(F.lit(1), F.size("terms")), lambda i: ~F.get("terms", i).eqNullSafe(F.get("terms", i - 1)))
    runs = rows.select(*by, "terms", last.alias("ends"))
    length = lambda end, i: (end - F.coalesce(F.get("ends", i - 1), F.lit(0))).cast("bigint")
    counted = F.transform("ends", lambda end, i: F.struct(F.get("terms", end - 1).alias("term"), length(end, i).alias("n")))
    return runs.select(*by, F.inline(counted))


def fingerprint(docs: DataFrame, by: list[str], text_column: str = "text") -> DataFrame:
    """The fingerprint of each document: the columns ``by``, which identify it, and ``fingerprint``.

    Texts without words, null ones included, share one fingerprint. Rows that
    are equal in ``by`` count as one document. Everything is grouped by ``by``:
    if ``docs`` is already partitioned by some of these columns nothing is
    shuffled, see ``document_fingerprints``.

    Terms that are grouped take many times the memory of their text. A document
    in one row, as most are, therefore has its terms counted within the row;
    only the terms of a document in several rows are grouped.
    """
    words = F.split(F.coalesce(F.col(text_column), F.lit("")), r"[\x20\x09-\x0D]+")
    terms = F.transform(words, lambda word: F.xxhash64(word))
    placed = docs.select(*by, text_column, F.count(F.lit(1)).over(Window.partitionBy(*by)).alias("rows"))
    single = _count_in_rows(placed.where("rows = 1").select(*by, F.sort_array(terms).alias("terms")), by)
    spread = placed.where("rows > 1").select(*by, F.explode(terms).alias("term")).groupBy(*by, "term").agg(F.count(F.lit(1)).alias("n"))
    weighted = single.unionByName(spread)
    drawn = weighted.groupBy(*by).agg(*[F.min(_draw(i)).alias(f"sample{i}") for i in range(SAMPLES)])
    digits = [F.right(F.lpad(F.hex(f"sample{i}"), 16, "0"), F.lit(DIGITS)) for i in range(SAMPLES)]
    return drawn.select(*by, F.lower(F.concat(*digits)).alias("fingerprint"))


def document_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of a table of documents; only the texts are shuffled, once."""
    wanted = docs.select(id_column, text_column).repartition(id_column)
    return fingerprint(wanted.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")), ["doc_id"])


def likeness(left: str, right: str) -> F.Column:
    """The share of equal samples in two fingerprint columns, between 0 and 1."""
    equal = [
        (F.substring(left, DIGITS * i + 1, DIGITS) == F.substring(right, DIGITS * i + 1, DIGITS)).cast("int")
        for i in range(SAMPLES)
    ]
    return sum(equal[1:], equal[0]) / F.lit(float(SAMPLES))
