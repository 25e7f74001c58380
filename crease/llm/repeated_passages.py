"""Removing passages that repeat across documents.

A window is ``WINDOW_WORDS`` consecutive words of one document. Every word is
removed that is covered by a window which also occurs in a document with a
smaller id. The result is exact; it takes four steps:

1. Landmarks. The phrase with the smallest hash in a window is the same
   wherever the window occurs, so two documents that share a window share a
   landmark. Only landmarks, one for about twenty words, are shuffled, and
   those that several documents have are the repeated phrases.
2. Automata. The repeated phrases of a batch of documents are compiled into an
   Aho-Corasick automaton, and all texts of the batch are streamed through it
   to locate every occurrence. Batches are the shards: an automaton is never
   larger than the texts it is for.
3. Confirmation. The windows whose landmark is a repeated phrase are compared by
   128-bit hashes. Neighbouring windows with the same landmark first travel
   together as one stretch of words; a stretch that a smaller document has too
   is settled. Windows are compared one by one only where a landmark stands in
   different stretches, that is, at the ends of passages.
4. Removal. The confirmed ranges are cut from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.tables import broadcast_if_small, reliable_checkpoint

WINDOW_WORDS = 50
PHRASE_WORDS = 8
# rows without an id sort after all others
LAST_ID = (1 << 63) - 1
# documents whose phrases share an automaton
BATCH_ROWS = 500

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of anything but ASCII white space."""
    return (text or "").encode("utf-8", "replace").split()


class RangeHashes:
    """128-bit hashes of any range of words, equal for equal words wherever they stand."""

    def __init__(self, words: list[bytes]) -> None:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
        self._sums, self._shifts = [], []
        for seed, base in enumerate(_BASES):
            mixed = (hashes ^ (hashes >> np.uint64(29 + seed))) * np.uint64(base)
            powers = self._powers(base, len(words) + 1)
            self._sums.append(np.append(np.uint64(0), np.cumsum(mixed * powers[:-1], dtype=np.uint64)))
            self._shifts.append(self._powers(pow(base, -1, 1 << 64), len(words) + 1))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        factors = np.full(count, base, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    def of(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = ((s[end] - s[start]) * p[start] for s, p in zip(self._sums, self._shifts, strict=True))
        return (first ^ (first >> np.uint64(32))).view(np.int64), (second ^ (second >> np.uint64(32))).view(np.int64)


def landmarks(hashes: RangeHashes, n_words: int, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, where the phrase with the smallest hash in it starts; and the hashes of all phrases."""
    if n_words < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    starts = np.arange(n_words - phrase + 1)
    phrases = hashes.of(starts, starts + phrase)[0]
    within = np.lib.stride_tricks.sliding_window_view(phrases, window - phrase + 1)
    return np.arange(len(within)) + within.argmin(axis=1), phrases


def _documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Documents by ``id`` and ``version``, a hash of the text that tells rows with the same id apart."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return docs.select(
        F.coalesce(F.col(id_column).cast("bigint"), F.lit(LAST_ID)).alias("id"), F.xxhash64(text).alias("version"), text.alias("text")
    )


def _landmark_table(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.iloc[at : at + BATCH_ROWS]
                found = []
                for words in map(words_of, part["text"]):
                    leads, phrases = landmarks(RangeHashes(words), len(words), window, phrase)
                    found.append((np.unique(leads), phrases[np.unique(leads)]))
                sizes = [len(positions) for positions, _ in found]
                yield pd.DataFrame(
                    {
                        "id": np.repeat(part["id"].to_numpy(), sizes),
                        "version": np.repeat(part["version"].to_numpy(), sizes),
                        "position": np.concatenate([positions for positions, _ in found]),
                        "phrase": np.concatenate([hashes for _, hashes in found]),
                    }
                )

    return docs.mapInPandas(find, "id bigint, version bigint, position int, phrase bigint")


def _locate(texts: list[list[bytes]], positions: list[np.ndarray], phrase: int) -> Iterator[np.ndarray]:
    """For each text, the word positions of all repeated phrases of the batch."""
    automaton = ahocorasick.Automaton()
    for words, at in zip(texts, positions, strict=True):
        for p in at:
            automaton.add_word((b" " + b" ".join(words[p : p + phrase]) + b" ").decode("latin-1"), True)
    automaton.make_automaton()
    for words in texts:
        text = (b" " + b" ".join(words) + b" ").decode("latin-1")  # a character per byte
        ends = np.fromiter((end for end, _ in automaton.iter(text)), dtype=np.int64)
        spaces = np.cumsum([0, *(len(word) + 1 for word in words)])
        yield np.searchsorted(spaces, ends) - phrase


def _stretches(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """The windows whose landmark is a repeated phrase, those with the same one together.

    ``docs`` has the positions of the repeated landmarks of each document.
    ``w1`` and ``w2`` are the hashes of the windows, ``h1`` and ``h2`` that of
    all ``size`` windows together.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), BATCH_ROWS):
                part = batch.iloc[first : first + BATCH_ROWS]
                texts = [words_of(text) for text in part["text"]]
                located = _locate(texts, list(part["positions"]), phrase)
                rows = []
                for key, words, found in zip(zip(part["id"], part["version"], strict=True), texts, located, strict=True):
                    hashes = RangeHashes(words)
                    leads, phrases = landmarks(hashes, len(words), window, phrase)
                    starts = np.flatnonzero(np.append(True, leads[1:] != leads[:-1]))
                    stops = np.append(starts[1:], len(leads))
                    repeated = np.isin(leads[starts], found)
                    starts, stops = starts[repeated], stops[repeated]
                    h1, h2 = hashes.of(starts, stops - 1 + window)
                    every = np.arange(len(leads))
                    w1, w2 = hashes.of(every, every + window)
                    rows += [
                        (*key, a, b - a, p, x, y, w1[a:b], w2[a:b])
                        for a, b, p, x, y in zip(
                            starts.tolist(), stops.tolist(), phrases[leads[starts]].tolist(), h1.tolist(), h2.tolist(), strict=True
                        )
                    ]
                yield pd.DataFrame(rows, columns=["id", "version", "start", "size", "phrase", "h1", "h2", "w1", "w2"])

    return docs.mapInPandas(
        find,
        "id bigint, version bigint, start int, size int, phrase bigint, h1 bigint, h2 bigint, w1 array<bigint>, w2 array<bigint>",
    )


def repeated_ranges(docs: DataFrame, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS) -> DataFrame:
    """(id, version, start, end): word ranges that a document with a smaller id has too; ``docs`` has id, version, text."""
    marks = reliable_checkpoint(_landmark_table(docs, window, phrase))
    repeated = marks.groupBy("phrase").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    # saved, so that the join may split a phrase that very many documents have
    repeated = reliable_checkpoint(repeated.select("phrase"))
    positions = marks.join(repeated, "phrase").groupBy("id", "version").agg(F.collect_set("position").alias("positions"))
    found = reliable_checkpoint(_stretches(docs.join(positions, ["id", "version"]), window, phrase))

    stretch = ["phrase", "h1", "h2", "size"]
    owners = reliable_checkpoint(found.groupBy(*stretch).agg(F.min("id").alias("owner"), F.max("id").alias("last")))
    settled = found.select("id", "version", "start", *stretch).join(owners.where("owner < last"), stretch).where("id > owner")

    several = owners.groupBy("phrase").agg(F.min("owner").alias("low"), F.max("owner").alias("high")).where("low < high")
    open_stretches = broadcast_if_small(owners.join(several, "phrase", "left_semi").select(*stretch, "owner"))
    own = found.join(open_stretches, stretch).where("id = owner")
    windows = own.select("id", "version", "start", F.posexplode(F.arrays_zip("w1", "w2"))).select(
        "id", "version", (F.col("start") + F.col("pos")).alias("start"), "col.w1", "col.w2"
    )
    first = windows.groupBy("w1", "w2").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    later = windows.join(first.select("w1", "w2", "low"), ["w1", "w2"]).where("id > low")
    return settled.select("id", "version", "start", (F.col("start") + F.col("size") - 1 + window).alias("end")).unionByName(
        later.select("id", "version", "start", (F.col("start") + window).alias("end"))
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    phrase: int = PHRASE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document without the passages that documents with smaller ids have too.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``: the words that
    are left, joined by single spaces. Null texts have no words. Passages
    within one document, and rows that repeat an id, do not count as repeats
    of each other; null ids count as larger than all others.
    """
    texts = _documents(docs, id_column, text_column)
    ranges = repeated_ranges(texts, window, phrase).groupBy("id", "version").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, starts, ends in zip(batch["id"], batch["text"], batch["starts"], batch["ends"], strict=True):
                words = text.encode("utf-8", "replace").split()
                n = len(words)
                if starts is not None:
                    edges = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:n] == 0)]
                rows.append((key, n, n - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "text"])

    left = texts.join(ranges, ["id", "version"], "left").mapInPandas(cut, "id bigint, n_words bigint, n_removed bigint, text string")
    return left.select(F.when(F.col("id") != LAST_ID, F.col("id")).alias("doc_id"), "n_words", "n_removed", "text")
