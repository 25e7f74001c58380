"""Byte-level BPE by replaying all merges over the words of many texts at once.

The distinct words of a batch of documents are laid out as one row of symbols.
An inverted index lists, for each merge rank, the positions where the pair of
neighbours merges with that rank. Merges are applied in rank order to all
their positions together; each changes only the pairs on its two sides, and
these move to their new places in the index.
"""

from __future__ import annotations

import base64
import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.batches import map_texts
from crease.llm.tokens import WordEncoder, shared_encoder

NEVER = np.int64(1) << 40
# words laid out at once; bounds the memory of a task
BLOCK_WORDS = 20_000
# distinct words that a worker remembers
REMEMBERED_WORDS = 500_000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class MergeReplay:
    """Encodes words by the ranks of a byte-level vocabulary that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        left, right, merged = [], [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a)
                    right.append(b)
                    merged.append(rank)
        keys = (np.array(left, dtype=np.int64) << 32) | np.array(right, dtype=np.int64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._merged = np.append(np.array(merged, dtype=np.int64)[order], NEVER)
        # tokens that can go on to merge with a rank below their own: there, a word's merges must be done one by one
        above = np.maximum(np.array(left), np.array(right))
        self._early = set(above[above > np.array(merged)].tolist())

    def _ranks_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = (a << 32) | b
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._merged[at], NEVER)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, 4 bytes each, little-endian."""
        return [ids for at in range(0, len(words), BLOCK_WORDS) for ids in self._replay(words[at : at + BLOCK_WORDS])]

    def _replay(self, words: list[str]) -> list[bytes]:
        raw = [word.encode("utf-8", "replace") for word in words]
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        n = int(sizes.sum())
        ends = np.cumsum(sizes)
        # position n stands for whatever lies outside a word; it never merges
        symbol = np.append(self._bytes[np.frombuffer(b"".join(raw), dtype=np.uint8)], (1 << 31) - 1)
        word = np.append(np.repeat(np.arange(len(raw)), sizes), -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends[sizes > 0] - 1] = n
        before[(ends - sizes)[sizes > 0]] = n
        after[n] = before[n] = n
        rank = np.full(n + 1, NEVER)
        alive = np.ones(n + 1, dtype=bool)
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def place(at: np.ndarray) -> None:
            """Look up the pairs that start at these positions and enter them in the index."""
            found = self._ranks_of(symbol[at], symbol[after[at]])
            rank[at] = found
            can = found < NEVER
            at, found = at[can], found[can]
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for first, positions in zip(found[np.append(0, cuts)] if len(found) else (), np.split(at, cuts), strict=False):
                if int(first) not in index:
                    index[int(first)] = []
                    heapq.heappush(queue, int(first))
                index[int(first)].append(positions)

        place(np.arange(n))
        while queue:
            now = heapq.heappop(queue)
            at = np.concatenate(index.pop(now))
            at = np.sort(at[alive[at] & (rank[at] == now)])
            if not len(at):
                continue
            if now in self._early:
                first = np.append(True, word[at[1:]] != word[at[:-1]])
                if not first.all():
                    index[now] = [at[~first]]
                    heapq.heappush(queue, now)
                at = at[first]
            else:  # of overlapping pairs, the first, third and so on
                begins = np.append(True, after[at[:-1]] != at[1:])
                place_in_run = np.arange(len(at)) - np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
                at = at[place_in_run % 2 == 0]
            gone = after[at]
            symbol[at] = now
            alive[gone] = False
            after[at] = after[gone]
            before[after[at]] = at
            after[n] = before[n] = n
            touched = np.sort(np.concatenate([at, before[at]]))
            place(touched[(touched < n) & np.append(True, touched[1:] != touched[:-1])])

        ids = symbol[:n][alive[:n]].astype("<u4").tobytes()
        stops = (4 * np.append(0, np.cumsum(alive[:n]))[np.append(0, ends)]).tolist()
        return [ids[a:b] for a, b in zip(stops[:-1], stops[1:], strict=True)]


def _encoder(content: bytes) -> WordEncoder:
    return shared_encoder(("ranks", hash(content)), lambda: WordEncoder(MergeReplay(read_ranks(content)).encode_words, remembered_words=REMEMBERED_WORDS))


def encode(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, token_ids): the ids of every whole text, little-endian unsigned 32-bit.

    Null and empty texts have no ids; strings that name special tokens are
    ordinary text; repeated rows give repeated results. ``ranks_file`` is read
    on the driver.
    """
    with open(ranks_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(texts: list[str | None]) -> list[list[bytes]]:
        return [_encoder(content.value).encode(texts)]

    return map_texts(docs, run, "token_ids binary", id_column, text_column)


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that the ids in ``token_ids`` stand for."""
    with open(ranks_file, "rb") as file:
        content = encoded.sparkSession.sparkContext.broadcast(file.read())
    tokens: dict[int, bytes] = {}

    @F.pandas_udf("binary")
    def to_bytes(column: pd.Series) -> pd.Series:
        if not tokens:
            tokens.update((rank, token) for token, rank in read_ranks(content.value).items())
        return column.map(lambda ids: b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())))

    return encoded.withColumn("decoded", to_bytes("token_ids"))
