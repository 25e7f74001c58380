"""Packing tokenised documents into fixed-length training sequences.

Harmonic packing: a piece of length l belongs to the class k = capacity // l,
and k pieces of a class fill a bin to more than k / (k + 1) of the capacity.
Every class needs only a counter, so each worker packs the documents it reads
on its own, in one pass, without any shuffle.

Documents are cut so that the loss stays small: first into pieces as long as a
sequence, then the rest into halves, quarters and so on of that length, which
fill their bins completely. Only tails below a sixteenth of the capacity are
left to the classes in between. What is open when a worker has read all its
documents is packed together, longest piece first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from crease.llm.tokens import library_encoder

CAPACITY = 2048
END_OF_TEXT = 1
# documents encoded at once
BATCH_ROWS = 1000

# (row of the batch's ids, start, length, tokens of the document, ids)
Piece = tuple[object, int, int, int, bytes]


def piece_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document, in order."""
    lengths = [capacity] * (tokens // capacity)
    rest, part = tokens % capacity, capacity // 2
    while part >= max(1, capacity // 16) and rest:
        if rest >= part:
            lengths.append(part)
            rest -= part
        part //= 2
    return lengths + [rest] * bool(rest)


class HarmonicPacker:
    """Collects pieces into bins, one open bin per class."""

    def __init__(self, capacity: int = CAPACITY) -> None:
        self.capacity = capacity
        self._open: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> list[Piece] | None:
        """Put a piece into its class; returns the bin if that fills it."""
        kind = self.capacity // piece[2]
        held = self._open.setdefault(kind, [])
        held.append(piece)
        return self._open.pop(kind) if len(held) == kind else None

    def rest(self) -> list[list[Piece]]:
        """The pieces of all open bins, packed together: longest first, each into the first bin with room."""
        left = sorted((piece for held in self._open.values() for piece in held), key=lambda piece: -piece[2])
        self._open.clear()
        bins: list[list[Piece]] = []
        room = np.zeros(0, dtype=np.int64)
        for piece in left:
            fits = np.flatnonzero(room >= piece[2])
            if len(fits):
                at = fits[0]
            else:
                at = len(bins)
                bins.append([])
                room = np.append(room, self.capacity)
            bins[at].append(piece)
            room[at] -= piece[2]
        return bins


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    capacity: int = CAPACITY,
    end_of_text: int = END_OF_TEXT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cut and pack whole documents, each followed by ``end_of_text``, into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``token_ids`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, which has no
    gaps. Null and empty texts are just the end token. Repeated rows are packed
    as often as they occur; no documents give no rows. ``vocabulary_file`` is a
    JSON file of the tokenizers library, read on the driver.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    wanted = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    made = "start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    schema = T.StructType([wanted.schema["doc_id"], *T.StructType.fromDDL(made).fields])
    arrow = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = library_encoder(vocabulary.value), HarmonicPacker(capacity)
        end = np.array([end_of_text], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []

        def close(pieces: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, length, tokens, ids in pieces:
                rows.append((doc, start, length, ids, tokens, sequence, offset))
                offset += length
            sequence += 1

        def flush() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * len(arrow)
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
            )
            rows.clear()
            return batch

        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(first, BATCH_ROWS)
                texts = encoder.encode(part.column(1).to_pylist())
                for doc, ids in zip(part.column(0).to_pylist(), texts, strict=True):
                    ids += end
                    tokens, start = len(ids) // 4, 0
                    for length in piece_lengths(tokens, capacity):
                        full = packer.add((doc, start, length, tokens, ids[4 * start : 4 * (start + length)]))
                        if full:
                            close(full)
                        start += length
                yield flush()
        for held in packer.rest():
            close(held)
        yield flush()

    return wanted.mapInArrow(pack, schema)


def training_sequences(pieces: DataFrame, capacity: int = CAPACITY, padding: int = 0) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``token_ids`` padded to ``capacity``, ``n_tokens``.

    Sequences whose length is a power of two stay as long as they are.
    """
    pad = padding.to_bytes(4, "little").hex()
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("token_ids").alias("ids"))))
    joined = pieces.groupBy("sequence_id").agg(
        F.array_join(F.transform(parts, lambda p: p["ids"]), "").alias("ids"), F.sum("length").alias("n_tokens")
    )
    even = F.bit_count("n_tokens") == 1
    padded = F.when(even, F.col("ids")).otherwise(F.concat("ids", F.repeat(F.lit(pad), (capacity - F.col("n_tokens")).cast("int"))))
    return joined.select("sequence_id", F.unhex(padded).alias("token_ids"), "n_tokens")
