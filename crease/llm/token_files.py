"""Tokenised documents as flat binary files for training loaders.

A table of documents becomes one file of token ids per partition, in ascending
order of the document ids, with two small files beside it:

- ``<name>.tokens``: the ids of all documents one after the other, as
  little-endian unsigned integers of 16 or 32 bits, whichever holds the vocabulary;
- ``<name>.offsets``: unsigned 64-bit numbers, where each document starts in
  the corpus, and at last where the file ends;
- ``<name>.documents``: the id of each document as a signed 64-bit number.

The offsets count from the beginning of the whole corpus. Each partition first
writes its ids and sizes; the prefix sums over the partitions' totals then give
the base that the sizes are counted from. ``manifest.json`` lists the
files in order. A loader maps the files into memory and needs no other format.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from crease.llm.tokens import library_encoder, split_spaced
from crease.tables import reliable_checkpoint

END_OF_TEXT = 2
MANIFEST = "manifest.json"
# stands for a null among the document ids
NO_ID = -(1 << 63)
# documents encoded, or read back, at once
BATCH_ROWS = 1000


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; a path without a scheme is a local or mounted one."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def _numbers(folder: str, name: str, kind: str) -> np.ndarray:
    """The numbers of a file, mapped into memory where its folder is mounted."""
    files, path = _place(folder)
    path = f"{path}/{name}"
    if not files.get_file_info(path).size:
        return np.zeros(0, dtype=kind)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with files.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=kind)


def _write_tokens(ordered: DataFrame, vocabulary_file: str, end_of_text: int, folder: str, kind: str) -> DataFrame:
    """Write the ids and sizes of each partition; returns a row per pair of files."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = ordered.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end = library_encoder(vocabulary.value, split_spaced), np.array([end_of_text], dtype=kind).tobytes()
        files, path = _place(folder)
        # a task that runs again writes new files; only those of the run that counted are listed
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        documents = tokens = 0
        with (
            files.open_output_stream(f"{path}/{name}.tokens") as ids_out,
            files.open_output_stream(f"{path}/{name}.sizes") as sizes_out,
            files.open_output_stream(f"{path}/{name}.documents") as documents_out,
        ):
            for batch in batches:
                for first in range(0, batch.num_rows, BATCH_ROWS):
                    held = batch.slice(first, BATCH_ROWS)
                    found = encoder.encode(held.column(1).to_pylist())
                    sizes = np.fromiter(map(len, found), dtype="<u8", count=len(found)) // 4 + 1
                    for ids in found:
                        ids_out.write(np.frombuffer(ids, dtype="<u4").astype(kind).tobytes() + end)
                    sizes_out.write(sizes.tobytes())
                    documents_out.write(held.column(0).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                    documents += len(sizes)
                    tokens += int(sizes.sum())
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "documents": [documents], "tokens": [tokens]})

    return ordered.mapInArrow(write, "part bigint, name string, documents bigint, tokens bigint")


def _each_file(spark: SparkSession, files: list[dict]) -> DataFrame:
    """The listed files, one per partition."""
    rows = [(file["name"], file["base"], file["documents"]) for file in files]
    return spark.createDataFrame(rows, "name string, base bigint, documents bigint").repartition(max(1, len(rows)))


def write_token_files(
    docs: DataFrame,
    vocabulary_file: str,
    folder: str,
    end_of_text: int = END_OF_TEXT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> dict:
    """Write all documents, each followed by ``end_of_text``, below the new folder ``folder``; returns the manifest.

    ``folder`` must be storage that every executor can reach: a mounted path,
    or a URI that pyarrow can open. Ids must be whole numbers; null ones
    come first. Rows that share an id are ordered by a hash of their texts, and
    each keeps its own entry. A null text counts as an empty one and is just
    the end token. An empty table gives a manifest without files.
    ``vocabulary_file`` is a JSON file of the tokenizers library whose
    vocabulary drops white space; it is read on the driver.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    files, path = _place(folder)
    files.create_dir(path, recursive=True)
    largest = max(Tokenizer.from_file(vocabulary_file).get_vocab_size() - 1, end_of_text)
    kind = "<u2" if largest < 1 << 16 else "<u4"
    wanted = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    # the hash and the row's place part the rows of an id that very many rows share
    order = ["doc_id", F.xxhash64("text"), F.monotonically_increasing_id()]
    ordered = wanted.repartitionByRange(*order).sortWithinPartitions("doc_id", F.xxhash64("text"))
    written = reliable_checkpoint(_write_tokens(ordered, vocabulary_file, end_of_text, folder, kind))
    rows = written.where("documents > 0").orderBy("part").collect()  # one per partition
    bases = accumulate((row["tokens"] for row in rows), initial=0)
    listed = [{"name": r["name"], "base": base, "documents": r["documents"], "tokens": r["tokens"]} for base, r in zip(bases, rows, strict=False)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _place(folder)
        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sizes = _numbers(folder, f"{name}.sizes", "<u8")
                offsets = np.uint64(base) + np.append(np.uint64(0), np.cumsum(sizes, dtype=np.uint64))
                with files.open_output_stream(f"{path}/{name}.offsets") as out:
                    out.write(offsets.astype("<u8").tobytes())
            yield pa.RecordBatch.from_pydict({"done": pa.array([batch.num_rows], pa.int64())})

    if listed:
        _each_file(spark, listed).mapInArrow(place, "done bigint").agg(F.sum("done")).collect()
    manifest = {"token_type": kind, "end_of_text": end_of_text, "files": listed}
    with files.open_output_stream(f"{path}/{MANIFEST}") as out:
        out.write(json.dumps(manifest, indent=1).encode())
    return manifest


def map_documents(spark: SparkSession, folder: str, function: Callable[[np.ndarray], Sequence], columns: str) -> DataFrame:
    """Read the files of ``write_token_files``: a row per document with ``doc_id``, ``start`` and what ``function`` returns.

    ``function`` takes the ids of a document, end token included, as an array
    mapped into memory, and returns one value for each of the ``columns`` (a
    schema string). ``start`` counts the ids of all documents before it.
    """
    files, path = _place(folder)
    with files.open_input_file(f"{path}/{MANIFEST}") as file:
        manifest = json.loads(file.read())
    kind = manifest["token_type"]
    schema = T.StructType.fromDDL(f"doc_id bigint, start bigint, {columns}")
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tokens = _numbers(folder, f"{name}.tokens", kind)
                offsets = _numbers(folder, f"{name}.offsets", "<u8")
                documents = _numbers(folder, f"{name}.documents", "<i8")
                for first in range(0, len(documents), BATCH_ROWS):
                    ids = documents[first : first + BATCH_ROWS].tolist()
                    edges = offsets[first : first + len(ids) + 1].tolist()
                    made = [function(tokens[a - base : b - base]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                    values = [[None if i == NO_ID else i for i in ids], edges[:-1], *zip(*made, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(v, type=f.type) for v, f in zip(values, arrow, strict=True)], schema=arrow)

    return _each_file(spark, manifest["files"]).mapInArrow(read, schema)
