"""Running a function over the texts of a table, batch by batch inside the tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts handed to the function at once; bounds the memory of a task.
BATCH_ROWS = 1000


def map_texts(
    docs: DataFrame,
    function: Callable[[list[str | None]], Sequence[Sequence]],
    columns: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id`` as it is, then what ``function`` returns.

    ``function`` takes a list of texts (null as None) and returns one sequence
    of as many values for each of the ``columns`` (a schema string).
    """
    wanted = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([wanted.schema["doc_id"], *T.StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                values = function(part.column(1).to_pylist())
                made = [pa.array(v, type=field.type) for v, field in zip(values, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow.field(0).type), *made], schema=arrow)

    return wanted.mapInArrow(run, schema)
