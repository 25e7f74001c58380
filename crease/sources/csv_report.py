"""Writing the report as headed CSV and reading it back, values untouched.

Spark's CSV writer trims leading and trailing spaces by default; the report
keeps text exactly, so trimming is switched off. Quotes inside values are
doubled. An existing target folder fails the write without touching it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(df: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV to a new folder.

    With ``single_file`` the folder holds one data file. The rows are brought
    to one partition only for the final write (``repartition(1)``), so every
    earlier stage keeps its parallelism; for very large reports pass
    ``single_file=False`` to keep one file per partition.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headed CSV report back with every column as text; null and empty both become ''."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    df = spark.read.options(**CSV_OPTIONS, multiLine="true").schema(schema).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a written folder (markers such as _SUCCESS left out)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(n for n in names if not n.startswith("_") and not n.startswith("."))
