"""Tables kept current by adding versions instead of rewriting them.

Every change writes only the rows of the keys it touches, to a folder
``version=<number>`` of its own. The current rows of a key are those of its
newest version, so readers find a complete table at any time, and a change
that is applied again under its number replaces only itself. To shed old
versions now and then, write the current rows to a new table.

A version may be split into folders by a hash of a column. Who looks for a few
of its values then reads only their folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folders of a split version, named by this column.
HASH_FOLDERS = 64
HASH_FOLDER = "hash_folder"


def version_path(path: str, version: int) -> str:
    """The folder that holds one version's rows."""
    return f"{path.rstrip('/')}/version={int(version)}"


def _hash_folder(column: str) -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(HASH_FOLDERS)).cast("int")


def write_version(
    rows: DataFrame, path: str, version: int, removed: DataFrame | None = None, split_by: str | None = None
) -> None:
    """Make ``rows`` the current rows of their keys; keys in ``removed`` without rows here have none from now on.

    With ``split_by``, the files are split by a hash of that column.
    """
    marked = rows.withColumn("removed", F.lit(False))
    if removed is not None:
        marked = marked.unionByName(removed.withColumn("removed", F.lit(True)), allowMissingColumns=True)
    if split_by is None:
        marked.write.mode("overwrite").parquet(version_path(path, version))
        return
    # rows of one folder come together, in files of even size
    split = marked.withColumn(HASH_FOLDER, _hash_folder(split_by)).hint("rebalance", HASH_FOLDER)
    split.write.mode("overwrite").partitionBy(HASH_FOLDER).parquet(version_path(path, version))


def split_versions(spark: SparkSession, path: str, schema: T.StructType, only: tuple[str, DataFrame] | None = None) -> DataFrame:
    """All versions of a table that was written with ``split_by``; ``schema`` is that of its rows.

    ``only`` names the column that splits it and a table of wanted values:
    just their folders are read, and just their rows returned.
    """
    fields = [T.StructField("removed", T.BooleanType()), T.StructField("version", T.IntegerType()), T.StructField(HASH_FOLDER, T.IntegerType())]
    versions = spark.read.schema(T.StructType([*schema.fields, *fields])).parquet(path)
    if only is None:
        return versions.drop(HASH_FOLDER)
    column, wanted = only
    folders = [row[0] for row in wanted.select(_hash_folder(column)).distinct().collect()]  # at most HASH_FOLDERS
    return versions.where(F.col(HASH_FOLDER).isin(folders)).join(wanted.select(column), column, "left_semi").drop(HASH_FOLDER)


def newest_rows(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Of all versions of a table, the rows of the newest version of every key."""
    newest = F.max("version").over(Window.partitionBy(*keys))
    return versions.withColumn("_newest", newest).where("version = _newest AND NOT removed").drop("version", "removed", "_newest")


def current_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The rows of the newest version of every key."""
    return newest_rows(spark.read.parquet(path), keys)
