"""Loading the input tables and session settings the jobs rely on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "deliveries",
    "matches",
    "match_updates",
    "delivery_lines",
    "match_lines",
    "team_names",
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(folder, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, such as a table in several part files."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(place).isDirectory()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Reads ``spark.checkpoint.dir`` from the session (or the directory already
    set on the SparkContext) and makes sure the SparkContext uses it. Jobs
    that cut lineage or keep streaming state write below this folder, so it
    must be on storage every executor can reach: on a cluster it has to be
    set; only a local session falls back to a folder below the SQL warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_crease_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Unlike a local checkpoint, the files survive the loss of an executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder below the shared checkpoint folder and read back.

    For large tables that several steps read: Parquet takes a fraction of the
    space of a checkpoint, and each step reads only the columns it needs.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Largest lookup table joined by broadcast; bigger ones are shuffled.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, save: bool = True) -> DataFrame:
    """``df`` marked for a broadcast join when it holds at most ``limit`` rows.

    With ``save`` the table is written once to the checkpoint folder and
    counted there with an ordinary distributed count; the saved copy is what
    the join reads, broadcast when small and shuffled otherwise, so the table
    is never computed twice. Without ``save`` (for lookups that are cheap to
    recompute, such as a pushed-down filter) it is simply counted. Meant for
    lookup tables (one row per match, file or spelling), never for the ball
    feed itself.
    """
    table = reliable_checkpoint(df) if save else df
    if table.count() <= limit:
        return F.broadcast(table)
    return table


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the shared checkpoint folder for job output."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/crease-output/{name}-{uuid.uuid4().hex}"
