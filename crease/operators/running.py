"""Running totals along an ordered sequence, safe for very large groups.

A window ``PARTITION BY g ORDER BY k`` sends every row of group ``g`` to one
task. That is right for ordinary groups (an innings, a team's season) but
not for a group holding a large share of all rows (for example the balls the
feed could not assign to a match). ``running_sums`` therefore counts the
rows per group first and splits the work:

- groups of at most ``max_group_rows`` rows use the plain window;
- larger groups use a parallel prefix sum:

  1. range-partition their rows by (group, order) so a large group spreads
     over several consecutive partitions ("blocks"), equal keys kept together;
  2. save the blocked rows to the shared checkpoint folder, so block numbers
     stay fixed if a task is re-run;
  3. total each (group, block) and turn those totals into the offset each
     block starts from (a window over at most one row per block);
  4. run the window inside each (group, block) and add the block's offset.

Only the rows of large groups are saved; no task ever holds more than one
block or one ordinary group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.tables import broadcast_if_small, reliable_checkpoint

BLOCK = "_block"

# Groups up to this many rows are summed by one task with a plain window.
MAX_GROUP_ROWS = 2_000_000


def _blocks(df: DataFrame, blocks: int | None) -> int:
    if blocks:
        return int(blocks)
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def _running_columns(values: dict[str, str], inside: Window, ties: Window, include_ties: bool, prefix: str):
    cols = []
    for out, src in values.items():
        running = F.sum(src).over(inside)
        if not include_ties:
            running = running - F.sum(src).over(ties)
        cols.append(running.alias(f"{prefix}{out}"))
    return cols


def _windowed(df: DataFrame, by: list[str], order: list[str], values: dict[str, str], include_ties: bool) -> DataFrame:
    inside = Window.partitionBy(*by).orderBy(*order)
    ties = Window.partitionBy(*by, *order)
    return df.select("*", *_running_columns(values, inside, ties, include_ties, ""))


def _blocked(
    df: DataFrame, by: list[str], order: list[str], values: dict[str, str], blocks: int, include_ties: bool
) -> DataFrame:
    keys = [*by, *order]
    ranged = df.repartitionByRange(blocks, *[F.col(c).asc_nulls_first() for c in keys])
    blocked = reliable_checkpoint(ranged.withColumn(BLOCK, F.spark_partition_id()))

    block_totals = blocked.groupBy(*by, BLOCK).agg(
        *[F.sum(src).alias(f"_total_{out}") for out, src in values.items()]
    )
    earlier = Window.partitionBy(*by).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_totals.select(
        *by,
        BLOCK,
        *[F.coalesce(F.sum(f"_total_{out}").over(earlier), F.lit(0)).alias(f"_offset_{out}") for out in values],
    )

    inside = Window.partitionBy(*by, BLOCK).orderBy(*order)
    ties = Window.partitionBy(*by, BLOCK, *order)
    within = blocked.select("*", *_running_columns(values, inside, ties, include_ties, "_inside_"))

    cond = [within[c].eqNullSafe(offsets[c]) for c in [*by, BLOCK]]
    joined = within.join(offsets, cond, "inner")
    return joined.select(
        *[within[c] for c in df.columns],
        *[(F.col(f"_inside_{out}") + F.col(f"_offset_{out}")).alias(out) for out in values],
    )


def running_sums(
    df: DataFrame,
    by: list[str],
    order: list[str],
    values: dict[str, str],
    blocks: int | None = None,
    include_ties: bool = True,
    max_group_rows: int = MAX_GROUP_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add running sums of columns along ``order`` within each ``by`` group.

    ``values`` maps an output column to the input column it sums. With
    ``include_ties`` a row's sum covers every row of its group that sorts
    before it or ties with it on all ``order`` columns (SQL's default RANGE
    frame); without, only rows strictly before it. Groups larger than
    ``max_group_rows`` are split over ``blocks`` tasks.

    ``sizes`` may give (by..., _rows) with an upper bound of each group's
    rows taken from a cheaper source (for example a count over the raw
    table); otherwise ``df`` is counted, which computes it once more.
    """
    if sizes is None:
        sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
    large = broadcast_if_small(sizes.where(F.col("_rows") > int(max_group_rows)).select(*by))
    if large.count() == 0:
        return _windowed(df, by, order, values, include_ties)
    cond = [df[c].eqNullSafe(large[c]) for c in by]
    small_part = df.join(large, cond, "left_anti")
    large_part = df.join(large, cond, "left_semi")
    return _windowed(small_part, by, order, values, include_ties).unionByName(
        _blocked(large_part, by, order, values, _blocks(df, blocks), include_ties)
    )
