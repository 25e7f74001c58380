"""Typed readers for the comma-separated text exports, by field position.

The exports carry a header line at the top of each file. Every line equal to
its file's first line is dropped (so a header repeated mid-file goes too).
Fields are found by splitting on every comma, quotes ignored: a quoted comma
shifts the later fields, exactly as a plain split would. Header names are not
read; fields are bound by position.

Ball lines keep trailing empty fields; match lines drop them (so a match line
must keep at least 13 fields once trailing empty ones are gone).

Lines arrive either as a table of (file_name, line_no, line) or as text files
(``read_text_lines``). Malformed used fields fail the job with an error that
names the file and line; the ``validate_*`` functions set such lines aside
with a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.tables import broadcast_if_small

# Field positions in a ball line: match id, inning, batting team, total runs, dismissal kind.
DELIVERY_FIELDS = {"match_id": 0, "inning": 1, "batting_team": 2, "total_runs": 17, "dismissal": 19}
DELIVERY_MIN_FIELDS = 20

# Field positions in a match line.
MATCH_FIELDS = {
    "match_id": 0,
    "team1": 4,
    "team2": 5,
    "result": 8,
    "dl_applied": 9,
    "winner": 10,
    "win_by_runs": 11,
    "win_by_wickets": 12,
}
MATCH_MIN_FIELDS = 13

PLAIN_INTEGER = r"^-?[0-9]+\z"


def _where() -> Column:
    line_no = F.coalesce(F.col("line_no").cast("string"), F.lit("?"))
    return F.concat(F.coalesce(F.col("file_name"), F.lit("?")), F.lit(":"), line_no)


KEEP = "_keep"


def flag_header_lines(lines: DataFrame) -> DataFrame:
    """Add ``_keep``: false for every line equal to line 1 of its file.

    ``lines`` has file_name, line_no and line. The per-file header table has
    one row per file; it is broadcast only when its size is checked.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hfile"), F.col("line").alias("_header")
    )
    # line 1 of each file: a filter the Parquet statistics answer cheaply, so no saved copy
    headers = broadcast_if_small(headers, save=False)
    joined = lines.join(headers, lines["file_name"] == headers["_hfile"], "left")
    keep = ~F.col("line").eqNullSafe(F.col("_header"))
    return joined.select(*lines.columns, keep.alias(KEEP))


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop every line equal to line 1 of its file (carriage returns included)."""
    return flag_header_lines(lines).where(F.col(KEEP)).drop(KEEP)


def flag_text_header_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text export files as (file_name, line_no, line, _keep) rows; ``_keep`` is false for header lines.

    A file's first line is found without reading the file in one task: it is
    the earliest row of the split that starts at byte 0 of the file. The row
    position only orders rows inside that split, within one evaluation, so
    no ids need to stay stable between jobs. Line numbers are not tracked
    for files (``line_no`` is null).
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    heads = (
        raw.where(F.col("_start") == 0)
        .groupBy(F.col("file_name").alias("_hfile"))
        .agg(F.min_by("line", "_pos").alias("_header"))
    )
    heads = broadcast_if_small(heads)
    joined = raw.join(heads, raw["file_name"] == heads["_hfile"], "left")
    return joined.select(
        "file_name",
        F.lit(None).cast("bigint").alias("line_no"),
        "line",
        (~F.col("line").eqNullSafe(F.col("_header"))).alias(KEEP),
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text export files as (file_name, line_no, line) rows with each file's header lines dropped."""
    return flag_text_header_lines(spark, path).where(F.col(KEEP)).drop(KEEP)


def _fields(trailing_empty: bool) -> Column:
    line = F.col("line")
    if not trailing_empty:
        line = F.regexp_replace(line, r",+\z", "")
    return F.split(line, ",", -1)


def _checked_int(fields: Column, pos: int, kind: str, label: str) -> Column:
    raw = F.get(fields, F.lit(pos))
    return F.when(~F.col(KEEP), F.lit(None).cast(kind)).when(raw.rlike(PLAIN_INTEGER), raw.cast(kind)).otherwise(
        F.raise_error(
            F.concat(F.lit(f"bad integer in field {pos} ({label}) at "), _where(), F.lit(": "), F.coalesce(raw, F.lit("")))
        ).cast(kind)
    )


def _require_fields(df: DataFrame, fields: Column, minimum: int) -> DataFrame:
    ok = F.size(fields) >= minimum
    guard = F.when(~F.col(KEEP), F.lit(False)).when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"fewer than {minimum} fields at "), _where())).cast("boolean")
    )
    return df.where(guard)


def _with_keep(lines: DataFrame) -> DataFrame:
    return lines if KEEP in lines.columns else lines.withColumn(KEEP, F.lit(True))


def parse_delivery_lines(lines: DataFrame) -> DataFrame:
    """Typed ball rows from lines (file_name, line_no, line).

    Lines flagged by ``flag_header_lines`` as headers are skipped, and the
    checks never look at them. Output: file_name, line_no, match_id bigint,
    inning int, batting_team, total_runs int, dismissal int (1 when field 19
    is non-empty).
    """
    with_fields = _with_keep(lines).withColumn("_f", _fields(trailing_empty=True))
    checked = _require_fields(with_fields, F.col("_f"), DELIVERY_MIN_FIELDS)
    f = F.col("_f")
    return checked.select(
        "file_name",
        "line_no",
        _checked_int(f, 0, "bigint", "match_id").alias("match_id"),
        _checked_int(f, 1, "int", "inning").alias("inning"),
        f.getItem(2).alias("batting_team"),
        _checked_int(f, 17, "int", "total_runs").alias("total_runs"),
        (f.getItem(19) != F.lit("")).cast("int").alias("dismissal"),
    )


def load_delivery_lines(lines: DataFrame) -> DataFrame:
    """Typed ball rows from the raw export table, header lines dropped."""
    return parse_delivery_lines(flag_header_lines(lines))


# The typed columns of a full ball line, by field position.
BALL_COLUMNS = (
    "match_id bigint, inning int, batting_team string, bowling_team string, over int, ball int, batsman string, "
    "non_striker string, bowler string, is_super_over int, wide_runs int, bye_runs int, legbye_runs int, "
    "noball_runs int, penalty_runs int, batsman_runs int, extra_runs int, total_runs int, "
    "player_dismissed string, dismissal_kind string, fielder string"
)
# A comma with an even number of quotes after it, so outside quoted text.
UNQUOTED_COMMA = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'


def load_full_delivery_lines(lines: DataFrame) -> DataFrame:
    """Every field of the ball lines, typed, with file_name and line_no; header lines are dropped.

    Unlike the report's reader, this one keeps quoted commas together. A
    malformed integer fails the job; missing text fields are null.
    """
    text = F.regexp_replace("line", r"\r\z", "")
    quoted = F.transform(F.split(text, UNQUOTED_COMMA, -1), lambda field: F.replace(field, F.lit('"')))
    cut = F.when(F.contains("line", F.lit('"')), quoted).otherwise(F.split(text, ",", -1))
    flagged = flag_header_lines(lines).withColumn("_fields", cut)
    columns = [column.split() for column in BALL_COLUMNS.split(", ")]
    typed = [
        (F.get("_fields", F.lit(at)) if kind == "string" else _checked_int(F.col("_fields"), at, kind, name)).alias(name)
        for at, (name, kind) in enumerate(columns)
    ]
    return flagged.select("file_name", "line_no", *typed, KEEP).where(KEEP).drop(KEEP)


def match_line_seasons(lines: DataFrame) -> DataFrame:
    """(match_id, season) of the match lines, header lines left out."""
    flagged = flag_header_lines(lines).withColumn("_fields", F.split("line", ","))
    ids = _checked_int(F.col("_fields"), 0, "bigint", "match_id").alias("match_id")
    seasons = _checked_int(F.col("_fields"), 1, "int", "season").alias("season")
    return flagged.select(ids, seasons, KEEP).where(KEEP).drop(KEEP)


def parse_match_lines(lines: DataFrame) -> DataFrame:
    """Typed match records from lines (file_name, line_no, line), header lines skipped."""
    with_fields = _with_keep(lines).withColumn("_f", _fields(trailing_empty=False))
    checked = _require_fields(with_fields, F.col("_f"), MATCH_MIN_FIELDS)
    f = F.col("_f")
    return checked.select(
        "file_name",
        "line_no",
        _checked_int(f, 0, "bigint", "match_id").alias("match_id"),
        f.getItem(4).alias("team1"),
        f.getItem(5).alias("team2"),
        f.getItem(8).alias("result"),
        _checked_int(f, 9, "int", "dl_applied").alias("dl_applied"),
        f.getItem(10).alias("winner"),
        _checked_int(f, 11, "int", "win_by_runs").alias("win_by_runs"),
        _checked_int(f, 12, "int", "win_by_wickets").alias("win_by_wickets"),
    )


def load_match_lines(lines: DataFrame) -> DataFrame:
    """Typed match records from the raw export table, header lines dropped."""
    return parse_match_lines(flag_header_lines(lines))


def as_report_deliveries(typed: DataFrame) -> DataFrame:
    """Typed ball lines in the column names the report expects.

    The 0/1 dismissal flag becomes a dismissal text that counts as a wicket
    exactly when the flag is 1.
    """
    return typed.select(
        "match_id",
        "inning",
        "batting_team",
        "total_runs",
        F.when(F.col("dismissal") == 1, F.lit("x")).otherwise(F.lit("")).alias("dismissal_kind"),
    )


def _is_int(c: Column) -> Column:
    return F.coalesce(c.rlike(PLAIN_INTEGER), F.lit(False))


def delivery_line_reasons(lines: DataFrame) -> DataFrame:
    """Header-free ball lines with ``reason`` (null when the line is accepted)."""
    data = drop_header_lines(lines).withColumn("_f", _fields(trailing_empty=True))
    f = F.col("_f")
    reason = (
        F.when(F.size(f) < DELIVERY_MIN_FIELDS, F.lit("too_few_fields"))
        .when(~(_is_int(f.getItem(0)) & _is_int(f.getItem(1)) & _is_int(f.getItem(17))), F.lit("bad_integer"))
        .when(~F.coalesce(f.getItem(1).try_cast("bigint").isin(1, 2, 3, 4), F.lit(False)), F.lit("bad_inning"))
    )
    return data.withColumn("reason", reason)


def validate_delivery_lines(lines: DataFrame) -> DataFrame:
    """Rejected ball lines with the first reason that applies."""
    return delivery_line_reasons(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def match_line_reasons(lines: DataFrame) -> DataFrame:
    """Header-free match lines with ``reason`` (null when the line is accepted)."""
    data = drop_header_lines(lines)
    first_seen = data.groupBy("file_name", "line").agg(F.min("line_no").alias("_first"))
    data = data.join(first_seen, ["file_name", "line"]).withColumn("_f", _fields(trailing_empty=False))
    f = F.col("_f")
    ints = _is_int(f.getItem(0)) & _is_int(f.getItem(9)) & _is_int(f.getItem(11)) & _is_int(f.getItem(12))
    reason = (
        F.when(F.size(f) < MATCH_MIN_FIELDS, F.lit("too_few_fields"))
        .when(~ints, F.lit("bad_integer"))
        .when(F.col("line_no") > F.col("_first"), F.lit("duplicate_line"))
    )
    return data.withColumn("reason", reason).drop("_first")


def validate_match_lines(lines: DataFrame) -> DataFrame:
    """Rejected match lines with the first reason that applies."""
    return match_line_reasons(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def write_validated_lines(checked: DataFrame, parse, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted lines as typed rows and rejected ones with their reason.

    ``checked`` comes from ``delivery_line_reasons`` or ``match_line_reasons``;
    ``parse`` is the matching ``parse_*_lines`` function.
    """
    # rejected lines stay flagged rather than filtered, so the typed reader never checks them
    flagged = checked.select("file_name", "line_no", "line", F.col("reason").isNull().alias(KEEP))
    parse(flagged).write.mode("errorifexists").parquet(accepted_path)
    checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
        "errorifexists"
    ).parquet(quarantine_path)
