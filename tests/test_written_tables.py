"""Tables that the quality jobs keep, streams over part files, and awkward text."""

import glob
import os

import pytest

from crease.functions.cricket import name_key
from crease.operators import quality
from crease.plans import jobs, stream_jobs
from crease.sources.csv_report import read_report_csv, write_report_csv
from crease.sources.lines import validate_match_lines
from crease.tables import checkpoint_dir, load
from tests.compare import rows_of_spark


def _written(spark, name):
    base = checkpoint_dir(spark).removeprefix("file:")
    return spark.read.parquet(max(glob.glob(f"{base}/crease-output/{name}-*"), key=os.path.getmtime))


def test_quality_jobs_keep_their_tables(spark, sf0001):
    balls, records = load(spark, sf0001, "deliveries"), load(spark, sf0001, "matches")
    assert jobs.dedupe_deliveries(spark, sf0001).count() == _written(spark, "current_deliveries").count()

    jobs.validate_deliveries(spark, sf0001)
    clean, _ = quality.split_deliveries(balls, records)
    assert _written(spark, "clean_deliveries").count() == clean.count()

    names = {r.raw_name: r.team_name for r in jobs.normalize_team_names(spark, sf0001).collect()}
    written = {r[0] for r in _written(spark, "canonical_deliveries").select("batting_team").distinct().collect()}
    before = {r[0] for r in balls.select("batting_team").distinct().collect()}
    assert written == {names[n] or n for n in before}
    assert _written(spark, "canonical_matches").count() == records.count()

    for kind, job in (("delivery", jobs.validate_delivery_lines), ("match", jobs.validate_match_lines)):
        assert job(spark, sf0001).count() == _written(spark, f"rejected_{kind}_lines").count()
    assert _written(spark, "accepted_matches").count() > 0


@pytest.mark.parametrize("job", [stream_jobs.live_innings_scores_stream, stream_jobs.dedupe_deliveries_stream])
def test_streams_read_tables_in_part_files(spark, sf0001, scratch_dir, job):
    load(spark, sf0001, "deliveries").repartition(3).write.parquet(f"{scratch_dir}/deliveries.parquet")
    assert rows_of_spark(job(spark, scratch_dir)) == rows_of_spark(job(spark, sf0001))


def test_carriage_return_is_no_part_of_an_integer(spark):
    lines = [("f", 1, "id,season"), ("f", 2, "0\r," + ",".join(["1"] * 12)), ("f", 3, ",".join(["1"] * 12) + ",0\r"), ("f", 4, "," * 14 + "\r")]
    found = {r.line_no: r.reason for r in validate_match_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()}
    assert found == {2: "bad_integer", 3: "bad_integer", 4: "bad_integer"}


def test_line_breaks_survive_the_csv_report(spark, scratch_dir):
    rows = spark.createDataFrame([("North\nSouth", "1"), ("East", "2")], "team string, runs string")
    write_report_csv(rows, f"{scratch_dir}/report")
    assert rows_of_spark(read_report_csv(spark, f"{scratch_dir}/report", ["team", "runs"])) == rows_of_spark(rows)


def test_team_names_are_case_folded(spark):
    rows = spark.createDataFrame([("Straße",), ("STRASSE",), ("strasse ",)], "name string")
    assert rows.select(name_key("name")).distinct().count() == 1
