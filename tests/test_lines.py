"""Readers of the text exports: header handling, positions, failures and validation."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from crease.plans.report_jobs import export_report_csv, report_from_exports
from crease.sources.csv_report import data_files, read_report_csv, write_report_csv
from crease.sources.lines import (
    load_delivery_lines,
    load_match_lines,
    read_text_lines,
    validate_delivery_lines,
    validate_match_lines,
)

HEADER = "match_id,inning,batting_team,bowling_team,over,ball,batsman,non_striker,bowler,is_super_over," \
    "wide_runs,bye_runs,legbye_runs,noball_runs,penalty_runs,batsman_runs,extra_runs,total_runs," \
    "player_dismissed,dismissal_kind,fielder"
MATCH_HEADER = "id,season,city,date,team1,team2,toss_winner,toss_decision,result,dl_applied,winner," \
    "win_by_runs,win_by_wickets,player_of_match,venue,umpire1,umpire2,umpire3"


def dline(match_id, inning, team, total, kind="", fielder=""):
    fields = [str(match_id), str(inning), team, "Other", "1", "1", "P", "Q", "R", "0",
              "0", "0", "0", "0", "0", str(total), "0", str(total), "", kind, fielder]
    return ",".join(fields)


def mline(match_id, team1, team2, result, dl, winner, runs, wkts, venue="Ground"):
    return ",".join([str(match_id), "2020", "City", "2020-04-01", team1, team2, team1, "bat", result, str(dl),
                     winner, str(runs), str(wkts), "", venue, "U1", "U2", ""])


def table(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_header_lines_dropped_everywhere_in_their_file(spark):
    lines = table(spark, {
        "a.csv": [HEADER, dline(1, 1, "Ash", 4), HEADER, dline(1, 2, "Birch", 2, " ")],
        "b.csv": [HEADER + "\r", dline(2, 1, "Ash", 1) + "\r", HEADER + "\r"],
    })
    rows = sorted(tuple(r) for r in load_delivery_lines(lines).collect())
    assert rows == [
        ("a.csv", 2, 1, 1, "Ash", 4, 0),
        ("a.csv", 4, 1, 2, "Birch", 2, 1),
        ("b.csv", 2, 2, 1, "Ash", 1, 0),
    ]


def test_quoted_comma_after_used_fields_is_harmless(spark):
    lines = table(spark, {"a.csv": [HEADER, dline(1, 1, "Ash", 4, "caught", '"sub (X, Name)"')]})
    row = load_delivery_lines(lines).collect()[0]
    assert (row.total_runs, row.dismissal) == (4, 1)


def test_bad_integer_fails_the_job(spark):
    lines = table(spark, {"a.csv": [HEADER, dline(1, 1, "Ash", 4).replace(",4,0,4,", ",4,0,x4,")]})
    with pytest.raises((Py4JJavaError, PySparkException)):
        load_delivery_lines(lines).collect()


def test_too_few_fields_fails_the_job(spark):
    lines = table(spark, {"a.csv": [HEADER, "1,1,Ash,4"]})
    with pytest.raises((Py4JJavaError, PySparkException)):
        load_delivery_lines(lines).collect()


def test_match_lines_drop_trailing_empty_fields(spark):
    ok = mline(5, "Ash", "Birch", "normal", 0, "Ash", 3, 0)
    lines = table(spark, {"m.csv": [MATCH_HEADER, ok, MATCH_HEADER]})
    rows = load_match_lines(lines).collect()
    assert [(r.match_id, r.team1, r.winner, r.win_by_runs) for r in rows] == [(5, "Ash", "Ash", 3)]


def test_validation_reasons(spark):
    d = table(spark, {"a.csv": [HEADER, "1,1,Ash", dline(1, 7, "Ash", 1), dline(1, 1, "Ash", 1).replace("1,1,", "x,1,", 1),
                                dline(1, 1, "Ash", 1)]})
    got = sorted((r.line_no, r.reason) for r in validate_delivery_lines(d).collect())
    assert got == [(2, "too_few_fields"), (3, "bad_inning"), (4, "bad_integer")]
    good = mline(5, "Ash", "Birch", "normal", 0, "Ash", 3, 0)
    m = table(spark, {"m.csv": [MATCH_HEADER, good, "1,2,3", good, mline(6, "A", "B", "x", "y", "", 0, 0)]})
    got = sorted((r.line_no, r.reason) for r in validate_match_lines(m).collect())
    assert got == [(3, "too_few_fields"), (4, "duplicate_line"), (5, "bad_integer")]


def test_exports_to_single_csv_and_back(spark, scratch_dir):
    import os

    d = table(spark, {"d.csv": [HEADER, dline(1, 1, " Ash ", 5), dline(1, 2, "Birch", 2, "bowled")]})
    m = table(spark, {"m.csv": [MATCH_HEADER, mline(1, "Ash", "Birch", "normal", 0, "Ash", 3, 0)]})
    path = scratch_dir + "/report"
    back = export_report_csv(spark, d, m, path)
    assert len(data_files(spark, path)) == 1
    assert [tuple(r) for r in back.collect()] == [("1", " Ash ", "5/0", "Birch", "2/1", " Ash ", "3 runs")]
    with open(f"{path}/{data_files(spark, path)[0]}", encoding="utf-8") as f:
        assert f.readline().strip() == "match_id,team_1,score_team_1,team_2,score_team_2,Winning_Team,Win_by"
    before = {n: os.path.getmtime(f"{path}/{n}") for n in os.listdir(path)}
    with pytest.raises(Exception):
        write_report_csv(report_from_exports(d, m), path)
    assert {n: os.path.getmtime(f"{path}/{n}") for n in os.listdir(path)} == before
    assert read_report_csv(spark, path, ["match_id"]).count() == 1


def test_text_files_drop_each_files_header(spark, scratch_dir):
    folder = scratch_dir + "/exports"
    import os

    os.makedirs(folder)
    with open(f"{folder}/one.csv", "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, dline(1, 1, "Ash", 4), HEADER, dline(1, 2, "Birch", 1)]) + "\n")
    with open(f"{folder}/two.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(["other header", dline(2, 1, "Ash", 6)]) + "\n")
    lines = read_text_lines(spark, folder)
    assert sorted(r.line for r in lines.collect()) == sorted([dline(1, 1, "Ash", 4), dline(1, 2, "Birch", 1),
                                                              dline(2, 1, "Ash", 6)])


def test_report_from_text_files(spark, scratch_dir):
    import os

    from crease.plans.report_jobs import report_from_text_files

    os.makedirs(scratch_dir + "/balls")
    os.makedirs(scratch_dir + "/records")
    with open(f"{scratch_dir}/balls/2020.csv", "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, dline(1, 1, "Ash", 5), dline(1, 2, "Birch", 2, "bowled"), HEADER]) + "\n")
    with open(f"{scratch_dir}/records/2020.csv", "w", encoding="utf-8") as f:
        f.write("\n".join([MATCH_HEADER, mline(1, "Ash", "Birch", "normal", 0, "Ash", 3, 0)]) + "\n")
    got = [tuple(r) for r in report_from_text_files(spark, scratch_dir + "/balls", scratch_dir + "/records").collect()]
    assert got == [("1", "Ash", "5/0", "Birch", "2/1", "Ash", "3 runs")]


def test_text_files_split_over_many_tasks_keep_every_line(spark, scratch_dir):
    import os

    folder = scratch_dir + "/big"
    os.makedirs(folder)
    body = [dline(m, 1 + m % 2, "Ash", m % 7) for m in range(1, 400)]
    with open(f"{folder}/big.csv", "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *body[:200], HEADER, *body[200:]]) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = read_text_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 1
        assert sorted(r.line for r in lines.collect()) == sorted(body)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_validated_lines_are_written_as_typed_and_quarantined(spark, scratch_dir):
    from crease.sources.lines import delivery_line_reasons, parse_delivery_lines, write_validated_lines

    d = table(spark, {"a.csv": [HEADER, "1,1,Ash", dline(1, 7, "Ash", 1), dline(1, 1, "Ash", 3)]})
    write_validated_lines(delivery_line_reasons(d), parse_delivery_lines, scratch_dir + "/ok", scratch_dir + "/bad")
    ok = [(r.line_no, r.total_runs) for r in spark.read.parquet(scratch_dir + "/ok").collect()]
    bad = sorted((r.line_no, r.reason) for r in spark.read.parquet(scratch_dir + "/bad").collect())
    assert ok == [(4, 3)]
    assert bad == [(2, "too_few_fields"), (3, "bad_inning")]


def test_dirty_export_lines_as_delivered(spark):
    """Header repeated with carriage returns, a 22nd field, a quoted comma in the fielder, a blank dismissal."""
    crlf = {"d.csv": [HEADER + "\r", dline(1, 1, "Ash", 4) + ",v2\r", HEADER + "\r",
                      dline(1, 2, "Birch", 1, " ", '"sub (X, Name)"') + "\r", dline(1, 2, "Birch", 1) + "\r"]}
    rows = sorted((r.line_no, r.inning, r.batting_team, r.total_runs, r.dismissal)
                  for r in load_delivery_lines(table(spark, crlf)).collect())
    assert rows == [(2, 1, "Ash", 4, 0), (4, 2, "Birch", 1, 1), (5, 2, "Birch", 1, 0)]
    assert validate_delivery_lines(table(spark, crlf)).count() == 0


def test_file_without_header_loses_its_first_line_and_its_copies(spark):
    first = dline(1, 1, "Ash", 4)
    lines = table(spark, {"a.csv": [first, dline(1, 2, "Birch", 2), first]})
    rows = [(r.line_no, r.total_runs) for r in load_delivery_lines(lines).collect()]
    assert rows == [(2, 2)]
