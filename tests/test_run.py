"""The command line lists every job and writes a job's result."""

from __future__ import annotations

import os

from crease.plans.run import available_jobs, main


def test_every_job_is_available():
    names = set(available_jobs())
    assert {"match_results", "team_elo_ratings", "live_match_results_stream", "win_probability_model"} <= names
    assert len(names) >= 70


def test_run_writes_the_report(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    main(["match_results", sf0001, out, "--format", "csv", "--explain"])
    back = spark.read.option("header", "true").csv(out)
    assert back.columns[:2] == ["match_id", "team_1"]
    from crease.plans.jobs import match_results

    assert back.count() == match_results(spark, sf0001).count()


def test_report_from_csv_files_in_one_command(spark, scratch_dir):
    # made-up export lines: a header, then fields by position
    balls, matches = os.path.join(scratch_dir, "balls"), os.path.join(scratch_dir, "matches")
    os.makedirs(balls), os.makedirs(matches)
    ball = lambda inning, team, runs: f"1,{inning},{team},X,1,1,a,b,c,0,0,0,0,0,0,{runs},0,{runs},,,"
    with open(os.path.join(balls, "balls.csv"), "w") as f:
        f.write("\n".join(["header", ball(1, "Reds", 6), ball(2, "Blues", 4)]) + "\n")
    with open(os.path.join(matches, "matches.csv"), "w") as f:
        f.write("header\n1,2020,City,2020-04-01,Reds,Blues,Reds,bat,normal,0,Reds,2,0,a,Ground,u,v,\n")
    out = os.path.join(scratch_dir, "report")
    main(["report_from_text_files", balls, out, "--matches", matches])
    (row,) = spark.read.option("header", "true").csv(out).collect()
    assert tuple(row) == ("1", "Reds", "6/0", "Blues", "4/0", "Reds", "2 runs")
