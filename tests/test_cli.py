"""The command line lists every job and runs one."""

from __future__ import annotations

import os

from storelens.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(available_jobs())
    assert all(len(line.split(None, 1)) == 2 for line in out)


def test_runs_a_job_and_writes_it(spark, sf001, scratch):
    target = os.path.join(scratch, "hist")
    assert main(["run", "pages_per_session_histogram", sf001, "--out", target]) == 0
    assert spark.read.parquet(target).columns == ["pages", "sessions"]


def test_rejects_an_unknown_job(sf001):
    assert main(["run", "no_such_job", sf001]) == 2
