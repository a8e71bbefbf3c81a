"""The command-line runner."""

from __future__ import annotations

from rougegate import __main__ as cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "run_quality_loop" in names and "route_by_quality" in names
    assert not any(n.startswith("_") for n in names)


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "summary")
    assert cli.main(["latency_summary", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
