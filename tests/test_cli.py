"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from tillscope.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    jobs = available_jobs()
    assert {"fact_transactions", "dim_rfm", "lifecycle_refresh", "daily_sales_stream"} <= set(jobs)
    assert main(["--list"]) == 0
    assert len(capsys.readouterr().out.strip().splitlines()) == len(jobs)


def test_runs_a_job(spark, data_root, capsys):
    assert main(["dim_campaign", f"{data_root}/sf0.001", "--show", "3"]) == 0
    assert "campaign_type_label" in capsys.readouterr().out
