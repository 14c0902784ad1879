"""The command line and its job catalogue."""

from vigil.__main__ import main
from vigil.jobs import catalogue


def test_catalogue_lists_jobs_with_descriptions():
    jobs = catalogue()
    assert {"enrich_orders", "moderation_output", "page_metrics_stream", "keyed_upsert"} <= set(jobs)
    assert all((fn.__doc__ or "").strip() for fn in jobs.values())


def test_list_command(capsys):
    assert main(["list"]) == 0
    assert "violation_level_counts" in capsys.readouterr().out


def test_run_writes_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "stats")
    assert main(["run", "lexicon_stats", sf0001, "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row["p0_terms"] + row["p1_terms"] + row["p2_terms"] == row["total_terms"]


def test_run_rejects_unknown_jobs(spark, sf0001):
    assert main(["run", "no_such_job", sf0001]) == 2
