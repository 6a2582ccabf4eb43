"""What the named runs leave on disk."""

from pathlib import Path

import pytest

from reviewlens import jobs


def _csv_rows(spark, path):
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(str(path))


@pytest.mark.parametrize("job", ["triage_run", "rule_triage_run"])
def test_a_run_writes_results_and_top_ten(spark, sf001, tmp_path, caplog, job):
    caplog.set_level("INFO", "reviewlens.jobs")
    scored = getattr(jobs, job)(spark, sf001, str(tmp_path))
    counts = jobs.cleaning_counts(spark, sf001).first().asDict()
    assert str(counts) in caplog.text and scored.count() == counts["rows_out"]
    assert spark.read.parquet(f"{tmp_path}/results").count() == counts["rows_out"]
    top = scored.orderBy("priority_score", "ingest_seq", ascending=[False, True]).limit(10).collect()
    assert [r.review_id for r in _csv_rows(spark, tmp_path / "top_urgent_csv").collect()] == [r.review_id for r in top]
    assert len([*(tmp_path / "top_urgent_csv").glob("*.csv")]) == 1
    reports = {p.name for p in (tmp_path / "reports").iterdir()} if job == "triage_run" else set()
    assert reports >= ({"category_counts", "urgency_counts", "priority_by_category", "urgency_category_matrix"} if job == "triage_run" else set())


def test_cleaned_and_quarantined_rows_are_written(spark, sf001, tmp_path):
    clean = jobs.load_clean_reviews(spark, sf001, f"{tmp_path}/clean")
    assert spark.read.parquet(f"{tmp_path}/clean").count() == clean.count() == jobs.cleaning_counts(spark, sf001).first().rows_out
    bad = jobs.quarantine_invalid_reviews(spark, sf001, f"{tmp_path}/checked")
    passed, failed = (spark.read.parquet(f"{tmp_path}/checked/{name}") for name in ("passed", "quarantine"))
    raw = spark.read.parquet(f"{sf001}/raw_reviews.parquet")
    assert passed.columns == raw.columns and failed.columns == [*raw.columns, "reasons"]
    assert failed.count() == bad.count() > 0 and passed.count() + failed.count() == raw.count()


@pytest.mark.parametrize("job", ["review_latest_version", "review_change_history"])
def test_merged_tables_go_on_where_they_were(spark, sf001, tmp_path, job):
    first = sorted(map(str, getattr(jobs, job)(spark, sf001, str(tmp_path)).collect()))
    manifests = {*Path(tmp_path).rglob("*.json")}
    assert sorted(map(str, getattr(jobs, job)(spark, sf001, str(tmp_path)).collect())) == first
    assert {*Path(tmp_path).rglob("*.json")} == manifests
