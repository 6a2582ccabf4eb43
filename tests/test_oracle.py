"""Each query with a DuckDB statement of its result is compared with it on
the sf0.001 tables."""

import datetime
import math

import duckdb
import pytest

from reviewlens import jobs
from reviewlens.operators import cleaning, feed, labels, replies, rules

TABLES = ["raw_reviews", "model_replies", "review_labels", "apps", "app_releases",
          "lexicon_terms", "label_runs"]

CASES = [
    (jobs.drop_missing_text, cleaning.DROP_MISSING_TEXT_SQL),
    (jobs.dedupe_by_text, cleaning.DEDUPE_BY_TEXT_SQL),
    (jobs.load_clean_reviews, cleaning.CLEAN_REVIEWS_SQL),
    (jobs.cleaning_counts, cleaning.CLEANING_COUNTS_SQL),
    (jobs.project_payload, cleaning.PROJECT_PAYLOAD_SQL),
    (jobs.head_preview, cleaning.HEAD_PREVIEW_SQL),
    (jobs.coerce_signals, rules.COERCE_SIGNALS_SQL),
    (jobs.classify_category, rules.CLASSIFY_CATEGORY_SQL),
    (jobs.classify_urgency, rules.CLASSIFY_URGENCY_SQL),
    (jobs.apply_urgency_floor, rules.APPLY_URGENCY_FLOOR_SQL),
    (jobs.current_reply_per_review, replies.CURRENT_REPLY_SQL),
    (jobs.retry_exhausted_reviews, replies.RETRY_EXHAUSTED_SQL),
    (jobs.resume_pending_requests, replies.RESUME_PENDING_SQL),
    (jobs.rating_distribution, feed.RATING_DISTRIBUTION_SQL),
    (jobs.vote_anomalies, feed.VOTE_ANOMALIES_SQL),
    (jobs.language_coverage, feed.LANGUAGE_COVERAGE_SQL),
    (jobs.duplicate_text_report, feed.DUPLICATE_TEXT_REPORT_SQL),
    (jobs.review_latest_version, feed.REVIEW_LATEST_VERSION_SQL),
    (jobs.prolific_authors, feed.PROLIFIC_AUTHORS_SQL),
    (jobs.gold_label_consensus, labels.GOLD_LABEL_CONSENSUS_SQL),
]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_duckdb(spark, duck, sf001, job, sql):
    got = _rows(job(spark, sf001).collect())
    want = _rows(duck.sql(sql).fetchall())
    assert got == want
