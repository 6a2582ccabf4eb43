"""Values of the named jobs on a feed of six reviews, worked out by hand.

Reviews, model replies and labels are made up for the tests.
"""

import json
from datetime import date, datetime

import pytest

from reviewlens import jobs
from reviewlens.operators.feed import spike_alerts
from reviewlens.operators.sampling import review_topic_clusters

FAILED = "Analysis failed"


def _reply(number, review, raw, status="ok", run=1):
    ok = status == "ok"
    return (number, run, review, 1, datetime(2025, 7, 1, 0, number), status, None if ok else "down", "stop" if ok else None,
            raw, 10, 5 if ok else None, 100)


def _analysis(review, category, urgency, summary, tags, **more):
    return json.dumps({"review_id": review, "category": category, "urgency": urgency, "summary": summary, "tags": tags} | more)


EXPECTED = {
    "priority_by_category": [("bug", 1, 190.0), ("other", 2, 110.0), ("performance", 1, 52.0), ("praise", 1, 30.0)],
    "top_preview": [(1, "r1", 190.0, "high", "Crash"), (2, "r4", 60.0, "medium", FAILED), (3, "r3", 52.0, "low", "Slow")],
    "per_app_summary": [("A", "Alpha", 3, 1, 8 / 3, 292.0), ("B", "Beta", 2, 0, 3.5, 90.0)],
    "fallback_rate_by_app": [("A", 3, 0, 1, 1 / 3), ("B", 2, 1, 0, 0.5)],
    "rule_vs_model_agreement": [("bug", "bug", 1), ("other", "praise", 1), ("performance", "performance", 1), ("praise", "other", 2)],
    "model_vs_human_agreement": [("bug", "bug", 1), ("praise", "other", 1)],
    "fallback_analyses": [(1, "r1", "bug", "high", "Crash", ["crash"], False), (2, "r2", "other", "medium", FAILED, [], True),
                          (3, "r3", "performance", "low", "Slow", ["Slow App"], False), (5, "r1", "praise", "low", "", [], False)],
    "audit_analyses": [(1, "r1", False, False, False, False, False, False, False), (3, "r3", True, False, False, False, False, True, True),
                       (5, "r6", False, False, False, True, False, False, False)],
    "reply_run_stats": [(1, "v2", "completed", 4, 4, 3, 1, 1, 40, 15, 1), (2, "v1", "completed", 1, 1, 1, 0, 0, 10, 5, 0),
                        (3, "v2", "interrupted", 0, 0, 0, 0, 0, 0, 0, 0)],
    "reply_cost_per_review": [(1, "A", 3, 2, 30, 15, 15.0, 7.5), (1, "B", 1, 0, 10, 0, None, None), (2, "B", 1, 1, 10, 5, 10.0, 5.0)],
    "attach_signals": [("r1", "bug", "high", "Crash", ["crash"], "1", "60"), ("r1", "praise", "low", "", [], "1", "60"),
                       ("r2", "other", "medium", FAILED, [], "5", "0"), ("r3", "performance", "low", "Slow", ["Slow App"], "2", "12")],
    "score_analyses": [("r1", "bug", "high", "Crash", ["crash"], 1.0, 60.0, 190.0), ("r1", "praise", "low", "", [], 1.0, 60.0, 100.0),
                       ("r2", "other", "medium", FAILED, [], 5.0, 0.0, 50.0), ("r3", "performance", "low", "Slow", ["Slow App"], 2.0, 12.0, 52.0)],
    "developer_response_coverage": [("A", 4, 2, 0.5, 4.0), ("B", 2, 0, 0.0, None)],
    "response_delay_quantiles": [("A", 2, 2.0, 6.0, 6.0)],
    "daily_category_trend": [(date(2025, 6, 10), "bug", 1, 1), (date(2025, 6, 10), "praise", 1, 0),
                             (date(2025, 6, 11), "performance", 1, 0), (date(2025, 6, 11), "praise", 1, 0)],
    "version_bug_share": [("A", "android", "1.0.0", datetime(2025, 6, 1), 2, 1, 0.5, None), ("A", "android", "1.1.0", datetime(2025, 6, 11), 1, 0, 0.0, 0.5)],
    "normalized_duplicate_texts": [("love it", 2, 3)],
    "quarantine_invalid_reviews": [(4, "r4", ["bad_votes"]), (6, "r6", ["bad_rating", "bad_votes", "bad_timestamp"])],
    "triage_run": [(1, "r1", "bug", "high", "Crash", ["crash"], 1.0, 60.0, 190.0), (2, "r2", "other", "medium", FAILED, [], 5.0, 0.0, 50.0),
                   (3, "r3", "performance", "low", "Slow", ["Slow App"], 2.0, 12.0, 52.0), (4, "r4", "other", "medium", FAILED, [], 4.0, 0.0, 60.0),
                   (6, "r6", "praise", "low", "", [], 3.0, 0.0, 30.0)],
}


def test_spikes(spark):
    days = [("A", 8, 7), ("A", 10, 5), ("A", 12, 5), ("B", 8, 4)]
    daily = spark.createDataFrame([(app, date(2025, 6, day), n) for app, day, n in days], "app_id string, day date, bug_reviews long")
    assert sorted(map(tuple, spike_alerts(daily).collect())) == [("A", date(2025, 6, 8), 7, 0.0), ("A", date(2025, 6, 10), 5, 1.0)]


def test_topics(spark):
    texts = ["login password account"] * 20 + ["music playlist songs"] * 20 + ["!"]
    reviews = spark.createDataFrame([(i, f"r{i}", t) for i, t in enumerate(texts)], "ingest_seq long, review_id string, review_text string")
    found = review_topic_clusters(reviews, k=3)
    clusters = [r.cluster for r in found.assignments.orderBy("ingest_seq").collect()]
    assert len(set(clusters[:20])) == len(set(clusters[20:40])) == 1 and len(set(clusters)) == 3
    terms = {r.cluster: (r.reviews, sorted(r.top_terms)) for r in found.topics.collect()}
    assert [terms[clusters[i]] for i in (0, 20, 40)] == [(20, ["account", "login", "password"]), (20, ["music", "playlist", "songs"]), (1, [])]
