"""Answers, rings by app and prompt versions; all rows are made up for the tests."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import Observation

from reviewlens.operators import responses
from reviewlens.operators.feed import latest_versions
from reviewlens.operators.replies import prompt_version_changes

FEED = ("ingest_seq long, review_id string, app_id string, author_name string, review_text string, rating string, thumbs_up string,"
        "review_timestamp string, last_update_timestamp string, developer_response string, response_timestamp string")


def _feed(spark, rows):
    names = [c.split()[0] for c in FEED.replace(", ", ",").split(",")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FEED)


def test_rating_effect_equals_following_each_review(spark):
    pick, rows = random.Random(7), []
    for i in range(600):
        rows.append({"ingest_seq": i, "review_id": f"r{pick.randrange(150)}", "app_id": pick.choice("AB"), "rating": pick.choice(["1", "2", " 3 ", "4.0", "5", "6", "2.5", None, "five"]),
                     "developer_response": pick.choice([None, None, None, "N/A", "", "thanks", " "])})
    want = {}
    for review in {r["review_id"] for r in rows}:
        own = [r for r in rows if r["review_id"] == review]
        answered = [r for r in own if r["developer_response"] not in (None, "N/A", "")]
        start, end = (answered or own)[0], own[-1]
        stars = [{"1": 1, "2": 2, " 3 ": 3, "4.0": 4, "5": 5}.get(r["rating"]) for r in (start, end)]
        if start is not end and None not in stars:
            want.setdefault((end["app_id"], bool(answered)), []).append(stars[1] - stars[0])
    got = responses.response_rating_effect(_feed(spark, rows)).collect()
    assert {(r.app_id, r.answered): (r.reviews, r.raised, r.lowered, pytest.approx(r.mean_change)) for r in got} == {
        k: (len(v), sum(x > 0 for x in v), sum(x < 0 for x in v), sum(v) / len(v)) for k, v in want.items()}
    assert len(want) == 4


def test_urgent_reviews_without_an_answer(spark):
    base = {"app_id": "A", "rating": "1", "thumbs_up": "70", "review_text": "crash", "review_timestamp": "2025-06-10T08:00:00Z"}
    feed = _feed(spark, [base | r for r in [
        {"ingest_seq": 1, "review_id": "first copy"},
        {"ingest_seq": 2, "review_id": "second copy", "rating": "x", "thumbs_up": None, "review_timestamp": "10/06/2025 08:00", "developer_response": "nan"},
        {"ingest_seq": 3, "review_id": "answered", "developer_response": "sorry"},
        {"ingest_seq": 4, "review_id": "answer gone", "developer_response": "sorry"},
        {"ingest_seq": 5, "review_id": "answer gone"},
        {"ingest_seq": 6, "review_id": "text gone"}, {"ingest_seq": 7, "review_id": "text gone", "review_text": "N/A"},
        {"ingest_seq": 8, "review_id": "calm", "review_text": "nice"}, {"ingest_seq": 9, "review_id": "capital", "review_text": "odd"}]])
    scored = spark.createDataFrame([("crash", "bug", "high", "It crashes"), ("nice", "praise", "low", "x"), ("odd", "bug", "High", "x")],
                                   "review_text string, category string, urgency string, summary string")
    got = responses.unanswered_urgent_reviews(latest_versions(feed, ["review_timestamp"]), scored).collect()
    time = datetime(2025, 6, 10, 8)
    assert sorted(map(tuple, got)) == [
        ("answer gone", "A", "bug", "It crashes", 1.0, 70.0, 190.0, time), ("first copy", "A", "bug", "It crashes", 1.0, 70.0, 190.0, time),
        ("second copy", "A", "bug", "It crashes", 3.0, 0.0, 120.0, None)]


def test_short_texts_give_the_same_work_list(spark):
    pick, texts = random.Random(5), ["crash", "crash ", "Crash", " ", "N/A", "", None, *(f"a longer text, number {i}" for i in range(20))]
    feed = _feed(spark, [{
        "ingest_seq": i, "review_id": f"r{pick.randrange(300)}", "app_id": pick.choice(["A", "B"]), "review_text": pick.choice(texts), "rating": pick.choice(["1", "x", None]),
        "thumbs_up": pick.choice(["7", None]), "developer_response": pick.choice([None, "nan", "", " ", "sorry"]), "review_timestamp": "2025-06-10T08:00:00Z"} for i in range(500)])
    scored = spark.createDataFrame([(t, "bug", "high" if i % 3 else "low", f"summary {i}", None) for i, t in enumerate(texts)],
                                   "review_text string, category string, urgency string, summary string, developer_response string")
    want = responses.unanswered_urgent_reviews(latest_versions(feed, ["review_timestamp"]), scored)
    short = responses.with_short_texts(feed)
    got = responses.unanswered_urgent_reviews(latest_versions(short, columns=responses.WAITING_COLUMNS), responses.with_short_texts(scored))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) and want.count() > 50


def test_a_very_common_text_is_split_over_tasks_without_copies_of_the_analyses(spark):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {name: spark.conf.get(name, None) for name in low}
    feed = spark.range(20_000).selectExpr(
        "id as ingest_seq", "concat('r', id) as review_id", "'A' as app_id", "if(id % 5 = 0, 'crash', concat('text ', id)) as review_text", "'1' as rating", "'0' as thumbs_up",
        "cast(null as string) as developer_response", "'2025-06-10T08:00:00Z' as review_timestamp")
    scored = feed.where("ingest_seq % 5 > 0 or ingest_seq = 0").selectExpr("review_text", "'bug' as category", "'high' as urgency", "'s' as summary")
    try:
        for name, value in low.items():
            spark.conf.set(name, value)
        got = responses.unanswered_urgent_reviews(latest_versions(feed, columns=responses.WAITING_COLUMNS), scored)
        assert len(got.collect()) == 20_000
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert "skew=true" in plan and "Generate" not in plan


def test_prompt_versions_swap(spark):
    def reply(number, run, review, category, urgency, status="ok", minute=0):
        text = json.dumps({"review_id": review, "category": category, "urgency": urgency, "summary": "s", "tags": []}) if category else "oops"
        return number, run, review, datetime(2025, 7, 1, 0, minute), status, text if status == "ok" else None
    replies = [
        reply(1, 1, "same", "bug", "high"), reply(2, 2, "same", "bug", "high"),
        reply(3, 1, "case", "Bug", "high"), reply(4, 2, "case", "bug", "high"), reply(4, 2, "case", "bug", "high"),
        reply(5, 1, "urgency", "ads", "low"), reply(6, 2, "urgency", "ads", "high", minute=1), reply(7, 2, "urgency", "ads", "medium", minute=1),
        reply(8, 1, "invalid now", "ads", "low"), reply(9, 2, "invalid now", "bug", "low"), reply(10, 2, "invalid now", None, None, minute=1),
        reply(11, 1, "only old", "ads", "low"), reply(12, 2, "only old", None, None, "error"), reply(13, 3, "only old", "bug", "low")]
    replies = spark.createDataFrame(replies, "reply_id long, run_id long, review_id string, requested_at timestamp, status string, raw_reply string")
    runs, seen = spark.createDataFrame([(1, "v1"), (2, "v2"), (3, "v2-draft")], "run_id long, prompt_version string"), Observation()
    got = prompt_version_changes(replies, runs, seen=seen).collect()
    assert sorted(map(tuple, got)) == [("case", "Bug", "bug", "high", "high", 0.0), ("urgency", "ads", "ads", "low", "medium", 40.0)]
    assert seen.get == {"compared": 3, "changed": 2}
    back = prompt_version_changes(replies, runs, "v2", "v1").collect()
    assert sorted((r[0], r[2], r[1], r[4], r[3], -r[5]) for r in back) == sorted(map(tuple, got))
