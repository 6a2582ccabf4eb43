"""Scoring analyses against payload signals, and per-app roll-ups of
scored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import coerce_rating, coerce_votes, priority_score
from .replies import analysis_or_fallback, current_analyses


def _current_fallback_analyses(replies: DataFrame) -> DataFrame:
    cur = current_analyses(replies)
    return cur.select(*analysis_or_fallback(cur))


def attach_signals(replies: DataFrame, payload: DataFrame) -> DataFrame:
    """Each current analysis left-joined with payload rating and votes on
    the analysis's own review id (echoed, or sent after a fallback).  An
    unmatched analysis keeps null signals; an id held by n payloads gives n
    rows.  Signals stay raw text."""
    analyses = _current_fallback_analyses(replies)
    signals = payload.select("review_id", "rating", "thumbs_up")
    return analyses.join(signals, "review_id", "left").select(
        "review_id", "category", "urgency", "summary", "tags", "rating", "thumbs_up")


def score_analyses(replies: DataFrame, payload: DataFrame) -> DataFrame:
    """``attach_signals`` followed by coercion and the priority score."""
    j = attach_signals(replies, payload).select(
        "review_id", "category", "urgency", "summary", "tags",
        coerce_rating("rating").alias("rating"), coerce_votes("thumbs_up").alias("thumbs_up"))
    return j.withColumn("priority_score", priority_score("urgency", "rating", "thumbs_up"))


def per_app_summary(scored_with_app: DataFrame, apps: DataFrame) -> DataFrame:
    """Per app: reviews, high-urgency reviews, mean coerced rating and total
    priority, with the app's title.  The app table is a small reference
    table joined after aggregation (broadcast by its measured size)."""
    per_app = scored_with_app.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("urgency") == "high", 1)).alias("high_reviews"),
        F.avg("rating").alias("avg_rating"),
        F.sum("priority_score").alias("total_priority"))
    titles = apps.select("app_id", "title")
    return per_app.join(titles, "app_id", "left").select(
        "app_id", "title", "reviews", "high_reviews", "avg_rating", "total_priority")


def fallback_rate_by_app(clean: DataFrame, replies: DataFrame) -> DataFrame:
    """Per app, analysed reviews without a current reply or with one that
    fails validation, and their share."""
    cur = current_analyses(replies).select(
        "review_id", F.lit(True).alias("has_reply"), F.col("p.valid").alias("valid"))
    j = clean.select("review_id", "app_id").join(cur, "review_id", "left")
    agg = j.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("has_reply").isNull(), 1)).alias("no_reply"),
        F.count(F.when(F.col("has_reply") & ~F.col("valid"), 1)).alias("invalid_reply"))
    return agg.withColumn("fallback_share",
                          (F.col("no_reply") + F.col("invalid_reply")) / F.col("reviews"))
