"""What developers' answers do, and which reviews still wait for one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import coerce_rating, coerce_votes, priority_score
from ..functions.text import is_missing, is_whole, iso_utc_timestamp, parse_number, text_key

# What unanswered_urgent_reviews reads of a current version.
WAITING_COLUMNS = ["app_id", "review_text", "rating", "thumbs_up", "developer_response", "review_timestamp"]


def _stars(c: str):
    """The rating if it is a whole number from 1 to 5, else null."""
    v = parse_number(c)
    return F.when(is_whole(v) & (v >= 1) & (v <= 5), v)


def response_rating_effect(raw: DataFrame) -> DataFrame:
    """Per app, how ratings move after an answer, next to reviews never answered.

    A review starts at its earliest answered version, or at its first if it has
    none, and ends at its last.  It counts if the end is a later version and
    both have a rating of 1 to 5 stars.  All three versions come out of one
    aggregate, which keeps a few fields of each review per task."""
    version = F.struct("ingest_seq", "rating", "app_id")
    answered = ~is_missing("developer_response")
    ends = raw.groupBy("review_id").agg(
        F.min(version).alias("first"), F.min(F.when(answered, version)).alias("answer"), F.max(version).alias("last"))
    spans = ends.select("last", F.coalesce("answer", "first").alias("start"), F.col("answer").isNotNull().alias("answered"))
    later = F.col("last.ingest_seq") > F.col("start.ingest_seq")
    moves = spans.where(later).select(F.col("last.app_id").alias("app_id"), "answered", (_stars("last.rating") - _stars("start.rating")).alias("change"))
    return moves.where(F.col("change").isNotNull()).groupBy("app_id", "answered").agg(
        F.count(F.lit(1)).alias("reviews"), F.count(F.when(F.col("change") > 0, 1)).alias("raised"),
        F.count(F.when(F.col("change") < 0, 1)).alias("lowered"), F.avg("change").alias("mean_change"))


def with_short_texts(raw: DataFrame) -> DataFrame:
    """The feed with a hash for each text and a mark for each answer, null where missing.

    For steps that only ask which texts are equal and which reviews have an
    answer: they then shuffle no long texts."""
    return raw.withColumns({
        "review_text": F.when(~is_missing("review_text"), F.md5("review_text")),
        "developer_response": F.when(~is_missing("developer_response"), F.lit("answered"))})


def unanswered_urgent_reviews(latest: DataFrame, scored: DataFrame) -> DataFrame:
    """High-urgency reviews whose current version has text and no answer.

    ``latest`` holds current versions with ``WAITING_COLUMNS``, ``scored`` the
    analysed reviews with review_text.  Only the first copy of a text is
    analysed, so every review takes the analysis of its text; each is scored
    with its own current rating and votes.  Texts meet by hash.  The reviews of a
    very common text are split over tasks by Spark's handling of skewed joins."""
    waiting = latest.where(~is_missing("review_text") & is_missing("developer_response"))
    waiting = waiting.select(
        "review_id", "app_id", coerce_rating("rating").alias("rating"), coerce_votes("thumbs_up").alias("thumbs_up"),
        iso_utc_timestamp("review_timestamp").alias("written_at"), *text_key())
    urgent = scored.where(F.col("urgency") == "high").select("category", "urgency", "summary", *text_key())
    return waiting.join(urgent, ["h1", "h2"]).select(
        "review_id", "app_id", "category", "summary", "rating", "thumbs_up",
        priority_score("urgency", "rating", "thumbs_up").alias("priority_score"), "written_at")
