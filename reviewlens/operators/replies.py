"""Stored model replies: choosing the reply that counts, parsing it,
falling back, auditing it against the labelling rules, and run statistics.

The writer of ``model_replies`` delivers at least once, so one ``reply_id``
may appear on several identical rows; every operator here counts a reply
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.lexicon import CATEGORIES, GENERIC_TAGS, MAX_TAGS
from ..functions.replies import ANALYSIS_FIELDS, parse_replies, strip_code_fences as unfence
from .cleaning import CLEAN_REVIEWS_SQL
from ..functions.scoring import (FLOOR_HIGH_VOTES, FLOOR_MEDIUM_VOTES, FLOOR_RATING,
                                 URGENCY_LEVELS, coerce_rating, coerce_votes, urgency_weight)

# The analysis used when a reply is missing or fails validation.
FALLBACK_CATEGORY = "other"
FALLBACK_URGENCY = "medium"
FALLBACK_SUMMARY = "Analysis failed"
ANALYSIS_COLUMNS = ["review_id", "category", "urgency", "summary", "tags"]


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per reply_id (rows sharing a reply_id are identical copies)."""
    return replies.dropDuplicates(["reply_id"])


def current_reply_per_review(replies: DataFrame) -> DataFrame:
    """Per review, the ok reply with the latest requested_at, larger reply_id
    on a tie.  Failed attempts are never chosen.  Duplicate copies cannot
    change a maximum, so no dedupe pass is needed; the two-phase aggregate
    reduces each review to one row per task before the shuffle."""
    ok = replies.where(F.col("status") == "ok")
    best = ok.groupBy("review_id").agg(F.max_by(
        F.struct("reply_id", "run_id", "requested_at", "raw_reply"),
        F.struct("requested_at", "reply_id")).alias("r"))
    return best.select("review_id", "r.reply_id", "r.run_id", "r.requested_at", "r.raw_reply")


def strip_code_fences(replies: DataFrame) -> DataFrame:
    ok = distinct_replies(replies.where(F.col("status") == "ok"))
    return ok.select("reply_id", "review_id", unfence("raw_reply").alias("content"))


def parse_content(df: DataFrame, content: str = "content") -> DataFrame:
    """Adds the parsed struct ``p`` (valid, echoed_id, fields, keys)."""
    return parse_replies(df, content, "p")


def parse_analyses(replies: DataFrame) -> DataFrame:
    parsed = parse_content(strip_code_fences(replies))
    return parsed.select(
        "reply_id", "review_id", F.col("p.valid").alias("valid"),
        F.col("p.echoed_id").alias("echoed_id"), "p.category", "p.urgency", "p.summary",
        "p.tags")


def analysis_or_fallback(parsed: DataFrame, sent_id: str = "review_id") -> list:
    """Columns of the parsed analysis when valid, else the fallback record
    under the sent id; never a mix of the two."""
    valid = F.coalesce(F.col("p.valid"), F.lit(False))
    return [
        F.when(valid, F.col("p.echoed_id")).otherwise(F.col(sent_id)).alias("review_id"),
        F.when(valid, F.col("p.category")).otherwise(F.lit(FALLBACK_CATEGORY)).alias("category"),
        F.when(valid, F.col("p.urgency")).otherwise(F.lit(FALLBACK_URGENCY)).alias("urgency"),
        F.when(valid, F.col("p.summary")).otherwise(F.lit(FALLBACK_SUMMARY)).alias("summary"),
        F.when(valid, F.col("p.tags")).otherwise(F.array().cast("array<string>")).alias("tags"),
    ]


def fallback_analyses(replies: DataFrame) -> DataFrame:
    parsed = parse_content(strip_code_fences(replies))
    return parsed.select("reply_id", *analysis_or_fallback(parsed),
                         (~F.col("p.valid")).alias("is_fallback"))


def current_analyses(replies: DataFrame) -> DataFrame:
    """Each review's current reply, parsed: review_id (sent), reply_id,
    ``valid`` and the parsed struct ``p``."""
    cur = current_reply_per_review(replies)
    return parse_content(cur.select("review_id", "reply_id",
                                    unfence("raw_reply").alias("content"))).drop("content")


def audit_analyses(replies: DataFrame, clean: DataFrame) -> DataFrame:
    """Valid replies that break the labelling contract, flag by flag.

    floor_broken compares with the sent review's earliest cleaned row; the
    join is on review_id, with the cleaned side first reduced to one row per
    id by a two-phase aggregate."""
    parsed = parse_content(strip_code_fences(replies)).where(F.col("p.valid"))
    first = (clean.groupBy("review_id")
             .agg(F.min_by(F.struct("rating", "thumbs_up"), F.col("ingest_seq")).alias("s"))
             .select("review_id",
                     coerce_rating("s.rating").alias("c_rating"),
                     coerce_votes("s.thumbs_up").alias("c_votes")))
    j = parsed.join(first, "review_id", "left")
    keys = F.array_sort(F.col("p.keys"))
    expected = F.array(*[F.lit(k) for k in sorted(ANALYSIS_FIELDS)])
    urg = F.col("p.urgency")
    low_rated = F.col("c_rating") <= F.lit(FLOOR_RATING)
    floor_broken = F.when(
        F.col("c_rating").isNotNull(),
        low_rated & (((F.col("c_votes") >= F.lit(FLOOR_HIGH_VOTES)) & (urg != F.lit("high")))
                     | ((F.col("c_votes") >= F.lit(FLOOR_MEDIUM_VOTES)) & (urg == F.lit("low")))))
    return j.select(
        "reply_id", "review_id",
        (keys != expected).alias("wrong_keys"),
        (~F.col("p.category").isin(CATEGORIES)).alias("bad_category"),
        (~urg.isin(URGENCY_LEVELS)).alias("bad_urgency"),
        (F.col("p.echoed_id") != F.col("review_id")).alias("id_mismatch"),
        (F.size("p.tags") > F.lit(MAX_TAGS)).alias("too_many_tags"),
        F.exists("p.tags", lambda t: t.rlike(r"[\p{Lu} ]") | t.isin(GENERIC_TAGS)).alias("bad_tag"),
        floor_broken.alias("floor_broken"))


def retry_exhausted_reviews(replies: DataFrame) -> DataFrame:
    """Reviews with replies but none ok, with the last failure."""
    d = distinct_replies(replies)
    agg = d.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("status") == "ok").cast("int")).alias("any_ok"),
        F.max_by(F.struct("error", "requested_at"),
                 F.struct("requested_at", "reply_id")).alias("last"))
    return agg.where(F.col("any_ok") == 0).select(
        "review_id", "attempts", F.col("last.error").alias("last_error"),
        F.col("last.requested_at").alias("last_requested_at"))


def reply_run_stats(replies: DataFrame, runs: DataFrame) -> DataFrame:
    """Per labelling run: requests, reviews, outcomes, invalid replies,
    tokens and duplicate deliveries; zeros for runs without replies."""
    rows = replies.groupBy("run_id").agg(F.count(F.lit(1)).alias("row_count"))
    d = parse_content(distinct_replies(replies).withColumn(
        "content", F.when(F.col("status") == "ok", unfence("raw_reply")))).withColumn(
        "valid", F.col("p.valid"))
    per_run = d.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("review_id").alias("reviews"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("ok"),
        F.count(F.when(F.col("status").isin("error", "timeout"), 1)).alias("failed"),
        F.count(F.when((F.col("status") == "ok") & ~F.col("valid"), 1)).alias("invalid"),
        F.sum(F.coalesce(F.col("prompt_tokens"), F.lit(0))).cast("bigint").alias("prompt_tokens"),
        F.sum(F.coalesce(F.col("completion_tokens"), F.lit(0))).cast("bigint").alias("completion_tokens"),
    ).join(rows, "run_id")
    metrics = ["requests", "reviews", "ok", "failed", "invalid", "prompt_tokens",
               "completion_tokens"]
    out = runs.select("run_id", "prompt_version", "status").join(per_run, "run_id", "left")
    return out.select(
        "run_id", "prompt_version", "status",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics],
        F.coalesce(F.col("row_count") - F.col("requests"), F.lit(0)).cast("bigint")
        .alias("duplicate_rows"))


def reply_latency_percentiles(replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate latency quantiles per run and outcome (rank error
    1/accuracy); a fixed-size sketch per group, merged across tasks."""
    d = distinct_replies(replies).withColumn(
        "outcome", F.when(F.col("status") == "ok", "ok").otherwise("failed"))
    q = F.percentile_approx(F.col("latency_ms").cast("double"), [0.5, 0.95, 0.99], accuracy)
    return d.groupBy("run_id", "outcome").agg(
        F.count(F.lit(1)).alias("requests"), q.alias("q")).select(
        "run_id", "outcome", "requests",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def resume_pending_requests(payload: DataFrame, replies: DataFrame, runs: DataFrame,
                            prompt_version: str = "v2") -> DataFrame:
    """Payload rows whose review has no ok reply from a run of the current
    prompt version.  The run table is tiny and filtered first, so the join
    against it is broadcast by size; the answered ids are anti-joined."""
    version_runs = runs.where(F.col("prompt_version") == prompt_version).select("run_id")
    answered = (replies.where(F.col("status") == "ok").select("run_id", "review_id")
                .join(version_runs, "run_id", "left_semi").select("review_id"))
    return payload.join(answered, "review_id", "left_anti").select(*payload.columns)


def reply_cost_per_review(replies: DataFrame, clean: DataFrame) -> DataFrame:
    """Per run and app, requests, usably analysed reviews and tokens for each.

    A reply belongs to the app of its review's earliest cleaned row; replies to
    reviews without one are left out.  Failed, retried and invalid requests
    cost tokens too."""
    apps = clean.groupBy("review_id").agg(F.min_by("app_id", "ingest_seq").alias("app_id"))
    sent = distinct_replies(replies).select(
        "run_id", "review_id", "prompt_tokens", "completion_tokens",
        F.when(F.col("status") == "ok", unfence("raw_reply")).alias("content"))
    parsed = parse_content(sent.join(apps, "review_id"))
    cost = parsed.groupBy("run_id", "app_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct(F.when(F.col("p.valid"), F.col("review_id"))).alias("analysed"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("prompt_tokens", "completion_tokens")])
    per_review = [(F.col(f"{c}_tokens") / F.nullif("analysed", F.lit(0))).alias(f"{c}_per_review") for c in ("prompt", "completion")]
    return cost.select("*", *per_review)


def prompt_version_changes(replies: DataFrame, runs: DataFrame, old: str = "v1", new: str = "v2",
                           seen: Observation | None = None) -> DataFrame:
    """Reviews whose category or urgency differs between two prompt versions.

    Each version's latest ok reply counts, and a review is compared if both are
    valid.  One aggregate picks both replies of a review.  ``seen`` receives how
    many reviews were ``compared`` and how many ``changed``, once the result
    has been computed."""
    versions = runs.where(F.col("prompt_version").isin(old, new)).select("run_id", "prompt_version")
    ok = replies.where(F.col("status") == "ok").join(versions, "run_id")

    def latest(version: str):
        order = F.when(F.col("prompt_version") == version, F.struct("requested_at", "reply_id"))
        return F.max_by("raw_reply", order)
    both = ok.groupBy("review_id").agg(latest(old).alias("old"), latest(new).alias("new")).where("old is not null and new is not null")
    parsed = both.select("review_id", unfence("old").alias("old"), unfence("new").alias("new"))
    parsed = parse_replies(parse_replies(parsed, "old", "o"), "new", "n").where("o.valid and n.valid")
    changed = ~(F.col("o.category").eqNullSafe(F.col("n.category")) & F.col("o.urgency").eqNullSafe(F.col("n.urgency")))
    if seen is not None:
        parsed = parsed.observe(seen, F.count(F.lit(1)).alias("compared"), F.count(F.when(changed, 1)).alias("changed"))
    return parsed.where(changed).select(
        "review_id", F.col("o.category").alias("old_category"), F.col("n.category").alias("new_category"),
        F.col("o.urgency").alias("old_urgency"), F.col("n.urgency").alias("new_urgency"),
        (urgency_weight("n.urgency") - urgency_weight("o.urgency")).alias("score_change"))


# -- DuckDB statements of what the reply queries return (used as test oracles) --

CURRENT_REPLY_SQL = """
SELECT review_id, reply_id, run_id, requested_at, raw_reply FROM (
  SELECT *, row_number() OVER (
    PARTITION BY review_id ORDER BY requested_at DESC, reply_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM model_replies WHERE status = 'ok'))
WHERE rn = 1
"""

RETRY_EXHAUSTED_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_replies),
g AS (SELECT review_id, CAST(count(*) AS BIGINT) AS attempts FROM d GROUP BY review_id
      HAVING count(*) FILTER (WHERE status = 'ok') = 0),
l AS (SELECT review_id, error, requested_at,
        row_number() OVER (PARTITION BY review_id ORDER BY requested_at DESC, reply_id DESC) AS rn
      FROM d)
SELECT g.review_id, g.attempts, l.error AS last_error, l.requested_at AS last_requested_at
FROM g JOIN l ON l.review_id = g.review_id AND l.rn = 1
"""

RESUME_PENDING_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL})
SELECT ingest_seq, review_id, review_text, rating, thumbs_up FROM clean
WHERE review_id NOT IN (
  SELECT r.review_id FROM model_replies r JOIN label_runs l ON l.run_id = r.run_id
  WHERE r.status = 'ok' AND l.prompt_version = 'v2')
"""
