"""Analytics over the raw feed and over rule-labelled reviews: signal
quality, languages, copied texts and authors, validation, current review
versions, developer responses, daily trends and release regressions."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .cleaning import CLEAN_REVIEWS_SQL, DROP_MISSING_TEXT_SQL
from .rules import CLASSIFY_CATEGORY_SQL
from ..functions.text import (hours_between, is_missing, is_whole, iso_utc_day,
                              iso_utc_timestamp, parse_number, text_key, trim_ws, words)
from ..session import written

# Author names that stand for "no name".
ANONYMOUS_AUTHORS = ["N/A"]
SOURCES = ["google_play", "app_store"]
PLATFORM_OF_SOURCE = {"google_play": "android", "app_store": "ios"}
HUGE_VOTES = 1000.0


def _author_ok(c: str = "author_name"):
    return F.col(c).isNotNull() & ~F.col(c).isin(ANONYMOUS_AUTHORS)


# -- signal quality ------------------------------------------------------------

def rating_bucket(c: str = "rating"):
    v = parse_number(c)
    return (F.when(v.isNull(), F.lit("missing"))
            .when(is_whole(v) & (v >= 1) & (v <= 5), v.cast("int").cast("string"))
            .otherwise(F.lit("out_of_range")))


def rating_distribution(clean: DataFrame) -> DataFrame:
    return clean.groupBy("app_id", rating_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("reviews"))


def vote_anomalies(raw: DataFrame) -> DataFrame:
    """Per app, vote values that are missing, non-numeric, negative,
    fractional or huge; each row lands in at most one count."""
    v = parse_number("thumbs_up")
    missing = F.col("thumbs_up").isNull() | (F.col("thumbs_up") == "")
    non_numeric = ~missing & v.isNull()
    negative = v < 0
    fractional = (v >= 0) & ~is_whole(v)
    huge = (v >= HUGE_VOTES) & is_whole(v)

    def n(cond):
        return F.count(F.when(cond, 1))
    return raw.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("rows"), n(missing).alias("missing"),
        n(non_numeric).alias("non_numeric"), n(negative).alias("negative"),
        n(fractional).alias("fractional"), n(huge).alias("huge"))


def language_coverage(clean_with_category: DataFrame) -> DataFrame:
    """Per declared language (trimmed, lower-cased; 'unknown' when absent),
    cleaned reviews and how many the keyword rules could categorise."""
    lang = F.lower(trim_ws("language"))
    key = F.when(lang.isNull() | (lang == ""), F.lit("unknown")).otherwise(lang)
    agg = clean_with_category.groupBy(key.alias("language")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("category") != "other", 1)).alias("matched"))
    return agg.withColumn("matched_share", F.col("matched") / F.col("reviews"))


# -- copied texts and authors -------------------------------------------------------

def duplicate_text_report(raw: DataFrame) -> DataFrame:
    """Every exact text on two or more feed rows, with distinct ids,
    authors and apps, and its first row.

    Texts are counted by their hash; the text itself is fetched from its
    first row, by that row's position, so a very common text is no hot key."""
    rows = raw.where(~is_missing("review_text")).select(
        "ingest_seq", "review_id", "author_name", "app_id", *text_key())
    copied = rows.groupBy("h1", "h2").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("review_id").alias("review_ids"),
        F.count_distinct(F.when(_author_ok(), F.col("author_name"))).alias("authors"),
        F.count_distinct("app_id").alias("apps"),
        F.min("ingest_seq").alias("first_ingest_seq")).where(F.col("rows") >= 2)
    firsts = raw.select("review_text", F.col("ingest_seq").alias("first_ingest_seq"),
                        F.col("review_id").alias("first_review_id"), *text_key())
    key = ["h1", "h2", "first_ingest_seq"]
    return copied.join(firsts, key).dropDuplicates(key).select(
        "review_text", "rows", "review_ids", "authors", "apps", "first_ingest_seq",
        "first_review_id")


_WS_RUN = re.compile(r"\s+")


def _norm_text(s):
    if s is None:
        return None
    return _WS_RUN.sub(" ", unicodedata.normalize("NFKC", s).lower()).strip()


@F.pandas_udf(T.StringType())
def normalize_text(texts: pd.Series) -> pd.Series:
    """NFKC form, lower-cased, white-space runs as one space, trimmed."""
    return texts.map(_norm_text)


# Keeps filters on the result from being moved below the step that leaves one row per text.
normalize_text = normalize_text.asNondeterministic()


def normalized_duplicate_texts(raw: DataFrame) -> DataFrame:
    """Norms shared by two or more different exact texts.

    Rows are first reduced to distinct exact texts with their row counts
    (two-phase aggregate), so the Python normaliser runs once per distinct
    text, not once per row."""
    texts = (raw.where(~is_missing("review_text")).groupBy("review_text")
             .agg(F.count(F.lit(1)).alias("n")))
    normed = texts.select(normalize_text("review_text").alias("norm_text"), "n")
    agg = normed.where(F.col("norm_text") != "").groupBy("norm_text").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
    return agg.where(F.col("variants") >= 2)


def _copied_texts(raw: DataFrame) -> DataFrame:
    """Hashes of the texts that appear under two or more review ids."""
    return (raw.where(~is_missing("review_text")).select("review_id", *text_key())
            .groupBy("h1", "h2").agg(F.min("review_id").alias("lo"), F.max("review_id").alias("hi"))
            .where(F.col("lo") != F.col("hi")).select("h1", "h2"))


def prolific_authors(raw: DataFrame, k: int = 100) -> DataFrame:
    """The k author names with the most distinct reviews (ties by name),
    with their apps and rows whose text is copied under another id.

    The k authors are chosen first.  Only their rows are then looked up among
    the copied texts, as one count for each author and text, so no text brings
    more than k rows to that join."""
    order = [F.col("reviews").desc(), F.col("author_name").asc()]
    per_author = raw.where(_author_ok()).groupBy("author_name").agg(
        F.count_distinct("review_id").alias("reviews"),
        F.count_distinct("app_id").alias("apps"))
    top = written(per_author.orderBy(*order).limit(k), "prolific-authors")
    posted = (raw.where(~is_missing("review_text")).select("author_name", *text_key())
              .join(F.broadcast(top.select("author_name")), "author_name")  # k rows
              .groupBy("author_name", "h1", "h2").agg(F.count(F.lit(1)).alias("n")))
    copied = posted.join(_copied_texts(raw), ["h1", "h2"]).groupBy("author_name").agg(
        F.sum("n").alias("copied"))
    return top.join(copied, "author_name", "left").select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "author_name", "reviews", "apps", F.coalesce("copied", F.lit(0)).cast("bigint").alias("copied"))


def distinct_authors_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct author names per app: a fixed-size
    sketch per app, merged across tasks (relative standard deviation rsd)."""
    return raw.groupBy("app_id").agg(
        F.approx_count_distinct(F.when(_author_ok(), F.col("author_name")), rsd)
        .cast("double").alias("authors_approx"))


# -- validation ------------------------------------------------------------------

QUARANTINE_REASONS = ["missing_text", "bad_rating", "bad_votes", "bad_timestamp",
                      "bad_source", "unknown_app"]


def with_quarantine_reasons(raw: DataFrame, apps: DataFrame) -> DataFrame:
    """Adds ``reasons``: the failed checks in a fixed order (empty when the
    row passes).  The app table is small and fixed, joined by size."""
    known = apps.select("app_id", F.lit(True).alias("_known")).dropDuplicates(["app_id"])
    j = raw.join(known, "app_id", "left")
    r = parse_number("rating")
    v = parse_number("thumbs_up")
    checks = [
        ("missing_text", is_missing("review_text")),
        ("bad_rating", r.isNull() | ~is_whole(r) | (r < 1) | (r > 5)),
        ("bad_votes", v.isNull() | (v < 0) | ~is_whole(v)),
        ("bad_timestamp", iso_utc_timestamp("review_timestamp").isNull()),
        ("bad_source", F.col("source").isNull() | ~F.col("source").isin(SOURCES)),
        ("unknown_app", F.col("_known").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(True)), F.lit(name))
                                 for name, c in checks]), lambda x: x.isNotNull())
    return j.withColumn("reasons", reasons).select(*raw.columns, "reasons")


def run_quarantine(raw: DataFrame, apps: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the quarantined rows (with reasons) and the passing rows to
    their own tables; the flags are computed once and written once."""
    flagged_path = f"{out_dir}/flagged"
    with_quarantine_reasons(raw, apps).write.mode("overwrite").parquet(flagged_path)
    flagged = raw.sparkSession.read.parquet(flagged_path)
    paths = {"quarantine": f"{out_dir}/quarantine", "passed": f"{out_dir}/passed"}
    flagged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(paths["quarantine"])
    (flagged.where(F.size("reasons") == 0).drop("reasons")
     .write.mode("overwrite").parquet(paths["passed"]))
    return paths


# -- current versions and developer responses ------------------------------------------

LATEST_COLUMNS = ["app_id", "review_text", "rating", "thumbs_up", "last_update_timestamp",
                  "developer_response", "response_timestamp"]


def latest_versions(raw: DataFrame, extra: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """One row per review_id: its last-read row's fields (even null ones),
    how many versions were read, and the first feed position.

    The fields are ``columns``, by default ``LATEST_COLUMNS``, and ``extra``."""
    cols = ["ingest_seq", *(LATEST_COLUMNS if columns is None else columns), *(extra or [])]
    agg = raw.groupBy("review_id").agg(
        F.max_by(F.struct(*cols), F.col("ingest_seq")).alias("r"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingest_seq").alias("first_ingest_seq"))
    return agg.select("review_id", F.col("r.ingest_seq").alias("ingest_seq"), "first_ingest_seq",
                      "versions", *[F.col(f"r.{c}").alias(c) for c in cols[1:]])


def _response_delays(latest: DataFrame) -> DataFrame:
    responded = ~is_missing("developer_response")
    delay = hours_between(iso_utc_timestamp("response_timestamp"),
                          iso_utc_timestamp("review_timestamp"))
    return latest.select("app_id", responded.alias("responded"),
                         F.when(responded & (delay >= 0), delay).alias("delay_hours"))


def developer_response_coverage(latest: DataFrame) -> DataFrame:
    """Per app: current reviews, answered ones, their share and the exact
    median answer delay in hours.

    The exact median keeps a value -> count map per app, merged across tasks
    after map-side combining.  Delays come from whole-second timestamps, so
    an app's map holds at most one entry per distinct delay second, however
    many reviews the app has; the hot app does not pull its rows into one
    task."""
    d = _response_delays(latest)
    agg = d.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("responded"), 1)).alias("responded"),
        F.median("delay_hours").alias("median_response_hours"))
    return agg.select("app_id", "reviews", "responded",
                      (F.col("responded") / F.col("reviews")).alias("response_share"),
                      "median_response_hours")


def response_delay_quantiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    d = _response_delays(latest).where(F.col("delay_hours").isNotNull())
    q = F.percentile_approx("delay_hours", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("app_id").agg(F.count(F.lit(1)).alias("answered"), q.alias("q")).select(
        "app_id", "answered", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


# -- trends over rule-labelled reviews -------------------------------------------------

def daily_category_trend(ruled: DataFrame) -> DataFrame:
    """Rule-labelled reviews per UTC day and category, and the high ones.
    ``ruled`` carries review_timestamp."""
    d = ruled.select(iso_utc_day("review_timestamp").alias("day"), "category", "urgency")
    return d.where(F.col("day").isNotNull()).groupBy("day", "category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("urgency") == "high", 1)).alias("high_reviews"))


def _platform(source: str = "source"):
    expr = None
    for s, p in PLATFORM_OF_SOURCE.items():
        cond = F.col(source) == s
        expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
    return expr


def version_bug_share(ruled: DataFrame, releases: DataFrame) -> DataFrame:
    """Per release with reviews: reviews, bug reports, their share, and the
    share of the same app and platform's previous release.

    Reviews are aggregated per (app, platform, version) before meeting the
    release table, so the join sees one row per version, not per review."""
    per_version = ruled.select(
        "app_id", _platform().alias("platform"), F.col("app_version").alias("version"),
        "category").where(F.col("platform").isNotNull() & F.col("version").isNotNull()).groupBy(
        "app_id", "platform", "version").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(F.col("category") == "bug", 1)).alias("bug_reviews"))
    rel = releases.select("release_id", "app_id", "platform", "version", "released_at")
    j = rel.join(per_version, ["app_id", "platform", "version"], "left").withColumn(
        "bug_share", F.col("bug_reviews") / F.col("reviews"))
    w = Window.partitionBy("app_id", "platform").orderBy("released_at", "release_id")
    return (j.withColumn("prev_bug_share", F.lag("bug_share").over(w))
            .where(F.col("reviews").isNotNull())
            .select("app_id", "platform", "version", "released_at", "reviews",
                    "bug_reviews", "bug_share", "prev_bug_share"))


# Weeks that a word's use is compared with, and the least likelihood ratio to report:
# chance alone gives it to one word in ten thousand.
WORD_WEEKS, WORD_SCORE = 4, 15.13


def emerging_words(clean: DataFrame, weeks: int = WORD_WEEKS, least: float = WORD_SCORE) -> DataFrame:
    """Per app and week, words in a larger share of reviews than in the ``weeks``
    before, by a log-likelihood ratio of ``least`` or more.

    Reviews are reduced to counts for each app, week and word at once; all
    comparisons are made between these counts."""
    monday = F.date_trunc("week", iso_utc_day("review_timestamp")).cast("date")
    found = F.array_distinct(F.filter(words(), lambda w: ~w.rlike(r"\p{Nd}")))
    dated = clean.select("app_id", monday.alias("week"), found.alias("words")).where(F.col("week").isNotNull())
    number = F.datediff("week", F.lit("1970-01-05").cast("date")) / 7

    def before(*keys: str):
        return Window.partitionBy("app_id", *keys).orderBy(number).rangeBetween(-weeks, -1)
    totals = dated.groupBy("app_id", "week").agg(F.count(F.lit(1)).alias("week_reviews"))
    totals = totals.withColumn("before_reviews", F.coalesce(F.sum("week_reviews").over(before()), F.lit(0)))
    used = dated.select("app_id", "week", F.explode("words").alias("word")).groupBy("app_id", "week", "word").agg(F.count(F.lit(1)).alias("reviews"))
    used = used.withColumn("before", F.coalesce(F.sum("reviews").over(before("word")), F.lit(0)))
    both = used.join(totals, ["app_id", "week"]).where("before_reviews > 0 and reviews * before_reviews > before * week_reviews")

    rows = [("reviews", "week_reviews"), ("before", "before_reviews")]
    total = F.col("week_reviews") + F.col("before_reviews")
    with_word = F.col("reviews") + F.col("before")
    score = F.lit(0.0)
    for n, all_ in rows:
        for seen, column in ((F.col(n), with_word), (F.col(all_) - F.col(n), total - with_word)):
            score = score + F.when(seen > 0, seen * F.log(seen * total / (F.col(all_) * column))).otherwise(0.0)
    return both.withColumn("score", 2 * score).where(F.col("score") >= least).select(
        "app_id", "week", "word", "reviews", "week_reviews", "before", "before_reviews", "score")


SPIKE_MIN_BUGS = 5
SPIKE_FACTOR = 3.0
SPIKE_BASELINE_DAYS = 7


def daily_bug_counts(ruled: DataFrame) -> DataFrame:
    d = ruled.where(F.col("category") == "bug").select(
        "app_id", iso_utc_day("review_timestamp").alias("day"))
    return d.where(F.col("day").isNotNull()).groupBy("app_id", "day").agg(
        F.count(F.lit(1)).alias("bug_reviews"))


def spike_alerts(daily_bugs: DataFrame, min_bugs: int = SPIKE_MIN_BUGS,
                 factor: float = SPIKE_FACTOR, days: int = SPIKE_BASELINE_DAYS) -> DataFrame:
    """Days whose bug count is at least ``min_bugs`` and ``factor`` times the
    mean of the ``days`` preceding days (absent days count 0).  A range
    window over the day number sums exactly the preceding calendar days."""
    dn = F.datediff("day", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("app_id").orderBy(dn).rangeBetween(-days, -1)
    b = daily_bugs.withColumn(
        "baseline", F.coalesce(F.sum("bug_reviews").over(w), F.lit(0)) / F.lit(float(days)))
    return b.where((F.col("bug_reviews") >= min_bugs)
                   & (F.col("bug_reviews") >= F.lit(factor) * F.col("baseline"))).select(
        "app_id", "day", F.col("bug_reviews").cast("bigint").alias("bug_reviews"), "baseline")


# -- DuckDB statements of what the feed queries return (used as test oracles) --

_NUMBER = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _number_sql(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '{_NUMBER}') THEN "
            f"TRY_CAST(regexp_extract({c}, '{_NUMBER}', 1) AS DOUBLE) END)")


RATING_DISTRIBUTION_SQL = f"""
WITH c AS ({CLEAN_REVIEWS_SQL}), v AS (SELECT app_id, {_number_sql('rating')} AS r FROM c)
SELECT app_id,
  CASE WHEN r IS NULL THEN 'missing'
       WHEN r = floor(r) AND r BETWEEN 1 AND 5 THEN CAST(CAST(r AS INTEGER) AS VARCHAR)
       ELSE 'out_of_range' END AS bucket,
  CAST(count(*) AS BIGINT) AS reviews
FROM v GROUP BY ALL
"""

VOTE_ANOMALIES_SQL = f"""
WITH v AS (SELECT app_id, thumbs_up, {_number_sql('thumbs_up')} AS n FROM raw_reviews)
SELECT app_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE thumbs_up IS NULL OR thumbs_up = '') AS BIGINT) AS missing,
  CAST(count(*) FILTER (WHERE thumbs_up <> '' AND n IS NULL) AS BIGINT) AS non_numeric,
  CAST(count(*) FILTER (WHERE n < 0) AS BIGINT) AS negative,
  CAST(count(*) FILTER (WHERE n >= 0 AND n <> floor(n)) AS BIGINT) AS fractional,
  CAST(count(*) FILTER (WHERE n >= 1000 AND n = floor(n)) AS BIGINT) AS huge
FROM v GROUP BY app_id
"""

DUPLICATE_TEXT_REPORT_SQL = f"""
SELECT review_text, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT review_id) AS BIGINT) AS review_ids,
  CAST(count(DISTINCT CASE WHEN author_name <> 'N/A' THEN author_name END) AS BIGINT) AS authors,
  CAST(count(DISTINCT app_id) AS BIGINT) AS apps,
  min(ingest_seq) AS first_ingest_seq, arg_min(review_id, ingest_seq) AS first_review_id
FROM ({DROP_MISSING_TEXT_SQL}) GROUP BY review_text HAVING count(*) >= 2
"""

REVIEW_LATEST_VERSION_SQL = """
SELECT review_id, ingest_seq, first_ingest_seq, versions, app_id, review_text, rating,
       thumbs_up, last_update_timestamp, developer_response, response_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingest_seq DESC) AS rn,
             min(ingest_seq) OVER (PARTITION BY review_id) AS first_ingest_seq,
             CAST(count(*) OVER (PARTITION BY review_id) AS BIGINT) AS versions
      FROM raw_reviews)
WHERE rn = 1
"""

PROLIFIC_AUTHORS_SQL = f"""
WITH named AS (SELECT * FROM raw_reviews WHERE author_name IS NOT NULL AND author_name <> 'N/A'),
copied AS (SELECT review_text FROM ({DROP_MISSING_TEXT_SQL}) GROUP BY review_text
           HAVING min(review_id) <> max(review_id)),
a AS (SELECT n.author_name, CAST(count(DISTINCT n.review_id) AS BIGINT) AS reviews,
             CAST(count(DISTINCT n.app_id) AS BIGINT) AS apps,
             CAST(count(c.review_text) AS BIGINT) AS copied
      FROM named n LEFT JOIN copied c ON c.review_text = n.review_text
      GROUP BY n.author_name)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, author_name) AS INTEGER) AS rank,
       author_name, reviews, apps, copied
FROM a ORDER BY reviews DESC, author_name LIMIT 100
"""


RELEASE_WINDOW_DAYS = 7


def review_release_impact(ruled: DataFrame, releases: DataFrame,
                          days: int = RELEASE_WINDOW_DAYS) -> DataFrame:
    """Per release: rule-labelled reviews of the same app and platform in the
    ``days`` UTC days before the release day and in the ``days`` days from
    it on, with bug reports and bug share in each window.

    Reviews are first reduced to counts per (app, platform, day); the
    release table then meets those daily counts on (app, platform) with a
    day-range condition, so no review row is ever paired with a release."""
    daily = ruled.select(
        "app_id", _platform().alias("platform"), iso_utc_day("review_timestamp").alias("day"),
        "category").where(F.col("platform").isNotNull() & F.col("day").isNotNull()).groupBy(
        "app_id", "platform", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("category") == "bug", 1)).alias("bugs"))
    rel = releases.select("release_id", F.col("app_id").alias("r_app"),
                          F.col("platform").alias("r_platform"), "version", "released_at",
                          F.to_date("released_at").alias("d0"))
    offset = F.datediff(F.col("day"), F.col("d0"))
    cond = ((F.col("r_app") == F.col("app_id")) & (F.col("r_platform") == F.col("platform"))
            & (offset >= -days) & (offset < days))
    j = rel.join(daily, cond, "left").drop("app_id", "platform").withColumnRenamed(
        "r_app", "app_id").withColumnRenamed("r_platform", "platform")
    before = offset < 0
    agg = j.groupBy("release_id", "app_id", "platform", "version", "released_at").agg(
        F.coalesce(F.sum(F.when(before, F.col("n"))), F.lit(0)).cast("bigint").alias("reviews_before"),
        F.coalesce(F.sum(F.when(before, F.col("bugs"))), F.lit(0)).cast("bigint").alias("bugs_before"),
        F.coalesce(F.sum(F.when(~before, F.col("n"))), F.lit(0)).cast("bigint").alias("reviews_after"),
        F.coalesce(F.sum(F.when(~before, F.col("bugs"))), F.lit(0)).cast("bigint").alias("bugs_after"))
    return agg.select(
        "app_id", "platform", "version", "released_at", "reviews_before", "bugs_before",
        "reviews_after", "bugs_after",
        (F.col("bugs_before") / F.nullif(F.col("reviews_before"), F.lit(0))).alias("bug_share_before"),
        (F.col("bugs_after") / F.nullif(F.col("reviews_after"), F.lit(0))).alias("bug_share_after"))


LANGUAGE_COVERAGE_SQL = f"""
WITH clean AS ({CLEAN_REVIEWS_SQL}), cat AS ({CLASSIFY_CATEGORY_SQL}),
k AS (SELECT lower(regexp_replace(c.language, '^\\s+|\\s+$', '', 'g')) AS l, cat.category
      FROM clean c JOIN cat ON cat.ingest_seq = c.ingest_seq)
SELECT CASE WHEN l IS NULL OR l = '' THEN 'unknown' ELSE l END AS language,
       CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE category <> 'other') AS BIGINT) AS matched,
       count(*) FILTER (WHERE category <> 'other') / count(*) AS matched_share
FROM k GROUP BY 1
"""
