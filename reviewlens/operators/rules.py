"""Offline labelling: keyword categories, urgency, floors, tags and
first-sentence summaries, as column transforms over cleaned reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import Lexicon
from ..functions.scoring import coerce_rating, coerce_votes, priority_score, urgency_floor
from ..functions.text import first_sentence
from .cleaning import CLEAN_REVIEWS_SQL as _CLEAN

SCORED_COLUMNS = ["ingest_seq", "review_id", "category", "urgency", "summary", "tags",
                  "rating", "thumbs_up", "priority_score"]


LOW = "_low"


def with_lowered(df: DataFrame, text: str = "review_text") -> DataFrame:
    """Adds the lower-cased text once, in its own projection, for the
    keyword rules to share."""
    return df.withColumn(LOW, F.lower(F.col(text)))


def classify_category(clean: DataFrame, lexicon: Lexicon) -> DataFrame:
    return with_lowered(clean).select("ingest_seq", "review_id",
                                      lexicon.category(LOW, True).alias("category"))


def classify_urgency(clean: DataFrame, lexicon: Lexicon) -> DataFrame:
    cat = lexicon.category(LOW, True)
    return (with_lowered(clean).select("ingest_seq", "review_id", LOW, cat.alias("category"))
            .select("ingest_seq", "review_id", "category",
                    lexicon.urgency(LOW, F.col("category"), True).alias("urgency")))


def coerce_signals(payload: DataFrame) -> DataFrame:
    """Raw rating and vote text as numbers, defaults 3 and 0."""
    return payload.select("ingest_seq", "review_id",
                          coerce_rating("rating").alias("rating"),
                          coerce_votes("thumbs_up").alias("thumbs_up"))


def apply_urgency_floor(clean: DataFrame, lexicon: Lexicon) -> DataFrame:
    base = with_lowered(clean).select(
        "ingest_seq", LOW, lexicon.category(LOW, True).alias("category"),
        coerce_rating("rating").alias("rating"), coerce_votes("thumbs_up").alias("thumbs_up"))
    return (base.select(
        "ingest_seq", lexicon.urgency(LOW, F.col("category"), True).alias("urgency_before"),
        "rating", "thumbs_up")
        .withColumn("urgency", urgency_floor("urgency_before", "rating", "thumbs_up")))


def extract_tags(clean: DataFrame, lexicon: Lexicon) -> DataFrame:
    return with_lowered(clean).select("ingest_seq", "review_id",
                                      lexicon.tags(LOW, True).alias("tags"))


def summarize_reviews(clean: DataFrame) -> DataFrame:
    return clean.select("ingest_seq", "review_id",
                        first_sentence("review_text").alias("summary"))


def rule_label(clean: DataFrame, lexicon: Lexicon, keep: list[str] | None = None) -> DataFrame:
    """Label and score cleaned reviews with the keyword rules.

    Pure projection: no shuffle, so it pipelines with whatever produced
    ``clean``.  ``keep`` names extra input columns to carry along."""
    keep = keep or []
    extra = [k for k in keep if k not in ("ingest_seq", "review_id", "review_text")]
    stage1 = with_lowered(clean).select(
        "ingest_seq", "review_id", "review_text", LOW, *extra,
        lexicon.category(LOW, True).alias("category"),
        coerce_rating("rating").alias("rating"),
        coerce_votes("thumbs_up").alias("thumbs_up"))
    stage2 = stage1.select(
        "ingest_seq", "review_id", *keep, "category",
        urgency_floor(lexicon.urgency(LOW, F.col("category"), True),
                      "rating", "thumbs_up").alias("urgency"),
        first_sentence("review_text").alias("summary"),
        lexicon.tags(LOW, True).alias("tags"),
        "rating", "thumbs_up")
    return stage2.select(
        *SCORED_COLUMNS[:-1],
        priority_score("urgency", "rating", "thumbs_up").alias("priority_score"), *keep)


# -- DuckDB statements of what the rule queries return (used as test oracles) --

_NUMBER = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _coerce_sql(c: str, default: float) -> str:
    return (f"coalesce(CASE WHEN regexp_matches({c}, '{_NUMBER}') THEN "
            f"TRY_CAST(regexp_extract({c}, '{_NUMBER}', 1) AS DOUBLE) END, {default})")



COERCE_SIGNALS_SQL = f"""
SELECT ingest_seq, review_id, {_coerce_sql('rating', 3.0)} AS rating,
       {_coerce_sql('thumbs_up', 0.0)} AS thumbs_up
FROM ({_CLEAN})
"""

_TERMS = """
SELECT signal, term,
  coalesce(precedence, CASE category WHEN 'bug' THEN 1 WHEN 'payment' THEN 2 WHEN 'ads' THEN 3
    WHEN 'performance' THEN 4 WHEN 'feature_request' THEN 5 WHEN 'praise' THEN 6
    WHEN 'complaint' THEN 7 END) AS precedence, category
FROM lexicon_terms WHERE term IS NOT NULL AND term <> ''
"""

_PATTERNS = f"""
SELECT signal, precedence,
       '(^|[^\\p{{L}}])(' || string_agg(regexp_escape(lower(term)), '|') || ')([^\\p{{L}}]|$)' AS pat
FROM ({_TERMS}) WHERE signal <> 'category' OR precedence IS NOT NULL
GROUP BY signal, precedence
"""

_CATEGORY_NAMES = f"""
SELECT precedence, coalesce(min(category), CASE precedence WHEN 1 THEN 'bug' WHEN 2 THEN 'payment'
  WHEN 3 THEN 'ads' WHEN 4 THEN 'performance' WHEN 5 THEN 'feature_request' WHEN 6 THEN 'praise'
  WHEN 7 THEN 'complaint' END) AS category
FROM ({_TERMS}) WHERE signal = 'category' AND precedence IS NOT NULL GROUP BY precedence
"""

CLASSIFY_CATEGORY_SQL = f"""
WITH clean AS ({_CLEAN}), pats AS ({_PATTERNS}),
hits AS (
  SELECT c.ingest_seq, min(p.precedence) AS p
  FROM clean c JOIN pats p
    ON p.signal = 'category' AND regexp_matches(lower(c.review_text), p.pat)
  GROUP BY c.ingest_seq),
cats AS ({_CATEGORY_NAMES})
SELECT c.ingest_seq, c.review_id, coalesce(cats.category, 'other') AS category
FROM clean c LEFT JOIN hits h ON h.ingest_seq = c.ingest_seq
LEFT JOIN cats ON cats.precedence = h.p
"""

CLASSIFY_URGENCY_SQL = f"""
WITH cat AS ({CLASSIFY_CATEGORY_SQL}),
clean AS ({_CLEAN}), pats AS ({_PATTERNS}),
high AS (
  SELECT DISTINCT c.ingest_seq FROM clean c JOIN pats p
    ON p.signal = 'high_urgency' AND regexp_matches(lower(c.review_text), p.pat))
SELECT cat.ingest_seq, cat.review_id, cat.category,
  CASE WHEN high.ingest_seq IS NOT NULL THEN 'high'
       WHEN cat.category IN ('bug', 'payment', 'ads', 'performance', 'complaint') THEN 'medium'
       ELSE 'low' END AS urgency
FROM cat LEFT JOIN high ON high.ingest_seq = cat.ingest_seq
"""

APPLY_URGENCY_FLOOR_SQL = f"""
WITH u AS ({CLASSIFY_URGENCY_SQL}), s AS ({COERCE_SIGNALS_SQL})
SELECT u.ingest_seq, u.urgency AS urgency_before, s.rating, s.thumbs_up,
  CASE WHEN s.rating <= 2 AND s.thumbs_up >= 50 THEN 'high'
       WHEN s.rating <= 2 AND s.thumbs_up >= 10 AND u.urgency = 'low' THEN 'medium'
       ELSE u.urgency END AS urgency
FROM u JOIN s ON s.ingest_seq = u.ingest_seq
"""
