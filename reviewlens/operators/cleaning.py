"""Cleaning the review feed: column checks, missing text, exact-text dedupe.

Feed order is carried by ``ingest_seq`` (unique, smaller = read earlier), so
"first occurrence" never depends on file order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_missing, text_key

# Columns the labelling and scoring steps read.
REQUIRED_COLUMNS = ["review_text", "review_id", "rating", "thumbs_up"]
PAYLOAD_COLUMNS = ["ingest_seq", "review_id", "review_text", "rating", "thumbs_up"]


class MissingColumnsError(ValueError):
    """The review table lacks columns a run needs."""


def require_columns(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Return ``df`` unchanged, or fail naming every required column absent.

    Runs on the schema only, so it fails before any job is started."""
    required = REQUIRED_COLUMNS if required is None else required
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(
            "review table is missing required column(s): " + ", ".join(missing))
    return df


def drop_missing_text(df: DataFrame) -> DataFrame:
    """Rows whose text is present; white-space-only text stays."""
    return df.where(~is_missing("review_text"))


def first_row_per_key(df: DataFrame, key: str | list[str], order: str = "ingest_seq") -> DataFrame:
    """For each key, the whole row with the smallest ``order`` value.

    ``row_number() == 1`` over the key lets Spark plan a partial
    WindowGroupLimit before the shuffle and a final one after it: every map
    task keeps one row per key, so a hot key (one text holding a third of the
    feed) costs one row per task, not a third of the data in one task.
    Measured about 30% faster than a ``min_by`` over a struct of the row,
    and it leaves unused columns prunable."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def dedupe_by_text(df: DataFrame) -> DataFrame:
    """Earliest row of each exact text; all missing spellings count as one
    value.  Texts compare exactly: no trimming, case folding or merging."""
    keyed = df.withColumn(
        "_text_key",
        F.when(is_missing("review_text"), F.lit(None).cast("string")).otherwise(F.col("review_text")),
    )
    return first_row_per_key(keyed, "_text_key").drop("_text_key").select(*df.columns)


def load_clean_reviews(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Required columns present, text present, earliest row of each text.

    ``columns`` names the columns the caller needs (``ingest_seq`` and
    ``review_text`` are always kept).  They are projected before the dedupe,
    so the scan reads and the shuffle moves only those."""
    raw = require_columns(raw)
    if columns is not None:
        keep = list(dict.fromkeys(["ingest_seq", "review_text", *columns]))
        raw = raw.select(*[c for c in raw.columns if c in keep])
    return first_row_per_key(drop_missing_text(raw), "review_text").select(*raw.columns)


def cleaning_counts(raw: DataFrame) -> DataFrame:
    """rows_in, rows_with_text and rows_out (distinct texts) in one pass.

    Texts are counted by their hash, so no text is shuffled."""
    has_text = ~is_missing("review_text")
    return raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(has_text, F.lit(1))).alias("rows_with_text"),
        F.count_distinct(*[F.when(has_text, h) for h in text_key()]).alias("rows_out"),
    )


def project_payload(clean: DataFrame) -> DataFrame:
    """The four fields sent for labelling, plus the feed position, raw."""
    return clean.select(*PAYLOAD_COLUMNS)


# -- DuckDB statements of what the cleaning queries return (used as test oracles) --

_PRESENT = ("review_text IS NOT NULL AND review_text NOT IN ('', '#N/A', '#N/A N/A', "
            "'#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', "
            "'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')")

DROP_MISSING_TEXT_SQL = f"SELECT * FROM raw_reviews WHERE {_PRESENT}"

CLEAN_REVIEWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_text ORDER BY ingest_seq) AS rn
  FROM raw_reviews WHERE {_PRESENT})
WHERE rn = 1
"""

DEDUPE_BY_TEXT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY CASE WHEN {_PRESENT} THEN review_text END ORDER BY ingest_seq) AS rn
  FROM raw_reviews)
WHERE rn = 1
"""

CLEANING_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE {_PRESENT}) AS BIGINT) AS rows_with_text,
       CAST(count(DISTINCT CASE WHEN {_PRESENT} THEN review_text END) AS BIGINT) AS rows_out
FROM raw_reviews
"""

PROJECT_PAYLOAD_SQL = f"""
SELECT ingest_seq, review_id, review_text, rating, thumbs_up FROM ({CLEAN_REVIEWS_SQL})
"""

HEAD_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ingest_seq) AS INTEGER) AS position, *
FROM ({PROJECT_PAYLOAD_SQL}) ORDER BY ingest_seq LIMIT 5
"""
