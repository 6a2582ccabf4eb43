"""Human gold labels: consensus per review and agreement with the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_ws


def normalize_category(c: str = "category"):
    """Trimmed, lower-cased, spaces as underscores: ' Feature request' ->
    'feature_request'."""
    return F.regexp_replace(F.lower(trim_ws(c)), " ", "_")


def normalize_urgency(c: str = "urgency"):
    return F.lower(trim_ws(c))


def _mode_or_null(values):
    """From an array of (n, value) structs: the value with the highest n, or
    null when two values share the highest n."""
    s = F.sort_array(values, asc=False)
    top_n = F.element_at(s, 1)["n"]
    tie = (F.size(s) > 1) & (F.element_at(s, F.least(F.size(s), F.lit(2)))["n"] == top_n)
    return F.when(F.size(s) == 0, F.lit(None).cast("string")).when(
        tie, F.lit(None).cast("string")).otherwise(F.element_at(s, 1)["v"])


def gold_label_consensus(labels: DataFrame) -> DataFrame:
    """One row per labelled review: labelers, majority category and urgency
    (null on a tie), and whether all labelers agree on the category.

    Each labeler's latest say counts (later labeled_at, then larger
    label_id).  Groups are per review, bounded by its labelers."""
    latest = labels.groupBy("review_id", "labeler").agg(F.max_by(
        F.struct(normalize_category().alias("c"), normalize_urgency().alias("u")),
        F.struct("labeled_at", "label_id")).alias("l")).select(
        "review_id", "labeler", F.col("l.c").alias("c"), F.col("l.u").alias("u"))
    cats = latest.groupBy("review_id", "c").agg(F.count(F.lit(1)).alias("n"))
    urgs = latest.groupBy("review_id", "u").agg(F.count(F.lit(1)).alias("n"))
    cat_pick = cats.groupBy("review_id").agg(
        F.sum("n").alias("labelers"),
        F.count(F.lit(1)).alias("distinct_c"),
        F.collect_list(F.struct("n", F.col("c").alias("v"))).alias("cv"))
    urg_pick = urgs.groupBy("review_id").agg(
        F.collect_list(F.struct("n", F.col("u").alias("v"))).alias("uv"))
    return cat_pick.join(urg_pick, "review_id").select(
        "review_id", F.col("labelers").cast("bigint").alias("labelers"),
        _mode_or_null(F.col("cv")).alias("category"),
        _mode_or_null(F.col("uv")).alias("urgency"),
        (F.col("distinct_c") == 1).alias("unanimous"))


def model_vs_human_agreement(consensus: DataFrame, scored: DataFrame) -> DataFrame:
    """Confusion counts of gold category against the model's analysis
    category, one count per review."""
    model = scored.groupBy("review_id").agg(F.min("category").alias("model_category"))
    gold = consensus.where(F.col("category").isNotNull()).select(
        "review_id", F.col("category").alias("gold_category"))
    return gold.join(model, "review_id").groupBy("gold_category", "model_category").agg(
        F.count(F.lit(1)).alias("reviews"))


# -- DuckDB statement of what the consensus query returns (used as a test oracle) --

GOLD_LABEL_CONSENSUS_SQL = """
WITH n AS (
  SELECT review_id, labeler, label_id, labeled_at,
    replace(lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')), ' ', '_') AS c,
    lower(regexp_replace(urgency, '^\\s+|\\s+$', '', 'g')) AS u
  FROM review_labels),
l AS (SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY review_id, labeler ORDER BY labeled_at DESC, label_id DESC) AS rn FROM n)
      WHERE rn = 1),
cc AS (SELECT review_id, c, count(*) AS k FROM l GROUP BY ALL),
uc AS (SELECT review_id, u, count(*) AS k FROM l GROUP BY ALL),
cm AS (SELECT review_id, max(k) AS mk, count(*) AS nd, sum(k) AS labelers FROM cc GROUP BY ALL),
um AS (SELECT review_id, max(k) AS mk FROM uc GROUP BY ALL),
cp AS (SELECT cc.review_id, CASE WHEN count(*) = 1 THEN min(cc.c) END AS category
       FROM cc JOIN cm ON cm.review_id = cc.review_id AND cc.k = cm.mk GROUP BY ALL),
up AS (SELECT uc.review_id, CASE WHEN count(*) = 1 THEN min(uc.u) END AS urgency
       FROM uc JOIN um ON um.review_id = uc.review_id AND uc.k = um.mk GROUP BY ALL)
SELECT cm.review_id, CAST(cm.labelers AS BIGINT) AS labelers, cp.category, up.urgency,
       cm.nd = 1 AS unanimous
FROM cm JOIN cp ON cp.review_id = cm.review_id JOIN up ON up.review_id = cm.review_id
"""
