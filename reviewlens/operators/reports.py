"""Reports over a scored results table (columns of ``SCORED_COLUMNS``):
counts, totals, the urgency-by-category matrix, top-k lists and tag
statistics.  Every report is one or two small aggregations; top-k lists use
``TakeOrderedAndProject`` or a per-group limit applied before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scoring import URGENCY_LEVELS

TOP_URGENT_COLUMNS = ["ingest_seq", "review_id", "category", "urgency", "rating",
                      "thumbs_up", "priority_score", "summary"]
# Digest summaries are cut to this many characters, then always get '...'.
DIGEST_SUMMARY_CHARS = 60


def category_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("category").agg(F.count(F.lit(1)).alias("reviews"))


def urgency_counts(scored: DataFrame) -> DataFrame:
    return scored.groupBy("urgency").agg(F.count(F.lit(1)).alias("reviews"))


def _levels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(u, i + 1) for i, u in enumerate(URGENCY_LEVELS)], "urgency string, level_order int")


def urgency_distribution(scored: DataFrame) -> DataFrame:
    """Exactly high, medium, low with zero for absent levels; other labels
    are left out.  The three-row level table is a constant, so the join is a
    broadcast of three rows onto the aggregated counts."""
    counts = (scored.where(F.col("urgency").isin(URGENCY_LEVELS))
              .groupBy("urgency").agg(F.count(F.lit(1)).alias("reviews")))
    return (_levels(scored.sparkSession).join(counts, "urgency", "left")
            .select("urgency", "level_order",
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews")))


def priority_by_category(scored: DataFrame) -> DataFrame:
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("priority_score").alias("total_priority"))


def urgency_category_matrix(scored: DataFrame) -> DataFrame:
    """Counts per urgency level x observed category, zero-filled, long form.

    One aggregation gives the observed (urgency, category) cells, including
    categories seen only with unknown urgencies; the grid is the distinct
    categories times the three levels (a constant array exploded, not a
    join), then the cell counts are looked up with one more aggregation."""
    cells = scored.groupBy("category", "urgency").agg(F.count(F.lit(1)).alias("n"))
    levels = F.array(*[F.lit(u) for u in URGENCY_LEVELS])
    per_cat = cells.groupBy("category").agg(
        F.map_from_entries(F.collect_list(
            F.when(F.col("urgency").isin(URGENCY_LEVELS), F.struct("urgency", "n")))).alias("m"))
    return per_cat.select(
        F.explode(levels).alias("urgency"), "category", "m").select(
        "urgency", "category",
        F.coalesce(F.element_at("m", F.col("urgency")), F.lit(0)).cast("bigint").alias("reviews"))


def ranked_top(scored: DataFrame, k: int, columns: list[str]) -> DataFrame:
    """The k highest scores, earlier feed position first on ties, with rank.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own k best and only k rows per task reach the final merge."""
    order = [F.col("priority_score").desc_nulls_last(), F.col("ingest_seq").asc()]
    top = scored.select(*columns).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def top_urgent(scored: DataFrame, k: int = 10) -> DataFrame:
    return ranked_top(scored, k, TOP_URGENT_COLUMNS)


def top_preview(scored: DataFrame, k: int = 3) -> DataFrame:
    return ranked_top(scored, k, ["ingest_seq", "review_id", "priority_score", "urgency",
                                  "summary"]).drop("ingest_seq")


def head_preview(payload: DataFrame, k: int = 5) -> DataFrame:
    top = payload.orderBy("ingest_seq").limit(k)
    return top.select(F.row_number().over(Window.orderBy("ingest_seq")).cast("int")
                      .alias("position"), *payload.columns)


def escalation_digest(scored: DataFrame, k: int = 10) -> DataFrame:
    top = top_urgent(scored, k)
    return top.select(
        "rank", "category", "urgency", "priority_score",
        F.concat(F.substring("summary", 1, DIGEST_SUMMARY_CHARS), F.lit("...")).alias("summary_short"))


def top_per_group(df: DataFrame, group: str, k: int, columns: list[str]) -> DataFrame:
    """k highest scores per group with rank.  ``row_number() <= k`` lets
    Spark insert a partial per-group limit before the shuffle, so a hot
    group sends at most k rows per task."""
    w = Window.partitionBy(group).orderBy(F.col("priority_score").desc_nulls_last(),
                                          F.col("ingest_seq").asc())
    return (df.select(group, *columns).withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select(group, "rank", *columns))


def top_urgent_per_app(scored_with_app: DataFrame, k: int = 5) -> DataFrame:
    return top_per_group(scored_with_app, "app_id", k,
                         ["ingest_seq", "review_id", "category", "urgency", "priority_score"])


def score_histogram(scored: DataFrame, width: int = 10) -> DataFrame:
    bucket = (F.floor(F.col("priority_score") / F.lit(width)) * F.lit(width)).cast("bigint")
    return scored.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("reviews"))


def _distinct_tags(scored: DataFrame, *keep: str) -> DataFrame:
    """One row per distinct tag of each row.  ``explode_outer`` plus a null
    filter on its output, because a plain ``explode`` makes Spark infer a
    ``size(tags) > 0`` filter and push it below the joins into the reply
    parsing, which then runs twice."""
    return (scored.select(*keep, F.explode_outer(F.array_distinct("tags")).alias("tag"))
            .where(F.col("tag").isNotNull()))


def tag_frequency(scored: DataFrame) -> DataFrame:
    return _distinct_tags(scored).groupBy("tag").agg(F.count(F.lit(1)).alias("reviews"))


def top_tags_per_category(scored: DataFrame, k: int = 5) -> DataFrame:
    counts = (_distinct_tags(scored, "category").groupBy("category", "tag")
              .agg(F.count(F.lit(1)).alias("reviews")))
    w = Window.partitionBy("category").orderBy(F.col("reviews").desc(), F.col("tag").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("category", "rank", "tag", "reviews"))


def tag_cooccurrence(scored: DataFrame) -> DataFrame:
    """Rows per unordered pair of distinct tags on the same review.

    Pairs are formed inside each row's own (small) tag set by exploding it
    twice (``explode_outer``, see ``_distinct_tags``); rows are never paired
    with each other."""
    tags = scored.select(
        F.array_sort(F.array_distinct(F.filter("tags", lambda x: x.isNotNull()))).alias("t"))
    firsts = (tags.select("t", F.explode_outer("t").alias("tag_a"))
              .where(F.col("tag_a").isNotNull()))
    pairs = (firsts.select("tag_a", F.explode_outer(F.filter("t", lambda x: x > F.col("tag_a")))
                           .alias("tag_b"))
             .where(F.col("tag_b").isNotNull()))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("reviews"))
