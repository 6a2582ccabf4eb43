"""Review samples for human audit, and topic clusters for discovery."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written


def audit_sample_per_category(ruled: DataFrame, per_category: int = 20,
                              seed: int = 7) -> DataFrame:
    """A uniform sample of up to ``per_category`` reviews per category.

    Each row gets a seeded pseudo-random key (a hash of the seed and its
    feed position, so retries and reruns draw the same rows); the rows with
    the smallest keys in each category form the sample.  ``row_number() <=
    k`` lets Spark keep only k rows per category in every task before the
    shuffle, so a large category costs no more than a small one."""
    key = F.xxhash64(F.lit(seed), F.col("ingest_seq"))
    w = Window.partitionBy("category").orderBy(key, F.col("ingest_seq"))
    return (ruled.select("category", "ingest_seq", "review_id", "review_text")
            .withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") <= per_category).drop("_n"))


@dataclass
class TopicModel:
    model: PipelineModel
    assignments: DataFrame
    topics: DataFrame


def review_topic_clusters(clean: DataFrame, k: int = 12, features: int = 1 << 14,
                          top_terms: int = 8, seed: int = 11) -> TopicModel:
    """Cluster cleaned review texts by TF-IDF with k-means.

    Every word counts: words are hashed into ``features`` positions, so the
    model keeps its size however many words there are.  Returns each review's
    cluster and, per cluster, its size and most telling terms: those with the
    most reviews in it, weighted by their rarity in all reviews."""
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="review_text", outputCol="_w", pattern=r"[^\p{L}]+",
                       toLowercase=True, minTokenLength=3),
        StopWordsRemover(inputCol="_w", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="_tf", numFeatures=features),
        IDF(inputCol="_tf", outputCol="_idf"),
        Normalizer(inputCol="_idf", outputCol="features"),
        KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="cluster"),
    ])
    docs = written(clean.select("ingest_seq", "review_id", "review_text"), "topic-texts")
    model = pipe.fit(docs)
    assigned = written(model.transform(docs).select("ingest_seq", "review_id", "cluster", "terms"), "topics")
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("reviews"))
    counts = (assigned.select("cluster", F.explode(F.array_distinct("terms")).alias("term"))
              .groupBy("cluster", "term").agg(F.count(F.lit(1)).alias("n")))
    everywhere = F.sum("n").over(Window.partitionBy("term"))
    weighed = counts.withColumn("weight", F.col("n") * F.log(F.lit(docs.count() + 1) / everywhere))
    best = Window.partitionBy("cluster").orderBy(F.desc("weight"), "term")
    terms = (weighed.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= top_terms)
             .groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("_n", "term"))).alias("t"))
             .select("cluster", F.col("t.term").alias("top_terms")))
    topics = sizes.join(terms, "cluster", "left").withColumn("top_terms", F.coalesce("top_terms", F.array().cast("array<string>")))
    return TopicModel(model, assigned.drop("terms"), topics)
