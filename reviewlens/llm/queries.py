"""The corpus operators over the documents and embeddings tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reviewlens.llm import bpe, jaccard, language, line_dedup, mixing, neighbours, quality, repeats, resampling, search, sharding, toxicity


#: Shares of the tokens that each domain of the labels table is to have.
DOMAIN_TARGETS = {"clean": 0.9, "low quality": 0.06, "toxic": 0.04}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """Splits documents for learning and checking, by their id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def sha256(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document has are removed."""
    kept = repeats.without_repeated_passages(table(spark, tables_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", sha256("text").alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return jaccard.near_duplicate_groups(table(spark, tables_dir, "documents"), width=3, percent=90)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(3) == 1
    found = language.with_language(docs.drop("lang"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that three or more documents hold are left in one of them."""
    kept = line_dedup.without_common_lines(table(spark, tables_dir, "documents").select("doc_id", "text"), min_length=20, min_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", sha256("text").alias("kept_sha256"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards with equal numbers of documents."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.balanced_shards(docs, shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document and the text they decode to."""
    coded = bpe.with_tokens(table(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), sha256("decoded").alias("decoded_sha256"))


def neighbour_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"), queries="vec_id % 20 = 0", k=20)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether to keep it."""
    return quality.with_quality_verdict(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labels."""
    held_out, labels = fold(5) == 0, table(spark, tables_dir, "labels")
    scored = toxicity.with_toxicity(table(spark, tables_dir, "documents").select("doc_id", "text"), labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def domains(labels: DataFrame) -> DataFrame:
    """doc_id and domain label of each labelled document."""
    label = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low quality").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", label.alias("label"))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate at which to draw each document so that DOMAIN_TARGETS are met."""
    rated = mixing.with_rates(table(spark, tables_dir, "documents").select("doc_id", "text"), domains(table(spark, tables_dir, "labels")), DOMAIN_TARGETS)
    beliefs = [F.get("belief", F.lit(i)).alias(f"p_{name.replace(' ', '_')}") for i, name in enumerate(sorted(DOMAIN_TARGETS))]
    return rated.select("doc_id", "n_tokens", *beliefs, "rate")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to have the words of the benchmark texts."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    drawn = resampling.resampled(docs, table(spark, tables_dir, "benchmark"), percent=25, min_words=20, seed=7)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark text best, to judge how much of it the corpus holds."""
    return search.best_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=20)
