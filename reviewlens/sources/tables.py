"""Loading the feed and reference tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables a deployment provides, one Parquet file or folder each.
TABLES = ["raw_reviews", "model_replies", "review_labels", "apps",
          "app_releases", "lexicon_terms", "label_runs"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return load_table(self.spark, self.dir, name)
        raise AttributeError(name)
