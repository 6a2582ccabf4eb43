"""Makes a training corpus of token ids from the documents table.

Each stage works on all that the one before it kept and is written before the
next begins, so a lost executor costs one stage at most.  Tables may be empty,
texts null or empty, rows repeated, and columns may have any names: the values
of columns that a stage does not set stay as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reviewlens.llm import bpe, jaccard, language, line_dedup, mixing, queries
from reviewlens.session import written


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and lang, and all other values in one column, out of the way of those that operators add."""
    return docs.select("doc_id", "text", "lang", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))


def unpacked(docs: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The columns that packed put away, with new values for some."""
    new.setdefault("text", F.col("text"))
    return docs.select(*[new.get(c, F.col("document")[c]).alias(c) for c in columns])


def name_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sets lang; documents without a language, or with a doubtful one, go.

    Null and empty texts have no language.  Without any labelled document, no
    language is known and all go.
    """
    found = language.with_language(packed(docs), docs.select("doc_id", "text", "lang"))
    found = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= 0.5))
    return unpacked(found, docs.columns, lang=F.col("lang_pred"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that three or more documents hold are left in one of them; n_chars follows."""
    kept = line_dedup.without_common_lines(packed(docs))
    return unpacked(kept, docs.columns, n_chars=F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document stays of each group that shares 80 % of its five-word shingles, and one row of each doc_id."""
    return jaccard.one_of_each_group(docs, width=5, percent=80)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Toxic and low-quality documents are thinned out towards their share of tokens; none is repeated.

    Documents that are clean more likely than not all stay, and all do without
    labels.
    """
    labels = queries.domains(queries.table(spark, tables_dir, "labels"))
    rated = mixing.with_rates(packed(docs), labels, queries.DOMAIN_TARGETS, budget=1.0, most=1)
    clean = F.coalesce(F.get("belief", F.lit(sorted(queries.DOMAIN_TARGETS).index("clean"))) > 0.5, F.lit(True))
    return unpacked(mixing.drawn(rated.withColumn("rate", F.when(clean, 1.0).otherwise(F.col("rate")))), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.with_tokens(docs.select("doc_id", "text"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", name_language),
    ("common lines", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("domain mixing", mix_domains),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
