"""Text classifiers trained on human labels with Spark ML.

Features are hashed word and word-pair counts weighted by IDF (no driver-side
vocabulary), plus the keyword-rule category and, for urgency, the coerced
rating and votes.  The model is multinomial logistic regression, trained
with distributed gradient aggregation.  Examples whose review's earliest
feed position is divisible by 5 are held out: never used to fit or tune,
only to report accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, NGram, OneHotEncoder,
                                RegexTokenizer, StringIndexer, VectorAssembler)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import CATEGORIES, Lexicon
from ..functions.scoring import URGENCY_LEVELS, coerce_rating, coerce_votes
from .labels import gold_label_consensus

HOLDOUT_MODULUS = 5
NUM_FEATURES = 1 << 14


@dataclass
class TrainedClassifier:
    model: PipelineModel
    predictions: DataFrame
    holdout_accuracy: float | None
    holdout_examples: int
    high_recall: float | None = None
    model_path: str | None = None


def _text_stages(text_col: str) -> list:
    return [
        RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True, minTokenLength=1),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        HashingTF(inputCol="_words", outputCol="_tf1", numFeatures=NUM_FEATURES),
        HashingTF(inputCol="_pairs", outputCol="_tf2", numFeatures=NUM_FEATURES),
        IDF(inputCol="_tf1", outputCol="_idf1", minDocFreq=1),
        IDF(inputCol="_tf2", outputCol="_idf2", minDocFreq=1),
    ]


def examples(clean: DataFrame, labels: DataFrame, target: str, allowed: list[str]) -> DataFrame:
    """Consensus labels joined to each review's earliest cleaned row."""
    first = clean.groupBy("review_id").agg(F.min_by(
        F.struct("ingest_seq", "review_text", "rating", "thumbs_up"),
        F.col("ingest_seq")).alias("r")).select("review_id", "r.*")
    gold = gold_label_consensus(labels).where(F.col(target).isin(allowed)).select(
        "review_id", F.col(target).alias("label_text"))
    ex = gold.join(first, "review_id")
    return ex.withColumn("holdout", (F.col("ingest_seq") % HOLDOUT_MODULUS) == 0)


def _with_features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    df = df.withColumn("_low", F.lower("review_text"))
    return df.withColumn("rule_category", lexicon.category("_low", True)).withColumn(
        "c_rating", coerce_rating("rating")).withColumn(
        "c_votes_log", F.log1p(F.greatest(coerce_votes("thumbs_up"), F.lit(0.0)))).withColumn(
        "high_term", lexicon.has_high_urgency_term("_low", True).cast("double")).withColumn(
        "low_rated_votes", ((F.col("c_rating") <= 2).cast("double")
                            * F.col("c_votes_log")))


def _pipeline(labels: list[str], numeric: list[str]) -> Pipeline:
    stages = _text_stages("review_text")
    stages += [
        StringIndexer(inputCol="rule_category", outputCol="_rule_idx",
                      stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCol="_rule_idx", outputCol="_rule_vec", handleInvalid="keep"),
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=["_idf1", "_idf2", "_rule_vec", *numeric],
                        outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=25, regParam=0.01, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages)


def _fit_predict(clean: DataFrame, labels: DataFrame, lexicon: Lexicon, target: str,
                 allowed: list[str], numeric: list[str], out_col: str,
                 model_path: str | None) -> TrainedClassifier:
    ex = _with_features(examples(clean, labels, target, allowed), lexicon).cache()
    train = ex.where(~F.col("holdout"))
    model = _pipeline(allowed, numeric).fit(train)
    label_idx = next(s for s in model.stages if getattr(s, "getOutputCol", lambda: "")() == "label")
    to_label = IndexToString(inputCol="prediction", outputCol=out_col, labels=label_idx.labels)
    held = ex.where(F.col("holdout"))
    scored_held = to_label.transform(model.transform(held))
    m = scored_held.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(out_col) == F.col("label_text")).cast("double")).alias("acc"),
        F.sum(((F.col("label_text") == "high") & (F.col(out_col) == "high")).cast("int")).alias("tp"),
        F.sum((F.col("label_text") == "high").cast("int")).alias("pos")).first()
    feats = _with_features(clean.select("ingest_seq", "review_id", "review_text", "rating",
                                        "thumbs_up"), lexicon).withColumn(
        "label_text", F.lit(allowed[0]))
    preds = to_label.transform(model.transform(feats)).select(
        "ingest_seq", "review_id", F.coalesce(F.col(out_col), F.lit(allowed[-1])).alias(out_col))
    if model_path:
        model.write().overwrite().save(model_path)
    ex.unpersist()
    recall = (m["tp"] / m["pos"]) if m["pos"] else None
    return TrainedClassifier(model, preds, m["acc"], m["n"], recall, model_path)


def train_category_classifier(clean: DataFrame, labels: DataFrame, lexicon: Lexicon,
                              model_path: str | None = None) -> TrainedClassifier:
    """Category from review text; predictions for every cleaned review."""
    return _fit_predict(clean, labels, lexicon, "category", CATEGORIES, [],
                        "predicted_category", model_path)


def train_urgency_classifier(clean: DataFrame, labels: DataFrame, lexicon: Lexicon,
                             model_path: str | None = None) -> TrainedClassifier:
    """Urgency from text, coerced rating and votes, and urgent keywords."""
    return _fit_predict(clean, labels, lexicon, "urgency", URGENCY_LEVELS,
                        ["c_rating", "c_votes_log", "high_term", "low_rated_votes"],
                        "predicted_urgency", model_path)
