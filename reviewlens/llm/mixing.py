"""Rates at which to draw documents so that domains get target shares of the tokens."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from reviewlens.llm.exchange import Batches
from reviewlens.llm.lexicon import Adam, Lexicon, labelled_sample
from reviewlens.llm.texts import LOWER_CODES, slices
from reviewlens.session import written

NEW = ["n_tokens", "belief", "rate"]
TEXTS_AT_ONCE = 128


@dataclass
class Classifier:
    """Logistic regression on the mean of word weights."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, texts: list[str], labels: np.ndarray, shares: np.ndarray, rounds: int = 150) -> Classifier:
        """shares: of each label outside the sample, which need not have them."""
        lexicon, places = Lexicon.learn(texts, 50_000, share=0.001)
        sizes = np.array([len(p) for p in places])
        p = {"weights": np.zeros((len(lexicon.hashes) + 1, len(shares))), "bias": np.zeros(len(shares))}
        truth = np.eye(len(shares))[labels]
        importance = (1 / np.maximum(1, np.bincount(labels, minlength=len(shares))))[labels] / len(shares)
        # Texts take turns, so that memory holds the weights of a few at a time.
        parts = [(slice(i, i + TEXTS_AT_ONCE), np.concatenate(places[i : i + TEXTS_AT_ONCE]).astype(np.int32)) for i in range(0, len(places), TEXTS_AT_ONCE)]
        del places
        adam = Adam(p, 0.3)
        for _ in range(rounds):
            change = {"weights": 1e-7 * p["weights"], "bias": np.zeros(len(shares))}
            for own, flat in parts:
                slope = (softmax(means(p["weights"][flat], sizes[own]) + p["bias"]) - truth[own]) * importance[own, None]
                spread = np.repeat(slope / np.maximum(sizes[own], 1)[:, None], sizes[own], axis=0)
                for k in range(len(shares)):
                    change["weights"][:, k] += np.bincount(flat, spread[:, k], len(p["weights"]))
                change["bias"] += slope.sum(0)
            adam.step(change)
        return cls(lexicon, p["weights"].astype(np.float32), p["bias"] + np.log(np.maximum(shares, 1e-9)) - np.log(1 / len(shares)))

    def belief(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return softmax(means(self.weights[self.lexicon.places(hashes)], sizes) + self.bias)


def means(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mean of each run of values; 0 for an empty run."""
    out = np.zeros((len(sizes), values.shape[1]))
    some = sizes > 0
    if some.any():
        out[some] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[some], axis=0, dtype=np.float64) / sizes[some, None]
    return out


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def rate(steps: list[list[float]], most: float | None) -> Column:
    """Rate of a document after the steps so far, from 1 on, kept at 0 or more after each."""
    out = F.lit(1.0)
    if steps:
        each = F.array(*[F.array(*map(F.lit, s)) for s in steps])
        lowered = lambda r, s: r - F.aggregate(F.zip_with("belief", s, lambda p, g: p * g), F.lit(0.0), lambda a, x: a + x)
        bounded = (lambda x: F.greatest(F.lit(0.0), x)) if most is None else (lambda x: F.least(F.lit(float(most)), F.greatest(F.lit(0.0), x)))
        out = F.aggregate(each, out, lambda r, s: bounded(lowered(r, s)))
    return out


def fitted_steps(beliefs: DataFrame, targets: list[float], budget: float | None, most: float | None) -> list[list[float]]:
    """Steps of projected gradient descent that bring expected domain tokens to targets.

    beliefs has n_tokens and belief.  The loss is the squared gap between the
    expected and the target tokens of all domains, measured so that domains
    that are hard to tell apart don't slow it down.  Each round is one
    sum over all documents; only the gap, one number for each domain, comes back.
    """
    n, total = len(targets), F.sum("n_tokens").cast("double")
    cross = [F.sum(F.col("n_tokens") * F.col("belief")[i] * F.col("belief")[j]) for i in range(n) for j in range(n)]
    whole, *products = beliefs.agg(total, *cross).first()
    if not whole:
        return []
    inverse = np.linalg.pinv(np.array(products).reshape(n, n) / whole, rcond=1e-6)
    sums = lambda steps: np.array(beliefs.withColumn("rate", rate(steps, most)).agg(*[F.sum(F.col("n_tokens") * F.col("rate") * F.col("belief")[i]) for i in range(n)]).first()) / whole
    drawn, shares = sums([]), np.array(targets) / sum(targets)
    wanted = shares * (budget if budget is not None else min(d / s for d, s in zip(drawn, shares) if s > 0))
    steps, gap, before = [], drawn - wanted, np.inf
    while 1e-5 < (size := np.abs(gap).max()) < 0.98 * before:
        before = size
        steps.append((inverse @ gap).tolist())
        gap = sums(steps) - wanted
    return steps


def with_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], budget: float | None = None, most: float | None = None, per_label: int = 1500, characters: int = 6000) -> DataFrame:
    """Columns of docs with n_tokens (words), belief and rate, which replace columns of these names.

    Soft-membership mixing: a classifier trained on per_label documents of each
    domain (labels: doc_id, label) gives each document its belief in every
    domain, in the order of the sorted names of targets.  Rates, 0 or more and
    most at most, are then fitted so that the expected tokens of the domains,
    each document counted by its beliefs, have the target shares.  budget is
    the expected total as a share of all tokens; without it, it is the largest
    that repeats no domain.

    Null and empty texts have no tokens and the beliefs of the labels' shares.
    Targets without any labelled document can't be told apart and get no belief.
    """
    spark, names, own = docs.sparkSession, sorted(targets), [c for c in docs.columns if c not in NEW]
    labels = labels.where(F.col("label").isin(names)).select("doc_id", "label")
    texts, marks = labelled_sample(docs, labels, per_label, characters)
    counts = dict(map(tuple, labels.groupBy("label").count().collect()))
    shares = np.array([counts.get(name, 0) if name in marks else 0 for name in names], float)
    if not marks:
        return docs.select(*own, F.lit(0).cast("long").alias("n_tokens"), F.array().cast("array<double>").alias("belief"), F.lit(1.0).alias("rate"))
    model = spark.sparkContext.broadcast(Classifier.train(texts, np.array([names.index(m) for m in marks]), shares / shares.sum()))  # as large as its lexicon

    def judged(batches: Batches) -> Batches:
        for batch in batches:
            for part in slices(batch["text"], LOWER_CODES):
                sizes = np.diff(part.first)
                belief = model.value.belief(part.hashes, sizes)
                rows = batch.slice(part.rows.start, part.rows.stop - part.rows.start)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(belief) + 1, dtype=np.int32) * len(names)), pa.array(belief.ravel()))
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in own), pa.array(sizes.astype(np.int64)), lists], names=[*own, *NEW[:2]])

    schema = StructType([*(docs.schema[c] for c in own), StructField("n_tokens", LongType()), StructField("belief", ArrayType(DoubleType()))])
    believed = docs.select(*own).mapInArrow(judged, schema)
    steps = fitted_steps(written(believed.select("n_tokens", "belief"), "domain-beliefs"), [targets[n] for n in names], budget, most)
    return believed.withColumn("rate", rate(steps, most))


def drawn(rated: DataFrame) -> DataFrame:
    """Rows of with_rates as often as their rate says; a hash of the id decides about the fraction."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(F.col("rate") + chance).cast("int")
    return rated.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).drop("copy", *NEW)
