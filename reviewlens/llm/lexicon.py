"""Bounded samples of labelled texts and the words that set their labels apart."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from reviewlens.llm.texts import LOWER_CODES, slices


def stretch(text: str, characters: int) -> Column:
    """So many characters of a text, from a place that its hash decides."""
    start = F.pmod(F.xxhash64(text), F.greatest(F.char_length(text) - characters, F.lit(0)) + 1) + 1
    return F.substr(text, start.cast("int"), F.lit(characters))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, characters: int) -> tuple[list[str], list]:
    """Texts and labels of up to per_label documents of each label, chosen by hash.

    labels has doc_id and label.  Only the chosen ids, a bounded number, are
    sent to the tasks that read texts.
    """
    turn = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labels.where("label is not null").join(docs.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= per_label).drop("turn")
    rows = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("doc_id", stretch("text", characters).alias("text"), "label")
    held = sorted(rows.collect())
    return [r.text for r in held], [r.label for r in held]


@dataclass
class Lexicon:
    """Words of the sample, as rising hashes; place 0 is any other word."""

    hashes: np.ndarray

    @classmethod
    def learn(cls, texts: list[str], size: int, share: float) -> tuple[Lexicon, list[np.ndarray]]:
        """The size words found in most of the texts, and the places of each text's words.

        Words in fewer than three texts or than share of all are left out.
        """
        words = [part.hashes[a:b] for part in slices(pa.array(texts, pa.string()), LOWER_CODES) for a, b in zip(part.first[:-1], part.first[1:])]
        seen, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, words)]), return_counts=True)
        common = np.flatnonzero(counts >= max(3, share * len(texts)))
        lexicon = cls(np.sort(seen[common[np.argsort(-counts[common], kind="stable")[:size]]]))
        return lexicon, [lexicon.places(w) for w in words]

    def places(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, 0)


class Adam:
    """Steps for arrays of parameters that adapt to each one's gradients."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float):
        self.parameters, self.rate, self.turn = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.turn += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            size = np.sqrt(self.square[k] / (1 - 0.99**self.turn)) + 1e-6
            self.parameters[k] -= (self.rate * self.mean[k] / (1 - 0.9**self.turn) / size).astype(self.parameters[k].dtype)
