"""Toxicity scores of whole texts from a small recurrent network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reviewlens.llm.exchange import Batches
from reviewlens.llm.lexicon import Adam, Lexicon, labelled_sample
from reviewlens.llm.texts import LOWER_CODES, Slice, joined, mix, slices

SPAN, STRIDE = 32, 16
HIDDEN, WORD_SIZE, LETTER_SIZE, LETTER_ROWS = 8, 6, 6, 1 << 16
BLOCK = 4096
BATCH = 64
DOUBT = 1  # texts added to each count of a word, so that rare words say little
FORGET = 0.001  # of word and letter vectors in each step


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def letter_groups(part: Slice, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the letter table for each three and six neighbouring letters of each word, and their bounds.

    Words are set between two marks, so beginnings and ends differ from the middle.
    """
    lengths = part.ends[words] - part.starts[words]
    bounds = np.append(0, np.cumsum(lengths))
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - part.starts[words], lengths)
    first, last = np.zeros(len(at), bool), np.zeros(len(at), bool)
    first[bounds[:-1]] = last[bounds[1:] - 1] = True
    codes = LOWER_CODES[part.data]
    before = np.where(first, np.uint64(1), codes[np.maximum(at - 1, 0)])
    after = np.where(last, np.uint64(2), codes[np.minimum(at + 1, len(codes) - 1)])
    three = mix(before * np.uint64(3) + codes[at] * np.uint64(5) + after * np.uint64(7))
    six = three.copy()  # what would reach beyond the word counts as three letters again
    inside = np.flatnonzero(np.arange(len(at) - 3) + 3 < np.repeat(bounds[1:], lengths)[: len(at) - 3]) if len(at) > 3 else np.zeros(0, np.int64)
    six[inside] = joined(three[inside], three[inside + 3])
    both = np.stack([three, six], axis=1).ravel()
    return (both % np.uint64(LETTER_ROWS)).astype(np.int64), 2 * bounds


@dataclass
class Read:
    """Distinct words of a slice, and its windows as rows of word numbers; the last number is the pad."""

    places: np.ndarray
    letters: np.ndarray
    bounds: np.ndarray
    windows: np.ndarray
    owner: np.ndarray

    def only(self, chosen: np.ndarray) -> Read:
        """The chosen windows and their words alone."""
        words, windows = np.unique(np.append(self.windows[chosen], len(self.places)), return_inverse=True)
        words = words[:-1]
        sizes = np.diff(self.bounds)[words]
        bounds = np.append(0, np.cumsum(sizes))
        letters = self.letters[np.arange(bounds[-1]) + np.repeat(self.bounds[words] - bounds[:-1], sizes)]
        return Read(self.places[words], letters, bounds, windows[:-1].reshape(-1, SPAN), self.owner[chosen])


def read(part: Slice, lexicon: Lexicon) -> Read:
    """Windows of SPAN words that begin every STRIDE words; the last one ends with the text."""
    _, example, number = np.unique(part.hashes, return_index=True, return_inverse=True)
    letters, bounds = letter_groups(part, example)
    counts = np.diff(part.first)
    each = np.where(counts > 0, np.maximum(-(-(counts - SPAN) // STRIDE), 0) + 1, 0)
    owner = np.repeat(np.arange(len(counts)), each)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
    starts = part.first[owner] + np.minimum(turn * STRIDE, np.maximum(counts[owner] - SPAN, 0))
    at = starts[:, None] + np.arange(SPAN)
    padded = np.append(number, np.full(SPAN, len(example)))
    windows = np.where(at < part.first[owner + 1][:, None], padded[np.minimum(at, len(padded) - 1)], len(example))
    return Read(lexicon.places(part.hashes[example]), letters, bounds, windows, owner)


class Network:
    """Gated recurrent units in both directions over word and letter vectors, pooled by attention."""

    def __init__(self, words: int):
        dice = np.random.default_rng(11)
        make = lambda *shape, size=0.3: (dice.standard_normal(shape) * size).astype(np.float32)
        self.p = {
            "words": make(words + 1, WORD_SIZE, size=0.1), "letters": make(LETTER_ROWS, LETTER_SIZE, size=0.1),
            "attention": make(2 * HIDDEN), "out": make(2 * HIDDEN), "bias": np.zeros(1, np.float32),
        }
        for way in "fb":
            self.p |= {f"in_{way}": make(WORD_SIZE + LETTER_SIZE, 3 * HIDDEN), f"own_{way}": make(HIDDEN, 3 * HIDDEN), f"add_{way}": np.zeros(3 * HIDDEN, np.float32)}

    def inputs(self, r: Read) -> np.ndarray:
        """A vector for each distinct word, and zeros for the pad."""
        sums = np.add.reduceat(self.p["letters"][r.letters], r.bounds[:-1], axis=0) if len(r.letters) else np.zeros((0, LETTER_SIZE), np.float32)
        own = np.concatenate([self.p["words"][r.places], sums / np.sqrt(np.diff(r.bounds))[:, None].astype(np.float32)], axis=1)
        return np.append(own, np.zeros((1, own.shape[1]), np.float32), axis=0)

    def states(self, gates: np.ndarray, windows: np.ndarray, way: str, steps: list | None = None) -> np.ndarray:
        """State after each word. gates: what each word adds to the gates."""
        own, h = self.p[f"own_{way}"], np.zeros((len(windows), HIDDEN), np.float32)
        out = np.empty((SPAN, len(windows), HIDDEN), np.float32)
        for t in range(SPAN) if way == "f" else range(SPAN - 1, -1, -1):
            given, kept = gates[windows[:, t]], h @ own
            both = sigmoid(given[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])
            reset, stay = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN :] + reset * kept[:, 2 * HIDDEN :])
            if steps is not None:
                steps.append((t, h, kept[:, 2 * HIDDEN :], reset, stay, new))
            h = new + stay * (h - new)
            out[t] = h
        return out

    def scores(self, r: Read, inputs: np.ndarray | None = None) -> np.ndarray:
        """Logit of each window."""
        inputs = self.inputs(r) if inputs is None else inputs
        gates = {way: inputs @ self.p[f"in_{way}"] + self.p[f"add_{way}"] for way in "fb"}
        out = [np.zeros(0, np.float32)]
        for low in range(0, len(r.windows), BLOCK):
            windows = r.windows[low : low + BLOCK]
            both = np.concatenate([self.states(gates[way], windows, way) for way in "fb"], axis=2)
            out.append(self.pooled(both, windows, len(inputs) - 1)[0])
        return np.concatenate(out)

    def pooled(self, both: np.ndarray, windows: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = np.where(windows.T == pad, np.float32(-1e9), both @ self.p["attention"])
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pool = np.einsum("tn,tnh->nh", weight, both)
        return pool @ self.p["out"] + self.p["bias"][0], weight, pool

    def gradients(self, r: Read, labels: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Slope of the weighted log loss over the windows."""
        inputs, windows, p = self.inputs(r), r.windows, self.p
        steps: dict[str, list] = {"f": [], "b": []}
        gates = {way: inputs @ p[f"in_{way}"] + p[f"add_{way}"] for way in "fb"}
        both = np.concatenate([self.states(gates[way], windows, way, steps[way]) for way in "fb"], axis=2)
        logit, weight, pool = self.pooled(both, windows, len(inputs) - 1)
        d = ((sigmoid(logit) - labels) * weights).astype(np.float32)
        g = {"out": pool.T @ d, "bias": d.sum(keepdims=True)}
        d_pool = d[:, None] * p["out"]
        d_weight = weight * (np.einsum("nh,tnh->tn", d_pool, both) - (d_pool * pool).sum(1))
        g["attention"] = np.einsum("tn,tnh->h", d_weight, both)
        d_both = weight[:, :, None] * d_pool + d_weight[:, :, None] * p["attention"]
        d_inputs = np.zeros_like(inputs)
        for way, columns in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            own, d_h = p[f"own_{way}"], np.zeros((len(windows), HIDDEN), np.float32)
            d_gates, g[f"own_{way}"] = np.zeros_like(gates[way]), np.zeros_like(own)
            for t, before, kept, reset, stay, new in reversed(steps[way]):
                d_h = d_h + d_both[t, :, columns]
                d_new = d_h * (1 - stay) * (1 - new * new)
                d_stay = d_h * (before - new) * stay * (1 - stay)
                d_reset = d_new * kept * reset * (1 - reset)
                from_own = np.concatenate([d_reset, d_stay, d_new * reset], axis=1)
                np.add.at(d_gates, windows[:, t], np.concatenate([d_reset, d_stay, d_new], axis=1))
                g[f"own_{way}"] += before.T @ from_own
                d_h = d_h * stay + from_own @ own.T
            g[f"in_{way}"], g[f"add_{way}"] = inputs.T @ d_gates, d_gates.sum(0)
            d_inputs += d_gates @ p[f"in_{way}"].T
        g["words"], g["letters"] = np.zeros_like(p["words"]), np.zeros_like(p["letters"])
        np.add.at(g["words"], r.places, d_inputs[:-1, :WORD_SIZE])
        sizes = np.diff(r.bounds)
        np.add.at(g["letters"], r.letters, np.repeat(d_inputs[:-1, WORD_SIZE:] / np.sqrt(sizes)[:, None].astype(np.float32), sizes, axis=0))
        return g


@dataclass
class Model:
    """A trained network; slope and shift turn a text's highest window into its log odds."""

    lexicon: Lexicon
    network: Network
    slope: float
    shift: float

    @classmethod
    def train(cls, texts: list[str], labels: np.ndarray, share: float, rounds: int) -> Model:
        """share: of texts with label 1 outside the sample, which need not be balanced.

        Every fifth text is kept back to find slope and shift.
        """
        back = np.arange(len(texts)) % 5 == 4
        back_texts, back_labels = [t for t, b in zip(texts, back) if b], labels[back]
        texts, labels = [t for t, b in zip(texts, back) if not b], labels[~back]
        lexicon, _ = Lexicon.learn(texts, 20_000, share=0.003)
        network = Network(len(lexicon.hashes))
        parts = [(part, read(part, lexicon)) for part in slices(pa.array(texts, pa.string()), LOWER_CODES)]
        # The first part of each vector begins as how much likelier toxic texts hold the word or letters.
        words, letters = [], []
        for part, r in parts:
            pairs = np.unique(np.repeat(r.owner, SPAN) * (len(r.places) + 1) + r.windows.ravel())
            text, word = pairs // (len(r.places) + 1), pairs % (len(r.places) + 1)
            text, word = text[word < len(r.places)] + part.rows.start, word[word < len(r.places)]
            words.append((text, r.places[word]))
            sizes = np.diff(r.bounds)[word]
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            letters.append((np.repeat(text, sizes), r.letters[np.repeat(r.bounds[word], sizes) + within]))
        network.p["words"][:, 0] = log_odds(words, labels, len(network.p["words"])) / 2
        network.p["words"][0, 0] = 0
        network.p["letters"][:, 0] = log_odds(letters, labels, LETTER_ROWS) / 2
        weights = 0.5 * len(labels) / np.maximum(1, np.bincount(labels, minlength=2))[labels]
        adam, dice = Adam(network.p, 0.01), np.random.default_rng(5)
        for _ in range(rounds):
            for part, r in parts:
                best = highest(network.scores(r), r.owner, len(part.first) - 1)
                own = dice.permutation(np.flatnonzero(best >= 0))
                for low in range(0, len(own), BATCH):
                    some = own[low : low + BATCH]
                    adam.step(network.gradients(r.only(best[some]), labels[part.rows][some], weights[part.rows][some] / len(some)))
                    for table in ("words", "letters"):
                        network.p[table] *= 1 - FORGET
        top = np.concatenate([np.zeros(0), *(cls.top(network, part, read(part, lexicon)) for part in slices(pa.array(back_texts, pa.string()), LOWER_CODES))])
        labels = back_labels
        prior = np.where(labels == 1, share / max(1, labels.sum()), (1 - share) / max(1, (1 - labels).sum()))
        slope = shift = 0.0
        for _ in range(30):  # Newton's method with a weak pull to 0
            p = sigmoid(slope * top + shift)
            a, b = (prior * (p - labels)) @ np.stack([top, np.ones_like(top)], 1) + 1e-4 * np.array([slope, shift])
            h = prior * np.maximum(p * (1 - p), 1e-6)
            aa, ab, bb = h @ (top * top) + 1e-4, h @ top, h.sum() + 1e-4
            slope, shift = slope - (bb * a - ab * b) / (aa * bb - ab * ab), shift - (aa * b - ab * a) / (aa * bb - ab * ab)
        return cls(lexicon, network, float(slope), float(shift))

    @staticmethod
    def top(network: Network, part: Slice, r: Read) -> np.ndarray:
        """Logit of each text's highest window; a text without words gets a low one."""
        scores = np.append(network.scores(r), np.float32(-8))
        return np.clip(scores[highest(scores[:-1], r.owner, len(part.first) - 1)], -12, 12).astype(float)

    def score(self, part: Slice) -> np.ndarray:
        return sigmoid(self.slope * self.top(self.network, part, read(part, self.lexicon)) + self.shift)


def log_odds(held: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int) -> np.ndarray:
    """How much likelier texts with label 1 hold each feature. held: texts and their features, repeats allowed."""
    counts = np.zeros((2, size))
    for texts, features in held:
        pairs = np.unique(texts * size + features)
        np.add.at(counts, (labels[pairs // size], pairs % size), 1)
    share = (counts + DOUBT) / (np.bincount(labels, minlength=2)[:, None] + 2 * DOUBT)
    return np.clip(np.log(share[1] / share[0]), -2, 4)


def highest(scores: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The window with the highest score of each text, -1 where it has none."""
    order = np.lexsort((scores, owner))
    last = np.searchsorted(owner[order], np.arange(texts), side="right") - 1
    found = np.full(texts, -1)
    some = np.bincount(owner, minlength=texts) > 0
    found[some] = order[last[some]]
    return found


def with_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1200, characters: int = 6000, rounds: int = 12) -> DataFrame:
    """Columns of docs with toxicity (0 to 1), which replaces a column of this name.

    A bidirectional gated recurrent network with attention pooling reads word
    and letter vectors of overlapping windows over each whole text; the highest
    window decides.  It is trained in numpy on per_label documents for each
    label (labels: doc_id, toxic), up to characters of each, and scaled to the
    share of labels, so that 0.5 divides likelier from unlikelier.

    Texts that are null or without words score low.  Without labels of both
    kinds, every score is the share of toxic ones, or 0.
    """
    spark, own = docs.sparkSession, [c for c in docs.columns if c != "toxicity"]
    labels = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
    texts, marks = labelled_sample(docs, labels, per_label, characters)
    share = labels.join(docs.select("doc_id"), "doc_id", "left_semi").agg(F.avg("label")).first()[0] or 0.0
    if len(set(marks)) < 2:
        return docs.select(*own, F.lit(float(share)).alias("toxicity"))
    model = spark.sparkContext.broadcast(Model.train(texts, np.array(marks), share, rounds))  # of fixed size

    def scored(batches: Batches) -> Batches:
        for batch in batches:
            for part in slices(batch["text"], LOWER_CODES):
                rows = batch.slice(part.rows.start, part.rows.stop - part.rows.start)
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in own), pa.array(model.value.score(part))], names=[*own, "toxicity"])

    return docs.select(*own).mapInArrow(scored, StructType([*(docs.schema[c] for c in own), StructField("toxicity", DoubleType())]))
