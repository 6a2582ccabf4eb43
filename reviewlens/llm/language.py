"""Name the language of a text by how few pieces of known text it is made of."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reviewlens.llm.exchange import Batches
from reviewlens.llm.texts import text_bytes

UNDETERMINED = "und"
STRETCH = 256
SLICE = 2 << 20


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """Arcs of each state of the smallest automaton that reads every substring of text."""
    arcs, link, length, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        arcs.append({})
        length.append(length[last] + 1)
        link.append(0)
        new, at, last = len(arcs) - 1, last, len(arcs) - 1
        while at >= 0 and symbol not in arcs[at]:
            arcs[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = arcs[at][symbol]
            if length[to] > length[at] + 1:
                arcs.append(dict(arcs[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                twin = len(arcs) - 1
                while at >= 0 and arcs[at].get(symbol) == to:
                    arcs[at][symbol] = twin
                    at = link[at]
                link[to] = to = twin
            link[new] = to
    return arcs


@dataclass
class Languages:
    """Labelled text of each language, ready for cross-parsing.

    symbols maps bytes to table columns.  A table row is a state; an entry is
    twice the place of the next row, plus 1 where a new phrase begins.
    """

    names: list[str]
    symbols: np.ndarray
    tables: list[np.ndarray]
    bits: np.ndarray
    width: int

    @classmethod
    def learn(cls, labelled: dict[str, bytes]) -> Languages:
        folded = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
        letter = (folded >= 97) & (folded <= 122) | (folded >= 128)
        folded[~letter] = 32
        texts = {name: folded[np.frombuffer(text, np.uint8)] for name, text in sorted(labelled.items())}
        seen = np.unique(np.concatenate([*texts.values(), np.array([32], np.uint8)]))
        symbols = np.full(256, len(seen), np.uint8)
        symbols[seen] = np.arange(len(seen))
        width, tables = len(seen) + 2, []  # the last two: never seen, and past the end
        for text in texts.values():
            arcs = suffix_automaton(symbols[text])
            root = np.ones(width, np.int32)
            for symbol, to in arcs[0].items():
                root[symbol] = 2 * to * width + 1
            table = np.tile(root, (len(arcs), 1))
            for state, out in enumerate(arcs):
                for symbol, to in out.items():
                    table[state, symbol] = 2 * to * width
                table[state, -1] = 2 * state * width
            table[0, :-1] |= 1
            tables.append(table.ravel())
        return cls(list(texts), symbols[folded], tables, np.log2([len(t) + 2 for t in texts.values()]), width)

    def phrases(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Phrases of each text for each language.

        A phrase is the longest match with the labelled text; the next begins
        where it ends.  Texts are read in stretches, side by side.
        """
        sizes = np.diff(bounds)
        pieces = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        turn = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = bounds[owner] + turn * STRETCH
        left = np.minimum(bounds[owner + 1] - starts, STRETCH)
        width = self.width
        symbols = np.append(self.symbols[data], np.zeros(STRETCH, np.uint8))
        columns = np.empty((STRETCH, len(starts)), np.int32)
        for step in range(STRETCH):
            columns[step] = np.where(left > step, symbols[starts + step], width - 1)
        out = np.zeros((len(sizes), len(self.names)), np.int64)
        for k, table in enumerate(self.tables):
            state, count = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
            for row in columns:
                entry = table[state + row]
                count += entry & 1
                state = entry >> 1
            out[:, k] = np.bincount(owner, count, len(sizes)).astype(np.int64)
        return out

    def judge(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language with the fewest bits and its share of belief, if each phrase costs a pointer into the labelled text."""
        cost = counts * self.bits
        best = np.argmin(cost, axis=1)
        belief = np.exp2(-np.minimum(cost - cost.min(axis=1, keepdims=True), 60.0))
        return best, 1 / belief.sum(axis=1)


def labelled_text(labelled: DataFrame, documents: int, characters: int) -> dict[str, bytes]:
    """A stretch of characters from each of documents labelled texts of every language, chosen by hash.

    Copies of a text count once, so that no copied text takes the places of others.
    """
    order = F.xxhash64("text")
    start = F.pmod(order, F.greatest(F.char_length("text") - characters, F.lit(0)) + 1) + 1
    rows = labelled.where("lang is not null and text is not null").select("lang", order.alias("order"), F.substr("text", start.cast("int"), F.lit(characters)).alias("part")).distinct()
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order", "part"))).where(F.col("rank") <= documents)
    return {r.lang: "\n".join(r.parts).encode() for r in rows.groupBy("lang").agg(F.sort_array(F.collect_list("part")).alias("parts")).collect()}


def with_language(docs: DataFrame, labelled: DataFrame, documents: int = 64, characters: int = 400) -> DataFrame:
    """Columns of docs with lang_pred and score (0 to 1), which replace columns of these names.

    Cross-parsing entropy: for each language of labelled (text, lang), a
    suffix automaton of a sample of its texts splits every whole text into
    longest matches; the language that needs the fewest phrases, weighted by
    the bits that name one, wins.  Ties go to the first name.  The sample, of
    documents times characters for each language, is all that is learned.

    Texts that are null or have no letter are undetermined, with score 0, and
    so is all if nothing is labelled.  lang is not read from docs.
    """
    spark = docs.sparkSession
    samples = labelled_text(labelled, documents, characters)
    known = spark.sparkContext.broadcast(Languages.learn(samples)) if samples else None
    own = [c for c in docs.columns if c not in ("lang_pred", "score")]
    fields = [f for f in docs.schema.fields if f.name in own]

    def named(batches: Batches) -> Batches:
        for batch in batches:
            data, bounds = text_bytes(batch["text"])
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + SLICE, side="right")) - 1)
                best, score = known.value.judge(known.value.phrases(data[bounds[low] : bounds[high]], bounds[low : high + 1] - bounds[low]))
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(np.array(known.value.names)[best], pa.string()), pa.array(score)], names=part.schema.names)
                low = high

    blank = docs.select(*own, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not samples:
        return blank
    found = blank.mapInArrow(named, StructType([*fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.select(*own, F.when(letters, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"), F.when(letters, F.col("score")).otherwise(0.0).alias("score"))
