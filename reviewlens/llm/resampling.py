"""Draw the documents that look most like a target collection, by importance resampling."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Regex, pre_tokenizers

from reviewlens.session import written

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORDS = pre_tokenizers.Split(Regex(SEPARATORS + "+"), "removed")
PIECE = 1 << 20
CODE = np.uint16
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """The text in pieces of about size characters, cut between words."""
    cut, low = re.compile(SEPARATORS), 0
    while len(text) - low > size:
        gap = cut.search(text, low + size)
        if gap is None:
            break
        yield text[low : gap.start()]
        low = gap.end()
    yield text[low:]


def feature_codes(text: str, buckets: int, longest: int = 2, size: int = PIECE) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to longest words; there are 65,536 buckets at most.

    The splitter returns each word of the ASCII-lowered text with its offsets.
    A run goes from the offsets of its first word to those of its last; its
    checksum goes on from that of the run without the last word.
    """
    low, n, codes, runs = text.encode().translate(LOWER).decode(), 0, [], []
    for piece in pieces(low, size):
        spans = [span for _, span in WORDS.pre_tokenize_str(piece)]
        n += len(spans)
        found = []
        for start, end in spans:
            word = piece[start:end].encode()
            runs = [crc32(word), *(crc32(word, crc32(b" ", run)) for run in runs[: longest - 1])]
            found += runs
        codes.append((np.array(found, np.int64) % buckets).astype(CODE))
    return n, np.concatenate(codes)


def with_features(docs: DataFrame, buckets: int, longest: int) -> DataFrame:
    """row (the other columns), n_words and the buckets of all features of each text."""
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    docs = docs.select(rest, F.coalesce("text", F.lit("")).alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [feature_codes(text.as_py(), buckets, longest) for text in batch["text"]]
            counts, codes = pa.array([n for n, _ in found], pa.int64()), pa.array([c.tobytes() for _, c in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], counts, codes], ["row", "n_words", "codes"])

    return docs.mapInArrow(each, f"row {docs.schema['row'].dataType.simpleString()}, n_words long, codes binary")


def histogram(features: DataFrame, buckets: int) -> DataFrame:
    """bucket and n: how many features of the table fall into it; empty buckets are left out."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for codes in batch["codes"]:
                total += np.bincount(np.frombuffer(codes.as_buffer(), CODE), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return features.select("codes").mapInArrow(each, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(source: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """What one feature of each bucket says for the target: 1000 times the log of its smoothed share there over that in the source."""
    both = source.withColumnRenamed("n", "s").join(target.withColumnRenamed("n", "t"), "bucket", "full").na.fill(0)
    rows = both.select("bucket", "s", "t").collect()  # one row a bucket at most
    s, t = np.zeros(buckets), np.zeros(buckets)
    for row in rows:
        s[row.bucket], t[row.bucket] = row.s, row.t
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = 10000, longest: int = 2) -> DataFrame:
    """Rank the documents drawn so that their words are distributed as in target.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased; features are all runs of 1 to longest words, counted in
    buckets by their checksum.  A document's weight is the mean gain of its
    features.  Adding Gumbel noise, which hangs on seed and doc_id alone, and
    taking the highest scores draws without replacement with probabilities
    that follow the weights.  Of the documents with min_words or more, percent
    of a hundred are drawn.

    Takes doc_id and text of docs and text of target.  Returns all columns of
    docs but text, with n_words, n_features, weight, score and rank (from 1;
    null if not drawn), which replace columns of these names.  Null and empty
    texts have no features and weight 0.  Rows with the same doc_id are rows
    of their own and get the same noise; a null doc_id counts as an empty one.
    With an empty target, gains only even out the buckets.

    Texts are split once; the buckets of their features are kept in a table.
    Ranks come from the number of documents at each score, a table that is as
    long as the range of scores however many documents there are.
    """
    if not 0 < buckets <= np.iinfo(CODE).max + 1:
        raise ValueError("buckets must be from 1 to 65536")
    new = ("n_words", "n_features", "weight", "score", "rank")
    own = [c for c in docs.columns if c not in new and c != "text"]
    features = written(with_features(docs.select("text", *[F.col(f"`{c}`") for c in own]), buckets, longest), "text-features")
    gains = bucket_gains(histogram(features, buckets), histogram(with_features(target.select("text"), buckets, longest), buckets), buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(c.as_buffer(), CODE) for c in batch["codes"]]
            weights = [int(gains[c].sum()) // max(len(c), 1) for c in codes]
            counts = pa.array([len(c) for c in codes], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["n_words"], counts, pa.array(weights, pa.int64())], ["row", "n_words", "n_features", "weight"])

    weighed = features.mapInArrow(weigh, f"row {features.schema['row'].dataType.simpleString()}, n_words long, n_features long, weight long")
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn_by + 0.5) / 4294967296.0)))
    scored = written(weighed.withColumn("score", F.col("weight") + noise), "resampling-scores")

    enough = F.col("n_words") >= min_words
    levels = scored.where(enough).groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("ahead"), F.floor(F.sum("count").over(Window.partitionBy()) * percent / 100).alias("quota"))
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("score").orderBy(F.desc(enough), "row.doc_id", "n_features"))
    ranked = scored.join(levels, "score", "left").withColumn("rank", F.when(enough, place).cast("long"))
    return ranked.select(*[F.col("row")[c].alias(c) for c in own], "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= F.col("quota"), F.col("rank")).alias("rank"))
