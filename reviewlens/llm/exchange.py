"""Ask something about hashed items of all documents and get an answer for each item.

Billions of small items (word windows, shingles) are too costly as rows of
their own.  Here documents are dealt into slices of a few megabytes by a hash
of their id.  A slice sends its items as one row for each bucket of hash
values, so a shuffled item takes little more than its key.  A bucket sees
every document that holds an item and answers with one byte for each.  The
answers go back to the slice, which finds its items again by hashing its texts
once more.  An item that a part of a slice holds many times is sent once, with
a mark that sums it up, so one that stands in every document is as many items
as there are parts.  The numbers of slices and buckets follow the size of the text, so
the memory that one takes does not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from reviewlens.llm.texts import BYTE_CODES, Slice, slices

SLICE_TEXT_BYTES, BUCKET_TEXT_BYTES = 3 << 20, 24 << 20
ADDRESS = "slice int, part int, bucket int"
PACKED = f"{ADDRESS}, doc_ids binary, counts binary, keys binary, marks binary"
ANSWERS = f"{ADDRESS}, kind int, codes binary"

Batches = Iterator[pa.RecordBatch]


@dataclass
class Part:
    """Texts of a slice that are worked on together."""

    number: int
    ids: np.ndarray
    texts: Slice
    answers: list[tuple[int, int, pa.Scalar]]


class Corpus:
    """doc_id and text of docs in slices."""

    def __init__(self, docs: DataFrame, codes: np.ndarray = BYTE_CODES):
        text = F.coalesce("text", F.lit("")).alias("text")
        size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
        least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.buckets, self.codes = int(max(least, -(-size // BUCKET_TEXT_BYTES))), codes
        slice_ = F.pmod(F.xxhash64("doc_id"), F.lit(int(max(least, -(-size // SLICE_TEXT_BYTES))))).cast("int")
        self.docs = docs.select("doc_id", text, slice_.alias("slice"))

    def __getstate__(self) -> dict:
        return {"buckets": self.buckets, "codes": self.codes}  # what tasks need

    def parts(self, table: pa.Table, answers: pa.Table | None = None) -> Iterator[Part]:
        """The same parts in the same order each time."""
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start").combine_chunks()
        replies: dict[int, list] = {}
        if answers is not None and len(answers):
            for part, *reply in zip(*(answers[c].to_pylist() for c in ("part", "kind", "bucket")), answers["codes"]):
                replies.setdefault(part, []).append(reply)
        ids = np.asarray(table["doc_id"].fill_null(-(1 << 63)))
        for number, texts in enumerate(slices(pa.concat_arrays(table["text"].chunks) if len(table) else pa.array([], pa.string()), self.codes)):
            yield Part(number, ids[texts.rows], texts, replies.get(number, []))

    def ask(self, items: Callable[[Part], tuple[np.ndarray, ...]], answers: DataFrame | None = None) -> DataFrame:
        """Packed rows of all items: owner (text of the part, never falling), hashes, keys and marks."""

        def packed(part: Part, slice_: int) -> pa.Table:
            return pack(part, slice_, *items(part), self.buckets)

        def each(texts: pa.Table, replies: pa.Table | None = None) -> pa.Table:
            slice_ = texts["slice"][0].as_py() if len(texts) else 0
            return pa.concat_tables([EMPTY, *(packed(p, slice_) for p in self.parts(texts, replies))])

        return self.apply(each, PACKED, answers)

    def apply(self, each: Callable[..., pa.Table], schema: str, answers: DataFrame | None = None) -> DataFrame:
        """each(texts, answers) for every slice."""
        if answers is None:
            return self.docs.groupBy("slice").applyInArrow(lambda texts: each(texts), schema)
        return self.docs.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(lambda texts, replies: each(texts, replies), schema)

    def find(self, part: Part, kind: int, hashes: np.ndarray) -> np.ndarray:
        """The answer to each item, given the items in the order in which they were asked about."""
        codes = np.zeros(len(hashes), np.uint8)
        if replies := [(bucket, held) for k, bucket, held in part.answers if k == kind]:
            of = buckets_of(hashes, self.buckets)
            order = np.argsort(of, kind="stable")
            for begin, (_, held) in zip(np.searchsorted(of[order], np.array([b for b, _ in replies], of.dtype)), replies):
                found = np.frombuffer(held.as_buffer(), np.uint8)
                codes[order[begin : begin + len(found)]] = found
        return codes


def buckets_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash, from its upper half; the lower half stays free to tell items apart."""
    kind = np.uint16 if buckets <= 65536 else np.uint32
    return (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(kind)


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """data[bounds[i]:bounds[i + 1]] as Arrow binary values."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def pack(part: Part, slice_: int, owner: np.ndarray, hashes: np.ndarray, keys: np.ndarray, marks: np.ndarray, buckets: int) -> pa.Table:
    """One row for each bucket in use."""
    of = buckets_of(hashes, buckets)
    order = np.argsort(of, kind="stable")
    of, owner = of[order], owner[order]
    turn = np.ones(len(of), bool)
    turn[1:] = of[1:] != of[:-1]
    run = turn.copy()
    run[1:] |= owner[1:] != owner[:-1]
    rows, runs = np.append(np.flatnonzero(turn), len(of)), np.append(np.flatnonzero(run), len(of))
    per_row, n = np.searchsorted(runs, rows), len(rows) - 1
    return pa.table(
        [
            pa.array(np.full(n, slice_, np.int32)), pa.array(np.full(n, part.number, np.int32)), pa.array(of[rows[:-1]].astype(np.int32)),
            _binary(part.ids[owner[runs[:-1]]], per_row), _binary(np.diff(runs).astype(np.uint32), per_row),
            _binary(keys[order], rows), _binary(marks[order].astype(np.uint8), rows),
        ],
        schema=EMPTY.schema,
    )


EMPTY = pa.schema([*((c, pa.int32()) for c in ("slice", "part", "bucket")), *((c, pa.binary()) for c in ("doc_ids", "counts", "keys", "marks"))]).empty_table()


def answered(packed: DataFrame, key_type: type, kind: int, judge: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """A row for each packed row with an answer other than 0.

    judge(keys, docs, marks) returns a byte for each item of one bucket.
    """

    def one_bucket(table: pa.Table) -> pa.Table:
        get = lambda name, dtype: [np.frombuffer(x.as_buffer(), dtype) for x in table[name]]
        keys, docs = get("keys", key_type), np.repeat(np.concatenate(get("doc_ids", np.int64)), np.concatenate(get("counts", np.uint32)))
        bounds = np.append(0, np.cumsum([len(k) for k in keys]))
        codes = judge(np.concatenate(keys), docs, np.concatenate(get("marks", np.uint8)))
        replies = [codes[a:b].tobytes() if codes[a:b].any() else None for a, b in zip(bounds[:-1], bounds[1:])]
        out = table.select(["slice", "part", "bucket"]).append_column("kind", pa.array(np.full(len(table), kind, np.int32))).append_column("codes", pa.array(replies, pa.binary()))
        return out.filter(out["codes"].is_valid())

    return packed.groupBy("bucket").applyInArrow(one_bucket, ANSWERS)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of each different hash, in rising order, and which of these each item belongs to."""
    order = np.argsort(hashes)
    turn = np.ones(len(order), bool)
    turn[1:] = hashes[order[1:]] != hashes[order[:-1]]
    starts, leads = np.flatnonzero(turn), np.zeros(len(order), bool)
    first = np.minimum.reduceat(order, starts) if len(order) else order
    leads[first] = True
    of = np.empty(len(order), np.int64)
    of[order] = (np.cumsum(leads) - 1)[first][np.cumsum(turn) - 1]
    return np.flatnonzero(leads), of


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that puts equal keys together, the start of each group there, and the group of each place."""
    order = np.argsort(keys, kind="stable")
    turn = np.ones(len(keys), bool)
    turn[1:] = keys[order[1:]] != keys[order[:-1]]
    return order, np.flatnonzero(turn), np.cumsum(turn) - 1
