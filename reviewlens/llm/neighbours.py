"""Nearest neighbours by inner product with balanced posting lists."""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from reviewlens.llm.exchange import Batches
from reviewlens.session import written

BLOCK_ROWS = 4096
LINKS = 24
SHELF_LISTS = 16
COPIES = 2
PROBES = 256
LANDMARK = 4


def matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """Vectors of one length as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype).reshape(len(column), -1)


@dataclass
class Centres:
    """Centres of the posting lists and a graph that links each to its nearest.

    Vectors get one more component that makes them equally long, so the
    nearest by distance to a query (with 0 there) has the largest inner product.
    Lists of near centres stand on one shelf, which is stored as a whole; place
    is a list's number there.  reach and width follow from recall, see
    measure.
    """

    longest: float
    points: np.ndarray
    links: np.ndarray
    entry: np.ndarray
    shelf: np.ndarray
    place: np.ndarray
    reach: float = 1.0
    width: int = 64

    @classmethod
    def learn(cls, sample: np.ndarray, longest: float, lists: int) -> Centres:
        lifted, dice = cls.lift(sample, longest), np.random.default_rng(7)
        points = lifted[dice.permutation(len(lifted))[:lists]]
        for _ in range(8):
            half = (points**2).sum(1) / 2
            near = np.concatenate([np.argmax(lifted[i : i + 2000] @ points.T - half, axis=1) for i in range(0, len(lifted), 2000)])
            sizes = np.bincount(near, minlength=len(points))
            sums = np.zeros_like(points)
            np.add.at(sums, near, lifted)
            full = sizes > 0
            points[full] = sums[full] / sizes[full, None]
            # Empty centres split the largest lists, which keeps the lists balanced.
            for hole, crowded in zip(np.flatnonzero(~full), np.argsort(-sizes)):
                points[hole] = lifted[dice.choice(np.flatnonzero(near == crowded))]
        squares = (points**2).sum(1)
        linked = [np.argsort(squares - 2 * points[i : i + 500] @ points.T, axis=1)[:, : LINKS + 1] for i in range(0, len(points), 500)]
        links = np.concatenate([np.concatenate(linked), dice.integers(0, len(points), (len(points), 4))], axis=1)
        shelves = [np.arange(len(points))]
        while max(map(len, shelves)) > SHELF_LISTS:
            widest = [np.argmax(points[ids].var(0)) for ids in shelves]
            shelves = [half for ids, axis in zip(shelves, widest) for half in np.array_split(ids[np.argsort(points[ids, axis], kind="stable")], 2)]
        shelf, place = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
        shelf[np.concatenate(shelves)] = np.repeat(np.arange(len(shelves)), [len(ids) for ids in shelves])
        place[np.concatenate(shelves)] = np.concatenate([np.arange(len(ids)) for ids in shelves])
        return cls(longest, points, links, dice.permutation(len(points))[:64], shelf, place)

    @staticmethod
    def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
        return np.append(vectors, np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))[:, None], axis=1)

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        """Queries look by their own direction, without the extra component."""
        return np.append(vectors * np.sqrt(self.longest / (vectors**2).sum(1))[:, None], np.zeros((len(vectors), 1)), axis=1)

    def measure(self, sample: np.ndarray, near: int, copies: float, recall: float) -> Centres:
        """Set how far a query looks, as a ratio to the distance of its LANDMARK-th nearest list.

        Of the sample, PROBES vectors are compared with all others.  reach is the
        least ratio at which the lists that a query reads hold the share recall
        of their near closest vectors.
        """
        probes = sample[:: -(-len(sample) // PROBES)]
        scores = probes @ sample.T
        scores[np.arange(len(probes)), np.arange(len(probes)) * -(-len(sample) // PROBES)] = -np.inf
        close = np.argsort(-scores, axis=1)[:, : min(near, len(sample) - 1)]
        wanted = self.asked(probes)
        away = np.sqrt(np.maximum(self.longest + (self.points**2).sum(1) - 2 * wanted @ self.points.T, 0))
        held, distances = self.search(self.lift(sample[close.ravel()], self.longest), COPIES)
        rows = np.repeat(np.arange(len(probes)), close.shape[1])[:, None]
        landmark = np.maximum(np.sort(away, axis=1)[:, :LANDMARK][:, -1], 1e-9)
        ratios = np.where(distances <= copies * distances[:, :1] + 1e-9, away[rows, held], np.inf).min(1) / landmark[rows[:, 0]]
        self.reach = float(np.quantile(ratios, recall)) if len(ratios) else 1.0
        self.width = max(LANDMARK, int((away <= self.reach * landmark[:, None]).sum(1).max())) + 8
        return self

    def search(self, wanted: np.ndarray, width: int, beam: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centres of each row and their distances, by best-first search from the entry points."""
        width, n = min(width, len(self.points)), len(wanted)
        rows, kept = np.arange(n)[:, None], max(width, 32)
        squares, own = (self.points**2).sum(1), (wanted**2).sum(1)[:, None]
        seen, turn = np.zeros((n, len(self.points)), bool), np.zeros((n, len(self.points)), np.int16)
        ids, distances, open_ = np.zeros((n, 0), np.int64), np.zeros((n, 0)), np.zeros((n, 0), bool)
        new, active = np.tile(self.entry, (n, 1)), np.ones((n, len(self.entry)), bool)
        while active.any():
            # Of a centre that comes twice, the last one counts.
            turn[rows, new] = np.arange(new.shape[1])
            fresh = active & ~seen[rows, new] & (turn[rows, new] == np.arange(new.shape[1]))
            row, column = np.nonzero(fresh)
            seen[row, new[row, column]] = True
            away = np.full(new.shape, np.inf)
            centre = new[row, column]
            away[row, column] = np.sqrt(np.maximum(squares[centre] + own[row, 0] - 2 * np.einsum("ij,ij->i", self.points[centre], wanted[row]), 0))
            ids, distances, open_ = np.append(ids, new, axis=1), np.append(distances, away, axis=1), np.append(open_, fresh, axis=1)
            order = np.argsort(distances, axis=1, kind="stable")[:, :kept]
            ids, distances, open_ = ids[rows, order], distances[rows, order], open_[rows, order]
            best = np.argsort(np.where(open_, distances, np.inf), axis=1, kind="stable")[:, :beam]
            use = open_[rows, best]
            open_[rows, best] = False
            new = self.links[ids[rows, best]].reshape(n, -1)
            active = np.repeat(use, self.links.shape[1], axis=1)
        return ids[:, :width], distances[:, :width]

    def on_shelves(self, chosen: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row with each shelf that holds one of its chosen lists, and these lists there as bits."""
        row, column = np.nonzero(chosen)
        lists = ids[row, column]
        bits = np.zeros((len(ids), self.shelf.max() + 1), np.int64)
        np.bitwise_or.at(bits, (row, self.shelf[lists]), 1 << self.place[lists])
        row, shelf = np.nonzero(bits)
        return row, shelf, bits[row, shelf]

    def wanted_lists(self, vectors: np.ndarray, rows: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Which lists each query reads, out of those found: up to reach times as far as the landmark, and more until they hold least rows."""
        wanted, width = self.asked(vectors), self.width
        while True:
            ids, away = self.search(wanted, width, beam=16)
            found = np.isfinite(away)
            before = np.cumsum(rows[ids] * found, axis=1) - rows[ids] * found
            if width >= len(self.points) or (before[:, -1] >= least).all():
                return found & ((away <= self.reach * away[:, :LANDMARK][:, -1:] + 1e-9) | (before < least)), ids
            width *= 2


def portions(batches: Batches, rows: int) -> Batches:
    for batch in batches:
        yield from (batch.slice(low, rows) for low in range(0, len(batch), rows))


def with_columns(batch: pa.RecordBatch, row: np.ndarray, shelf: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    """The given rows of batch, with columns of whole numbers."""
    added = {"shelf": shelf} | more
    return pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, *[pa.array(x.astype(np.int32)) for x in added.values()]], names=[*batch.schema.names, *added])


def nearest(vectors: DataFrame, queries: str, k: int = 20, sample: int = 20_000, list_rows: int = 50, copies: float = 1.05, recall: float = 0.96) -> DataFrame:
    """query_id, rank, vec_id and score of the k largest inner products for each query.

    vectors has vec_id and embedding; queries is a condition on vec_id that
    picks the queries, which search all rows but themselves.  Equal vectors are
    searched once.  Centres are learned on sample vectors, or on eight for each
    list, which are as many as the root of the rows in a large table; every vector then
    goes to the posting list of its nearest centre and, near a boundary, of the
    second too if that is up to copies times as far.  The centres are searched
    through their graph, for vectors and queries alike.  A query reads the lists
    up to a certain ratio of the distance of one of its nearest, and more until
    they hold k others.  The ratio is measured on the sample so that recall of the
    closest vectors is expected: the better vectors cluster, the fewer lists it
    takes.
    Large shelves are split into blocks, so no task grows with a list.

    Rows whose vector is null, zero, or holds a null or non-finite component
    take no part, nor do those of another length than most.  Rows with the same
    vec_id count once, with one of their vectors.  Ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    sound = F.expr("exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("vector")).where(sound)
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], result)
    keyed = rows.where(F.size("vector") == length.n).select("vec_id", "vector", F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"), F.expr(queries).alias("wanted"))
    keyed = written(keyed, "vectors")
    same = Window.partitionBy("h1", "h2").orderBy("vec_id")
    members = keyed.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).select("h1", "h2", "vec_id")
    distinct = keyed.groupBy("h1", "h2").agg(F.min("vector").alias("vector"), F.max("wanted").alias("wanted"), F.min("vec_id").alias("low"))
    distinct = written(distinct, "distinct-vectors")
    count, longest = distinct.agg(F.count("*"), F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + double(x) * x)"))).first()
    lists = max(1, min(count // list_rows, max(sample // 8, isqrt(count))))
    learned = matrix(distinct.orderBy("h1", "h2").limit(max(sample, 8 * lists)).select("vector").toArrow()["vector"])
    lists = min(lists, len(learned) // 8 + 1)
    near = max(1, round(k * len(learned) / count))  # of the k closest vectors, about so many are in the sample
    centres = spark.sparkContext.broadcast(Centres.learn(learned, longest, lists).measure(learned, near, copies, recall))

    at_once = min(1000, 4_000_000 // lists + 1)

    def filed(batches: Batches) -> Batches:
        """Vectors with the shelves and lists that hold them; home is the nearest list, on its own shelf only."""
        for part in portions(batches, at_once):
            ids, distances = centres.value.search(centres.value.lift(matrix(part["vector"]), longest), COPIES)
            row, shelf, lists = centres.value.on_shelves(distances <= copies * distances[:, :1] + 1e-9, ids)
            home = ids[row, 0]
            yield with_columns(part, row, shelf=shelf, lists=lists, home=np.where(centres.value.shelf[home] == shelf, home, -1))

    postings = written(distinct.select("h1", "h2", "vector", "low").mapInArrow(filed, "h1 long, h2 long, vector array<float>, low long, shelf int, lists int, home int"), "posting-lists")
    rows_of = np.zeros(len(centres.value.points), np.int64)
    for r in postings.where("home >= 0").groupBy("home").agg(F.count("*").alias("n")).collect():
        rows_of[r.home] = r.n

    def asked(batches: Batches) -> Batches:
        """Queries with the shelves and lists that they read."""
        for part in portions(batches, at_once // 4 + 1):
            row, shelf, lists = centres.value.on_shelves(*centres.value.wanted_lists(matrix(part["vector"]), rows_of, k + 1))
            yield with_columns(part, row, shelf=shelf, lists=lists)

    asking = distinct.where("wanted").select("h1", "h2", "vector").mapInArrow(asked, "h1 long, h2 long, vector array<float>, shelf int, lists int")
    blocks = postings.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))  # a row for each shelf
    postings = postings.join(F.broadcast(blocks), "shelf").withColumn("block", F.pmod("h1", "blocks").cast("int"))
    asking = asking.join(F.broadcast(blocks), "shelf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        """The best of one block for each query that reads it."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            held, most = matrix(right["vector"]), min(k + 1, len(right))
            inside = [np.flatnonzero(np.asarray(right["lists"]) >> place & 1) for place in range(SHELF_LISTS)]
            for start in range(0, len(left), 512):
                queries, reads = matrix(left["vector"].slice(start, 512)), np.asarray(left["lists"].slice(start, 512))
                scores = np.full((len(queries), len(held)), -np.inf)
                for place, stored in enumerate(inside):
                    readers = np.flatnonzero(reads >> place & 1)
                    scores[np.ix_(readers, stored)] = queries[readers] @ held[stored].T
                least = np.partition(scores, -most, axis=1)[:, -most, None]
                row, column = np.nonzero((scores >= least) & (scores > -np.inf))
                # Summed for each pair alone, a score is the same in every block.
                found.append((start + row, column, (queries[row] * held[column]).sum(1)))
        row, column, score = (np.concatenate(x) for x in zip(*found))
        take = lambda name: right[name].combine_chunks().take(pa.array(column)) if len(column) else pa.array([], pa.int64())
        best = pa.StructArray.from_arrays([pa.array(-score), take("low"), take("h1"), take("h2")], names=["away", "low", "h1", "h2"])
        asks = left if len(column) else left.slice(0, 0)
        offsets = np.searchsorted(row, np.arange(len(asks) + 1)).astype(np.int32)
        column_of = lambda name: pa.array(np.asarray(asks[name]), pa.int64()) if len(asks) else pa.array([], pa.int64())
        return pa.table([column_of("h1"), column_of("h2"), pa.ListArray.from_arrays(pa.array(offsets), best)], names=["q1", "q2", "best"])

    asking = asking.select(*[F.col(c).alias(c) for c in asking.columns])  # columns of its own, apart from those of postings
    pairs = asking.groupBy("shelf", "block").cogroup(postings.groupBy("shelf", "block")).applyInArrow(compared, "q1 long, q2 long, best array<struct<away: double, low: long, h1: long, h2: long>>")
    # A vector stands on COPIES shelves at most; its entries are equal and so side by side.
    pairs = pairs.groupBy("q1", "q2").agg(F.sort_array(F.flatten(F.collect_list("best"))).alias("best"))
    pairs = pairs.select("q1", "q2", F.explode(F.slice(F.array_distinct(F.slice("best", 1, COPIES * (k + 1))), 1, k + 1)).alias("one"))
    pairs = pairs.select("q1", "q2", "one.h1", "one.h2", (-F.col("one.away")).alias("score"))
    found = pairs.join(members, ["h1", "h2"]).select("q1", "q2", "vec_id", "score")
    found = found.withColumn("n", F.row_number().over(Window.partitionBy("q1", "q2").orderBy(F.desc("score"), "vec_id"))).where(F.col("n") <= k + 1)
    found = found.groupBy("q1", "q2").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))
    each = keyed.where("wanted").select(F.col("vec_id").alias("query_id"), F.col("h1").alias("q1"), F.col("h2").alias("q2")).join(found, ["q1", "q2"])
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return each.select("query_id", F.posexplode(others)).select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")
