"""Spread documents over shards on a consistent-hash ring with bounded loads."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

PLAN = "cell int, first long, last long, shard int, slot long"


def ring_points(spark: SparkSession, shards: int, points: int, bits: int) -> list[tuple[int, int]]:
    """Where the virtual nodes of each shard lie, clockwise: cell of the ring and shard."""
    nodes = spark.range(shards * points).select((F.col("id") / points).cast("int").alias("shard"), (F.col("id") % points).alias("copy"))
    return sorted(map(tuple, nodes.select(F.shiftrightunsigned(F.xxhash64("shard", "copy"), 64 - bits).cast("int"), "shard").collect()))


def clockwise(counts: list[tuple[int, int]], ring: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Which keys of each cell go to which shard, as rows of PLAN.

    Keys go to the next node clockwise while its shard has room; the rest
    continue clockwise to the next shard that has.
    """
    room, taken, plan, over = list(room), [0] * len(room), [], []

    def put(cell: int, first: int, last: int, shard: int) -> int:
        n = min(last - first, room[shard])
        if n:
            plan.append((cell, first, first + n, shard, taken[shard]))
            room[shard] -= n
            taken[shard] += n
        return first + n

    for cell, n in sorted(counts):
        at = bisect_left(ring, (cell, -1)) % len(ring)
        first = put(cell, 0, n, ring[at][1])
        if first < n:
            over.append((at, cell, first, n))
    for at, cell, first, n in over:
        while first < n:
            at = (at + 1) % len(ring)
            first = put(cell, first, n, ring[at][1])
    return plan


def balanced_shards(docs: DataFrame, shards: int, slack: float = 0.0, points: int = 256, bits: int = 16) -> DataFrame:
    """Columns of docs and shard (from 0) and slot (gapless from 0 in each shard).

    Each shard has points virtual nodes on a ring of 2**bits cells, and each
    document goes to the next node clockwise from the hash of its doc_id.  A
    shard takes (1 + slack) times its even share at most; what would overflow
    it continues clockwise.  Without slack, counts differ by one at most.  One
    more shard moves little more than the rows that it takes.

    The table is counted by cell, the walk around the ring is made over these
    counts, which are as many for any table, and each row then finds its shard
    by its rank in its cell.  An empty table stays empty; rows with the same
    doc_id are rows of their own, and a null doc_id is a key like others.
    Columns named shard and slot are replaced.
    """
    spark, own = docs.sparkSession, [c for c in docs.columns if c not in ("shard", "slot")]
    place = F.xxhash64("doc_id")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), place.alias("place"), F.shiftrightunsigned(place, 64 - bits).cast("int").alias("cell"))
    counts = [tuple(r) for r in rows.groupBy("cell").count().collect()]  # 2**bits rows at most
    n = sum(c for _, c in counts)
    even, more = divmod(n, shards)
    room = [max(even + (s < more), int(n * (1 + slack) / shards)) for s in range(shards)]
    plan = spark.createDataFrame(clockwise(counts, ring_points(spark, shards, points, bits), room), PLAN)
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("place", "row")) - 1
    ranked = rows.withColumn("rank", rank).join(F.broadcast(plan), "cell").where("rank >= first and rank < last")
    return ranked.select("row.*", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))
