"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, functions as F

from reviewlens.session import written

#: Links that one task follows by itself; some tens of megabytes at most.
ONE_TASK_LINKS = 200_000


def connected_components(links: DataFrame, one_task: int = ONE_TASK_LINKS) -> DataFrame:
    """Columns node and component (its smallest node) for every node of links (a, b).

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Chains halve
    with each round, so a chain of a thousand nodes takes about ten.  A node
    with very many links costs one row for each link and no more.  With
    one_task links or fewer, one task follows them all, which spares the rounds.
    """
    edges, now = _counted(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    if now[0] <= one_task:
        kind = edges.schema["u"].dataType.simpleString()
        return edges.coalesce(1).mapInPandas(_follow, f"node {kind}, component {kind}")
    before = None
    while now != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Each node also keeps its own link to the smallest node it knows.
        larger = larger.unionByName(lowest.where("u > m").select("u", F.col("m").alias("v"))).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, now = _counted(smaller.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()


def _counted(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as a written table, with their number and a checksum taken on the way."""
    seen = Observation()
    table = written(edges.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sum")), "component-edges")
    return table, (seen.get["n"], seen.get["sum"])


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each node with the smallest one it is connected to."""
    above = {}

    def top(node):
        while (next_ := above.setdefault(node, node)) != node:
            above[node] = node = above[next_]
        return node
    for batch in batches:
        for a, b in zip(batch["u"], batch["v"]):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    nodes = list(above)
    yield pd.DataFrame({"node": nodes, "component": [top(node) for node in nodes]})
