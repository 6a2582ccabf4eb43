import itertools
import random
import re
from reviewlens.operators.graph import connected_components


def _shingles(text):
    w = re.findall(r"[^\W_]+", text.lower())
    if len(w) < 5:
        return None
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}


def test_connected_components(spark):
    edges = [("b", "a"), ("c", "b"), ("e", "d"), ("f", "f2"), ("f2", "e")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d", "f2": "d"}
