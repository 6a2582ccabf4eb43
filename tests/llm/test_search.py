import math
import random
import re
from collections import Counter

import numpy as np

from reviewlens.llm import search

SCHEMA = "doc_id long, text string, rank string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(rows, queries, k):
    """Every document scored for every query."""
    held = [(i, Counter(terms(t))) for i, t in rows if i is not None]
    n, length = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df, out = Counter(t for _, c in held for t in c), {}
    for item, text in queries:
        scores = []
        for i, c in held:
            m = 75 + 25 * c.total() * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            scores += [(-score, i)] if score > 0 else []
        out |= {(item, rank): (i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_equals_scoring_every_document(spark, invented):
    pick = random.Random(2)
    rows = [(i, " ".join(w for w in invented(i, pick.randrange(1, 90), pick.choice([30, 300])))) for i in range(400)]
    rows += [(800 + i, rows[7][1]) for i in range(30)] + [(900, None), (901, ""), (902, "-- !"), (903, "Ünïcode W1, w1\x7fW2 漢字"), (904, "w1 " * 5000), (None, "w1 w2 w3")]
    queries = [(i, " ".join(invented(7000 + i, pick.randrange(1, 30), 300))) for i in range(25)]
    queries += [(100, "w1 W1 w2!"), (101, None), (102, "never seen"), (103, "漢字 Ünïcode"), (104, rows[7][1])]
    docs = spark.createDataFrame([(*r, None) for r in rows], SCHEMA).repartition(3)
    got = search.best_matches(docs, spark.createDataFrame(queries * 2, "item_id int, text string"), k=7).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == plain(rows, queries, 7)


def test_lists_are_skipped_without_losing_a_document(invented):
    """A later block is read only where its bounds reach the scores found before."""
    pick = random.Random(5)
    weights = np.array([3, 5, 400, 900])
    pairs = np.array([[0, 1, 1, 2], [2, 3, 1, 1]])
    read, docs, scores, every = [], np.zeros(0, np.int64), np.zeros(0, np.int64), []
    for b in range(30):
        held = [[pick.randrange(1, 4) if pick.random() < p else 0 for p in (0.9, 0.8, 0.2, 0.1)] for _ in range(40)]
        by_term = [[(d, row[t]) for d, row in enumerate(held) if row[t]] for t in range(4)]
        row = {"docs": np.arange(40) + 40 * b, "sizes": np.array([sum(r) for r in held]), "counts": np.array([len(x) for x in by_term])}
        row |= {name: np.array([x[i] for one in by_term for x in one]) for i, name in enumerate(("places", "times"))}
        block = search.Block(row, weights, 1200, 4000)
        bounds, places = block.joint_highest(pairs), np.arange(40)
        sums = [n_a * block.impact(a, places) + n_b * block.impact(b_, places) for a, b_, n_a, n_b in pairs]
        assert [int(s.max()) for s in sums] == bounds.tolist()
        lists = block.postings
        block.postings = lambda terms: read.append(len(terms)) or lists(terms)
        docs, scores = search.searched(block, pairs, bounds, docs, scores, 5)
        every += [(-int(s), int(d)) for s, d in zip(sum(sums), row["docs"]) if s > 0]
    assert list(zip((-scores).tolist(), docs.tolist())) == sorted(every)[:5]
    assert read[0] == 4 and set(read[1:]) == {2} and len(read) < 30


def test_queries_come_in_sets(spark, invented, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BYTES", 300)
    rows = [(i, " ".join(invented(i, 40, 100))) for i in range(50)]
    queries = [(f"q{i}", " ".join(invented(900 + i, 9, 100))) for i in range(6)]
    got = search.best_matches(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(queries, "item_id string, text string"), k=3).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == plain(rows, queries, 3)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id int, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert search.best_matches(docs, queries).count() == 0
    assert search.best_matches(docs, some).count() == 0
    assert search.best_matches(spark.createDataFrame([(1, "a b", "x")], SCHEMA), queries).count() == 0
