import random

import numpy as np

from reviewlens.llm.repeats import without_repeated_passages
from reviewlens.llm.texts import window_hashes


def plain(rows, window):
    """Every window of every document looked up in all documents with a smaller id."""
    words = {i: (t or "").encode().split() for i, t in rows}
    seen = {i: {tuple(w[k:k + window]) for k in range(len(w) - window + 1)} for i, w in words.items()}
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if any(tuple(w[k:k + window]) in seen[j] for j in seen if j < i):
                gone.update(range(k, k + window))
        out[i] = (b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone))
    return out


def test_equals_looking_up_every_window(spark, invented):
    passages = [invented(s, 60 + 9 * s) for s in range(5)]
    pick, rows = random.Random(3), [(900, None), (901, ""), (902, " \n\t ")]
    for i in range(120):
        words = invented(1000 + i, pick.randrange(0, 80))
        for _ in range(pick.randrange(3)):
            p = pick.choice(passages)
            low = pick.randrange(0, 20)
            at = pick.randrange(len(words) + 1)
            words[at:at] = p[low:low + pick.randrange(30, 90)]
        rows.append((i, pick.choice([" ", "\n", "  "]).join(words)))
    rows += [(500, rows[10][1]), (501, rows[10][1]), (502, "a " * 200), (503, "a " * 120), (504, "é " * 70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in without_repeated_passages(docs).collect()}
    assert got == plain(rows, 50)
    assert sum(x[2] for x in got.values()) > 1000


def test_empty_table_and_other_columns(spark):
    schema = "doc_id long, text string, answers int, bucket string"
    assert without_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    assert without_repeated_passages(spark.createDataFrame([(1, "x y", 2, "b")], schema)).first().n_words == 2


def test_a_row_without_id_counts_as_the_first(spark, invented):
    passage = " ".join(invented(8, 60))
    got = without_repeated_passages(spark.createDataFrame([(4, passage), (None, passage), (9, passage)], "doc_id long, text string"))
    assert sorted(r.n_removed for r in got.collect()) == [0, 60, 60]


def test_window_hash_depends_on_the_words_alone():
    words = np.arange(1, 200, dtype=np.uint64)
    whole, part = window_hashes(words, 50), window_hashes(words[30:90], 50)
    assert len(whole) == 150 and len(set(whole.tolist())) == 150
    assert (whole[30:41] == part).all()
