"""Held-out accuracy and bounds of the learning operators, on invented languages and insults."""

import random
from math import comb

import numpy as np
import pytest

from reviewlens.llm.language import labelled_text, with_language
from reviewlens.llm.mixing import with_rates
from reviewlens.llm.neighbours import nearest
from reviewlens.llm.quality import TESTS, at_most, certified_cutoffs, with_quality_verdict, with_text_counts
from reviewlens.llm.toxicity import with_toxicity

PARTS = {"aa": ["kor", "vel", "dun", "mis"], "bb": ["shi", "tao", "qua", "lee"], "cc": ["éra", "çon", "ñup", "óli"]}


def prose(seed, lang, words, extra=()):
    pick = random.Random(seed)
    out = ["".join(pick.choices(PARTS[lang], k=pick.randrange(1, 4))) for _ in range(words)]
    for word in extra:
        out.insert(pick.randrange(len(out) + 1), word)
    return " ".join(out)


def test_language_of_unseen_texts(spark):
    rows = [(i, prose(i, lang, 5 + i % 60), lang, 1.5) for i in range(90) for lang in [("aa", "bb", "cc")[i % 3]]]
    odd = [(900, None, "aa", 0.0), (901, "", "aa", 0.0), (902, "12 %% 3", "aa", 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in with_language(docs, docs.where("doc_id < 45")).collect()}
    assert len(got) == 93 and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([got[i].lang_pred == lang for i, _, lang, _ in rows[45:]]) > 0.95
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert {r.lang_pred for r in with_language(docs, docs.where("false")).collect()} == {"und"}


def test_copies_leave_room_for_other_texts(spark):
    rows = [(prose(i, "aa", 20), "aa") for i in range(12) for _ in range(50)]
    sample = labelled_text(spark.createDataFrame(rows, "text string, lang string"), documents=8, characters=400)
    assert len(set(sample["aa"].split(b"\n"))) == 8


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts with invented insults of one stem, and texts of low quality."""
    rows, labels = [], []
    for i in range(600):
        kind = ("clean", "clean", "toxic", "low")[i % 4]
        extra = {"clean": [], "toxic": ["grumfink", "grumfok", "grumful"] * 2, "low": ["##kor%%", "vel$$"] * 8}[kind]
        rows.append((i, prose(i, "aa", 60 + i % 90, extra), 7))
        labels.append((i, int(kind != "low"), int(kind == "toxic"), kind))
    rows += [(1000, None, 7), (1001, "", 7), (1002, "kor " * 30_000, 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxicity int"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int, label string")


def test_toxicity_of_unseen_texts(labelled):
    docs, labels = labelled
    score = {r.doc_id: r.toxicity for r in with_toxicity(docs, labels.where("doc_id < 400")).collect()}
    right = [(score[r.doc_id] >= 0.5) == (r.toxic == 1) for r in labels.where("doc_id >= 400").collect()]
    assert np.mean(right) > 0.95 and len(score) == 603
    assert max(score[i] for i in (1000, 1001, 1002)) < 0.5
    assert with_toxicity(docs, labels.where("false")).where("toxicity = 0").count() == 603


def test_rates_reach_the_targets(labelled):
    docs, labels = labelled
    targets = {"clean": 0.7, "toxic": 0.05, "low": 0.25}
    rows = with_rates(docs.where("doc_id < 1000"), labels.select("doc_id", "label"), targets).collect()
    drawn = np.sum([r.n_tokens * r.rate * np.array(r.belief) for r in rows], axis=0)
    assert np.abs(drawn / drawn.sum() - [targets[k] for k in sorted(targets)]).max() < 0.005
    assert min(r.rate for r in rows) >= 0
    assert with_rates(docs.where("false"), labels.select("doc_id", "label"), targets).count() == 0


def test_text_counts(spark):
    eight = "a b c d e f g h"
    texts = {1: f"{eight} x {eight}", 2: "é# b\n\n \né# b\né# b ", 3: None, 4: "a " * 12}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in with_text_counts(docs).collect()}
    assert got == {1: (17, 17, 0, 0, 16), 2: (6, 9, 3, 1, 0), 3: (0, 0, 0, 0, 0), 4: (12, 12, 0, 0, 12)}


def test_verdicts_spare_good_documents(spark, labelled):
    docs, labels = labelled
    got = {r.doc_id: r for r in with_quality_verdict(docs.selectExpr("doc_id", "text", "'aa' as lang"), labels, risk=0.5).collect()}
    by_label = lambda kind: [got[r.doc_id].kept for r in labels.where(f"label = '{kind}'").collect()]
    assert np.mean(by_label("clean")) > 0.95 and np.mean(by_label("low")) < 0.05
    assert got[1000].base_failed and not got[1000].kept and got[1002].base_failed


def test_cutoffs_need_proof():
    assert at_most(0, 100, 0.01) == pytest.approx(0.99**100) and at_most(5, 5, 0.5) == 1
    test = next(iter(TESTS))
    none_above = lambda n: {("s", test): [n] + [0] * len(TESTS[test][1])}
    assert certified_cutoffs(none_above(50), 0.05, 0.05) == {}
    assert certified_cutoffs(none_above(5000), 0.05, 0.05) == {("s", test): TESTS[test][1][0]}


def test_neighbours_against_brute_force(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[7]  # a group of copies
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    got = {}
    for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    wide, hits = vectors.astype(float), 0
    for q in range(0, 3000, 20):
        score = wide @ wide[q]
        best = [i for i in np.lexsort((np.arange(3000), -score.round(9))) if i != q][:20]
        found = sorted(got[q])
        assert [r for r, _, _ in found] == list(range(1, 21)) and np.allclose([s for *_, s in found], score[[i for _, i, _ in found]])
        hits += len({i for _, i, _ in found} & set(best))
    assert hits / (20 * len(got)) >= 0.9 and len(got) == 150
    assert nearest(spark.createDataFrame(odd[:4], "vec_id long, embedding array<float>"), "true").count() == 0


def test_neighbours_in_many_small_lists(spark):
    dice = np.random.default_rng(2)
    spread, tight = dice.standard_normal((6000, 32)), np.repeat(dice.standard_normal((300, 32)), 4, axis=0) + 1e-3 * dice.standard_normal((1200, 32))
    for vectors, k, least in ((spread, 20, 0.9), (tight, 60, 0.0)):
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
        got, hits = {}, 0
        for r in nearest(rows, "vec_id % 50 = 0", k=k, list_rows=4).collect():
            got.setdefault(r.query_id, set()).add(r.vec_id)
        for q in range(0, len(vectors), 50):
            best = [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:k]
            assert len(got[q]) == k
            hits += len(got[q] & set(best))
        assert hits >= least * k * len(got)


def test_chance_of_few_hits():
    plain = lambda k, n, p: sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    for k, n, p in ((0, 1, 0.01), (0, 700, 0.01), (3, 700, 0.01), (12, 700, 0.01), (699, 700, 0.01), (40, 60, 0.5)):
        assert at_most(k, n, p) == pytest.approx(plain(k, n, p), rel=1e-9)
    assert at_most(10**7, 10**9, 0.01) == pytest.approx(0.5, abs=1e-3)


def test_columns_named_like_counts_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a b", "x", None)], "doc_id int, text string, n_words string, n_symbols int")
    assert with_text_counts(docs).first().asDict() == {"doc_id": 1, "n_words": 2, "word_chars": 2, "n_symbols": 0, "n_dup_lines": 0, "n_repeat_words": 0}
