"""The corpus pipeline from documents to token ids; all texts are invented for the test."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

# Columns beyond the first five are named like those that operators add.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, rate string, belief int, copy string, n_lines string, n_tokens int, lost int"
WORDS = {"en": "the and of with from this that they water house", "de": "der und von mit aus dies dass sie wasser haus"}
LINE = "A licence line that many of the documents hold"


def text(seed: int, lang: str) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang].split()) + pick.choice(["", "", "s", "en", str(seed % 7)]) for _ in range(120))


@pytest.fixture
def tables(spark, tmp_path):
    rows = [(i, text(i, "de" if i % 3 == 0 else "en"), "de" if i % 3 == 0 else "en") for i in range(60)]
    rows += [(100, rows[1][1], None), (102, rows[2][1] + " one more", None), (103, None, "en"), (104, "", None), (105, "12 34 !?", None)]
    rows += [(110 + i, f"{text(500 + i, 'en')}\n{LINE}", None) for i in range(4)] + [(120, text(900, "en") * 40, "en"), rows[5], rows[5]]
    whole = [(i, t, lang, None, len(t or ""), f"s{i}", f"r{i}", i, f"c{i}", f"l{i}", i, i) for i, t, lang in rows]
    spark.createDataFrame(whole, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 5 > 0, i % 11 == 0) for i in range(60)], "doc_id long, quality boolean, toxic boolean").selectExpr(
        "doc_id", "int(quality) as quality", "int(toxic) as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_every_stage_keeps_columns_and_clean_documents(spark, tables):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, tables), "stage")
        assert f"{docs.columns}" == f"{[c.split()[0] for c in SCHEMA.split(', ')]}", name
        kept[name] = docs.collect()
        for r in kept[name]:
            assert (r.score, r.rate, r.belief, r.copy, r.n_lines, r.n_tokens, r.lost) == (f"s{r.doc_id}", f"r{r.doc_id}", r.doc_id, f"c{r.doc_id}", f"l{r.doc_id}", r.doc_id, r.doc_id)
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert not ids["language"] & {103, 104, 105} and len(ids["language"]) >= 64
    assert {r.doc_id: r.lang for r in kept["language"]}[100] == "en"
    assert [r.doc_id for r in kept["common lines"] if LINE in r.text] == [113]
    assert ids["language"] - ids["near duplicates"] == {100, 102} and len(kept["near duplicates"]) == len(ids["near duplicates"])

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    name, encode = corpus_pipeline.STAGES[-1]
    coded = {r.doc_id: (r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in encode(spark, docs, tables).collect()}
    expected = {r.doc_id: tokenizer.encode(r.text, add_special_tokens=False).ids for r in kept["domain mixing"]}
    assert coded == {i: (len(x), x) for i, x in expected.items()}


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
