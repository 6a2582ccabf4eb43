import hashlib
import random
from collections import defaultdict

import duckdb
import pytest

from reviewlens.llm import line_dedup
from reviewlens.llm.line_dedup import WITHOUT_COMMON_LINES_SQL, without_common_lines
from reviewlens.llm.sharding import balanced_shards

SCHEMA = "doc_id long, text string, row int, n_lines string"


@pytest.mark.parametrize("hot_lines", [2, 100_000])
def test_common_lines_equal_the_statement(spark, monkeypatch, hot_lines):
    monkeypatch.setattr(line_dedup, "HOT_LINES", hot_lines)
    pick = random.Random(4)
    lines = ["short", "", "  ", "A line that many documents hold", "a LINE that many documents hold \t", "Überall dieselbe lange Zeile hier", "überall dieselbe lange Zeile hier", *(f"a longer line with number {i}" for i in range(30))]
    rows = [(i, "\n".join(pick.choices(lines, k=pick.randrange(1, 9))), i, "x") for i in range(60)] + [(100, None, 1, "x"), (101, "", 1, None), (102, "\n\n", 1, "x"), (103, "\n".join(lines * 50), 1, "x")]
    got = without_common_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.row) for r in got} == {(r[0], r[2]) for r in rows}
    with duckdb.connect() as db:
        db.execute("create table documents (doc_id bigint, text varchar)")
        db.executemany("insert into documents values (?, ?)", [r[:2] for r in rows])
        expected = db.execute(WITHOUT_COMMON_LINES_SQL).fetchall()
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256(r.text.encode()).hexdigest()) for r in got) == sorted(expected)
    assert sum(r.n_dropped for r in got) > 100


def test_common_lines_of_empty_and_repeated_rows(spark):
    assert without_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    same = [(1, "the same line in one document", 1, "x")] * 4
    assert [r.n_dropped for r in without_common_lines(spark.createDataFrame(same, SCHEMA)).collect()] == [0] * 4


def test_shards_are_even_and_gapless_and_move_little(spark):
    docs = spark.range(4003).selectExpr("id * 17 as doc_id", "id as slot", "id as rank")
    placed = {n: {r.doc_id: (r.shard, r.slot) for r in balanced_shards(docs, n).collect()} for n in (40, 41)}
    slots = defaultdict(list)
    for shard, slot in placed[40].values():
        slots[shard].append(slot)
    assert len(placed[40]) == 4003 and {len(s) for s in slots.values()} == {100, 101} and len(slots) == 40
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = sum(placed[40][i][0] != placed[41][i][0] for i in placed[40])
    assert moved < 4003 * 0.15  # a new shard takes 2.4 %; dealing anew would move 97 %


def test_shards_of_empty_and_repeated_rows(spark):
    assert balanced_shards(spark.createDataFrame([], "doc_id long"), 3).count() == 0
    got = balanced_shards(spark.createDataFrame([(None,)] * 2 + [(5,)] * 7, "doc_id long"), 3).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in got) == [3, 3, 3]
