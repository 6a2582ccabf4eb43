import random

import pytest

from reviewlens.llm.jaccard import near_duplicate_groups, one_of_each_group


def plain(rows, width, percent):
    """All pairs compared, groups by repeated merging."""
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j]:
                both = len(sets[i] & sets[j])
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                    low, high = sorted((group[i], group[j]))
                    group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_equals_comparing_all_pairs(spark, invented, width, percent):
    pick, rows = random.Random(width), []
    shared = invented(77, 60)
    for i in range(40):
        words = invented(i, pick.choice([5, 12, 20, 40, 90, 200]))
        for _ in range(pick.choice([1, 1, 2, 5, 12])):
            copy = list(words)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = f"x{pick.randrange(99)}"
            if i % 7 == 0:
                copy = copy[:40] + shared
            rows.append((pick.randrange(10**6), " ".join(copy)))
    rows += [(10**7, None), (10**7 + 1, ""), (10**7 + 2, " \n "), (10**7 + 3, "Two words"), (10**7 + 4, "two WORDS"), (10**7 + 5, "É é"), (10**7 + 6, "é é"), (10**7 + 7, "one")]
    rows = list(dict(rows).items())
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, width, percent).collect()}
    expected = plain(rows, width, percent)
    assert got == expected
    assert sum(i != c for i, (_, c) in expected.items()) > 20


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string, n int, key string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f g", 1, "k"), (1, "a b c d e f g", 1, "k"), (2, "a b c d e f g", None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == [(1, 3, 1), (2, 3, 1)]


def test_the_longest_text_of_a_doc_id_counts(spark, invented):
    a, b = " ".join(invented(1, 40)), " ".join(invented(2, 60))
    rows = [(1, a), (2, b), (3, a), (3, b + " more"), (3, None), (4, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = near_duplicate_groups(docs, 3, 90).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 2), (3, 2), (4, 4)]
    assert sorted(map(tuple, one_of_each_group(docs, 3, 90).collect())) == [(1, a), (2, b), (4, "")]
