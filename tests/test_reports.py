from reviewlens.operators import reports

SCORED = ("ingest_seq long, review_id string, category string, urgency string, summary string, "
          "tags array<string>, rating double, thumbs_up double, priority_score double")


def _scored(spark, rows):
    full = [(i, f"r{i}", c, u, s, t, 3.0, 0.0, p) for i, c, u, s, t, p in rows]
    return spark.createDataFrame(full, SCORED)


def test_absent_and_unknown_urgency(spark):
    df = _scored(spark, [(1, "bug", "high", "a", [], 100.0), (2, "ads", "medium", "b", [], 50.0),
                         (3, "other", "critical", "c", [], 10.0)])
    counts = {r.urgency: r.reviews for r in reports.urgency_counts(df).collect()}
    assert counts == {"high": 1, "medium": 1, "critical": 1}
    dist = [(r.urgency, r.level_order, r.reviews) for r in
            reports.urgency_distribution(df).orderBy("level_order").collect()]
    assert dist == [("high", 1, 1), ("medium", 2, 1), ("low", 3, 0)]
    m = {(r.urgency, r.category): r.reviews for r in reports.urgency_category_matrix(df).collect()}
    assert len(m) == 9 and m[("low", "other")] == 0 and m[("high", "bug")] == 1
    for level, n in [("high", 1), ("medium", 1), ("low", 0)]:
        assert sum(v for (u, _), v in m.items() if u == level) == n


def test_empty_distribution_is_three_zeros(spark):
    df = _scored(spark, [])
    assert [r.reviews for r in reports.urgency_distribution(df).collect()] == [0, 0, 0]


def test_top_urgent_ties_and_short_input(spark):
    rows = [(i, "bug", "high", "s", [], 190.0 if i % 3 == 0 else 100.0) for i in range(30, 0, -1)]
    top = reports.top_urgent(_scored(spark, rows)).collect()
    assert [r.ingest_seq for r in top] == [3, 6, 9, 12, 15, 18, 21, 24, 27, 30]
    assert [r.rank for r in top] == list(range(1, 11))
    few = reports.top_urgent(_scored(spark, rows[:4])).collect()
    assert len(few) == 4


def test_digest_lengths(spark):
    rows = [(1, "bug", "high", "x" * 5, [], 3.0), (2, "bug", "high", "y" * 60, [], 2.0),
            (3, "bug", "high", "z" * 61, [], 1.0)]
    got = [len(r.summary_short) for r in
           reports.escalation_digest(_scored(spark, rows)).orderBy("rank").collect()]
    assert got == [8, 63, 63]


def test_tag_reports(spark):
    rows = [(1, "bug", "high", "s", ["crash", "crash", "login"], 1.0),
            (2, "bug", "low", "s", ["login", "crash"], 1.0),
            (3, "ads", "low", "s", [], 1.0)]
    df = _scored(spark, rows)
    assert {r.tag: r.reviews for r in reports.tag_frequency(df).collect()} == {"crash": 2, "login": 2}
    pairs = {(r.tag_a, r.tag_b): r.reviews for r in reports.tag_cooccurrence(df).collect()}
    assert pairs == {("crash", "login"): 2}
    top = [(r.category, r.rank, r.tag) for r in reports.top_tags_per_category(df).collect()]
    assert sorted(top) == [("bug", 1, "crash"), ("bug", 2, "login")]


def test_score_histogram(spark):
    df = _scored(spark, [(1, "a", "low", "s", [], 152.0), (2, "a", "low", "s", [], -35.0)])
    got = {r.bucket_start: r.reviews for r in reports.score_histogram(df).collect()}
    assert got == {150: 1, -40: 1}
