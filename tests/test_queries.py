"""Laws of the named jobs on the sf0.01 tables: row counts, sums, bounds,
approximation error and brute-force comparisons."""

import itertools

import pytest
from pyspark.sql import functions as F

from reviewlens import jobs


@pytest.fixture(scope="module")
def triaged(spark, sf01):
    return jobs.triage_run(spark, sf01).cache()


def test_triage_covers_every_clean_row(spark, sf01, triaged):
    clean = jobs.load_clean_reviews(spark, sf01)
    assert triaged.count() == clean.count()
    assert triaged.select("ingest_seq").distinct().count() == triaged.count()
    cats = jobs.category_counts(spark, sf01).agg(F.sum("reviews")).first()[0]
    assert cats == triaged.count()


def test_matrix_rows_sum_to_distribution(spark, sf01):
    m = jobs.urgency_category_matrix(spark, sf01).groupBy("urgency").agg(F.sum("reviews").alias("n"))
    d = jobs.urgency_distribution(spark, sf01)
    assert {r.urgency: r.n for r in m.collect()} == {r.urgency: r.reviews for r in d.collect()}


def test_floor_never_lowers(spark, sf01):
    rank = F.create_map(F.lit("low"), F.lit(0), F.lit("medium"), F.lit(1), F.lit("high"), F.lit(2))
    df = jobs.apply_urgency_floor(spark, sf01)
    bad = df.where(rank[F.col("urgency")] < rank[F.col("urgency_before")]).count()
    raised_by_good_rating = df.where((F.col("rating") > 2)
                                     & (F.col("urgency") != F.col("urgency_before"))).count()
    assert bad == 0 and raised_by_good_rating == 0


def test_tags_rules(spark, sf01):
    t = jobs.extract_tags(spark, sf01)
    assert t.where(F.col("tags").isNull()).count() == 0
    assert t.where(F.size("tags") > 5).count() == 0
    assert t.where(F.exists("tags", lambda x: x.rlike("[A-Z ]") | x.isin("app", "issue", "problem"))).count() == 0


def test_audit_sample(spark, sf01):
    s = jobs.audit_sample_per_category(spark, sf01)
    ruled = jobs.rule_triage_run(spark, sf01)
    sizes = {r.category: r.n for r in ruled.groupBy("category").agg(F.count("*").alias("n")).collect()}
    got = {r.category: r.n for r in s.groupBy("category").agg(F.count("*").alias("n")).collect()}
    assert got == {c: min(20, n) for c, n in sizes.items()}
    assert s.select("ingest_seq").distinct().count() == s.count()


def test_distinct_authors_within_error(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/raw_reviews.parquet")
    exact = {r.app_id: r.n for r in raw.groupBy("app_id").agg(F.count_distinct(
        F.when(F.col("author_name") != "N/A", F.col("author_name"))).alias("n")).collect()}
    approx = {r.app_id: r.authors_approx for r in jobs.distinct_authors_approx(spark, sf01).collect()}
    errs = [abs(approx[a] - n) / max(n, 1) for a, n in exact.items()]
    assert max(errs) <= 0.05 and sum(e <= 0.02 for e in errs) >= 0.95 * len(errs)


def test_latency_percentile_rank_error(spark, sf01):
    rep = spark.read.parquet(f"{sf01}/model_replies.parquet").dropDuplicates(["reply_id"])
    groups = {}
    for r in rep.select("run_id", "status", "latency_ms").collect():
        groups.setdefault((r.run_id, "ok" if r.status == "ok" else "failed"), []).append(r.latency_ms)
    for r in jobs.reply_latency_percentiles(spark, sf01).collect():
        vals = sorted(groups[(r.run_id, r.outcome)])
        assert r.requests == len(vals)
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert lo <= (q + 0.01) * len(vals) and hi >= (q - 0.01) * len(vals)


def test_author_rings_match_brute_force(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_reviews.parquet").collect()
    missing = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
               "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
    by_text = {}
    for r in raw:
        if (r.review_text is None or r.review_text in missing or len(r.review_text) < 20
                or r.author_name is None or r.author_name == "N/A"):
            continue
        by_text.setdefault(r.review_text, []).append((r.author_name, r.review_id))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for rows in by_text.values():
        for (a, ia), (b, ib) in itertools.combinations(rows, 2):
            if a != b and ia != ib:
                parent[find(a)] = find(b)
    comps = {}
    for a in list(parent):
        comps.setdefault(find(a), set()).add(a)
    want = {a: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for a in c}
    got = {r.author_name: (r.ring_id, r.ring_size)
           for r in jobs.duplicate_author_rings(spark, sf001).collect()}
    assert got == want


def test_classifiers_meet_quality(spark, sf1):
    from reviewlens.functions.lexicon import Lexicon
    from reviewlens.operators import cleaning, models
    from reviewlens.sources.tables import Tables
    t = Tables(spark, sf1)
    clean = cleaning.load_clean_reviews(t.raw_reviews)
    lex = Lexicon.from_table(t.lexicon_terms)
    cat = models.train_category_classifier(clean, t.review_labels, lex)
    assert cat.holdout_examples >= 200 and cat.holdout_accuracy >= 0.75
    assert cat.predictions.where(F.col("predicted_category").isNull()).count() == 0
    urg = models.train_urgency_classifier(clean, t.review_labels, lex)
    assert urg.holdout_accuracy >= 0.75 and urg.high_recall >= 0.70


def test_release_impact_matches_brute_force(spark, sf001):
    import datetime as dt
    from reviewlens.functions.lexicon import Lexicon
    from reviewlens.plans.triage import rule_triage
    from reviewlens.operators.feed import review_release_impact
    from reviewlens.sources.tables import load_table
    lex = Lexicon.from_table(load_table(spark, sf001, "lexicon_terms"))
    ruled = rule_triage(load_table(spark, sf001, "raw_reviews"), lex,
                        keep=["app_id", "source", "review_timestamp"])
    rel = load_table(spark, sf001, "app_releases")
    got = {(r.app_id, r.platform, r.version): (r.reviews_before, r.bugs_before, r.reviews_after,
                                               r.bugs_after)
           for r in review_release_impact(ruled, rel).collect()}
    plat = {"google_play": "android", "app_store": "ios"}
    rows = []
    for r in ruled.collect():
        ts = r.review_timestamp
        try:
            day = dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%SZ").date() if ts and len(ts) == 20 else None
        except ValueError:
            day = None
        if day and r.source in plat:
            rows.append((r.app_id, plat[r.source], day, r.category == "bug"))
    for x in rel.collect():
        d0 = x.released_at.date()
        mine = [(d - d0).days for a, p, d, _ in rows if a == x.app_id and p == x.platform]
        bugs = [(d - d0).days for a, p, d, b in rows if a == x.app_id and p == x.platform and b]
        want = (sum(-7 <= o < 0 for o in mine), sum(-7 <= o < 0 for o in bugs),
                sum(0 <= o < 7 for o in mine), sum(0 <= o < 7 for o in bugs))
        assert got[(x.app_id, x.platform, x.version)] == want
