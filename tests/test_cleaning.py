import pytest

from reviewlens.operators.cleaning import (MissingColumnsError, cleaning_counts,
                                           dedupe_by_text, drop_missing_text,
                                           load_clean_reviews, require_columns)

SCHEMA = "ingest_seq long, review_id string, review_text string, rating string, thumbs_up string"


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_missing_tokens_dropped_whitespace_kept(spark):
    rows = [(1, "a", "", "1", "0"), (2, "b", "N/A", "1", "0"), (3, "c", "None", "1", "0"),
            (4, "d", "   ", "1", "0"), (5, "e", None, "1", "0"), (6, "f", "none", "1", "0"),
            (7, "g", " N/A", "1", "0"), (8, "h", "nan", "1", "0"), (9, "i", "ok", "1", "0")]
    got = sorted(r.ingest_seq for r in drop_missing_text(_df(spark, rows)).collect())
    assert got == [4, 6, 7, 9]


def test_dedupe_keeps_earliest_exact_text(spark):
    rows = [(10, "x", "Good game", "5", "1"), (3, "y", "Good game", "4", "9"),
            (4, "z", "good game", "5", "0"), (5, "w", "Good game ", "5", "0"),
            (6, "v", None, "1", "0"), (7, "u", "N/A", "1", "0")]
    clean = load_clean_reviews(_df(spark, rows))
    assert sorted((r.ingest_seq, r.review_id) for r in clean.collect()) == [
        (3, "y"), (4, "z"), (5, "w")]
    dd = sorted(r.ingest_seq for r in dedupe_by_text(_df(spark, rows)).collect())
    assert dd == [3, 4, 5, 6]


def test_dedupe_ignores_partitioning(spark):
    rows = [(i, f"r{i}", f"text {i % 7}", "3", "0") for i in range(200)]
    a = sorted(tuple(r) for r in load_clean_reviews(_df(spark, rows).repartition(13)).collect())
    b = sorted(tuple(r) for r in load_clean_reviews(_df(spark, rows).coalesce(1)).collect())
    assert a == b and [r[0] for r in a] == list(range(7))


def test_cleaning_is_idempotent(spark):
    rows = [(i, f"r{i}", ["a", "b", "", None][i % 4], "3", "0") for i in range(20)]
    once = load_clean_reviews(_df(spark, rows))
    twice = load_clean_reviews(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_cleaning_counts(spark):
    rows = [(1, "a", "x", "1", "0"), (2, "b", "x", "1", "0"), (3, "c", None, "1", "0"),
            (4, "d", "y", "1", "0")]
    r = cleaning_counts(_df(spark, rows)).first()
    assert (r.rows_in, r.rows_with_text, r.rows_out) == (4, 3, 2)
    e = cleaning_counts(_df(spark, [])).first()
    assert (e.rows_in, e.rows_with_text, e.rows_out) == (0, 0, 0)


def test_require_columns_names_missing(spark):
    df = spark.createDataFrame([(1, "a")], "ingest_seq long, review_id string")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df)
    assert "review_text" in str(err.value) and "rating" in str(err.value)
    full = _df(spark, [(1, "a", "t", "1", "0")])
    assert require_columns(full) is full


def test_whole_numbers_beyond_long(spark):
    from reviewlens.functions.text import is_whole
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1e19,), (2.0,), (2.5,), (-3.0,)], "x double")
    assert [r[0] for r in df.select(is_whole(F.col("x"))).collect()] == [True, True, False, True]
