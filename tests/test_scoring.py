import pytest
from pyspark.sql import functions as F

from reviewlens.functions.scoring import (coerce_rating, coerce_votes, priority_score,
                                          urgency_floor, urgency_weight)

SCORE_CASES = [
    ("high", "1", "0", 140.0),
    ("high", "2", "15", 145.0),
    ("high", "1", "900", 190.0),
    ("low", "5", "0", 10.0),
    ("low", "junk", None, 30.0),
    ("medium", "4.5", "2", 57.0),
    ("HIGH", "1", "0", 50.0),
    ("low", "9", "-5", -35.0),
    ("low", "1d", "NaN", 30.0),
]


def test_priority_score_cases(spark):
    df = spark.createDataFrame(SCORE_CASES, "urgency string, rating string, votes string, want double")
    out = df.select(priority_score("urgency", coerce_rating("rating"), coerce_votes("votes"))
                    .alias("got"), "want").collect()
    assert [r.got for r in out] == [r.want for r in out]


@pytest.mark.parametrize("text,want", [
    ("4", 4.0), (" 2 ", 2.0), ("4.0", 4.0), ("-3", -3.0), (".5", 0.5), ("1e3", 1000.0),
    (None, 3.0), ("", 3.0), ("five stars", 3.0), ("4/5", 3.0), ("1,204", 3.0), ("NaN", 3.0),
    ("inf", 3.0), ("1d", 3.0), ("0x10", 3.0), ("2025-06-01T00:00:00Z", 3.0), ("0", 0.0),
])
def test_coerce_rating(spark, text, want):
    got = spark.createDataFrame([(text,)], "r string").select(coerce_rating("r")).first()[0]
    assert got == want


def test_urgency_weight_is_case_sensitive(spark):
    df = spark.createDataFrame([("high",), ("medium",), ("low",), (None,), ("High",),
                                ("critical",)], "u string")
    assert [r[0] for r in df.select(urgency_weight("u")).collect()] == [100, 50, 10, 10, 10, 10]


def test_urgency_floor(spark):
    rows = [("low", 2.0, 9.0, "low"), ("low", 2.0, 10.0, "medium"), ("low", 2.0, 49.0, "medium"),
            ("low", 2.0, 50.0, "high"), ("low", 3.0, 99.0, "low"), ("high", 1.0, 10.0, "high"),
            ("medium", 1.0, 10.0, "medium"), ("medium", 2.0, 50.0, "high")]
    df = spark.createDataFrame(rows, "u string, r double, v double, want string")
    out = df.select(urgency_floor("u", "r", "v").alias("got"), "want").collect()
    assert [r.got for r in out] == [r.want for r in out]
