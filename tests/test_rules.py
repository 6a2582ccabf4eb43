from pyspark.sql import functions as F

from reviewlens.functions.lexicon import Lexicon, Term
from reviewlens.functions.text import first_sentence

LEX = Lexicon([
    Term("crash", "bug", "category", 1), Term("black screen", "bug", "category", 1),
    Term("refund", "payment", "category", 2), Term("ad", "ads", "category", 3),
    Term("ads", "ads", "category", 3), Term("slow", "performance", "category", 4),
    Term("please add", "feature_request", "category", 5), Term("love", "praise", "category", 6),
    Term("bad", "complaint", "category", 7), Term("problem", "complaint", "category", 7),
    Term("reklam", "ads", "category", 3),
    Term("crash", None, "high_urgency", None), Term("refund", None, "high_urgency", None),
])


def _one(spark, text, expr):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t"))).first()[0]


def test_category_boundaries_and_precedence(spark):
    cases = {"I want to add more": "other", "bad game": "complaint", "An AD everywhere": "ads",
             "slow and it will CRASH": "bug", "ads, refund please": "payment",
             "çok reklam var": "ads", "reklamlar": "other", "crash2": "bug", "": "other",
             "love it, but ads": "ads", "black  screen": "other", "Black Screen!": "bug"}
    for text, want in cases.items():
        assert _one(spark, text, LEX.category) == want, text


def test_urgency(spark):
    df = spark.createDataFrame([("it is slow",), ("it crash",), ("bad",), ("love",), ("it crashes",)], "t string")
    got = df.select(LEX.urgency(F.col("t"), LEX.category(F.col("t")))).collect()
    assert [r[0] for r in got] == ["medium", "high", "medium", "low", "low"]


def test_tags_order_and_rules(spark):
    assert _one(spark, "Slow. Ads and an ad, black screen then crash", LEX.tags) == [
        "slow", "ads", "ad", "black_screen", "crash"]
    assert _one(spark, "problem: bad", LEX.tags) == ["bad"]
    assert _one(spark, "nothing here", LEX.tags) == []
    assert _one(spark, None, LEX.tags) == []
    many = "love slow ads crash refund bad please add"
    assert len(_one(spark, many, LEX.tags)) == 5


def test_first_sentence(spark):
    cases = {"1.5 stars. Bad": "1.5 stars.", "  Hello world!  Next": "Hello world!",
             "no end": "no end", " \n\t ": "", "Why? Because": "Why?",
             "v1.2.3 broke it": "v1.2.3 broke it", "Done.\nMore": "Done."}
    for text, want in cases.items():
        assert _one(spark, text, first_sentence) == want, text


def test_lexicon_of_any_size(spark):
    terms = [Term(f"word{i:05d} x", "bug", "category", 1) for i in range(10_000)]
    lexicon = Lexicon(terms + [Term("word00001", "ads", "category", 3)])
    assert _one(spark, "Word00001 x; word09999 x!", lexicon.tags) == ["word00001_x", "word00001", "word09999_x"]
    assert _one(spark, "word00001, xword00002 x", lexicon.category) == "ads"


def test_tags_may_overlap(spark):
    lexicon = Lexicon([Term(t, "bug", "category", 1) for t in ("black screen", "screen", "screen-time", "c++", "black")])
    assert _one(spark, "black screen-time in c++", lexicon.tags) == ["black_screen", "black", "screen-time", "screen", "c++"]
