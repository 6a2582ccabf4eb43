import pytest

from reviewlens.functions.replies import _validate, parse_replies, strip_code_fences

GOOD = '{"review_id": "r1", "category": "bug", "urgency": "high", "summary": "s", "tags": ["a"]}'
EMPTY_TAGS = '{"review_id": "r1", "category": "bug", "urgency": "high", "summary": "s", "tags": []}'

# Replies below are made up for the test, modelled on what a language model
# returns: fenced, truncated, wrongly typed and so on.
FENCE_CASES = [
    (GOOD, GOOD),
    ("\n\n  " + GOOD + "\n", GOOD),
    ("```json\n" + GOOD + "\n```", GOOD),
    ("```\n" + GOOD + "\n```", GOOD),
    ("```json\n" + GOOD, GOOD),
    ("```json\n" + GOOD + "\n```\nHope this helps!", GOOD),
    ("```JSON\n" + GOOD + "\n```", "JSON\n" + GOOD),
    ("Here you go:\n```json\n" + GOOD + "\n```", "Here you go:\n```json\n" + GOOD + "\n```"),
    (None, None),
]


def test_strip_code_fences(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(FENCE_CASES)],
                               "i int, raw string")
    got = [r[0] for r in df.orderBy("i").select(strip_code_fences("raw")).collect()]
    assert got == [want for _, want in FENCE_CASES]


VALIDATION_CASES = [
    (GOOD, True),
    (EMPTY_TAGS, True),
    ('{"review_id": "r1", "category": "bug", "urgency": "high", "summary": "s", "tags": [], "x": 1}', True),
    ('{"review_id": "r2", "category": "Bug", "urgency": "critical", "summary": "s", "tags": ["a","b","c","d","e","f"]}', True),
    ('{"review_id": "r1", "category": "bug", "urgency": "high", "summary": "s", "tags": [], "x": NaN}', True),
    ('{"review_id": "r1", "review_id": "r9", "category": "bug", "urgency": "high", "summary": "s", "tags": []}', True),
    ("", False),
    ('{"review_id": "r1", "category": "bug"', False),
    ("{'review_id': 'r1'}", False),
    ("[" + GOOD + "]", False),
    (GOOD + " trailing prose", False),
    (GOOD + GOOD, False),
    ('{"review_id": "r1", "category": "bug", "urgency": "high", "tags": []}', False),
    ('{"review_id": "r1", "category": "bug", "urgency": "high", "summary": null, "tags": []}', False),
    ('{"review_id": 7, "category": "bug", "urgency": "high", "summary": "s", "tags": []}', False),
    ('{"review_id": "r1", "category": "bug", "urgency": "high", "summary": "s", "tags": "a"}', False),
    ('{"review_id": "r1", "category": "bug", "urgency": "high", "summary": "s", "tags": [null]}', False),
    ('{"review_id": "r1", "category": "bug", "urgency": "high", "summary": "s", "tags": [1]}', False),
    ('{"review_id": "r1", "category": "bug", "urgency": "high", "summary": "a\nb", "tags": []}', False),
    (None, False),
    ('{"review_id": "r1", "category": "bug", "urgency": "high", "summary": "s", "tags": []}] {"x": 1}', False),
    ('{"review_id": "r1", "category": "bug", "urgency": "high", "summary": "s", "tags": [], "n": Infinity}', True),
    ('{"review_id": "r1", "category": "bug", "urgency": "high", "summary": "s", "tags": [null, "a"]}', False),
    ('{"review_id": "r1", "category": "bug", "urgency": "high", "summary": true, "tags": []}', False),
]


@pytest.mark.parametrize("content,valid", VALIDATION_CASES)
def test_validate(content, valid):
    assert _validate(content)[0] is valid


def test_spark_validation_agrees_with_python(spark):
    from pyspark.sql import functions as F
    from reviewlens.functions.replies import parse_reply
    rows = [(i, c) for i, (c, _) in enumerate(VALIDATION_CASES)]
    df = spark.createDataFrame(rows, "i int, c string")
    got = df.orderBy("i").select(parse_reply(F.col("c")).alias("p")).collect()
    for (content, want), r in zip(VALIDATION_CASES, got):
        assert r.p.valid is want, content
        assert tuple(r.p) == _validate(content) or not want, content


def test_duplicate_key_takes_last_value():
    out = _validate('{"review_id": "r1", "review_id": "r9", "category": "bug", '
                    '"urgency": "high", "summary": "s", "tags": []}')
    assert out[1] == "r9"


def test_parse_udf_runs_in_spark(spark):
    from pyspark.sql import functions as F
    from reviewlens.functions.replies import parse_reply
    df = spark.createDataFrame([(GOOD,), ("nope",), (None,)], "c string")
    got = df.select(parse_reply(F.col("c")).alias("p")).select("p.valid", "p.echoed_id").collect()
    assert [tuple(r) for r in got] == [(True, "r1"), (False, None), (False, None)]


def test_half_emoji_and_deep_nesting_give_one_row_each(spark):
    half = "\\ud83d"  # made-up replies: half of an emoji in every field, and brackets without end
    reply = f'{{"review_id": "a{half}", "category": "bug{half}", "urgency": "low", "summary": "{half}", "tags": ["{half}x"], "more{half}": 1}}'
    df = spark.createDataFrame([(reply,), ("[" * 200_000,)], "c string")
    good, deep = [r.p for r in parse_replies(df, "c").collect()]
    assert good.valid and good.echoed_id == "a\ufffd" and good.tags == ["\ufffdx"] and good["keys"][-1] == "more\ufffd"
    assert not deep.valid
