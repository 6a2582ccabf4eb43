"""Turning a stored model reply into a validated five-field analysis.

Fence stripping is a pair of Spark regular expressions.  Validation follows
Python's ``json`` module exactly: a repeated key keeps its last value,
``NaN``/``Infinity`` are numbers, raw control characters inside strings are
errors.  Spark's JSON readers differ on exactly these points, so the check
runs as an Arrow-batched pandas UDF around ``json.loads``: one small, pure
function per reply, with Spark partitioning and scheduling the work.  (A
JVM-first variant, ``try_parse_json`` plus single-document guards, gave the
same answers but ran about three times slower, because the guards parse
each reply several times.)
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import col_, trim_ws

ANALYSIS_FIELDS = ["review_id", "category", "urgency", "summary", "tags"]

PARSED_TYPE = T.StructType([
    T.StructField("valid", T.BooleanType(), False),
    T.StructField("echoed_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("urgency", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("keys", T.ArrayType(T.StringType())),
])

_FENCE = "```"
_FENCED_BODY = r"(?s)^```(.*?)(?:```|\z)"


def strip_code_fences(raw: str | Column) -> Column:
    """Trimmed reply; when it opens with a fence, the text up to the next
    fence (or the end), less a leading lowercase 'json', trimmed again."""
    s = trim_ws(col_(raw))
    body = F.regexp_extract(s, _FENCED_BODY, 1)
    body = F.when(body.startswith("json"), F.substring(body, 5, 1 << 30)).otherwise(body)
    return F.when(s.startswith(_FENCE), trim_ws(body)).otherwise(s)


def _validate(text):
    """(valid, id, category, urgency, summary, tags, keys) for one reply."""
    if text is None or not isinstance(text, str):
        return (False, None, None, None, None, None, None)
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):  # not JSON, or nested too deeply to read
        return (False, None, None, None, None, None, None)
    if not isinstance(obj, dict):
        return (False, None, None, None, None, None, None)
    for k in ANALYSIS_FIELDS[:4]:
        if not isinstance(obj.get(k), str):
            return (False, None, None, None, None, None, None)
    tags = obj.get("tags")
    if not isinstance(tags, list) or not all(isinstance(t, str) for t in tags):
        return (False, None, None, None, None, None, None)
    return (True, *(_sound(obj[k]) for k in ANALYSIS_FIELDS[:4]),
            [_sound(t) for t in tags], [_sound(k) for k in obj])


def _sound(text: str) -> str:
    """The text with half a surrogate pair, which UTF-8 cannot hold, shown as U+FFFD."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _validate_batch(content: pd.Series) -> pd.DataFrame:
    """Validate a batch of unfenced replies against the analysis schema."""
    rows = [_validate(x) for x in content]
    return pd.DataFrame(rows, columns=[f.name for f in PARSED_TYPE.fields])


# Declared non-deterministic only as an optimizer barrier: Catalyst then
# neither pushes filters below the projection that parses replies nor
# inlines the parse into later expressions, so each reply is parsed once.
parse_reply_python = F.pandas_udf(_validate_batch, PARSED_TYPE).asNondeterministic()


def parse_reply(content: str | Column) -> Column:
    """Struct (valid, echoed_id, category, urgency, summary, tags, keys)."""
    return parse_reply_python(col_(content))


def parse_replies(df: DataFrame, content: str = "content", out: str = "p") -> DataFrame:
    """Adds the parsed struct ``out`` for the reply text in ``content``."""
    return df.withColumn(out, parse_reply(content))
