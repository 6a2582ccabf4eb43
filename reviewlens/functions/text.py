"""Column expressions for dirty store-export text: missing values, numbers,
timestamps, trimming and first sentences.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cell values that the pandas CSV reader treats as missing by default.
# Exports produced by pandas-based tooling write these for absent fields, so
# review text equal to one of them (exactly, case-sensitive, untrimmed) is
# missing text.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# A plain decimal number: optional sign, digits with an optional fraction or
# a fraction alone, optional exponent, optional surrounding white space.
# Spellings such as 'NaN', 'inf', '1d', '0x10' or '1,204' are not numbers.
NUMBER_CORE = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = r"^\s*(" + NUMBER_CORE + r")\s*$"

# Review times in the one accepted export form, e.g. 2025-06-01T12:30:00Z.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"

# White space as Python's str.strip() understands it: Unicode white space
# plus the four ASCII information separators.
_WS = r"[\s\x{1c}-\x{1f}]"
_TRIM_PATTERN = r"(?U)^" + _WS + r"+|" + _WS + r"+$"
_FIRST_SENTENCE = r"(?sU)^(.*?[.!?])(?=" + _WS + r"|\z)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a text cell is null or one of the missing-value tokens."""
    c = col_(c)
    return c.isNull() | c.isin(MISSING_TOKENS)


def is_number(c: str | Column) -> Column:
    """True when the text is a plain decimal number (null for null input)."""
    return col_(c).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """The double value of a plain decimal number, else null."""
    c = col_(c)
    return F.when(c.rlike(NUMBER_PATTERN),
                  F.regexp_extract(c, NUMBER_PATTERN, 1).try_cast("double"))


def coerce_number(c: str | Column, default: float) -> Column:
    """Number value of the text, or ``default`` when missing or not a number."""
    return F.coalesce(parse_number(c), F.lit(float(default)))


def is_whole(x: Column) -> Column:
    return x == F.rint(x)


def trim_ws(c: str | Column) -> Column:
    """Remove white space, line breaks and Unicode spaces from both ends."""
    return F.regexp_replace(col_(c), _TRIM_PATTERN, "")


def first_sentence(c: str | Column) -> Column:
    """Shortest prefix of the trimmed text ending in '.', '!' or '?' that is
    followed by white space or the end; the whole trimmed text otherwise."""
    t = trim_ws(c)
    head = F.regexp_extract(t, _FIRST_SENTENCE, 1)
    return F.when(head == "", t).otherwise(head)


def iso_utc_timestamp(c: str | Column) -> Column:
    """Timestamp for text of the exact form YYYY-MM-DDTHH:MM:SSZ that names a
    real instant; null for anything else (other layouts, impossible dates)."""
    c = col_(c)
    return F.when(c.rlike(ISO_UTC_PATTERN),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def iso_utc_day(c: str | Column) -> Column:
    """UTC calendar date of a valid ISO review time, else null."""
    c = col_(c)
    return F.when(iso_utc_timestamp(c).isNotNull(), F.to_date(F.substring(c, 1, 10)))


def iso_utc_hour(c: str | Column) -> Column:
    """Start of the UTC hour a valid ISO review time falls in, else null."""
    c = col_(c)
    return F.when(
        iso_utc_timestamp(c).isNotNull(),
        F.to_timestamp(F.concat(F.substring(c, 1, 13), F.lit(":00:00Z")),
                       "yyyy-MM-dd'T'HH:mm:ssX"),
    )


def hours_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in (fractional) hours."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def text_key(c: str = "review_text"):
    """Columns h1 and h2: a 128-bit hash that stands for a text where only equality counts."""
    return [F.xxhash64(c).alias("h1"), F.xxhash64(F.lit(1), c).alias("h2")]


def words(c: str = "review_text") -> Column:
    """Maximal runs of letters or digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(F.col(c)), F.lit(r"[\p{L}\p{Nd}]+"), 0)
