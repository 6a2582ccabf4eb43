"""Keyword rules from the ``lexicon_terms`` table, compiled to column
expressions.

The lexicon is a reference table that does not grow with the review feed.  It
is read once on the driver and turned into one regular expression for each
category, one for urgent terms and one for tags, however many terms there are.
Terms that begin alike share that beginning in the expression, so the time for
a text hardly depends on their number.

A term matches when it occurs in the lower-cased text with no letter of any
script directly before or after it (``ad`` does not match ``add`` or
``bad``); the start and end of the text count as non-letters.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col_

# Rule categories in priority order, and the fallback when no term matches.
CATEGORIES = ["bug", "payment", "ads", "performance", "feature_request",
              "praise", "complaint", "other"]
DEFAULT_CATEGORY = "other"
# Categories whose reviews are at least of medium urgency.
MEDIUM_CATEGORIES = ["bug", "payment", "ads", "performance", "complaint"]
# Tags too generic to describe a concrete topic.
GENERIC_TAGS = ["app", "issue", "problem"]
MAX_TAGS = 5
CATEGORY_PRECEDENCE = {c: i + 1 for i, c in enumerate(CATEGORIES[:-1])}

_REGEX_META = set("\\.[]{}()*+?^$|-&~#<>=!:,/\"'")


def any_of(terms: list[str], at: int = 0) -> str:
    """Pattern of the terms from position ``at``, longest match first."""
    longer = sorted(t for t in set(terms) if len(t) > at)
    branches = []
    for ch, group in groupby(longer, key=lambda t: t[at]):
        branches.append(("\\" + ch if ch in _REGEX_META else ch) + any_of(list(group), at + 1))
    if not branches:
        return ""
    ends_here = any(len(t) == at for t in terms)
    if len(branches) == 1 and not ends_here:
        return branches[0]
    return "(?:" + "|".join(branches) + ")" + ("?" if ends_here else "")


def bounded(terms: list[str]) -> str:
    """Pattern matching any of the terms with no letter on either side."""
    return r"(?<!\p{L})(?:" + any_of(terms) + r")(?!\p{L})"


@dataclass(frozen=True)
class Term:
    term: str
    category: str | None
    signal: str
    precedence: int | None


class Lexicon:
    """Compiled keyword rules."""

    def __init__(self, terms: list[Term]):
        self.terms = terms
        # A category term is matched by its precedence; a term missing its
        # category or precedence takes it from the fixed priority order.
        cat_terms = []
        for t in terms:
            if t.signal != "category":
                continue
            prec = t.precedence if t.precedence is not None else CATEGORY_PRECEDENCE.get(t.category)
            if prec is None:
                continue
            cat_terms.append((prec, t.category, t.term))
        names: dict[int, str] = {}
        for prec, cat, _ in sorted(cat_terms, key=lambda x: (x[0], x[1] is None, x[1] or "")):
            if prec not in names and cat is not None:
                names[prec] = cat
        for prec, _, _ in cat_terms:
            if prec not in names and 1 <= prec <= len(CATEGORIES) - 1:
                names[prec] = CATEGORIES[prec - 1]
        self.category_order = [(p, names[p]) for p in sorted(names)]
        self.category_terms = {p: sorted({term for q, _, term in cat_terms if q == p})
                               for p, _ in self.category_order}
        self.tag_terms = sorted({term for _, _, term in cat_terms})
        self.high_terms = sorted({t.term for t in terms if t.signal == "high_urgency"})

    @classmethod
    def from_table(cls, lexicon_terms: DataFrame) -> "Lexicon":
        rows = (lexicon_terms.select("term", "category", "signal", "precedence")
                .where(F.col("term").isNotNull() & (F.length("term") > 0))
                .distinct().collect())
        return cls([Term(r["term"].lower(), r["category"], r["signal"], r["precedence"])
                    for r in rows])

    # -- expressions -------------------------------------------------------

    @staticmethod
    def _low(text: str | Column, lowered: bool) -> Column:
        return col_(text) if lowered else F.lower(col_(text))

    def category(self, text: str | Column, lowered: bool = False) -> Column:
        """Category of the highest-priority matching term, else 'other'.

        Pass ``lowered=True`` with an already lower-cased column (computed
        once in its own projection) to avoid lowering the text in every
        branch."""
        low = self._low(text, lowered)
        expr = None
        for prec, cat in self.category_order:
            cond = low.rlike(bounded(self.category_terms[prec]))
            expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
        if expr is None:
            return F.lit(DEFAULT_CATEGORY)
        return expr.otherwise(F.lit(DEFAULT_CATEGORY))

    def has_high_urgency_term(self, text: str | Column, lowered: bool = False) -> Column:
        if not self.high_terms:
            return F.lit(False)
        low = self._low(text, lowered)
        return F.coalesce(low.rlike(bounded(self.high_terms)), F.lit(False))

    def urgency(self, text: str | Column, category: Column, lowered: bool = False) -> Column:
        """'high' on an urgent term, 'medium' for problem categories, else 'low'."""
        return (F.when(self.has_high_urgency_term(text, lowered), F.lit("high"))
                .when(category.isin(MEDIUM_CATEGORIES), F.lit("medium"))
                .otherwise(F.lit("low")))

    def tags(self, text: str | Column, lowered: bool = False) -> Column:
        """Matching category terms as tags, in order of first occurrence
        (longer term first on a tie), without repeats or generic tags, at
        most five; an empty array when nothing matches."""
        if not self.tag_terms:
            return F.array().cast("array<string>")
        low = F.coalesce(self._low(text, lowered), F.lit(""))
        # The longest term at each position; it is only looked at, not consumed,
        # so terms may overlap.
        longest = F.regexp_extract_all(
            low, F.lit(r"(?<!\p{L})(?=(" + any_of(self.tag_terms) + r")(?!\p{L}))"), F.lit(1))
        known = set(self.tag_terms)
        within = {t: begun for t in self.tag_terms if len(begun := _begun_by(t, known)) > 1}
        if within:
            table = F.from_json(F.lit(json.dumps(within)), "map<string,array<string>>")
            longest = F.flatten(F.transform(longest, lambda t: F.coalesce(F.try_element_at(table, t), F.array(t))))
        tags = F.array_distinct(F.transform(longest, lambda t: F.replace(t, F.lit(" "), F.lit("_"))))
        return F.slice(F.filter(tags, lambda t: ~t.isin(GENERIC_TAGS)), 1, MAX_TAGS)


def _begun_by(term: str, known: set[str]) -> list[str]:
    """The term and the known terms that it begins with, each ending at a
    non-letter; longest first."""
    return [term[:end] for end in range(len(term), 0, -1)
            if term[:end] in known and not term[end:end + 1].isalpha()]
