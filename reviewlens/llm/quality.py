"""Keep or drop documents by text statistics, with cutoffs that rarely drop good ones."""

from __future__ import annotations

from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from reviewlens.llm import exchange
from reviewlens.llm.exchange import Batches
from reviewlens.llm.texts import joined, slices
from reviewlens.session import written

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Statistics that reject a document above a cutoff, and the cutoffs that are tried.
TESTS = {
    "symbols per letter": ("n_symbols / greatest(word_chars, 1)", [0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.4]),
    "words in repeats": ("n_repeat_words / greatest(n_words, 1)", [0.02, 0.05, 0.1, 0.15, 0.2, 0.25]),
    "repeated lines per 100 words": ("100 * n_dup_lines / greatest(n_words, 1)", [0.2, 0.5, 1, 2, 4, 8]),
    "letters per word": ("word_chars / greatest(n_words, 1)", [6, 7, 8, 9, 10, 12, 16, 24]),
    "words per letter": ("n_words / greatest(word_chars, 1)", [0.2, 0.25, 0.3, 0.35, 0.4, 0.5, 0.7]),
}


def with_text_counts(docs: DataFrame) -> DataFrame:
    """COUNTS of each whole text behind the other columns of docs, in place of columns of these names; null has no words.

    word_chars: code points in words; n_symbols: characters of #*$%&|<>;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words:
    words in windows of eight that the text holds twice or more.
    """
    others = [c for c in docs.columns if c not in ("text", *COUNTS)]

    def counted(batches: Batches) -> Batches:
        for batch in batches:
            for part in slices(batch["text"]):
                of_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[part.bounds])
                inside = np.zeros(len(part.data) + 1, np.int8)
                inside[part.starts] += 1
                inside[part.ends] -= 1
                letters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & (part.data & 0xC0 != 0x80)
                hashes, at, owner = part.windows(WINDOW)
                order, starts, group = exchange.groups(joined(hashes, owner.astype(np.uint64)))
                again = at[order[np.diff(np.append(starts, len(order)))[group] > 1]]
                cover = np.zeros(len(part.hashes) + 1, np.int64)
                np.add.at(cover, again, 1)
                np.subtract.at(cover, again + WINDOW, 1)
                covered = np.append(0, np.cumsum(np.cumsum(cover)[:-1] > 0))[part.first]
                repeated = []
                for low, high in zip(part.bounds[:-1], part.bounds[1:]):
                    lines = [line for line in part.data[low:high].tobytes().split(b"\n") if line.strip()]
                    repeated.append(len(lines) - len(set(lines)))
                counts = [np.diff(part.first), of_text(letters), of_text(SYMBOLS[part.data]), np.array(repeated), np.diff(covered)]
                rows = batch.slice(part.rows.start, part.rows.stop - part.rows.start)
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in others), *(pa.array(c.astype(np.int64)) for c in counts)], names=[*others, *COUNTS])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in others), *(f"{c} long" for c in COUNTS)])
    return docs.select(*others, "text").mapInArrow(counted, schema)


def at_most(k: int, n: int, share: float) -> float:
    """Chance of k or fewer hits in n draws that each hit with probability share."""
    if k >= n:
        return 1.0
    term = lambda i: exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(share) + (n - i) * log(1 - share))
    likeliest, total = min(k, int((n + 1) * share)), 0.0
    # Terms fall off on both sides of the likeliest number, so a few about the root of n are all that count.
    for side in (range(likeliest, -1, -1), range(likeliest + 1, k + 1)):
        for i in side:
            total += (more := term(i))
            if more < 1e-17 * total:
                break
    return min(1.0, total)


def certified_cutoffs(good: dict[tuple[str, str], list[int]], risk: float, doubt: float) -> dict[tuple[str, str], float]:
    """The lowest cutoff of each stratum and test that is sure to reject few good documents.

    good: documents by number of cutoffs that their value exceeds.  A cutoff
    holds if so few rejections would be rarer than doubt, were the true share
    above its part of risk.  doubt is divided by the number of all cutoffs tried.
    """
    share = risk / len(TESTS)
    limit = doubt / max(1, sum(len(TESTS[test][1]) for _, test in good))
    found = {}
    for (stratum, test), by_level in good.items():
        above = np.cumsum(by_level[::-1])[::-1]
        for i, cutoff in enumerate(TESTS[test][1]):
            if at_most(int(above[i + 1]), int(above[0]), share) <= limit:
                found[stratum, test] = cutoff
                break
    return found


def with_quality_verdict(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05, doubt: float = 0.05) -> DataFrame:
    """doc_id, COUNTS, base_failed and kept of each document.

    base_failed: fewer than 20 words, or more than 30 % of them in repeats.
    Others are kept unless a statistic of TESTS exceeds its cutoff.  The
    cutoffs are chosen for each stratum on the labelled documents (labels:
    doc_id, quality), which the statistics and candidate cutoffs do not depend
    on, so that with confidence 1 - doubt over all strata and tests together
    at most a share risk of a stratum's good documents is rejected.  A stratum
    with too few labels to prove this rejects nothing beyond the base rules.
    Null strata are one stratum.
    """
    name = F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")
    counted = written(with_text_counts(docs.select("doc_id", name, "text")), "text-counts")
    base = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    good = labels.where("quality = 1").select("doc_id").distinct()
    level = lambda test: sum((F.expr(TESTS[test][0]) > c).cast("int") for c in TESTS[test][1])
    levels = F.explode(F.array(*[F.struct(F.lit(t).alias("test"), level(t).alias("level")) for t in TESTS])).alias("l")
    table: dict[tuple[str, str], list[int]] = {}
    for r in counted.where(~base).join(good, "doc_id", "left_semi").select("stratum", levels).groupBy("stratum", "l.test", "l.level").count().collect():
        table.setdefault((r.stratum, r.test), [0] * (len(TESTS[r.test][1]) + 1))[r.level] += r["count"]
    cutoffs = certified_cutoffs(table, risk, doubt)
    bad: Column = F.lit(False)
    for test in TESTS:
        own = {s: c for (s, t), c in cutoffs.items() if t == test}
        if own:
            pairs = F.create_map(*[F.lit(x) for s, c in sorted(own.items()) for x in (s, float(c))])
            bad = bad | F.coalesce(F.expr(TESTS[test][0]) > F.try_element_at(pairs, F.col("stratum")), F.lit(False))
    return counted.select("doc_id", *COUNTS, base.alias("base_failed"), (~base & ~bad).alias("kept"))
