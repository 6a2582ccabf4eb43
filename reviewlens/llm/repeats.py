"""Remove long passages that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlens.llm.exchange import Corpus, Part, answered, distinct, groups
from reviewlens.llm.texts import joined
from reviewlens.session import written

HITS, REPEATS = 0, 1
ANCHOR, SHARED = 1, 2


def later(part: Part, owner: np.ndarray, first: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Whether each window was first in a document of the part with a smaller doc_id."""
    ids = part.ids[owner]
    return ids > ids[first][of]


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop each word inside a window of words that a document with a smaller doc_id also has.

    Fixed-block anchors: every document is cut into neighbouring blocks of
    half a window, which form the index; every run of that many words, at any
    position, probes it.  A shared window always holds a whole block of either
    document, so only windows around a hit can repeat.  These are extended to
    the full window and compared exactly across documents; overlapping
    windows add up to the maximal repeat.

    Takes doc_id and text, returns doc_id, text (kept words joined by one
    space), n_words and n_removed, one row for each row taken.  Null and empty
    texts have no words.  Rows with the same doc_id count as one document.
    Other columns are not read.
    """
    corpus, half = Corpus(docs), window // 2

    def blocks(part: Part) -> tuple[np.ndarray, ...]:
        hashes, at, owner = part.texts.windows(half)
        first, of = distinct(hashes)
        marks = np.zeros(len(first), np.uint8)
        marks[of[(at - part.texts.first[owner]) % half == 0]] = ANCHOR
        marks[of[later(part, owner, first, of)]] |= SHARED
        return owner[first], hashes[first], hashes[first].astype(np.uint32), marks

    def hit(keys: np.ndarray, ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
        order, starts, group = groups(keys)
        ids, marks = ids[order], np.bitwise_or.reduceat(marks[order], starts)
        shared = (np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)) | (marks & SHARED > 0)
        codes = np.empty(len(keys), np.uint8)
        codes[order] = (shared & (marks & ANCHOR > 0))[group]
        return codes

    hits = written(answered(corpus.ask(blocks), np.uint32, HITS, hit), "anchor-hits")

    def extended(part: Part) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first word and text of each full window with a hit inside."""
        hashes, at, owner = part.texts.windows(half)
        before = np.zeros(len(part.texts.hashes) + 1, np.int64)
        first, of = distinct(hashes)
        before[at + 1] = corpus.find(part, HITS, hashes[first])[of]
        before = np.cumsum(before)
        hashes, at, owner = part.texts.windows(window)
        near = before[at + window - half + 1] > before[at]
        return hashes[near], at[near], owner[near]

    def candidates(part: Part) -> tuple[np.ndarray, ...]:
        hashes, _, owner = extended(part)
        first, _ = distinct(hashes)
        return owner[first], hashes[first], joined(hashes[first], hashes[first]), np.zeros(len(first), np.uint8)

    def repeat(keys: np.ndarray, ids: np.ndarray, _: np.ndarray) -> np.ndarray:
        order, starts, group = groups(keys)
        codes = np.empty(len(keys), np.uint8)
        codes[order] = np.minimum.reduceat(ids[order], starts)[group] < ids[order]
        return codes

    repeats = written(answered(corpus.ask(candidates, hits), np.uint64, REPEATS, repeat), "repeated-windows")

    def kept(texts: pa.Table, answers: pa.Table) -> pa.Table:
        out = [pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]).empty_table()]
        for part in corpus.parts(texts, answers):
            own = part.texts
            gone = np.zeros(len(own.hashes) + 1, np.int64)
            if part.answers:
                hashes, at, owner = extended(part)
                first, of = distinct(hashes)
                at = at[(corpus.find(part, REPEATS, hashes[first])[of] > 0) | later(part, owner, first, of)]
                gone[at] += 1
                gone[at + window] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            removed = np.append(0, np.cumsum(gone))[own.first]
            rest = []
            for i in range(len(part.ids)):
                words = own.data[own.bounds[i] : own.bounds[i + 1]].tobytes().split()
                if removed[i + 1] > removed[i]:
                    words = [words[k] for k in np.flatnonzero(~gone[own.first[i] : own.first[i + 1]])]
                rest.append(b" ".join(words))
            out.append(pa.table([pa.array(part.ids), pa.array(rest, pa.binary()).cast(pa.string()), pa.array(np.diff(own.first)), pa.array(np.diff(removed))], schema=out[0].schema))
        return pa.concat_tables(out)

    return corpus.apply(kept, "doc_id long, text string, n_words long, n_removed long", hits.unionByName(repeats))
