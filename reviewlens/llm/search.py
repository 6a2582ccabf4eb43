"""Find the documents that match queries best, without scoring those that can't be among them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from reviewlens.llm.texts import LOWER_CODES, slices
from reviewlens.session import written

#: Bytes other than letters, digits and those of characters beyond ASCII.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
QUERY_BYTES = 8 << 20
INDEX = "docs binary, sizes binary, counts binary, places binary, times binary, n_docs long, n_terms long"
INDEX_COLUMNS = [field.split()[0] for field in INDEX.split(", ")]


@dataclass
class Queries:
    """Queries over a common list of terms.

    terms: sorted hashes.  pairs: rows (term, other term, and how often the query
    has each); of a query's terms, neighbours by weight form a pair, and an odd
    one out is paired with itself, 0 times.  use: for each query its pairs,
    the lightest first.
    """

    terms: np.ndarray
    pairs: np.ndarray
    use: list[np.ndarray]


def terms_of(texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Sorted hashes of all terms, and for each text its terms there with their counts."""
    found = [[np.zeros(0, np.uint64)] for _ in texts]
    for part in slices(pa.array(texts, pa.string()), LOWER_CODES, SEPARATORS):
        for i in range(len(part.first) - 1):
            found[part.rows.start + i].append(part.hashes[part.first[i] : part.first[i + 1]])
    terms = np.unique(np.concatenate([h for hashes in found for h in hashes] or [np.zeros(0, np.uint64)]))
    return terms, [np.unique(np.searchsorted(terms, np.concatenate(hashes)), return_counts=True) for hashes in found]


def paired(terms: np.ndarray, held: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> Queries:
    rows, owner = [np.zeros((0, 4), np.int64)], [np.zeros(0, np.int64)]
    for i, (own, times) in enumerate(held):
        order = np.argsort(weights[own], kind="stable")
        own, times = own[order], times[order]
        if len(own) % 2:
            own, times = np.append(own, own[-1]), np.append(times, 0)
        rows.append(np.column_stack([own[::2], own[1::2], times[::2], times[1::2]]))
        owner.append(np.full(len(own) // 2, i))
    pairs, use = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    return Queries(terms, pairs, np.split(use.ravel(), np.searchsorted(np.concatenate(owner), np.arange(1, len(held)))))


def index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Posting lists of the terms for every few megabytes of text.

    A row has the ids of its documents and their sizes in terms, how many of
    them hold each term, and for each term in turn the places of these
    documents in the row and how often they have it.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], LOWER_CODES, SEPARATORS):
                sizes = np.diff(part.first)
                term = np.searchsorted(terms, part.hashes)
                known = np.flatnonzero(np.append(terms, np.uint64(0))[term] == part.hashes) if len(terms) else np.zeros(0, np.int64)
                keys, times = np.unique(term[known] * len(sizes) + part.owner[known], return_counts=True)
                term, place = np.divmod(keys, len(sizes))
                ids = np.asarray(batch["doc_id"])[part.rows]
                row = [ids.astype(np.int64), sizes.astype(np.int64), np.bincount(term, minlength=len(terms)).astype(np.int32), place.astype(np.int32), times.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*(pa.array([x.tobytes()], pa.binary()) for x in row), pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())])], INDEX_COLUMNS)

    return docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(each, INDEX)


def documents_with(lists: DataFrame, n: int) -> np.ndarray:
    """How many documents hold each of the n terms."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n)), pa.array(total)], ["term", "n"])

    out = np.zeros(n, np.int64)
    for row in lists.select("counts").mapInArrow(each, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():  # one row a term
        out[row.term] = row.n
    return out


class Block:
    """Impacts of the documents in one index row, and what pairs of terms reach together.

    An impact is what one occurrence of a term in the query adds to the
    document's score.
    """

    def __init__(self, row: dict[str, np.ndarray], weights: np.ndarray, n: int, length: int):
        self.docs, self.places = row["docs"], row["places"].astype(np.int64)
        self.starts = np.append(0, np.cumsum(row["counts"], dtype=np.int64))
        times, term = row["times"].astype(np.int64), np.repeat(np.arange(len(weights)), row["counts"])
        m = 75 + 25 * row["sizes"] * n // max(length, 1)
        self.impacts = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * m[self.places]))
        self.keys = term * len(self.docs) + self.places
        self.highest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.highest, term, self.impacts)

    def impact(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Impact of each term in the document at each place, 0 if it isn't there."""
        if not len(self.keys):
            return np.zeros(np.broadcast(terms, places).shape, np.int64)
        keys = terms * len(self.docs) + places
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.impacts[at], 0)

    def postings(self, terms: np.ndarray) -> np.ndarray:
        """Numbers of the postings of all these terms, one list after the other."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        return np.arange(sizes.sum()) + np.repeat(self.starts[terms] - np.append(0, np.cumsum(sizes)[:-1]), sizes)

    def joint_highest(self, pairs: np.ndarray) -> np.ndarray:
        """The most that each pair of terms adds to a document.

        That is the highest sum over the list of documents with both terms, or
        what one term alone reaches.  It is often far below the sum of the
        highest impacts, as few documents have both at their best.
        """
        a, b, n_a, n_b = pairs.T
        best = np.maximum(n_a * self.highest[a], n_b * self.highest[b])
        both = np.flatnonzero((n_b > 0) & (self.highest[a] > 0) & (self.highest[b] > 0))
        sizes = np.diff(self.starts)
        swap = sizes[a[both]] > sizes[b[both]]
        short, long = np.where(swap, b[both], a[both]), np.where(swap, a[both], b[both])
        n_short, n_long = np.where(swap, n_b[both], n_a[both]), np.where(swap, n_a[both], n_b[both])
        bounds = np.append(0, np.cumsum(sizes[short]))
        for low in range(0, len(both), 1024):
            high = min(low + 1024, len(both))
            posting, pair = self.postings(short[low:high]), np.repeat(np.arange(low, high), sizes[short[low:high]])
            other = self.impact(long[pair], self.places[posting])
            sums = np.where(other > 0, n_short[pair] * self.impacts[posting] + n_long[pair] * other, 0)
            best[both[low:high]] = np.maximum(best[both[low:high]], np.maximum.reduceat(sums, bounds[low:high] - bounds[low]))
        return best


def best_of(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((docs, -scores))[:k]
    return docs[order], scores[order]


def searched(block: Block, pairs: np.ndarray, bounds: np.ndarray, docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The query's k best documents out of those given and the block's.

    pairs are the query's, the lightest first, and bounds what each adds at
    most.  The first pairs that together stay below the k-th best score so far
    can't bring a document into the list alone: only the lists of the others
    are read, and the first pairs are looked up for documents that may still
    get there.
    """
    least = scores[-1] if len(scores) == k else 1
    reach = np.cumsum(bounds)
    if not len(reach) or reach[-1] < least:
        return docs, scores
    cut = int(np.searchsorted(reach, least))
    rest = int(reach[cut - 1]) if cut else 0
    terms, times = pairs[cut:, :2].ravel(), pairs[cut:, 2:].ravel()
    posting = block.postings(terms)
    held = np.repeat(times, block.starts[terms + 1] - block.starts[terms]) * block.impacts[posting]
    sums = np.bincount(block.places[posting], held, minlength=len(block.docs)).astype(np.int64)  # exact below 2**53
    near = np.flatnonzero((sums > 0) & (sums + rest >= least))
    total = sums[near]
    for a, b, n_a, n_b in pairs[:cut][::-1]:
        total = total + n_a * block.impact(a, near) + n_b * block.impact(b, near)
    return best_of(np.append(docs, block.docs[near]), np.append(scores, total), k)


def best_matches(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k documents with the highest score for each query.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A term counts more the fewer documents hold it, and less in
    documents longer than the mean; each of its occurrences in the query
    counts.  All is in whole numbers, so results don't hang on the order of
    sums.

    Takes doc_id and text of docs and item_id and text of queries.  Returns
    item_id, rank (from 1), doc_id and score, for scores above 0; ties go to the
    smaller doc_id.  Texts of the same item_id are one query, equal rows of
    queries count once, and null and empty texts have no terms.  Rows with the
    same doc_id are documents of their own; rows without one take no part.

    Queries are searched in sets of about QUERY_BYTES of text, which every task
    gets whole.  A first pass keeps the posting lists of their terms; with the
    counts of all documents known, a second one searches each list row by row,
    and a task skips what can't reach the best scores that it has seen.
    """
    queries = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = queries.select(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    sets = -(-size // QUERY_BYTES) or 1
    found = [one_set(docs, queries.where(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == i), k) for i in range(sets)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def one_set(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    items = queries.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text")).collect()  # about QUERY_BYTES at most
    terms, held = terms_of([row.text for row in items])
    lists = written(index(docs, terms), "posting-lists")
    n, length = (x or 0 for x in lists.select(F.sum("n_docs"), F.sum("n_terms")).first())
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in documents_with(lists, len(terms))], np.int64)
    wanted = paired(terms, held, weights)
    kinds = {"docs": np.int64, "sizes": np.int64, "counts": np.int32, "places": np.int32, "times": np.int32}

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(wanted.use)
        for batch in batches:
            for i in range(len(batch)):
                block = Block({name: np.frombuffer(batch[name][i].as_buffer(), kind) for name, kind in kinds.items()}, weights, n, length)
                bounds = block.joint_highest(wanted.pairs)
                best = [searched(block, wanted.pairs[use], bounds[use], *own, k) for use, own in zip(wanted.use, best)]
        item = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        yield pa.RecordBatch.from_arrays([pa.array(item), *(pa.array(np.concatenate([none, *(own[i] for own in best)])) for i in (0, 1))], ["item", "doc_id", "score"])

    hits = lists.select(*kinds).mapInArrow(each, "item long, doc_id long, score long")
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(items)], f"item long, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
