"""Group documents whose word shingles are nearly the same."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from reviewlens.llm.exchange import Batches, Corpus, Part, answered, distinct, groups
from reviewlens.llm.texts import LOWER_CODES, Slice, joined, slices, window_hashes
from reviewlens.operators.graph import connected_components
from reviewlens.session import written

SETS = "doc_id long, n_shingles long, high long, low long"
PREFIXES = "doc_id long, n long, shingles array<long>, parity array<long>, single array<long>, extended array<long>"
SUBSET = 2
BINS = 512


def shingle_hashes(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each shingle, repeats included; a shorter text is one shingle."""
    hashes, _, owner = part.windows(width)
    counts = np.diff(part.first)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        own = [window_hashes(part.hashes[part.first[i] : part.first[i + 1]], int(counts[i]))[0] for i in short]
        hashes, owner = np.append(hashes, joined(np.array(own, np.uint64), counts[short].astype(np.uint64))), np.append(owner, short)
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    return hashes, owner


def shingle_sets(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in rising order, and the bounds of each text in them."""
    hashes, owner = shingle_hashes(part, width)
    bounds, sets = np.searchsorted(owner, np.arange(len(part.first))), []
    for low, high in zip(bounds[:-1], bounds[1:]):
        own = np.sort(hashes[low:high])
        new = np.ones(len(own), bool)
        new[1:] = own[1:] != own[:-1]
        sets.append(own[new])
    return np.concatenate([hashes[:0], *sets]), np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int64)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(np.int64)))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents whose shingle sets have Jaccard similarity of percent or more.

    Size-aware heavy-light join.  Documents with equal sets stand for one.
    Shingles are ordered from rare to frequent.  Two similar sets must share
    one of the few first shingles of this order, and two of a few more.  Small
    sets are looked up by every subset of two of those, large ones by the
    lists of documents that hold each; the size that divides them is the one
    with the fewest expected rows.  Documents found in the same list are
    compared exactly, first with a few of it, then with more, and never with
    documents that are already in their group, so a large group of near copies
    takes about one comparison for each document.

    Takes doc_id and text, returns doc_id, n_shingles and component_id (the
    smallest doc_id of the group), one row for each doc_id.  Words are compared
    with A-Z lower-cased.  Texts with fewer words than a shingle are one
    shingle; null and wordless ones have none and stay alone.  Of rows with the
    same doc_id the one with the longest text counts.
    """
    docs = one_text_each(docs.select("doc_id", "text"))
    corpus = Corpus(docs, LOWER_CODES)

    def digests(batches: Batches) -> Batches:
        for batch in batches:
            for part in slices(batch["text"], LOWER_CODES):
                values, bounds = shingle_sets(part, width)
                total = lambda x: np.diff(np.append(np.uint64(0), np.cumsum(x, dtype=np.uint64))[bounds]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part.rows], pa.array(np.diff(bounds)), pa.array(total(values)), pa.array(total(joined(values, values)))],
                    names=["doc_id", "n_shingles", "high", "low"],
                )

    sets = written(docs.mapInArrow(digests, SETS).groupBy("doc_id").agg(F.max_by(F.struct("n_shingles", "high", "low"), F.struct("n_shingles", "high", "low")).alias("s")).select("doc_id", "s.*"), "shingle-sets")
    equal = ["n_shingles", "high", "low"]
    first = sets.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("first_id"))

    def items(part: Part) -> tuple[np.ndarray, ...]:
        values, bounds = shingle_sets(part.texts, width)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        first, of = distinct(values)
        holders = np.minimum(np.bincount(of, minlength=len(first)), 255)
        return owner[first], values[first], values[first].astype(np.uint32), holders

    def frequency(keys: np.ndarray, _: np.ndarray, holders: np.ndarray) -> np.ndarray:
        """0 for a shingle of one document, else a class that rises with the number of documents.

        A part counts for 255 documents at most.  The classes only say in which
        order all sets take their shingles, and any common order is right.
        """
        order, starts, group = groups(keys)
        sizes = np.add.reduceat(holders[order], starts, dtype=np.int64)
        codes = np.empty(len(keys), np.uint8)
        codes[order] = np.ceil(4 * np.log2(sizes)).astype(np.uint8)[group]
        return codes

    frequencies = written(answered(corpus.ask(items), np.uint32, 0, frequency), "shingle-frequencies")

    def prefixes(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """Sets and their first shingles that others have too: enough to share one, and to share SUBSET."""
        rows, seen = [], set()
        for part in corpus.parts(texts, answers):
            values, bounds = shingle_sets(part.texts, width)
            first, of = distinct(values)
            codes = corpus.find(part, 0, values[first])[of]
            for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
                own, code, n = values[low:high], codes[low:high], int(high - low)
                spare = n - -(-percent * n // 100)
                if not n or np.count_nonzero(code == 0) > spare or (same := own.tobytes()) in seen:
                    continue
                seen.add(same)  # of equal sets, the slice's smallest doc_id stands for all
                order = np.lexsort((own, code))[: spare + SUBSET]
                shared = own[order[code[order] > 0]]
                odd = np.bincount((own % np.uint64(BINS)).astype(np.int64), minlength=BINS) & 1
                rows.append((int(part.ids[i]), n, own, np.packbits(odd.astype(bool)).view(np.int64), shared[: max(0, spare + 1 - (len(order) - len(shared)))], shared))
        ids, sizes, *arrays = zip(*rows) if rows else [()] * 6
        pile = lambda x: lists(np.concatenate([np.zeros(0, np.int64), *(y.astype(np.int64) for y in x)]), np.append(0, np.cumsum([len(y) for y in x])))
        return pa.table([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *map(pile, arrays)], names=["doc_id", "n", "shingles", "parity", "single", "extended"])

    ones = first.select(F.col("first_id").alias("doc_id"))
    held = written(corpus.apply(prefixes, PREFIXES, frequencies).join(ones, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "shingle-prefixes")
    entries = written(signatures(held, dividing_size(held), percent), "shingle-lists")
    found = grouped(entries, held, percent)
    member = first.join(found, "first_id", "left").select(*equal, F.coalesce("group_id", "first_id").alias("component_id"))
    return sets.join(member, equal, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_text_each(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text) with the longest text of each doc_id; texts move only if there is something to choose."""
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    return docs.groupBy("doc_id").agg(F.max_by("text", F.struct(F.coalesce(F.octet_length("text"), F.lit(-1)), "text")).alias("text"))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Rows of docs without those that are near copies of a smaller doc_id; one row for each doc_id, that with the longest text."""
    kept = near_duplicate_groups(docs, width, percent).where("component_id = doc_id").select("doc_id")
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc(F.octet_length("text")), F.desc("text")))
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns, turn.alias("turn of row")).where(F.col("turn of row") == 1).select(*docs.columns)


def dividing_size(held: DataFrame) -> int:
    """Sets up to this size are looked up by subsets, larger ones by single shingles.

    Looking up by a single shingle costs its list's rows and about as many
    comparisons; by subsets it costs a row for each subset.
    """
    subsets = F.size("extended") * (F.size("extended") - 1) / 2
    costs = held.groupBy(F.ceil(F.log2("n")).cast("int").alias("size")).agg(F.sum(subsets).alias("small"), F.sum(2 * F.size("single")).alias("large"))
    rows = sorted(costs.collect())  # one row for each power of two
    total = lambda k: sum(r.small for r in rows[:k]) + sum(r.large for r in rows[k:])
    k = min(range(len(rows) + 1), key=total)
    return 2 ** rows[k - 1].size if k else 0


def signatures(held: DataFrame, divide: int, percent: int) -> DataFrame:
    """A row for each list that a document is in: list key, doc_id, set size and parity.

    A large set can be similar to a small one, so those just above the divide
    are looked up in both ways.
    """
    pairs = F.expr("flatten(transform(extended, (x, i) -> transform(slice(extended, i + 2, size(extended)), y -> xxhash64(least(x, y), greatest(x, y)))))")
    small = held.where(F.col("n") * percent <= 100 * divide).select(F.explode(pairs).alias("key"), "doc_id", "n", "parity")
    large = held.where(F.col("n") > divide).select(F.explode("single").alias("key"), "doc_id", "n", "parity")
    return small.unionByName(large)


def grouped(entries: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """The group (first_id, group_id) of every document of held.

    At first the smallest member of a list stands for it, then the smallest of
    each of eight parts.  Every member is compared with the most promising of
    these, and what is similar becomes one group.  In the end all pairs of a
    list that are still in two groups are compared.  How many shingles fall on
    each remainder, odd or even, shows for most pairs that they differ in too
    many, before their sets are fetched.
    """
    members = held.select(F.col("doc_id").alias("first_id"), F.col("doc_id").alias("group_id"))
    for parts in (1, 8, None):
        entries = entries.join(members.withColumnRenamed("first_id", "doc_id"), "doc_id")
        mixed = entries.groupBy("key").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low < high").select("key")
        entries = written(entries.join(mixed, "key", "left_semi"), "open-lists")
        chosen = entries.select("key", F.struct("doc_id", "n", "group_id", "parity").alias("c"))
        if parts:
            part = F.pmod(F.xxhash64(F.col("c.doc_id"), F.lit(parts)), F.lit(parts))
            chosen = chosen.groupBy("key", part.alias("part")).agg(F.min_by("c", F.col("c.doc_id")).alias("c"))
        compared = chosen.select("key", F.col("c.doc_id").alias("a"), F.col("c.n").alias("n_a"), F.col("c.group_id").alias("group_a"), F.col("c.parity").alias("parity_a")).join(entries, "key")
        differ = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_a")[i])) for i in range(BINS // 64))
        both = F.col("n") + F.col("n_a")
        close = (100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a")) & ((both - differ) * (100 + percent) >= 2 * percent * both)
        compared = compared.where((F.col("group_a") != F.col("group_id")) & close)
        if parts:
            best = F.min_by(F.struct("a", "group_a", "group_id"), F.struct(differ, "a")).alias("best")
            pairs = compared.groupBy(F.col("doc_id").alias("b")).agg(best).select("b", "best.*")
        else:
            pairs = compared.where("a < doc_id").select("a", F.col("doc_id").alias("b"), "group_a", "group_id").distinct()
        own = held.select("doc_id", "shingles")
        sides = pairs.join(own.toDF("a", "left"), "a").join(own.toDF("b", "right"), "b")
        shared = F.size(F.array_intersect("left", "right"))
        similar = sides.where(100 * shared >= percent * (F.size("left") + F.size("right") - shared))
        merged = connected_components(similar.select(F.col("group_a").alias("a"), F.col("group_id").alias("b"))).toDF("group_id", "component")
        members = written(members.join(merged, "group_id", "left").select("first_id", F.coalesce("component", "group_id").alias("group_id")), "similar-groups")
        entries = entries.drop("group_id")
    return members
