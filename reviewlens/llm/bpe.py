"""Byte-pair encoding and decoding with a tokenization automaton."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

#: How byte-level vocabularies split text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\p{White_Space}\p{L}\p{N}]+|[\p{White_Space}]+(?![^\p{White_Space}])|[\p{White_Space}]+"
WORDS_KEPT, STATES_KEPT = 300_000, 200_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def splitter() -> Callable[[str], list[str]]:
    """Splits texts into words as SPLIT says.

    Python's own expressions do this in half the time if each class is spelled
    out, but only while all its characters are below U+10000.
    """
    low = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))

    def members(kind: re.Match) -> str:
        return "".join(f"{run[0]}-{run[-1]}" for run in regex.findall(f"{kind[0]}+", low))

    spelled, whole = re.compile(re.sub(r"\\p\{\w+\}", members, SPLIT)).findall, regex.compile(SPLIT).findall
    return lambda text: spelled(text) if text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text) else whole(text)


@dataclass
class Automaton:
    """Accepts exactly the token sequences that the merges make.

    A state stands for the token read last, and its arcs are the tokens that may
    follow.  At first these are the single bytes, which all may follow each
    other.  Each merge of u and v, in order, then adds a gadget: behind u the arc
    v goes, and a new arc uv leads from wherever u could start to a state that
    continues as v's did.  A gadget is kept as what it inherits (parts) rather
    than as copies of its arcs, of which there would be billions.
    """

    labels: list[bytes]
    ids: dict[bytes, int]
    order: list[int]
    parts: list[tuple[int, int]]
    merged: dict[tuple[int, int], int]

    @classmethod
    def compile(cls, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> Automaton:
        letters = byte_letters()
        spelled = {token: bytes(letters[c] for c in token) for token in vocabulary}
        size = max(vocabulary.values()) + 1
        made = cls([b""] * size, {}, [0] * size, [(-1, -1)] * size, {})
        for token, i in vocabulary.items():
            if len(spelled[token]) == 1:
                made.labels[i], made.ids[spelled[token]] = spelled[token], i
        for turn, (u, v) in enumerate(merges, 1):
            made.add_gadget(turn, vocabulary[u], vocabulary[v], vocabulary[u + v], spelled[u + v])
        return made

    def add_gadget(self, turn: int, u: int, v: int, uv: int, label: bytes) -> None:
        self.merged[u, v] = turn
        if not self.labels[uv]:
            self.labels[uv], self.ids[label], self.order[uv], self.parts[uv] = label, uv, turn, (u, v)

    def leads(self, last: int, token: int) -> bool:
        """Whether the state after last has an arc for token, by undoing the gadgets from the latest."""
        merged, order, parts = self.merged.get, self.order, self.parts
        until = len(self.merged) + 1  # merges before this turn have been made
        while True:
            if merged((last, token), until) < until:
                return False
            if order[last] > order[token]:
                until, last = order[last], parts[last][1]
            elif order[token]:
                # The arc uv was made just after v had gone behind u.
                until, token = order[token] + 1, parts[token][0]
            else:
                return True


class Steps(dict):
    """Places of a table, each filled in by make when it is first read."""

    def __init__(self, make: Callable[[int], int]):
        self.make = make

    def __missing__(self, place: int) -> int:
        made = self[place] = self.make(place)
        return made


class Table:
    """Deterministic form of the automaton over bytes: state + byte leads to the next state.

    A state holds every token that the bytes read so far can still be inside
    of, each as one number: the token before it, then 32 bits for what has been
    read of it.  Whatever has been read has exactly one
    path, so exactly one token can end there: the state's last.  States are made
    when they are first reached, as all of them would be too many.  They are
    numbered in steps of 256, which leaves room for the byte, and kept packed, as
    there are many.
    """

    def __init__(self, automaton: Automaton):
        self.automaton, self.sizes = automaton, [len(label) for label in automaton.labels]
        # Beginnings of tokens by number: where a byte leads, the token that is whole there, and whether longer ones go on.
        begun = [b"", *{token[:end] for token in automaton.ids for end in range(1, len(token) + 1)}]
        numbers = {begin: i for i, begin in enumerate(begun)}
        self.after = {numbers[begin[:-1]] << 8 | begin[-1]: i for i, begin in enumerate(begun) if begin}
        self.whole = [automaton.ids.get(begin, -1) for begin in begun]
        self.open = bytearray(len(begun))
        for place in self.after:
            self.open[place >> 8] = 1
        self.reset()

    def reset(self) -> None:
        self.steps = Steps(self.step)
        self.inside = [array("q", [-1 << 32]).tobytes()]
        self.last, self.numbers = [-1], {self.inside[0]: 0}

    def step(self, place: int) -> int:
        """What stands in one place of the table."""
        after, byte, inside, ended = self.after, place & 255, [], -1
        for held in array("q", self.inside[place >> 8]):
            if (begun := after.get((held & 0xFFFFFFFF) << 8 | byte)) is None:
                continue
            before, token = held >> 32, self.whole[begun]
            if token >= 0 and ended < 0 and (before < 0 or self.automaton.leads(before, token)):
                ended = token
            if self.open[begun]:
                inside.append(before << 32 | begun)
        state = array("q", [*inside, ended << 32]).tobytes()
        if (number := self.numbers.get(state)) is None:
            number = self.numbers[state] = len(self.inside) << 8
            self.inside.append(state)
            self.last.append(ended)
        return number

    def encode(self, word: bytes) -> list[int]:
        """Reads word once, then follows the last tokens back from its end."""
        if len(self.inside) >= STATES_KEPT:
            self.reset()
        state, states, steps = 0, [], self.steps
        for byte in word:
            states.append(state := steps[state + byte])
        ids, at, last, sizes = [], len(word), self.last, self.sizes
        while at:
            token = last[states[at - 1] >> 8]
            ids.append(token)
            at -= sizes[token]
        return ids[::-1]


class Encoded(dict):
    """Ids of words as little-endian 32-bit integers, made when first asked for."""

    def __init__(self, automaton: Automaton):
        self.table = Table(automaton)
        self.spelled = [i.to_bytes(4, "little") for i in range(len(automaton.labels))]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= WORDS_KEPT:
            self.clear()
        ids = self[word] = b"".join(map(self.spelled.__getitem__, self.table.encode(word.encode())))
        return ids


@dataclass
class Codec:
    automaton: Automaton
    special: dict[str, int]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Codec:
        """From a byte-level BPE file in the JSON layout of the tokenizers library."""
        held = json.loads(spark.read.text(path, wholetext=True).first()[0])
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in held["model"]["merges"]]
        return cls(Automaton.compile(held["model"]["vocab"], merges), {t["content"]: t["id"] for t in held["added_tokens"]})

    @cached_property
    def encode(self) -> Callable[[str], bytes]:
        """From text to the bytes of its ids; a worker process keeps it, with its table, from task to task."""
        words, split = Encoded(self.automaton), splitter()
        special = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        apart = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

        def encode(text: str) -> bytes:
            if apart is None or not apart.search(text):
                return b"".join(map(words.__getitem__, split(text)))
            return b"".join(special[part] if i % 2 else b"".join(map(words.__getitem__, split(part))) for i, part in enumerate(apart.split(text)))

        return encode

    @cached_property
    def decode(self) -> Callable[[bytes], str]:
        """From the bytes of ids to text."""
        letters = byte_letters()
        labels = np.full(max([len(self.automaton.labels) - 1, *self.special.values()]) + 1, b"", object)
        labels[: len(self.automaton.labels)] = self.automaton.labels
        for t, i in self.special.items():
            labels[i] = bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode()
        return lambda ids: b"".join(labels[np.frombuffer(ids, "<u4")].tolist()).decode("utf-8", "replace")


def with_tokens(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and decoded text of each row.

    path names a byte-level BPE vocabulary.  Special tokens that stand in a
    text are encoded as such and none are added.  Null and empty texts have no
    tokens.  Other columns are not read.
    """
    spark = docs.sparkSession
    codec = spark.sparkContext.broadcast(Codec.read(spark, path))  # as large as the vocabulary

    # Rows go to Python a few at a time: a larger batch of whole texts would be held several times over.
    @F.udf("n_tokens long, ids binary, decoded string", useArrow=False)
    def coded(text: str | None) -> tuple[int, bytes, str]:
        ids = codec.value.encode(text or "")
        return len(ids) // 4, ids, codec.value.decode(ids)

    return docs.select("doc_id", coded.asNondeterministic()("text").alias("coded")).select("doc_id", "coded.*")
