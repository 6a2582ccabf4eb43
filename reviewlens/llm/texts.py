"""Words of many texts at once, as numpy arrays over an Arrow string column.

A word is a run of bytes other than space and the five control characters
tab to carriage return.  Every word gets a 64-bit hash that is the same in
every process, and hashes of neighbouring words combine into hashes of word
windows.  Work is done slice by slice, so memory follows the slice and not
the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD_A, _ODD_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * _ODD_B
    x = (x ^ (x >> np.uint64(29))) * _ODD_A
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD_A)
LOWER_CODES = BYTE_CODES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Hash of data[start:end] for every span, one byte position at a time over all spans."""
    lengths = ends - starts
    order = np.argsort(-np.minimum(lengths, 65535).astype(np.int32), kind="stable")
    if len(lengths) and lengths[order[0]] >= 65535:
        order = np.argsort(-lengths, kind="stable")
    at, left = starts[order], lengths[order]
    state = np.full(len(at), _ODD_A)
    alive = len(at)
    step = 0
    while alive := int(np.searchsorted(-left[:alive], -step, side="left")):
        state[:alive] = (state[:alive] ^ codes[data[at[:alive] + step]]) * _ODD_B
        state[:alive] ^= state[:alive] >> np.uint64(31)
        step += 1
    out = np.empty_like(state)
    out[order] = mix(state)
    return out


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring windows put together."""
    return mix(left * _ODD_A + (right ^ _ODD_B))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of words[i:i + width] for every i with a full window."""
    if len(words) < width:
        return words[:0]
    power, size, out, done = words, 1, None, 0
    while True:
        if width & size:
            out = power if out is None else joined(out[: len(words) - done - size + 1], power[done : len(words) - size + 1])
            done += size
        if done == width:
            return out
        power = joined(power[:-size], power[size:])
        size *= 2


@dataclass
class Slice:
    """Neighbouring rows of one batch.

    rows: the slice of batch rows; data: their bytes; bounds: first byte of
    each text, and the end; starts, ends: bytes of each word; first: number
    of the first word of each text, and the end; hashes: one for each word.
    """

    rows: slice
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The text, counted from the slice's first, that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first word and text of each window that lies in one text."""
        hashes, owner = window_hashes(self.hashes, width), self.owner
        inside = np.flatnonzero(owner[: len(hashes)] == owner[width - 1 :]) if len(hashes) else np.zeros(0, np.int64)
        return hashes[inside], inside, owner[inside]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the bounds of each text in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    return np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8), bounds


def slices(column: pa.Array, codes: np.ndarray | None = BYTE_CODES, space: np.ndarray = SPACE) -> Iterator[Slice]:
    """The column's words in slices of about SLICE_BYTES; a longer text is a slice of its own.

    space tells for each byte whether it separates words.
    """
    everything, offsets = text_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + SLICE_BYTES, side="right")) - 1)
        data, bounds = everything[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        word = ~space[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:], after[:-1] = ~word[:-1], ~word[1:]
        starts = np.flatnonzero(word & (before | edge[:-1]))
        ends = np.flatnonzero(word & (after | edge[1:])) + 1
        hashes = span_hashes(data, starts, ends, codes) if codes is not None else np.zeros(0, np.uint64)
        yield Slice(slice(low, high), data, bounds, starts, ends, np.searchsorted(starts, bounds), hashes)
        low = high
