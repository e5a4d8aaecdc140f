"""Whitespace words and word shingles of whole Arrow text columns as 64-bit hashes.

Texts stay in Arrow's own buffers: one pass over the bytes finds the words
(runs of bytes other than space and ``\\t``..``\\r``), lower-cases A-Z and
hashes every word, with no Python string per word. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True

_RANDOM = np.random.default_rng(20_240_229)
_BYTES = _RANDOM.integers(1, 2**64, 256, np.uint64)
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_EXACT = _RANDOM.integers(1, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]  # of the base and of its inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is a good hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins there (one more entry: the end)."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one longer text: this bounds the working arrays."""
    for batch in batches:
        at = text_buffers(batch.column(column))[1]
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def word_hashes(texts: pa.Array, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of every text in order, and where each text's words begin (one more entry: the end).

    ``gaps`` says for each byte value whether it stands between words.
    """
    data, at = text_buffers(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    space = gaps[data]
    edge = np.empty(len(data) + 1, bool)  # is there a gap or the start of a text before this byte?
    edge[0] = True
    edge[1:] = space
    edge[at] = True
    starts = np.flatnonzero(~space & edge[:-1])
    after = np.empty(len(data), bool)  # is there a gap or the end of a text after this byte?
    after[:-1] = space[1:]
    after[-1] = True
    after[at[at > 0] - 1] = True
    ends = np.flatnonzero(~space & after) + 1
    powers, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, at)


def byte_run_hashes(data: np.ndarray, size: int) -> tuple[np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Hashes of all runs of ``size`` bytes, and a function that gives those of any runs by their starts and ends."""
    powers, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT[data] * powers[:len(data)], out=sums[1:])
    return (mix((sums[size:] - sums[:-size]) * inverse[:len(data) - size + 1]),
            lambda start, end: mix((sums[end] - sums[start]) * inverse[start]))


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, all of its words; one without words has none.
    """
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_BASE) + words[k:k + len(runs)]
    runs = mix(runs)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:
            whole = 0
            for w in words[a:b].tolist():
                whole = (whole * _BASE + w) % 2**64
            out.append(mix(np.array([whole + b - a] if b > a else [], np.uint64)))
    return out
