"""Passages of test items in training documents, found by spaced seeds.

A seed is a fixed mask over up to eight successive words that ignores some of
them, so a replaced word spoils only some of the seeds around it. However a fifth
of the words of a passage is replaced, at least one seed is left. Equal seed hashes of
a document and an item place the item on the document; there all their words are
compared. The test items are read in blocks of bounded size, and every block is
held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import mix, text_slices, word_hashes

MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 6, 7), (0, 1, 4, 5, 7), (0, 3, 5, 6, 7), (0, 2, 3, 4, 5))
PASSAGE = 13  # successive words of a longer item that are enough
WINDOW = 50  # words by which the best of several places is chosen
BLOCK_WORDS = 250_000
_FACTORS = np.random.default_rng(3).integers(0, 2**64, 8, np.uint64) | np.uint64(1)


def _masks(size: int) -> tuple[tuple[int, ...], ...]:
    """The masks for an item of ``size`` words; those for a short one cover it all but every third word."""
    if size >= 8:
        return MASKS
    return tuple(tuple(k for k in range(size) if k % 3 != r) for r in range(3)) if size >= 5 else (tuple(range(size)),)


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The hash of the words under the mask, at every place where it fits."""
    n = max(0, len(words) - mask[-1])
    out = np.full(n, len(mask) + 16 * mask[-1], np.uint64)
    for k in mask:
        out += words[k:k + n] * _FACTORS[k]
    return mix(out)


class TestItems:
    """One block of test items with their seeds, sorted for lookup."""

    __test__ = False  # not a test case

    def __init__(self, items: list[tuple[object, np.ndarray]], similarity: float):
        self.ids, self.words = [i for i, _ in items], [w for _, w in items]
        self.similarity = similarity
        self.tables = {}
        masks = [_masks(len(w)) for w in self.words]
        for mask in sorted(set().union(*masks)):
            fit = [k for k, own in enumerate(masks) if mask in own]
            seeds = [_seeds(self.words[k], mask) for k in fit]
            if fit:
                hashes = np.concatenate(seeds)
                item = np.repeat(fit, [len(s) for s in seeds])
                place = np.concatenate([np.arange(len(s)) for s in seeds])
                order = np.argsort(hashes, kind="stable")
                there = np.zeros(1 << 22, bool)  # most words of a document need only this look
                there[hashes >> np.uint64(42)] = True
                self.tables[mask] = hashes[order], item[order], place[order], there

    def find(self, words: np.ndarray, at: np.ndarray) -> list[tuple[int, object, int, int, int]]:
        """``(text, item id, first word, words of the item, equal words)`` of each text and item that overlap enough."""
        placed = set()
        longest = max(map(len, self.words))
        wide = len(words) + longest
        for mask, (hashes, item, place, there) in self.tables.items():
            seeds = _seeds(words, mask)
            hits = np.flatnonzero(there[seeds >> np.uint64(42)])
            low, high = (np.searchsorted(hashes, seeds[hits], side) for side in ("left", "right"))
            text = np.searchsorted(at, hits, "right") - 1
            real = (low < high) & (hits + mask[-1] < at[text + 1])
            hits, text, low, size = hits[real], text[real], low[real], (high - low)[real]
            ends = np.cumsum(size)
            start = 0
            while start < len(hits):  # some hits at a time, as repeated words have many
                end = max(start + 1, int(np.searchsorted(ends, ends[start] - size[start] + 1_000_000, "right")))
                part = slice(start, end)
                own = np.arange(int(size[part].sum())) + np.repeat(low[part] - ends[part] + size[part] + ends[start] - size[start], size[part])
                pairs = np.repeat(text[part] * len(self.words), size[part]) + item[own]
                found, first = np.divmod(np.unique(pairs * wide + np.repeat(hits[part], size[part]) - place[own] + longest), wide)
                placed.update(zip((found // len(self.words)).tolist(), (found % len(self.words)).tolist(), (first - longest).tolist()))
                start = end
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        equal: dict[tuple[int, int], list[tuple[int, np.ndarray]]] = {}
        for text, k, start in sorted(placed):
            same = np.zeros(len(self.words[k]), bool)
            a, b = max(start, int(at[text])), min(start + len(same), int(at[text + 1]))
            same[a - start:b - start] = words[a:b] == self.words[k][a - start:b - start]
            before = equal[text, k] = [x for x in equal.get((text, k), []) if start - x[0] <= 8]
            near = [s for _, s in before]
            before.append((start, same))
            whole = np.logical_or.reduce([same, *map(_runs, near)])  # words may also be missing or added
            sums = np.concatenate([[0], np.cumsum(whole)])
            size = min(len(whole), PASSAGE)
            ahead = sums - (self.similarity - 1e-9) * np.arange(len(sums))  # grows where enough words are equal
            enough = bool((ahead[size:] >= np.minimum.accumulate(ahead)[:-size]).any())  # over any ``size`` or more words
            size = min(len(whole), WINDOW)
            most = int((sums[size:] - sums[:-size]).max())
            if enough and (most / size, -start) > best.get((text, k), (0, 0))[:2]:
                best[text, k] = (most / size, -start, int(whole.sum()))
        return [(text, self.ids[k], max(0, -start - int(at[text])), len(self.words[k]), n)
                for (text, k), (_, start, n) in sorted(best.items())]


def _runs(same: np.ndarray) -> np.ndarray:
    """Only equal words that stand next to two more."""
    wide = np.concatenate([[False, False], same, [False, False]])
    three = wide[:-2] & wide[1:-1] & wide[2:]
    return three[:-2] | three[1:-1] | three[2:]


def _blocks(items: DataFrame, similarity: float) -> Iterator[TestItems]:
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        words, _ = word_hashes(pa.array([text], pa.string()))
        if len(words):
            block.append((item_id, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield TestItems(block, similarity)
            block, size = [], 0
    if block:
        yield TestItems(block, similarity)


def benchmark_overlaps(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, first_word, item_words, equal_words`` for each document that holds a passage of a test item.

    ``docs (doc_id, text)`` and ``items (item_id, text)`` may have more columns.
    A passage is the whole item or any 13 or more successive words of it. It
    counts if at least ``similarity`` of its words stand in the document in
    their places, up to a few added or missing words. ``first_word`` is where the item begins in
    the best place. Items shorter than 5 words must be there unchanged. Null and
    empty texts overlap with nothing; repeated rows give repeated results.
    """
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    kind = f"doc_id {id_type}, item_id {item_type}, first_word long, item_words long, equal_words long"
    found = docs.sparkSession.createDataFrame([], kind)
    for block in _blocks(items, similarity):
        shared = docs.sparkSession.sparkContext.broadcast(block)  # of at most BLOCK_WORDS words and one item

        def overlaps(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text"):
                rows = shared.value.find(*word_hashes(batch.column("text")))
                text, item, *numbers = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text, pa.int64())), pa.array(item, pa.string() if item_type == "string" else pa.int64()),
                     *(pa.array(n, pa.int64()) for n in numbers)], ["doc_id", "item_id", "first_word", "item_words", "equal_words"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(overlaps, kind))
    return found


def without_benchmark_passages(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs (text, ...)`` that hold no passage of a test item, with all their columns."""
    for block in _blocks(items, similarity):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text"):
                held = {row[0] for row in shared.value.find(*word_hashes(batch.column("text")))}
                yield batch.filter(pa.array([k not in held for k in range(len(batch))], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
