"""Pack tokenized documents into training sequences of one fixed length.

Documents longer than the window are cut into full windows and a rest. How the
rests share sequences is planned on their histogram alone: combinations of two
or three lengths that fill the window exactly are given repeat counts by
non-negative least squares; the counts are rounded down, and what is left of the
histogram is packed greedily, largest first. The plan's size depends on the
window, never on the number of documents, and each document finds its place in
it by its rank among documents of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .tokens import word_tokens
from .words import text_slices

PIECES = "doc_id {id}, start long, length long, ids binary, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Cut every text of ``docs (doc_id, text)`` into pieces of at most ``window`` token ids.

    ``tokenizer`` is the path of a word-wise tokenizer file on every machine.
    Each document ends with ``end_id``, so null and empty texts are one piece of
    one id. ``ids`` holds little-endian unsigned 32-bit numbers. Rows that repeat
    an id are packed one by one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer)
        end = int(end_id).to_bytes(4, "little")
        for batch in text_slices(batches, "text"):
            row, start, ids, total = [], [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                whole = encoder.encode(text or "") + end
                for a in range(0, len(whole), 4 * window):
                    row.append(k), start.append(a // 4), total.append(len(whole) // 4)
                    ids.append(whole[a:a + 4 * window])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()))


def pack_pieces(pieces: DataFrame, window: int = 4096, shards: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both long) to ``pieces (length, ...)`` of 1 to ``window`` ids.

    Sequences are filled from offset 0 without gaps. The pieces are written once,
    numbered by length within shards, so that a length that very many pieces
    share is numbered in many tasks.
    """
    shard = F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)).cast("int")
    pieces = cut_lineage(pieces.withColumn("shard", shard), "pieces")
    counts = pieces.groupBy("length", "shard").count()
    by_length = np.zeros(window + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).toLocalIterator():  # at most one row for each length
        by_length[length] = n
    plan = plan_sequences(by_length)
    before = F.sum("count").over(_order("length", "shard")) - F.col("count")
    numbered = (pieces.withColumn("rank", F.row_number().over(_order(["length", "shard"], "doc_id", "start")) - 1)
                .join(counts.withColumn("before", before).drop("count"), ["length", "shard"])
                .withColumn("rank", F.col("rank") + F.col("before")).drop("before", "shard"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(plan["key"], (length << 44) + rank, "right") - 1
            nth = rank - (plan["key"][at] & ((1 << 44) - 1))
            each = plan["each"][at]
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(plan["sequence"][at] + nth // each),
                 pa.array(plan["offset"][at] + nth % each * length)], [*kept, "sequence_id", "offset"])

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.drop("rank").schema)
    return numbered.mapInArrow(place, f"{kind}, sequence_id long, offset long")


def _order(by, *columns):
    from pyspark.sql import Window

    return Window.partitionBy(*([by] if isinstance(by, str) else by)).orderBy(*columns)


def plan_sequences(histogram: np.ndarray) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by their rank among equal lengths.

    ``histogram[n]`` pieces have length ``n``; its last index is the window. An
    entry of the plan places the ranks from ``key % 2**44`` on, of length
    ``key >> 44``: ``each`` of them side by side from ``offset`` on, in sequences
    counted from ``sequence``.
    """
    window, left = len(histogram) - 1, histogram.copy()
    used, entries, sequence = np.zeros_like(left), [], 0

    def add(parts: list[tuple[int, int]], repeats: int) -> None:
        nonlocal sequence
        offset = 0
        for length, each in parts:
            entries.append(((length << 44) + int(used[length]), each, sequence, offset))
            used[length] += each * repeats
            left[length] -= each * repeats
            offset += length * each
        sequence += repeats

    for parts, repeats in combination_counts(histogram):
        each = [(n, parts.count(n)) for n in dict.fromkeys(parts)]
        repeats = min([repeats, *(int(left[n]) // k for n, k in each)])
        if repeats > 0:
            add(each, repeats)
    lengths = np.flatnonzero(left)
    while len(lengths):
        parts, room, at = [], window, len(lengths) - 1
        while at >= 0 and room:
            length = int(lengths[at])
            each = min(int(left[length]), room // length)
            parts.append((length, each))
            room -= length * each
            at = min(at, int(np.searchsorted(lengths, room, "right"))) - 1
        add(parts, min(int(left[n]) // k for n, k in parts))
        lengths = lengths[left[lengths] > 0]
    key, each, first, offset = (np.array(x, np.int64) for x in zip(*sorted(entries))) if entries else [np.zeros(0, np.int64)] * 4
    return {"key": key, "each": each, "sequence": first, "offset": offset}


def combination_counts(histogram: np.ndarray, partners: int = 24, rounds: int = 300) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of one to three lengths that fill the window exactly, with whole repeat counts.

    The counts minimise the squared difference from the histogram over all
    non-negative counts (accelerated projected gradient), then are rounded down.
    Triples use each length with the ``partners`` most frequent ones.
    """
    window = len(histogram) - 1
    there = np.flatnonzero(histogram)
    frequent = there[np.argsort(-histogram[there], kind="stable")[:partners]]
    found = {(window,)} if histogram[window] else set()
    for a in there.tolist():
        for b in [0, *frequent.tolist()]:
            rest = window - a - b
            if rest > 0 and histogram[rest]:
                found.add(tuple(sorted(x for x in (a, b, rest) if x)))
    if not found:
        return []
    combinations = sorted(found)
    table = np.array([(*c, 0, 0)[:3] for c in combinations])  # length 0 stands for no part
    wanted = histogram.astype(float)
    wanted[0] = 0

    def sums(counts: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(table[:, k], counts, window + 1) for k in range(3))
        out[0] = 0
        return out

    step = 1 / max(1.0, (sums(np.ones(len(table)))[table] * (table > 0)).sum(1).max())  # bounds the largest eigenvalue
    counts = ahead = np.zeros(len(table))
    pace = 1.0
    for _ in range(rounds):
        slope = ((sums(ahead) - wanted)[table] * (table > 0)).sum(1)
        new = np.maximum(0, ahead - step * slope)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, counts, pace = new + (pace - 1) / faster * (new - counts), new, faster
    whole = np.floor(counts + 1e-6).astype(np.int64)
    return [(combinations[k], int(whole[k])) for k in np.argsort(-whole, kind="stable") if whole[k]]
