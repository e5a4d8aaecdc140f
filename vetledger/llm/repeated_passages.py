"""Long passages that stand in more than one place, found on Burrows-Wheeler transforms of what may repeat.

A text is cut into pieces: runs of windows of the searched length whose smallest
hash of a short string inside is the same. Equal windows have the same hash, so
they can only meet in pieces of one hash, wherever they stand. Pieces whose hash
occurs once are left out before any text is moved, and equal pieces are kept once.
The rest is dealt out by hash; each task sorts its pieces into a transform and finds
which windows repeat: strings are extended backwards by one byte a step, all
strings of a length together, which gives the common prefixes of neighbours in
growing order, and the search stops at the window's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .words import byte_run_hashes, text_buffers, text_slices

CORE = 64  # bytes of the strings whose smallest hash names a window
SEGMENT = 4 << 20  # bytes worked on at once
SHARD = 1 << 20  # bytes of pieces in one transform, up to four times as many where one string needs them


def _sliding(choose: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest of each ``size`` successive values."""
    done = 1
    while done * 2 <= size:
        x, done = choose(x[:-done], x[done:]), done * 2
    return choose(x[:len(x) - size + done], x[size - done:]) if size > done else x


def cut_pieces(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``start, windows, key, content, again`` of the pieces of all texts in ``data``; text k begins at ``at[k]``.

    ``windows`` counts the windows of ``length`` bytes that begin in a piece; ``content`` is a hash of all its bytes.
    ``again`` says whether the string behind ``key`` may stand twice in the piece.
    """
    core = min(CORE, length)
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
    hashes, run_hash = byte_run_hashes(data, core)
    least = _sliding(np.minimum, hashes, length - core + 1)
    inside = np.ones(len(least), bool)  # windows that cross no border of texts
    for border in at[1:-1].tolist():
        inside[max(0, border - length + 1):border] = False
    edge = np.ones(len(least) + 1, bool)
    edge[1:-1] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    edge[at[(at > 0) & (at < len(least))]] = True
    edges = np.flatnonzero(edge)
    start, end = edges[:-1][inside[edges[:-1]]], edges[1:][inside[edges[:-1]]]
    key = least[start]
    widest = np.zeros(len(hashes) + length - core, np.uint64)
    widest[length - core:length - core + len(least)] = np.where(inside, least, 0)
    named = np.sort(hashes[_sliding(np.maximum, widest, length - core + 1) == hashes])  # strings that name a window
    again = np.searchsorted(named, key, "right") - np.searchsorted(named, key) > 1
    return start, end - start, key, run_hash(start, end + length - 1), again


def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``text`` (numbers under 512, read as a ring) ordered by their next ``depth`` numbers or more, by doubling."""
    n = len(text)
    ring = np.resize(text, n + 7).astype(np.int64)
    code = np.zeros(n, np.int64)
    for k in range(7):
        code = (code << 9) | ring[k:k + n]
    order = np.argsort(code)
    code = code[order]
    suffixes, rank, slots, done = order, np.empty(n, np.int64), np.arange(n), 7
    while True:
        first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
        sizes = np.diff(np.append(first, len(code)))
        rank[order] = np.repeat(slots[first], sizes)
        open_ = np.repeat(sizes > 1, sizes)  # equal so far
        order, slots = order[open_], slots[open_]
        if done >= depth or not len(order):
            return suffixes
        code = rank[order] * n + rank[(order + done) % n]
        sort = np.argsort(code)
        order, code = order[sort], code[sort]
        suffixes[slots], done = order, done * 2


def repeated_windows(text: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``text`` (numbers under 512, read as a ring): do its next ``length`` numbers stand elsewhere too?

    Works on the transform alone: the suffixes that begin with a string are an
    interval, and so are those that begin with one more number before it. The
    end of such an interval, where it is new, parts two neighbours whose common
    prefix is as long as the string. Places that no string under ``length`` parts
    have a common prefix of at least that.
    """
    n = len(text)
    suffixes = _sorted_suffixes(text, length)
    before = text[suffixes - 1]
    order = np.argsort(before, kind="stable").astype(np.int32)
    same = before[order[1:]] == before[order[:-1]]
    step, last, next_ = np.empty(n, np.int32), np.full(n, -1, np.int32), np.full(n, n, np.int32)
    step[order] = np.arange(n, dtype=np.int32)  # where the suffix one place earlier stands
    last[order[1:][same]] = order[:-1][same]  # the neighbours with the same number before them
    next_[order[:-1][same]] = order[1:][same]
    parted = np.zeros(n + 1, bool)
    parted[0] = parted[n] = True
    low, high = np.zeros(1, np.int32), np.full(1, n, np.int32)
    for _ in range(length):
        size = high - low
        starts = np.cumsum(size) - size
        place = np.arange(int(size.sum()), dtype=np.int32) + np.repeat((low - starts).astype(np.int32), size)
        low = np.sort(step[place[last[place] < np.repeat(low, size)]])
        high = np.sort(step[place[next_[place] >= np.repeat(high, size)]]) + 1  # intervals are apart, so both orders agree
        new = ~parted[high]
        low, high = low[new], high[new]
        parted[high] = True
        if not len(low):
            break
    joined = np.flatnonzero(~parted)
    repeats = np.zeros(n, bool)
    repeats[suffixes[joined]] = repeats[suffixes[joined - 1]] = True
    return repeats


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        data, at = text_buffers(batch.column("text"))
        for a in range(0, len(data), SEGMENT):
            borders = np.unique(np.clip(at - a, 0, min(SEGMENT + length - 1, len(data) - a)))
            start, windows, key, content, again = cut_pieces(data[a:a + SEGMENT + length - 1], borders, length)
            start = start + a
            text = np.searchsorted(at, start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_id").take(pa.array(text)), pa.array(start - at[text]), pa.array(windows), pa.array(key.view(np.int64)),
                 pa.array(content.view(np.int64)), pa.array(again)], ["text_id", "start", "windows", "key", "content", "again"])


def _runs(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of successive numbers begin and end."""
    gap = np.diff(places) > 1
    return places[np.concatenate([[True], gap])], places[np.concatenate([gap, [True]])] + 1


def _search_shard(pieces: pa.Table, length: int) -> pa.Table:
    """The runs of repeated windows in the pieces of one task."""
    size = pc.binary_length(pieces.column("bytes")).to_numpy().astype(np.int64)
    at = np.cumsum(size + 1) - size - 1
    text = np.zeros(int((size + 1).sum()), np.int16)  # 0 after each piece
    own = np.ones(len(text), bool)
    own[at + size] = False
    text[own] = np.frombuffer(b"".join(pieces.column("bytes").to_pylist()), np.uint8).astype(np.int16) + 1
    inside = np.arange(len(text)) - np.repeat(at, size + 1) < np.repeat(pieces.column("windows").to_numpy(), size + 1)
    places = np.flatnonzero(repeated_windows(text, length) & inside)
    if not len(places):
        return pa.table({c: np.zeros(0, np.int64) for c in ("key", "content", "low", "high")})
    low, high = _runs(places)  # a gap of at least ``length`` - 1 places parts the windows of two pieces
    piece = np.searchsorted(at, low, "right") - 1
    return pa.table({"key": pieces.column("key").take(piece), "content": pieces.column("content").take(piece), "low": low - at[piece], "high": high - at[piece]})


def _window_hashes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in batch.to_pylist():
            hashes, _ = byte_run_hashes(np.frombuffer(piece["bytes"], np.uint8), length)
            n = len(hashes)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, piece["key"])), pa.array(np.full(n, piece["content"])), pa.array(np.arange(n)),
                                              pa.array(hashes.view(np.int64))], ["key", "content", "low", "window"])


def _with_bytes(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted (text_id, start, key, content, windows, shard)`` with the bytes of each piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, at = text_buffers(batch.column("text"))
            pieces = batch.column("pieces")
            text, own = pc.list_parent_indices(pieces).to_numpy(), pieces.flatten()
            start, windows = at[text] + own.field("start").to_numpy(), own.field("windows").to_numpy()
            parts = [data[a:b].tobytes() for a, b in zip(start.tolist(), (start + windows + length - 1).tolist())]
            yield pa.RecordBatch.from_arrays([*(own.field(c) for c in ("shard", "key", "content", "windows")), pa.array(parts, pa.binary())],
                                             ["shard", "key", "content", "windows", "bytes"])

    by_text = wanted.groupBy("text_id").agg(F.collect_list(F.struct("start", "key", "content", "windows", "shard")).alias("pieces"))
    once = texts.groupBy("text_id").agg(F.first("text").alias("text"))
    return once.join(by_text, "text_id").select("text", "pieces").mapInArrow(cut, "shard long, key long, content long, windows long, bytes binary")


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merged = []
        for spans in batch.column("spans").to_pylist():
            out = []
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                if out and start <= out[-1]["end"]:
                    out[-1]["end"] = max(end, out[-1]["end"])
                else:
                    out.append({"start": start, "end": end})
            merged.append(out)
        yield pa.RecordBatch.from_arrays([batch.column("text_id"), pa.array(merged, batch.schema.field("spans").type)], ["text_id", "spans"])


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``text_id, spans``: which bytes of each text in ``docs (text_id, text)`` belong to strings of ``length`` bytes that begin anywhere else too.

    Spans are in order and don't touch each other. Texts of one ``text_id`` are equal. Texts without repeats have no row.
    """
    texts = docs.where(F.octet_length("text") >= length)
    pieces = cut_lineage(texts.mapInArrow(lambda b: _pieces(b, length), "text_id binary, start long, windows long, key long, content long, again boolean"), "pieces")
    keys = (pieces.groupBy("key").agg(F.count("*").alias("n"), (F.min("content") < F.max("content")).alias("differ"), F.max("again").alias("again"))
            .where("n > 1 or again").select("key", F.expr("differ or again").alias("search")))
    found = cut_lineage(pieces.join(keys, "key"), "pieces")
    distinct = cut_lineage(found.groupBy("key", "content", "windows").agg(
        F.count("*").alias("n"), F.first("search").alias("search"), F.min(F.struct("text_id", "start")).alias("at")), "pieces")
    whole = distinct.where("n > 1").select("key", "content", F.lit(0).cast("long").alias("low"), F.col("windows").alias("high"))

    wanted = distinct.where("search").select("at.*", "key", "content", "windows", (F.col("windows") + length - 1).alias("size"))
    sizes = wanted.groupBy("key").agg(F.sum("size").alias("size"))
    total, largest = (x or 0 for x in sizes.agg(F.sum("size"), F.max("size")).first())
    wanted = wanted.withColumn("shard", F.pmod("key", F.lit(total // SHARD + 1)))
    crowded = sizes.where(F.col("size") > 4 * SHARD).select("key")
    usual = wanted if largest <= 4 * SHARD else wanted.join(crowded, "key", "left_anti")
    repeats = whole.union(_with_bytes(texts, usual, length).groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, length), "key long, content long, low long, high long"))
    if largest > 4 * SHARD:  # a string in so many surroundings that one task can't hold them: its windows are compared one by one
        windows = _with_bytes(texts, wanted.join(crowded, "key", "left_semi"), length).mapInArrow(
            lambda b: _window_hashes(b, length), "key long, content long, low long, window long")
        windows = cut_lineage(windows, "windows")
        again = windows.groupBy("key", "window").count().where("count > 1").select("key", "window")
        repeats = repeats.union(windows.join(again, ["key", "window"]).select("key", "content", "low", (F.col("low") + 1).alias("high")))
    span = F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + length - 1).alias("end"))
    spans = found.join(repeats, ["key", "content"]).groupBy("text_id").agg(F.collect_list(span).alias("spans"))
    return spans.mapInArrow(_merge_spans, spans.schema)


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Add ``removed`` and ``kept`` to every row of ``docs (text, ...)``: spans of repeated passages, and the bytes of the rest.

    Texts are compared as UTF-8 bytes. A byte is removed if it belongs to a
    string of ``length`` bytes that begins in any other place, of the same text or
    of another; so of two equal long texts both go. Spans ``(start, end)`` count bytes from 0 and don't touch each
    other. ``kept`` may split a character. Null, empty and shorter texts are kept.
    Columns of these two names are replaced; an empty table gives an empty result.
    """
    docs = docs.drop("removed", "kept")
    text_id = F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))
    marked = docs.withColumn("__text_id", text_id)
    spans = repeated_spans(marked.select(F.col("__text_id").alias("text_id"), F.coalesce("text", F.lit("")).alias("text")), length)
    joined = marked.join(spans.select(F.col("text_id").alias("__text_id"), F.col("spans").alias("removed")), "__text_id", "left")
    data = F.coalesce("text", F.lit("")).cast("binary")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("removed.end"))
    starts = F.concat(F.col("removed.start"), F.array(F.octet_length(data).cast("long")))
    rest = F.zip_with(ends, starts, lambda a, b: F.hex(F.substring(data, (a + 1).cast("int"), (b - a).cast("int"))))
    return joined.select(*docs.columns, F.coalesce("removed", F.array().cast("array<struct<start: long, end: long>>")).alias("removed"),
                         F.when(F.col("removed").isNull(), data).otherwise(F.unhex(F.array_join(rest, ""))).alias("kept"))
