"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word shingles. Its sketch has 160 registers;
each holds the smallest of the set's exponentially distributed hash values on a
logarithmic scale, so sketches of parts merge by the register-wise maximum and
equal registers are as frequent as the likeness of two sets. Documents that
agree in one of 32 bands of five registers are compared: first by the
likelihood of their registers given both set sizes, then exactly, on the whole
texts. At a likeness of 0.85 a link escapes all bands once in 10**8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .components import connected_components
from .words import shingle_hashes, text_slices, word_hashes

REGISTERS, BAND = 160, 5
BASE = 1.001  # of the logarithmic scale of the registers
SMALL = 16  # members of a bucket whose pairs are made one by one
BLOCK, BLOCK_SHINGLES = 512, 1 << 19  # texts, and their shingles, that are compared with another block at once
DOUBT = 0.15  # how far below the threshold an estimate may lie; over five standard deviations at 160 registers

_RANDOM = np.random.default_rng(7)
_FLIP = _RANDOM.integers(0, 2**32, (REGISTERS, 1), np.uint32)
_TIMES = _RANDOM.integers(0, 2**32, (REGISTERS, 1), np.uint32) | np.uint32(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of one set of 64-bit hashes, as 16-bit registers; all 0 for the empty set."""
    least = np.full(REGISTERS, np.uint32(2**32 - 1))
    low = shingles.astype(np.uint32)
    for start in range(0, len(low), 4096):  # bounds the working array of a very long text
        np.minimum(least, ((low[start:start + 4096] ^ _FLIP) * _TIMES).min(1), out=least)
    if not len(low):
        return np.zeros(REGISTERS, np.uint16)
    value = -np.log1p(-(least + 0.5) / 2**32)
    return np.clip(np.floor(30_000 - np.log(value) / np.log(BASE)), 1, 65_535).astype(np.uint16)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in text_slices(batches, "text"):
        words, at = word_hashes(batch.column("text"))
        sets = shingle_hashes(words, at)
        keys = [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest() for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([registers(s).tobytes() for s in sets], pa.binary())],
            ["doc_id", "words_key", "n_shingles", "registers"])


def likeness_estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The likeness of pairs of sets under which their registers are likeliest, for known set sizes."""
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    most = (np.minimum(n_a, n_b) / np.maximum(n_a, n_b))[:, None]
    tried = np.linspace(0, 1, 201)[None, :] * most
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = chance(u - (1 - u) * tried), chance((1 - u) - u * tried)
    fit = more * np.log(up) + less * np.log(down) + (a.shape[1] - more - less) * np.log(np.maximum(1 - up - down, 1e-9))
    return tried[np.arange(len(fit)), fit.argmax(1)]


def _likely(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(k, 2048) for k in range(0, len(batch), 2048)):
            a, b = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("registers_a", "registers_b"))
            n_a, n_b = (part.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
            yield part.select(["a", "b"]).filter(pa.array(likeness_estimate(a, b, n_a, n_b) >= least))


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text_b"):
        for k in range(0, len(batch), 64):
            part = batch.slice(k, 64)
            a, b = (shingle_hashes(*word_hashes(part.column(c))) for c in ("text_a", "text_b"))
            both = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)]
            yield part.select(["a", "b"]).filter(pa.array(
                [100 * n >= percent * (len(x) + len(y) - n) for n, x, y in zip(both, a, b)], pa.bool_()))


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs (doc_id, text, ...)``.

    Two documents are linked if their shingle sets share at least ``percent``
    hundredths of their union; ``component_id`` is the smallest ``doc_id`` that
    a document reaches over links, and ``kept`` marks that document itself.
    Texts without words (null, empty, blank) are linked with nothing. Rows that
    repeat an id are one document. A row without an id is only linked with
    equal texts; if none of them has an id, its component is null and it is
    kept. Other columns are ignored.

    Equal word sequences are compared once. In each bucket of a band all members
    are first compared with the smallest one, which settles most buckets. Where
    different components remain, small buckets compare their members pair by
    pair; the members of large ones are compared block by block.
    """
    docs = docs.select("doc_id", "text")
    sketches = cut_lineage(docs.mapInArrow(
        _sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, words_key binary, n_shingles long, registers binary"),
        "sketches")
    nodes = cut_lineage(sketches.where("n_shingles > 0 and doc_id is not null")
                        .groupBy("words_key", "n_shingles", "registers").agg(F.min("doc_id").alias("node")), "nodes")
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
                        lambda k: F.xxhash64(k, F.substring("registers", k * (2 * BAND) + 1, F.lit(2 * BAND))))
    buckets = nodes.select("node", F.explode(bands).alias("bucket"))
    ends = buckets.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most"), F.count("*").alias("size"))
    shared = cut_lineage(buckets.join(ends.where("least < most"), "bucket").select("bucket", "node", "least", "size"), "buckets")

    links = _links(shared.where("node <> least").select(F.col("least").alias("a"), F.col("node").alias("b")), nodes, docs, percent)
    groups = connected_components(links)
    members = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    members = cut_lineage(members.join(mixed, "bucket", "left_semi"), "mixed")
    small = members.where(F.col("size") <= SMALL)
    pairs = small.alias("x").join(small.alias("y"), F.expr(
        "x.bucket = y.bucket and x.node < y.node and x.component <> y.component")).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    links = links.union(_links(pairs, nodes, docs, percent)).union(
        _links_in_crowds(members.where(F.col("size") > SMALL), nodes, docs, percent))
    groups = connected_components(links)

    named = nodes.join(groups, "node", "left").select("words_key", F.coalesce("component", "node").alias("near"))
    return (sketches.join(named, "words_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("near")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")) | F.col("component_id").isNull()))


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs (a, b)`` that are alike: by size, then by registers, then by their whole texts."""
    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                            F.col("registers").alias(f"registers_{name}"))

    kind = f"a {pairs.schema['a'].dataType.simpleString()}, b {pairs.schema['b'].dataType.simpleString()}"
    near = (pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent))
    least = percent / 100 - DOUBT
    near = cut_lineage(near.mapInArrow(lambda batches: _likely(batches, least), kind), "likely")
    wanted = near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = cut_lineage(docs.join(wanted, "doc_id", "left_semi"), "texts")
    text = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    compared = near.join(text("a"), "a").join(text("b"), "b")
    return cut_lineage(compared.mapInArrow(lambda batches: _alike(batches, percent), kind), "links")


def _links_in_crowds(members: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links between different components among the members of large buckets.

    Buckets with common members form a crowd, which is dealt into blocks of
    bounded size. A task compares two blocks at once by the product of their
    text-by-shingle tables; only links leave it.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    crowds = connected_components(members.select(F.col("least").alias("a"), F.col("node").alias("b")))
    crowds = (crowds.withColumnRenamed("component", "crowd").join(nodes.select("node", "n_shingles"), "node")
              .join(members.select("node", "component").distinct(), "node"))
    sizes = crowds.groupBy("crowd").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = (crowds.join(sizes, "crowd").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("crowd", "node", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    texts = cut_lineage(docs.withColumnRenamed("doc_id", "node").join(crowds.select("node"), "node", "left_semi"), "texts")
    return cut_lineage(dealt.join(texts, "node").groupBy("crowd", "low", "high").applyInArrow(
        lambda table: _compare_blocks(table, percent), f"a {id_type}, b {id_type}"), "links")


def _compare_blocks(table: pa.Table, percent: int) -> pa.Table:
    sets = [s for batch in text_slices(table.to_batches(), "text") for s in shingle_hashes(*word_hashes(batch.column("text")))]
    sizes = np.array([len(s) for s in sets])
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(sets)), sizes), (found > 1)[column]
    row, column = row[common], (np.cumsum(found > 1) - 1)[column[common]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        both += part @ part.T
    names, component = np.unique(table.column("component").to_numpy(), return_inverse=True)
    both = both.astype(np.int64)
    alike = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    x, y = np.nonzero(alike & (component[:, None] < component[None, :]))
    _, first = np.unique(component[x] * len(names) + component[y], return_index=True)  # one link joins two components
    node = table.column("node").combine_chunks()
    return pa.table({"a": node.take(pa.array(x[first])), "b": node.take(pa.array(y[first]))})
