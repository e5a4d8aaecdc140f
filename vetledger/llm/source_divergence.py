"""How far the words of each source are from those of the others in its language.

Tasks count terms with Arrow's own functions: lower-casing, splitting,
dictionary encoding and hash grouping. Only these counts are shuffled. They are
merged per language and term, and dealt by term into shards of columns, so that a
language that holds most of the text is spread over many tasks. Each shard adds
its part of every divergence, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .words import text_slices

GAPS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"  # what stands between terms: ASCII other than letters
SCALE = 1_000_000_000
SHARD = 20_000  # kept terms of a language in one task
CELLS = 2_000_000  # terms times sources worked on at once
PARTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, docs``: occurrences of each term in a batch, and the documents that hold it."""
    for batch in text_slices(batches, "text", 16 << 20):
        words = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), GAPS)
        terms = words.flatten().dictionary_encode()
        langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        own = (pa.table({"doc": pc.list_parent_indices(words), "term": terms.indices})
               .group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")]).combine_chunks())
        doc = own.column("doc").combine_chunks()
        summed = (pa.table({"lang": langs.indices.take(doc), "source": sources.indices.take(doc), "term": own.column("term"), "n": own.column("count_all")})
                  .group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")]))
        names = [coded.dictionary.take(summed.column(c).combine_chunks()) for c, coded in (("lang", langs), ("source", sources), ("term", terms))]
        out = pa.table([*names, summed.column("n_sum"), summed.column("n_count")], ["lang", "source", "term", "n", "docs"])
        yield from out.filter(pc.not_equal(out.column("term"), "")).to_batches()


def smoothed_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (count + 2) / total)`` by long division, exact for totals up to 9 * 10**15."""
    share, rest = np.divmod(count + 2, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The squared difference of two shares over their sum, rounded down."""
    return (p - q) ** 2 // (p + q)


def _shard_parts(terms: pa.Table, totals: pa.Table, top: int) -> pa.Table:
    """What one shard of a language's terms adds to the divergence of each pair, and the highest terms of each source."""
    row = totals.to_pylist()[0]
    lang, kept, sources = row["lang"], row["kept"], [s["source"] for s in row["sources"]]
    total = np.array([s["n"] for s in row["sources"]], np.int64)
    place = {s: k for k, s in enumerate(sources)}
    pairs = np.zeros((len(sources), len(sources)), np.int64)
    best: list[list[tuple[int, str]]] = [[] for _ in sources]
    step = max(1, CELLS // len(sources))
    for start in range(0, terms.num_rows, step):
        part = terms.slice(start, step)
        counts = part.column("counts").combine_chunks()
        count = np.zeros((part.num_rows, len(sources)), np.int64)
        column = [place[s] for s in counts.flatten().field("source").to_pylist()]
        count[pc.list_parent_indices(counts).to_numpy(zero_copy_only=False), column] = counts.flatten().field("n").to_numpy(zero_copy_only=False)
        p = smoothed_share(count, total + 2 * kept)
        q = smoothed_share(count.sum(1), total.sum() + 2 * kept)
        names = part.column("term").to_pylist()
        for k in range(len(sources)):
            pairs[k] += divergence(p[:, k:k + 1], p).sum(0)
            over = np.flatnonzero((count[:, k] > 0) & (p[:, k] > q))
            value = divergence(p[over, k], q[over])
            if len(over) > top:
                high = value >= np.partition(value, -top)[-top]  # ties of the last place stay
                over, value = over[high], value[high]
            best[k] = sorted([*best[k], *((-v, names[t]) for t, v in zip(over.tolist(), value.tolist()))])[:top]
    rows = [(lang, a, "pair", b, int(pairs[k, j])) for k, a in enumerate(sources) for j, b in enumerate(sources) if k != j]
    rows += [(lang, a, "term", term, -v) for k, a in enumerate(sources) for v, term in best[k]]
    return pa.table([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(PARTS)], schema=PARTS)


def source_divergences(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source of each language in ``docs (lang, source, text)``.

    Terms are runs of letters and non-ASCII characters, with A-Z lower-cased. A
    language keeps those that at least ``least_docs`` of its documents hold. Part
    ``pair`` compares a source with each other source of its language over all
    kept terms. Part ``term`` names the ``top`` terms that a source uses more
    than its language does. Shares are smoothed by two occurrences of each term.

    Nulls count as empty text. A source without terms is compared like any
    other; without kept terms all its divergences are 0. Repeated rows count
    each time; more columns are ignored. An empty table gives an empty result.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = (docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
               .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    terms = cut_lineage(counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
                        .where(F.col("docs") >= least_docs).drop("docs"), "terms")
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    sums = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    groups = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left")
    totals = (groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("sources"))
              .join(kept, "lang", "left").select("lang", "sources", F.coalesce("kept", F.lit(0)).alias("kept")))

    shards = (kept.agg(F.max("kept")).first()[0] or 0) // SHARD + 1
    dealt = terms.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    everywhere = totals.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    parts = dealt.groupBy("lang", "shard").cogroup(everywhere.groupBy("lang", "shard")).applyInArrow(
        lambda own, all_sources: _shard_parts(own, all_sources, top), "lang string, source string, part string, item string, value long")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top)))
