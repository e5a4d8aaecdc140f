"""The best documents for each query text by weighted terms, searched in buckets of equally long impact vectors.

A document is a vector of term impacts, a query one of term weights, and a score
their product. Each task orders its documents by the length of their vectors and
works through them in buckets. By the Cauchy-Schwarz inequality, a bucket whose
vectors are too short for a query's tenth best score so far is left out with all
after it. In the others, the query's highest coordinates bound what a document can
reach: it must hold one of them, and enough of it. Only documents that pass are
scored in full, in whole numbers. So the results are those of scoring everything.

Queries are read in blocks of bounded size, and every block is held against all
documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .words import text_slices, word_hashes

GAPS = np.ones(256, bool)  # bytes between terms: ASCII other than letters and digits
GAPS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False
BLOCK_TERMS = 1_000_000  # of the queries searched for in one pass
CHUNK = 2_000_000  # impacts that a task orders at once
BUCKET = 1024  # documents


@dataclass
class Queries:
    """One block of queries: their numbers, and for each the places of its terms in ``terms`` with how often they occur."""

    numbers: list[int]
    terms: np.ndarray  # distinct hashes in order
    places: list[np.ndarray]
    repeats: list[np.ndarray]

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``text, term, tf`` for each of these terms that a text holds, and the number of all terms of each text."""
        words, at = word_hashes(texts, GAPS)
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[place] == words
        text = np.repeat(np.arange(len(texts)), np.diff(at))[known]
        pairs, tf = np.unique(text * len(self.terms) + place[known], return_counts=True)
        return *np.divmod(pairs, len(self.terms)), tf, np.diff(at)


def _blocks(items: DataFrame) -> Iterator[tuple[Queries, list]]:
    """Queries in blocks, with the ids of their items; those without terms are left out."""
    own, ids, size, number = [], [], 0, 0

    def block() -> tuple[Queries, list]:
        terms = np.unique(np.concatenate(own))
        counted = [np.unique(np.searchsorted(terms, w), return_counts=True) for w in own]
        return Queries(list(range(number - len(own), number)), terms, [p for p, _ in counted], [n for _, n in counted]), ids

    for item_id, text in items.select("item_id", "text").toLocalIterator():
        words, _ = word_hashes(pa.array([text], pa.string()), GAPS)
        if len(words):
            own.append(words)
            ids.append(item_id)
            size, number = size + len(words), number + 1
        if size >= BLOCK_TERMS:
            yield block()
            own, ids, size = [], [], 0
    if own:
        yield block()


@dataclass
class Weights:
    """The number of documents with terms, the number of all their terms, and the weight of each term of a block."""

    docs: int
    length: int
    terms: np.ndarray

    def impacts(self, tf: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What terms with ``tf`` occurrences add in documents of ``n`` terms, before their weight."""
        lengths, own = np.unique(n, return_inverse=True)
        m = np.array([25 + 75 * k * self.docs // self.length for k in lengths.tolist()], np.int64)[own]
        return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def _weigh(docs: DataFrame, queries: Queries) -> Weights:
    """Count the documents that hold each term of the queries."""
    shared = docs.sparkSession.sparkContext.broadcast(queries)  # of at most BLOCK_TERMS terms and one query

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, length = np.zeros(len(shared.value.terms), np.int64), 0, 0
        for batch in text_slices(batches, "text"):
            _, term, _, n = shared.value.find(batch.column("text"))
            held += np.bincount(term, minlength=len(held))
            docs, length = docs + int((n > 0).sum()), length + int(n.sum())
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *some.tolist()]), pa.array([docs, length, *held[some].tolist()])], ["term", "n"])

    found = dict(map(tuple, docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    shared.unpersist()
    total = found.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * total + 2) / (2 * found.get(k, 0) + 1))) for k in range(len(queries.terms))]
    return Weights(total, found.get(-1, 0), np.array(weights, np.int64))


class Search:
    """The best documents of one task for a block of queries."""

    def __init__(self, queries: Queries, weights: Weights, top: int):
        self.weights, self.top = weights, top
        self.best: list[list[tuple[int, bool, object]]] = [[] for _ in queries.numbers]  # (-score, id is null, id)
        self.queries = []
        for places, repeats in zip(queries.places, queries.repeats):
            value = repeats * weights.terms[places]
            length = repeats * np.sqrt(weights.terms[places])  # its weight is shared between query and document
            order = np.argsort(-length, kind="stable")[:np.count_nonzero(value)]
            rest = np.sqrt(np.append(np.cumsum((length[order] ** 2)[::-1])[::-1], 0)) * (1 + 1e-9)
            self.queries.append((places[order], value[order], rest))  # rest[k]: length without the first k terms

    def add(self, ids: pa.Array, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Search a chunk: the documents ``ids``, and the impacts of the terms they hold."""
        length = np.sqrt(np.bincount(doc, self.weights.terms[term] * impact.astype(float) ** 2, len(ids))) * (1 + 1e-9)
        order = np.argsort(-length, kind="stable")
        order = order[:np.count_nonzero(length)]
        place = np.full(len(ids), -1)
        place[order] = np.arange(len(order))
        by_id = np.empty(len(ids), np.int64)
        by_id[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
        kept = place[doc] >= 0
        bucket = place[doc[kept]] // BUCKET
        sort = np.lexsort((place[doc[kept]], term[kept], bucket))
        own, term, impact = place[doc[kept]][sort], term[kept][sort], impact[kept][sort]
        ends = np.searchsorted(bucket[sort], np.arange(len(order) // BUCKET + 2))
        for k in range(-(-len(order) // BUCKET)):
            part, docs = slice(ends[k], ends[k + 1]), order[k * BUCKET:(k + 1) * BUCKET]
            self._search_bucket(ids, by_id, docs, length[docs], own[part] - k * BUCKET, term[part], impact[part])

    def _search_bucket(self, ids: pa.Array, by_id: np.ndarray, docs: np.ndarray, length: np.ndarray,
                       own: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        starts = np.searchsorted(term, np.arange(len(self.weights.terms) + 1))
        for best, (terms, value, rest) in zip(self.best, self.queries):
            least = -best[-1][0] if len(best) == self.top else 1
            if rest[0] * length[0] < least:
                continue  # no vector of this bucket is long enough
            focus = int(np.count_nonzero(rest * length[0] >= least))  # a document without these terms can't reach it
            score = _scores(len(docs), terms[:focus], value[:focus], starts, own, impact)
            alive = (score > 0) & (score + rest[focus] * length >= least)
            if not alive.any():
                continue
            score += _scores(len(docs), terms[focus:], value[focus:], starts, own, impact)
            chosen = np.flatnonzero(alive & (score >= least))
            chosen = chosen[np.lexsort((by_id[docs[chosen]], -score[chosen]))][:self.top]
            names = ids.take(pa.array(docs[chosen])).to_pylist()
            best += [(-s, i is None, i) for s, i in zip(score[chosen].tolist(), names)]
            best.sort(key=lambda x: x[:2] if x[1] else x)
            del best[self.top:]


def _scores(n: int, terms: np.ndarray, value: np.ndarray, starts: np.ndarray, own: np.ndarray, impact: np.ndarray) -> np.ndarray:
    """The sums of ``value`` times impact over these terms, for ``n`` documents."""
    out = np.zeros(n, np.int64)
    for t, v in zip(terms.tolist(), value.tolist()):
        part = slice(starts[t], starts[t + 1])
        out[own[part]] += v * impact[part]  # a document holds a term once
    return out


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, weights: Weights, top: int) -> Iterator[tuple[int, int, object]]:
    search, chunk, size, docs = Search(queries, weights, top), [], 0, 0
    ids = []

    def work() -> None:
        doc, term, impact = (np.concatenate(x) for x in zip(*chunk))
        search.add(pa.chunked_array(ids).combine_chunks(), doc, term, impact)

    for batch in text_slices(batches, "text"):
        text, term, tf, n = queries.find(batch.column("text"))
        chunk.append((text + docs, term, weights.impacts(tf, n[text])))
        ids.append(batch.column("doc_id"))
        size, docs = size + len(text), docs + len(batch)
        if size >= CHUNK:
            work()
            chunk, ids, size, docs = [], [], 0, 0
    if chunk:
        work()
    for number, best in zip(queries.numbers, search.best):
        yield from ((number, -score, doc_id) for score, _, doc_id in best)


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents with the highest scores above 0 for each query text.

    ``docs (doc_id, text)`` and ``items (item_id, text)`` may have more columns.
    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. A term weighs more the fewer documents hold it; its impact grows
    with its occurrences, less so in long documents. Equal scores are ordered by
    ``doc_id``, null ids last. Null and empty texts hold nothing and find
    nothing. A repeated document is a result each time, and a repeated item is
    answered each time.
    """
    docs, found = docs.select("doc_id", "text"), None
    doc_type, item_type = docs.schema["doc_id"].dataType, items.schema["item_id"].dataType
    doc_kind = doc_type.simpleString()
    spark = docs.sparkSession
    for queries, ids in _blocks(items):
        shared = spark.sparkContext.broadcast((queries, _weigh(docs, queries)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            rows = list(_search(batches, *shared.value, top))
            from pyspark.sql.pandas.types import to_arrow_type
            number, score, doc_id = zip(*rows) if rows else [()] * 3
            part = [TaskContext.get().partitionId() % 1024] * len(rows)
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int64()), pa.array(part, pa.int64()), pa.array(doc_id, to_arrow_type(doc_type)),
                                              pa.array(score, pa.int64())], ["number", "part", "doc_id", "score"])

        best = docs.mapInArrow(search, f"number long, part long, doc_id {doc_kind}, score long")
        for group in (["number", "part"], ["number"]):  # in two steps, as each task has its own best ones
            order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(zip(queries.numbers, ids)), f"number long, item_id {item_type.simpleString()}")
        best = cut_lineage(best.join(names, "number").select("item_id", "rank", "doc_id", "score"), "best-documents")
        shared.unpersist()
        found = best if found is None else found.union(best)
    if found is None:
        return spark.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id {doc_kind}, score long")
    return found
