"""Toxicity of texts by a string-kernel support vector machine on their words.

Two words are alike by the four-letter subsequences they share; letters may lie
up to five places apart, and each skipped letter lowers the weight. So an insult
still matches with letters added, endings changed or letters spelled apart. The
kernel is approximated from landmarks (Nyström), word pieces that mark toxic
texts. Labels belong to whole texts, so the machine learns from the most
suspicious words of each text. A text's score rests on its three highest word
values, turned into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .words import mix, text_slices

GAPS = [(a, b, c) for c in range(3, 6) for b in range(2, c) for a in range(1, b)]  # places of the next letters after the first
SIZE = 1 << 16  # of the hashed table of subsequences
LANDMARKS, TOP = 96, 3
_SPELLED = re.compile(r"(?<![^\W\d_])(?:[^\W\d_][\W\d_]{1,3}){3,}[^\W\d_](?![^\W\d_])")
_NO_LETTER = re.compile(r"[\W\d_]+")


def text_words(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, letters only; words spelled letter by letter are joined."""
    text = (text or "").lower()
    words = {w if w.isalpha() else _NO_LETTER.sub("", w) for w in set(text.split())}
    words.update(_NO_LETTER.sub("", m) for m in _SPELLED.findall(text))
    return words - {""}


def _subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """``(word, hashed subsequence, weight)`` for each way to skip letters; ``^`` and ``$`` count as letters, and a lone letter twice."""
    words = [w * 2 if len(w) == 1 else w for w in words]
    letters = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    for a, b, c in GAPS:
        n = max(0, len(letters) - c)
        same = word[:n] == word[c:]
        code = letters[:n] + (letters[a:n + a] << np.uint64(16)) + (letters[b:n + b] << np.uint64(32)) + (letters[c:] << np.uint64(48))
        yield word[:n][same], (mix(code[same]) >> np.uint64(48)).astype(np.int64), 0.4 ** (c - 3)


def word_values(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The sum of ``weights`` (a row or more columns for each subsequence) over each word, divided by the word's norm."""
    out = np.zeros((len(words), *weights.shape[1:]), np.float64)
    norm = np.zeros(len(words))
    for word, code, weight in _subsequences(words):
        norm += np.bincount(word, minlength=len(words)) * weight ** 2
        if weights.ndim == 1:
            out += np.bincount(word, weights[code] * weight, len(words))
        else:
            np.add.at(out, word, weights[code] * weight)
    return (out.T / np.sqrt(np.maximum(norm, 1e-9))).T


class ToxicityModel:
    """Word weights, and how the top word values of a text turn into a probability."""

    def __init__(self, weights: np.ndarray, scale: np.ndarray):
        self.weights, self.scale = weights, scale
        self.known: dict[str, float] = {}

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.scale)

    def tops(self, texts: list[str | None], limit: int = 400_000) -> np.ndarray:
        """The highest word values of each text, at least 0; words seen before are remembered up to ``limit``."""
        words = [text_words(t) for t in texts]
        new = list(set().union(*words).difference(self.known))
        if len(self.known) + len(new) > limit:
            self.known.clear()
            new = list(set().union(*words))
        self.known.update(zip(new, word_values(new, self.weights).tolist()))
        out = np.zeros((len(texts), TOP))
        for k, own in enumerate(words):
            best = sorted((self.known[w] for w in own), reverse=True)[:TOP]
            out[k, :len(best)] = np.maximum(best, 0)
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return _chance(self.tops(texts), self.scale)


def _chance(tops: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(tops @ scale[1:] + scale[0], -30, 30)))


def _landmarks(words: list[set[str]], toxic: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The five-letter word pieces that mark toxic texts most, with their log odds."""
    seen: tuple[dict[str, int], dict[str, int]] = {}, {}
    pieces = {w: [f"^{w}$"[k:k + 5] for k in range(max(1, len(w) - 2))] for w in set().union(*words)}
    for own, bad in zip(words, toxic):
        count = seen[int(bad)]
        for piece in set().union(*(pieces[w] for w in own)):
            count[piece] = count.get(piece, 0) + 1
    bad, good = int(toxic.sum()) + 1, int((~toxic).sum()) + 1
    odds = {p: np.log((n + 0.5) / bad * good / (seen[0].get(p, 0) + 0.5)) for p, n in seen[1].items() if n > 1}
    chosen = sorted(odds, key=lambda p: (-seen[1][p] * odds[p], p))[:LANDMARKS]
    chosen = [p for p in chosen if odds[p] > 1]
    return chosen, np.array([odds[p] for p in chosen])


def _fit_words(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """Word weights from labelled texts."""
    words = [text_words(t) for t in texts]
    landmarks, odds = _landmarks(words, toxic)
    table = np.zeros((SIZE, len(landmarks)), np.float32)
    for mark, code, weight in _subsequences([p.strip("^$") for p in landmarks]):
        np.add.at(table, (code, mark), weight)
    table /= np.sqrt((table ** 2).sum(0)).clip(1e-9)
    if not landmarks:
        return np.zeros(SIZE, np.float32)
    values, vectors = np.linalg.eigh(table.T @ table)
    whiten = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
    weights = (table @ odds / len(odds)).astype(np.float32)
    every = sorted(set().union(*words))
    number = {w: k for k, w in enumerate(every)}
    own = [np.array([number[w] for w in sorted(x)], np.int64) for x in words]
    values = word_values(every, weights)
    suspect = {int(x[values[x].argmax()]) for x, bad in zip(own, toxic) if bad and len(x)}
    clean = {int(x[len(x) // 2]) for x, bad in zip(own, toxic) if not bad and len(x)}
    for _ in range(4):  # each round adds the words of clean texts that the machine finds worst
        clean.update(int(k) for x, bad in zip(own, toxic) if not bad and len(x) for k in x[np.argsort(-values[x])[:2]])
        chosen = [*sorted(suspect - clean), *sorted(clean)]
        x = word_values([every[k] for k in chosen], table) @ whiten
        x = np.hstack([x, np.ones((len(x), 1))])
        beta = _support_vectors(x, np.where(np.arange(len(x)) < len(suspect - clean), 1.0, -1.0))
        weights = (table @ (whiten @ beta[:-1])).astype(np.float32)
        values = word_values(every, weights)
    return weights


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps on its support vectors."""
    beta = np.zeros(x.shape[1])
    share = np.where(y > 0, len(y) / max(1, 2 * (y > 0).sum()), len(y) / max(1, 2 * (y < 0).sum()))
    for _ in range(30):
        inside = y * (x @ beta) < 1
        part = x[inside] * (cost * share[inside])[:, None]
        new = np.linalg.solve(np.eye(x.shape[1]) + part.T @ x[inside], part.T @ y[inside])
        if np.allclose(new, beta, atol=1e-6):
            break
        beta = new
    return beta


def _fit_chance(tops: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the top word values."""
    x = np.hstack([np.ones((len(tops), 1)), tops])
    scale = np.zeros(x.shape[1])
    for _ in range(50):
        p = _chance(tops, scale)
        weight = np.maximum(p * (1 - p), 1e-6)
        ridge = np.diag([1e-6] + [0.05] * tops.shape[1])
        scale = scale + np.linalg.solve((x * weight[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ scale)
    return scale


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 1500) -> ToxicityModel:
    """Learn from those texts of ``docs (doc_id, text)`` that ``labels (doc_id, toxic)`` marks; null labels are left out.

    The driver reads at most about ``most`` different texts of either label, chosen
    by their hash; a repeated text counts once, as toxic if most of its labels
    say so. Only hashes are shuffled to choose them. The probability is fitted on
    texts that the word weights were not learned from. Without texts of both labels
    every score is the share of toxic ones.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    marks = labels.where("toxic is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    marked = cut_lineage(texts.select("doc_id", "hash").join(marks, "doc_id").groupBy("hash").agg((F.avg("toxic") > 0.5).alias("toxic")), "marked-texts")
    counts = dict(tuple(r) for r in marked.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic"), most / max(1, counts.get(True, 0))).otherwise(most / max(1, counts.get(False, 0)))
    chosen = marked.where(F.pmod("hash", F.lit(1_000_000)) < share * 1_000_000)  # about twice ``most`` rows at most
    rows = texts.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.first("text"), F.first("toxic")).collect()
    rows = sorted((text, toxic) for _, text, toxic in rows)
    texts, toxic = [t for t, _ in rows], np.array([bad for _, bad in rows], bool)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(SIZE, np.float32), np.array([30.0 if len(toxic) and toxic.all() else -30.0, 0, 0, 0]))
    weights = _fit_words(texts[::2], toxic[::2])
    tops = ToxicityModel(weights, np.zeros(1)).tops(texts[1::2])
    return ToxicityModel(_fit_words(texts, toxic), _fit_chance(tops, toxic[1::2]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, a toxic text likelier) to every row of ``docs (text, ...)``; null and empty texts get one too.

    A column ``score`` that ``docs`` has already is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            scores = shared.value.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    from pyspark.sql import types as T

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
