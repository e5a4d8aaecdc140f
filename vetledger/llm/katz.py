"""Texts scored by a Katz backoff model of word pairs, counted over all training texts.

A pair is a word after the very word before it. Counts up to five are
discounted by Good-Turing; what a word before saves goes to the word model, by
a weight that makes its probabilities sum to one exactly. The word model in turn
saves a share for unknown words, which count as one word.

Tokens are packed into arrays and dealt out by word, so that each task holds all
pairs that end in its words; very frequent words are dealt out by pair. Words and
pairs above a share of all tokens are few: every task knows their counts, and
tokens of such pairs are scored where they are read. The log probability of a
text is a sum of what its pairs, its words and its words before an unseen pair
add, so each part is worked out where its counts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .words import text_slices, word_hashes

CUT = 5  # higher counts are not discounted
CHUNK, SHARD = 1_500_000, 2_500_000  # tokens of packed texts, and about those of a task
KNOWN, SPREAD = 1_000_000, 2_000  # one in so many tokens makes a word or pair known to all tasks, or a word dealt out by pair
END = np.uint64(0x5EED_0FE9_D0C5_0001)  # the token after each text
TRAIN = np.uint16(1 << 15)  # marks the place of a training text in its chunk
SUMS = (("score", np.float64), ("base_score", np.float64), ("n_tokens", np.uint32), ("n_known", np.uint32))


def discounts(found: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``CUT`` + 1, the last for all higher ones; ``found[r]`` things occur r times.

    Where few counts give a factor outside (0, 1), half an occurrence is taken off instead.
    """
    out = np.ones(CUT + 2)
    r = np.arange(1, CUT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        excess = (CUT + 1) * found[CUT + 1] / found[1]
        factor = ((r + 1) * found[r + 1] / found[r] / r - excess) / (1 - excess)
    out[1:-1] = np.where((factor > 0) & (factor < 1), factor, (r - 0.5) / r)
    return out


@dataclass
class WordModel:
    """What all tasks need: totals, discounts, and the counts of frequent words and pairs."""

    tokens: int
    words: int
    factors: np.ndarray
    unknown: float
    known: np.ndarray  # frequent words in order, with their counts in training
    known_counts: np.ndarray
    spread: np.ndarray  # which of them are dealt out by pair
    least: float  # occurrences in all texts that make a word or pair known
    shards: int
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # frequent pairs as places in ``known``, in order
    pair_counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    pair_factors: np.ndarray | None = None
    saved: np.ndarray | None = None  # log10 of what each known word leaves to words not seen after it

    def chance(self, count: np.ndarray) -> np.ndarray:
        """The probability of words by their count in training; half a token more leaves something for unknown ones."""
        known = count * self.factors[np.minimum(count, CUT + 1)] / (self.tokens + 0.5)
        return np.where(count > 0, known, self.unknown)

    def parts(self, pair: np.ndarray, single: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What tokens add to ``score`` and ``base_score``, by the counts of their pair and word.

        Each token is also the word before another one, or the end before the first, and is divided by as such.
        """
        seen = np.where(pair > 0, pair * self.pair_factors[np.minimum(pair, CUT + 1)], self.chance(single))
        return np.log10(seen) - np.log10(single + 0.5), np.log10((single + 1) / (self.tokens + self.words + 1))


def _tokens(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[pa.RecordBatch]]]:
    """Token hashes with an end after each text, the lengths of the texts, and their rows, in chunks of about ``size``."""
    tokens, lengths, rows, n, texts = [], [], [], 0, 0
    for batch in text_slices(batches, "text"):
        words, at = word_hashes(batch.column("text"))
        tokens.append(np.insert(words, at[1:], END))
        lengths.append(np.diff(at) + 1)
        rows.append(batch.drop_columns(["text"]))
        n, texts = n + len(tokens[-1]), texts + len(batch)
        if n >= size or texts >= 16_000:
            yield np.concatenate(tokens), np.concatenate(lengths), rows
            tokens, lengths, rows, n, texts = [], [], [], 0, 0
    if rows:
        yield np.concatenate(tokens), np.concatenate(lengths), rows


def _train(rows: list[pa.RecordBatch]) -> np.ndarray:
    return np.concatenate([b.column("train").to_numpy(zero_copy_only=False) for b in rows])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens, lengths, rows in _tokens(batches, 3_000_000):
        words, word = np.unique(tokens, return_inverse=True)
        n = np.bincount(word[np.repeat(_train(rows), lengths)], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n), pa.array(np.bincount(word))], ["word", "n", "n_all"])


def fit_words(docs: DataFrame) -> WordModel:
    """Count all words of ``docs (train, text)``: those of training texts for the model, all of them to size the tasks."""
    counts = cut_lineage(docs.select("train", "text").mapInArrow(_word_counts, "word long, n long, n_all long")
                         .groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all")), "words")
    tokens, words, everything = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in (F.col("n"), (F.col("n") > 0).cast("long"), F.col("n_all")))).first()
    found = np.zeros(CUT + 3)
    for n, number in counts.where(F.col("n").between(1, CUT + 1)).groupBy("n").count().collect():
        found[n] = number
    least = min(everything / KNOWN, SHARD / 4)
    known = counts.where(F.col("n_all") >= max(2.0, least)).toArrow()
    names, n, n_all = (known.column(c).to_numpy() for c in ("word", "n", "n_all"))
    order = np.argsort(names.view(np.uint64))
    factors = discounts(found)
    left = tokens + 0.5 - sum(r * found[r] * factors[r] for r in range(1, CUT + 1)) - (
        tokens - sum(r * found[r] for r in range(1, CUT + 1)))
    return WordModel(tokens, words, factors, left / (tokens + 0.5), names.view(np.uint64)[order], n[order],
                     n_all[order] >= min(everything / SPREAD, SHARD / 4), max(2.0, least), int(max(1, -(-everything // SHARD))))


def _find(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in the sorted table, and their places there."""
    if not len(table):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[at] == values, at


def _pick(table: np.ndarray, at: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The table's values at these places, 0 where nothing was found."""
    out = np.zeros(len(at), table.dtype)
    out[found] = table[at[found]]
    return out


def _bytes(numbers: np.ndarray) -> bytes:
    """32-bit numbers by byte: first all lowest ones; the others are mostly 0 and compress well."""
    return np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _text_sums(text: np.ndarray, score: np.ndarray, base: np.ndarray, known: np.ndarray) -> dict[str, bytes]:
    """Sums over the tokens of each text that has any, as packed arrays."""
    texts, own = np.unique(text, return_inverse=True)
    sums = (np.bincount(own, x, len(texts)).astype(kind).tobytes() for x, (_, kind) in zip((score, base, None, known), SUMS))
    return {"texts": texts.astype(np.uint16).tobytes()} | dict(zip((name for name, _ in SUMS), sums))


PACKED = "shard int, chunk long, words binary, repeats binary, befores binary, before binary, n binary, n_all binary, texts binary"
DONE = "done struct<texts: binary, score: binary, base_score: binary, n_tokens: binary, n_known: binary>"


def _pack(docs: DataFrame, model: WordModel, score: bool) -> DataFrame:
    """Deal ``docs (doc_id, train, text)`` out by word: the counts of their pairs, or to score, all tokens of rare pairs.

    To score, one row of each chunk also holds its ``doc_ids`` and what tokens of frequent pairs add.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, part = shared.value, TaskContext.get().partitionId()
        for number, (tokens, lengths, rows) in enumerate(_tokens(batches, CHUNK)):
            names, word = np.unique(tokens, return_inverse=True)
            before = np.roll(word, 1)  # the last token is an end, as is the one before each text
            train, (known, at) = np.repeat(_train(rows), lengths), _find(names, model.known)
            done, ids, home = None, None, -1
            if score:
                text = np.repeat(np.arange(len(lengths)), lengths)
                often, place = _find(at[word] * len(model.known) + at[before], model.pairs)
                often &= known[word] & known[before]
                pair, single = model.pair_counts[place[often]], model.known_counts[at[word[often]]]
                value, base = model.parts(pair, single)
                value += np.where(pair > 0, 0, model.saved[at[before[often]]])
                done = _text_sums(text[often], value, base, single > 0)
                ids, home = pa.concat_arrays([b.column("doc_id") for b in rows]).to_pylist(), (part + number) % model.shards
                word, before = word[~often], before[~often]
                extra = [(text.astype(np.uint16) | np.where(train, TRAIN, np.uint16(0)))[~often]]
            else:
                pairs, pair = np.unique(word * len(names) + before, return_inverse=True)
                word, before = np.divmod(pairs, len(names))
                extra = [np.bincount(pair[train], minlength=len(pairs)), np.bincount(pair)]
            shard = (names % np.uint64(model.shards)).astype(np.int64)[word]
            spread = _pick(model.spread, at, known)[word]
            shard[spread] = (names[word[spread]] + names[before[spread]]) % np.uint64(model.shards)
            order = np.lexsort((word, shard))
            word, before, shard, extra = word[order], before[order], shard[order], [x[order] for x in extra]
            ends = np.searchsorted(shard, np.arange(model.shards + 1))
            for k in np.union1d(np.unique(shard), [home] if score else []).astype(int).tolist():
                own = slice(ends[k], ends[k + 1])
                words, repeats = np.unique(word[own], return_counts=True)
                befores, place = np.unique(before[own], return_inverse=True)
                row = {"shard": k, "chunk": (part << 32) + number, "words": names[words].tobytes(), "repeats": _bytes(repeats),
                       "befores": names[befores].tobytes(), "before": _bytes(place), "n": b"", "n_all": b"", "texts": b""}
                row |= {"texts": extra[0][own].tobytes()} if score else {"n": _bytes(extra[0][own]), "n_all": _bytes(extra[1][own])}
                yield pa.RecordBatch.from_pylist([row | {"done": done if k == home else None, "doc_ids": ids if k == home else None}], schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    form = f"{PACKED}, {DONE}, doc_ids array<{kind}>"
    schema = to_arrow_schema(StructType.fromDDL(form))
    return docs.select("doc_id", "train", "text").mapInArrow(run, form)


def _pairs(table: pa.Table) -> tuple[np.ndarray, ...]:
    """The words and words before of one task, and for each distinct pair their places; for each packed entry its pair."""
    rows = table.select(["words", "repeats", "befores", "before"]).to_pylist()
    names, word = np.unique(np.frombuffer(b"".join(r["words"] for r in rows), np.uint64), return_inverse=True)
    word = np.repeat(word, np.concatenate([_numbers(r["repeats"]) for r in rows]))
    befores, number = np.unique(np.frombuffer(b"".join(r["befores"] for r in rows), np.uint64), return_inverse=True)
    starts = np.cumsum([0, *(len(r["befores"]) // 8 for r in rows)])
    before = number[np.concatenate([_numbers(r["before"]) + start for r, start in zip(rows, starts)])]
    pairs, pair = np.unique(word * max(1, len(befores)) + before, return_inverse=True)
    return names, befores, *np.divmod(pairs, max(1, len(befores))), pair


def _singles(names: np.ndarray, counted: np.ndarray, model: WordModel) -> np.ndarray:
    """The counts of words in training: of known ones from the model, of others as counted in their task."""
    known, at = _find(names, model.known)
    return np.where(known, _pick(model.known_counts, at, known), counted.astype(np.int64))


def _fit_pairs(docs: DataFrame, model: WordModel) -> DataFrame:
    """Add the pairs to ``model``; returns ``before, saved`` for each word before another one in training."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"s{r}" for r in range(1, CUT + 2)]

    def count(table: pa.Table) -> pa.Table:
        model = shared.value
        words, befores, word, before, pair = _pairs(table)
        n, n_all = (np.bincount(pair, np.concatenate([_numbers(x) for x in table.column(c).to_pylist()]), len(word)) for c in ("n", "n_all"))
        single = _singles(words, np.bincount(word, n, len(words)), model)
        often, seen = np.flatnonzero(n_all >= model.least), n > 0
        sums = {c: np.bincount(before[n == r], minlength=len(befores)) for r, c in enumerate(names, 1)}
        chance = np.bincount(before[seen], model.chance(single[word[seen]]), len(befores))
        own = np.flatnonzero(chance)
        fill = np.zeros(len(often), np.int64)
        return pa.table({
            "before": np.concatenate([befores[own], befores[before[often]]]).view(np.int64),
            "word": pa.chunked_array([pa.nulls(len(own), pa.int64()), pa.array(words[word[often]].view(np.int64))]),
            "n": np.concatenate([np.zeros(len(own), np.int64), n[often].astype(np.int64)]),
            "chance": np.concatenate([chance[own], fill])} | {c: np.concatenate([x[own], fill]) for c, x in sums.items()})

    columns = ["n", "chance", *names]
    counted = _pack(docs, model, False).groupBy("shard").applyInArrow(
        count, "before long, word long, n long, chance double, " + ", ".join(f"{c} long" for c in names))
    counted = cut_lineage(counted.groupBy("before", "word").agg(*(F.sum(c).alias(c) for c in columns)), "pairs")
    found = [x or 0 for x in counted.agg(*(F.sum(c) for c in names)).first()]
    model.pair_factors = discounts(np.array([0, *found, 0], float))
    kept = sum((F.col(c) * float(r * (1 - model.pair_factors[r])) for r, c in enumerate(names[:CUT], 1)), F.lit(0.5))
    saved = counted.where("word is null").select("before", F.log10(kept / (1 - F.col("chance"))).alias("saved"))

    often = counted.where("word is not null").select("before", "word", "n").toArrow()
    word, before = (_find(often.column(c).to_numpy().view(np.uint64), model.known)[1] for c in ("word", "before"))
    pairs = word * len(model.known) + before
    order = np.argsort(pairs)
    model.pairs, model.pair_counts = pairs[order], often.column("n").to_numpy()[order]
    model.saved = np.full(len(model.known), np.log10(0.5))
    wanted = docs.sparkSession.createDataFrame(pa.table({"before": model.known.view(np.int64)}))
    own = saved.join(F.broadcast(wanted), "before").toArrow()
    model.saved[_find(own.column("before").to_numpy().view(np.uint64), model.known)[1]] = own.column("saved").to_numpy()
    return saved


def score_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each of ``docs (doc_id, train, text)``.

    The model learns from the rows with ``train``. ``score`` is the log10 probability of the
    whole text with its end; ``base_score`` that of single words with one added
    to each count. Null and empty texts are only an end. Repeated rows are scored
    one by one; without training texts every token is unknown.
    """
    docs = docs.select("doc_id", F.coalesce("train", F.lit(False)).alias("train"), "text")
    model = fit_words(docs)
    saved = _fit_pairs(docs, model)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(table: pa.Table) -> pa.Table:
        model = shared.value
        words, befores, word, before, pair = _pairs(table)
        texts = [np.frombuffer(x, np.uint16) for x in table.column("texts").to_pylist()]
        train = np.concatenate(texts) >= TRAIN
        n = np.bincount(pair[train], minlength=len(word))
        single = _singles(words, np.bincount(word[pair[train]], minlength=len(words)), model)[word]
        value, base = model.parts(n, single)
        known, at = _find(befores, model.known)
        value += np.where(n > 0, 0, _pick(model.saved, at, known)[before])
        rare = (n == 0) & ~known[before]  # what these words before save is added later
        out, start = [], 0
        for text, chunk, done, ids in zip(texts, *(table.column(c).to_pylist() for c in ("chunk", "done", "doc_ids"))):
            own, text = pair[start:start + len(text)], text & ~TRAIN
            start += len(text)
            late = rare[own]
            out.append({"chunk": chunk, "befores": befores[before[own[late]]].view(np.int64), "places": text[late].astype(np.int32),
                        "doc_ids": ids} | _text_sums(text, value[own], base[own], single[own] > 0))
            if done:
                out.append({"chunk": chunk} | done)
        return pa.Table.from_pylist(out, schema)

    def collect(table: pa.Table) -> pa.Table:
        ids = pa.concat_arrays([c.flatten() for c in table.column("doc_ids").chunks])
        sums = {name: np.zeros(len(ids), float if kind is np.float64 else np.int64) for name, kind in SUMS}
        for row in table.select(["texts", *sums]).to_pylist():
            texts = np.frombuffer(row["texts"], np.uint16)
            for name, kind in SUMS:
                sums[name][texts] += np.frombuffer(row[name], kind)
        return pa.table({"chunk": pa.array(np.full(len(ids), table.column("chunk")[0].as_py())), "place": np.arange(len(ids), dtype=np.int32), "doc_id": ids} | sums)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    packed = ", ".join(f"{c} binary" for c in ("texts", *(name for name, _ in SUMS)))
    form = f"chunk long, befores array<long>, places array<int>, doc_ids array<{kind}>, {packed}"
    schema = to_arrow_schema(StructType.fromDDL(form))
    parts = cut_lineage(_pack(docs, model, True).groupBy("shard").applyInArrow(score, form), "parts")
    late = (parts.select("chunk", F.explode(F.arrays_zip("befores", "places")).alias("x")).select("chunk", "x.places", "x.befores")
            .join(saved.withColumnRenamed("before", "befores"), "befores", "left")
            .groupBy("chunk", F.col("places").alias("place")).agg(F.sum(F.coalesce("saved", F.log10(F.lit(0.5)))).alias("late")))
    texts = parts.drop("befores", "places").groupBy("chunk").applyInArrow(
        collect, f"chunk long, place int, doc_id {kind}, score double, base_score double, n_tokens long, n_known long")
    return texts.join(late, ["chunk", "place"], "left").select(
        "doc_id", "n_tokens", "n_known", "base_score", (F.col("score") + F.coalesce("late", F.lit(0.0))).alias("score"),
        F.lit(model.tokens).cast("long").alias("train_tokens"))
