"""Removal of repeated passages against a plain search through all strings of made-up texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vetledger.llm import repeated_passages as rp


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - length + 1):
            if count[d[k:k + length]] > 1:
                gone[k:k + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(int)))
        out.append((list(zip(edges[::2].tolist(), edges[1::2].tolist())), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def check(spark, texts, length):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, kept string, spans int")
    rows = {r["doc_id"]: r for r in rp.without_repeats(docs, length).collect()}
    assert len(rows) == len(texts)
    for k, (removed, kept) in enumerate(expected(texts, length)):
        assert [tuple(s) for s in rows[k]["removed"]] == removed
        assert bytes(rows[k]["kept"]) == kept
        assert rows[k]["text"] == texts[k] and rows[k]["spans"] == 1


def made_up_texts(some):
    """Copies, near copies, shared passages, periodic texts and odd characters."""
    words = ["".join(some.choices("abcdeé", k=some.randint(1, 6))) for _ in range(200)]

    def prose(n):
        return " ".join(some.choices(words, k=n))

    passage, long = prose(30), prose(300)
    near = [long[:k] + "!" + long[k:] for k in (500, 900, 905)]
    return [prose(100), prose(100) + passage + prose(40), passage, prose(5) + passage[3:], long, long, *near, "ab" * 400, "ab" * 90 + "c", "é" * 150,
            None, "", "short", passage + passage, passage[:100], passage[:99], "x" + passage[:100] + "y", prose(80) + "\0" * 130]


@pytest.mark.parametrize("length", [20, 100])
def test_equals_a_plain_search(spark, length):
    check(spark, made_up_texts(random.Random(length)), length)


def test_small_tasks_and_crowded_strings_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(rp, "SHARD", 1500)
    some = random.Random(3)
    passage = "".join(some.choices("abcdefgh ", k=130))
    texts = made_up_texts(some) + ["".join(some.choices("abc", k=60)) + passage + "".join(some.choices("abc", k=60)) for _ in range(40)]
    check(spark, texts, 100)


def test_an_empty_table_gives_an_empty_result(spark):
    assert rp.without_repeats(spark.createDataFrame([], "text string"), 400).collect() == []


def test_repeated_windows_of_short_rings():
    some = random.Random(1)
    for _ in range(300):
        n, length = some.randint(1, 60), some.randint(1, 9)
        text = np.array(some.choices(range(some.choice([1, 2, 5])), k=n), np.int16)
        ring = np.resize(text, n + length)
        count = Counter(tuple(ring[k:k + length]) for k in range(n))
        assert rp.repeated_windows(text, length).tolist() == [count[tuple(ring[k:k + length])] > 1 for k in range(n)]


def test_pieces_of_long_texts_hold_each_window_once(monkeypatch):
    monkeypatch.setattr(rp, "SEGMENT", 700)
    texts = [t or "" for t in made_up_texts(random.Random(4))]
    batch = pa.RecordBatch.from_pydict({"text_id": [bytes([k]) for k in range(len(texts))], "text": texts})
    pieces = pa.Table.from_batches(rp._pieces(iter([batch]), 100)).to_pylist()
    windows = Counter((p["text_id"][0], k) for p in pieces for k in range(p["start"], p["start"] + p["windows"]))
    assert windows == Counter((k, s) for k, t in enumerate(texts) for s in range(len(t.encode()) - 99))
    keys = {}
    for p in pieces:
        for k in range(p["start"], p["start"] + p["windows"]):
            assert keys.setdefault(texts[p["text_id"][0]].encode()[k:k + 100], p["key"]) == p["key"]
