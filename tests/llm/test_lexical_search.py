"""Ranked search against scoring every document for every query, over made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vetledger.llm import lexical_search
from vetledger.llm.lexical_search import best_documents


def terms(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, items, top):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    number = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, count in counted:
            m = 100 - 75 + 75 * count.total() * number // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                        for t in terms(text) if count[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, k, None if null else doc_id, -s) for k, (s, null, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return Counter(out)


def check(spark, docs, items, top=10):
    found = best_documents(spark.createDataFrame([(*d, 1.0, "x") for d in docs], "doc_id long, text string, score double, item_id string"),
                           spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"), top)
    assert Counter(tuple(r) for r in found.collect()) == expected(docs, items, top)


def test_buckets_and_chunks_lose_nothing(monkeypatch):
    some = random.Random(8)
    docs = [(k, " ".join(f"w{some.randint(0, 9) * some.randint(0, 9)}" for _ in range(some.choice([2, 9, 60])))) for k in range(300)]
    items = [(k, " ".join(f"w{some.randint(0, 80)}" for _ in range(6))) for k in range(20)]
    hashes = [lexical_search.word_hashes(pa.array([t]), lexical_search.GAPS)[0] for _, t in items]
    names = np.unique(np.concatenate(hashes))
    counted = [np.unique(np.searchsorted(names, h), return_counts=True) for h in hashes]
    queries = lexical_search.Queries(list(range(20)), names, [p for p, _ in counted], [n for _, n in counted])
    batch = pa.RecordBatch.from_pydict({"doc_id": [k for k, _ in docs], "text": [t for _, t in docs]})
    _, term, _, n = queries.find(batch.column("text"))
    weights = lexical_search.Weights(300, int(n.sum()), np.array(
        [math.floor(1000 * math.log(602 / (2 * k + 1))) for k in np.bincount(term, minlength=len(names)).tolist()]))
    monkeypatch.setattr(lexical_search, "BUCKET", 8)
    monkeypatch.setattr(lexical_search, "CHUNK", 500)
    batches = [batch.slice(k, 40) for k in range(0, 300, 40)]
    found = Counter((item, doc, score) for item, score, doc in lexical_search._search(iter(batches), queries, weights, 5))
    assert found == Counter((item, doc, score) for item, _, doc, score in expected(docs, items, 5))


@pytest.mark.parametrize("block", [1_000_000, 60])
def test_equals_scoring_everything(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    some = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    common = [1 / (k + 1) for k in range(300)]
    docs = [(k, " ".join(some.choices(words, common, k=some.choice([1, 5, 40, 300])))) for k in range(400)]
    docs += [(1000 + k, docs[7][1]) for k in range(40)] + [docs[3], docs[3], (None, docs[3][1]), (None, None), (2000, ""), (2001, "?! --")]
    docs += [(2002, "W1, W2-w3_É é"), (2003, "w5 " * 5000)]
    items = [(k, " ".join(some.choices(words, common, k=12))) for k in range(25)]
    items += [(3, items[3][1]), (None, "w9 w9 É"), (90, None), (91, ""), (92, "absent"), (93, docs[7][1])]
    check(spark, docs, items)
    check(spark, docs[:30], items[:5], 3)


def test_empty_tables_find_nothing(spark):
    check(spark, [], [(1, "word")])
    check(spark, [(1, "word")], [])
    check(spark, [(1, None)], [(1, "word")])
