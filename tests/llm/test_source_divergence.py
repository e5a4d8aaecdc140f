"""Divergences of sources against a plain computation over small made-up rows."""

import re
from collections import Counter, defaultdict

from vetledger.llm.source_divergence import source_divergences

SCHEMA = "doc_id long, lang string, source string, text string, value string, rank string, n string"


def expected(rows, least, top):
    """The same results, worked out with Python's own integers."""
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, lang, source, text, *_ in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        everything = sum((counts[lang, s] for s in sources), Counter())
        q, p = shares(everything), {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-f(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            out |= {(lang, s, "pair", o, -v, k) for k, (v, o) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", t, -v, k) for k, (v, t) in enumerate(sorted(terms)[:top], 1)}
    return out


def found(spark, rows, least, top):
    result = [tuple(r) for r in source_divergences(spark.createDataFrame(rows, SCHEMA), least, top).collect()]
    assert len(result) == len(set(result))
    return set(result)


ROWS = [
    (1, "en", "a", "The cat, the CAT; the dog's cat"), (2, "en", "a", "the dog and 12 dogs"), (2, "en", "a", "the dog and 12 dogs"),
    (3, "en", "b", "ÉTÉ Été été the bird"), (4, "en", "b", "bird-song bird_song the"), (5, "en", "c", "42 !? \t\n"), (6, "en", None, "the cat"),
    (7, None, None, None), (8, None, "a", "cat cat"), (9, "de", "a", ""), (10, "de", "b", "nur einmal"), (None, "fr", "x", "seul " * 3000),
    (11, "en", "d", "tie one tie two one two"), (12, "en", "d", "tie one two"),
]


def test_equals_a_plain_computation(spark):
    rows = [(*r, "other", "columns", "here") for r in ROWS]
    for least, top in ((1, 2), (2, 10), (3, 10)):
        assert found(spark, rows, least, top) == expected(rows, least, top)


def test_many_terms_are_spread_over_shards(spark, monkeypatch):
    from vetledger.llm import source_divergence

    monkeypatch.setattr(source_divergence, "SHARD", 7)
    rows = [(k, "en", "abc"[k % 3], " ".join(f"w{chr(97 + j % 26)}{chr(97 + j * k % 11)}" for j in range(40)), None, None, None) for k in range(30)]
    assert found(spark, rows, 2, 5) == expected(rows, 2, 5)


def test_shares_stay_exact_for_huge_counts():
    import numpy as np

    from vetledger.llm.source_divergence import smoothed_share

    for count, total in ((10**15 - 3, 9 * 10**15), (8 * 10**15, 9 * 10**15 - 1), (0, 2), (5, 7)):
        assert smoothed_share(np.int64(count), np.int64(total)) == 1 + 10**9 * (count + 2) // total


def test_an_empty_table_gives_an_empty_result(spark):
    assert found(spark, [], 10, 10) == set()
