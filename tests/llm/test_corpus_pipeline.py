"""Stages of the corpus pipeline on small tables made up here."""

import random

import corpus_pipeline


def test_near_copies_are_found_by_text_not_by_id(spark):
    """Different texts may share an id or have none; their copies go, they stay."""
    rng = random.Random(9)
    a, b, c, d = (" ".join(f"w{rng.randrange(5000)}x" for _ in range(100)) for _ in range(4))
    rows = [(1, a), (1, b), (1, b), (2, a), (None, a), (None, a + " more"), (None, c), (None, c + " more"), (None, d), (7, d + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted(((r.doc_id, r.text.removesuffix(" more")) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()), key=str)
    assert kept == sorted([(1, a), (1, b), (None, c), (7, d)], key=str)
