"""From raw documents to training sequences: drop toxic documents, near copies and test passages, mask secrets, pack.

``run(spark, base_dir)`` applies all stages to the table ``documents``. Every
stage reads the whole result of the one before it, from a table in the shared
working folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetledger.llm.contamination import without_benchmark_passages
from vetledger.llm.near_duplicates import near_duplicate_groups
from vetledger.llm.packing import pack_pieces, token_pieces
from vetledger.llm.secrets import add_findings, mask_spans, scan_new_blobs
from vetledger.llm.toxicity import fit_toxicity, score_toxicity
from vetledger.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is under 0.7; the scores are learned from the table ``labels``."""
    model = fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_toxicity(docs, model).where("score < 0.7").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles.

    Documents are told apart by their texts: equal texts stay once, and
    different ones that share an id, or have none, are compared like all
    others. The smallest id of a group stays.
    """
    first = F.struct(F.col("doc_id").isNull(), "doc_id")
    texts = (docs.groupBy(F.sha2(F.coalesce("text", F.lit("")), 256).alias("hash"))
             .agg(F.min_by(F.struct(*docs.columns), first).alias("doc")).select("doc.*", F.monotonically_increasing_id().alias("text_id")))
    texts = cut_lineage(texts, "distinct-texts")
    groups = near_duplicate_groups(texts.select(F.col("text_id").alias("doc_id"), "text"))
    named = groups.select(F.col("doc_id").alias("text_id"), "component_id").join(texts.select("text_id", "doc_id"), "text_id")
    kept = named.groupBy("component_id").agg(F.min_by("text_id", F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")).alias("text_id"))
    return texts.join(kept, "text_id", "left_semi").select(docs.columns)


def drop_test_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that hold no passage of the table ``benchmark``."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep all documents, with ``[secret]`` in place of passwords and keys."""
    found = add_findings(docs, cut_lineage(scan_new_blobs(docs), "ledger"))
    text = mask_spans(F.col("text"), F.col("spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_test_passages),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in order, over the whole table ``documents`` in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
