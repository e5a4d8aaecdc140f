"""Named jobs of the text operators over a folder of tables, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .contamination import benchmark_overlaps
from ..session import cut_lineage
from .katz import score_texts
from .lexical_search import best_documents
from .near_duplicates import near_duplicate_groups
from .packing import pack_pieces, token_pieces
from .repeated_passages import without_repeats
from .secrets import BASE_RULES, add_findings, scan_new_blobs, span_list
from .source_divergence import source_divergences
from .toxicity import fit_toxicity, score_toxicity
from .url_rules import SPAM_RULES, judge_urls, site_rule


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays."""
    return near_duplicate_groups(_table(spark, base_dir, "documents"), percent=85)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(_table(spark, base_dir, "documents"), tokenizer)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and where."""
    return benchmark_overlaps(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely is each document to be toxic, learned from two thirds of the labelled ones?"""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, base_dir, "labels").where(~held_out)
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


SITE_RULES = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages may be crawled, by the longest site rule that fits or else by the patterns of spam hosts."""
    judged = judge_urls(_table(spark, base_dir, "pages").select("page_id", "url"), SITE_RULES + SPAM_RULES)
    site = F.when(F.col("rule").isin(*(r.name for r in SITE_RULES)), F.col("rule"))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", F.col("rule").alias("decided_by"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where do documents hold passwords, access keys and other secrets?"""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = add_findings(docs, cut_lineage(scan_new_blobs(docs), "ledger"))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{r.kind}") for k, r in enumerate(BASE_RULES)),
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable is each document under a word-pair model learned from six sevenths of them?"""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(_table(spark, base_dir, "documents").select("doc_id", (~held_out).alias("train"), "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def divergent_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far are the words of each source from those of the other sources in its language, and which words stand out?"""
    return source_divergences(_table(spark, base_dir, "documents"))


def retrieved_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ten documents fit each item of the benchmark best?"""
    return best_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that stand anywhere else?"""
    cut = without_repeats(_table(spark, base_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
