"""Keep per-service daily figures current as ledger lines stream in.

The state is the daily table itself, stored with mergeable parts (sums,
counts, unrounded unit-price extremes). A micro-batch aggregates its own lines
per (clinic, service, day), merges them with the latest stored version of just
those days, and writes new complete versions tagged with its batch id. A late
line therefore re-computes its whole day, and readers take the latest version
of each day, which is never partial.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.exprs import as_date
from ..operators.kpis import valid_sale
from .sink import latest_version, read_versions, write_batch

KEY = ["clinic_id", "service_code", "day"]


def _parts(lines: DataFrame) -> DataFrame:
    u = F.col("amount") / F.col("quantity")
    return lines.groupBy("clinic_id", "service_code", F.col("txn_date").alias("day")).agg(
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.sum("quantity").cast("decimal(28,2)").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.min(u).cast("decimal(28,10)").alias("u_min"),
        F.max(u).cast("decimal(28,10)").alias("u_max"),
    )


def add_stored_days(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """The days of ``fresh`` with the latest ``stored`` version of each added.

    Both sides lie by day already, so the stored days are moved once and the new ones not again.
    """
    prev = latest_version(stored, KEY).select(*KEY, F.struct(*(c for c in fresh.columns if c not in KEY)).alias("prev"))
    total = lambda c: F.col(c) + F.coalesce(F.col(f"prev.{c}"), F.lit(0))
    return fresh.join(prev, KEY, "left").select(
        *KEY,
        total("amount").cast("decimal(28,2)").alias("amount"),
        total("quantity").cast("decimal(28,2)").alias("quantity"),
        total("lines").alias("lines"),
        F.least("u_min", "prev.u_min").alias("u_min"),
        F.greatest("u_max", "prev.u_max").alias("u_max"),
    )


def daily_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, start, end) -> None:
    d = F.col("txn_date")
    lines = batch.where(valid_sale() & (d >= as_date(start)) & (d < as_date(end)))
    fresh = _parts(lines)
    stored = read_versions(spark, state_dir, batch_id)
    write_batch(fresh if stored is None else add_stored_days(fresh, stored), state_dir, batch_id)


def stream_service_daily(spark: SparkSession, source: DataFrame, state_dir: str, checkpoint_dir: str,
                         start="2019-01-01", end="2025-07-01", available_now: bool = True) -> StreamingQuery:
    writer = source.writeStream.foreachBatch(
        lambda df, bid: daily_batch(spark, df, bid, state_dir, start, end)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_service_daily(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current service-daily table: the latest version of every day, in the batch job's columns."""
    cur = latest_version(spark.read.parquet(state_dir), KEY)
    return cur.select(
        *KEY,
        F.round(F.col("amount") / F.col("quantity"), 2).cast("decimal(10,2)").alias("avg_price"),
        F.round("u_min", 2).cast("decimal(10,2)").alias("min_price"),
        F.round("u_max", 2).cast("decimal(10,2)").alias("max_price"),
        F.col("quantity").cast("decimal(18,2)").alias("units"),
        F.col("amount").cast("decimal(18,2)").alias("revenue"),
        F.col("lines").cast("bigint").alias("lines"),
    )


def default_paths(base: str) -> tuple[str, str]:
    return os.path.join(base, "state"), os.path.join(base, "checkpoint")
