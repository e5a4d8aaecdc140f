"""Standardize raw transaction lines as they arrive.

Every micro-batch writes only into partitions tagged with its batch id, with
dynamic partition overwrite, and reads stored state only from earlier batches.
Re-running a batch after a failure therefore rewrites exactly what it wrote
before: the sink is idempotent by batch id, and Spark's checkpoint resumes the
source where the last committed batch ended. No watermark is used, so a line
with an old service date is accepted and lands in its own month partition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.exprs import any_null, not_blank
from ..operators import standardize as st
from ..sources.tables import SCHEMAS
from .sink import read_state, write_batch


def _tables(target_dir: str) -> dict[str, str]:
    return {n: os.path.join(target_dir, n) for n in ("landed", "ledger", "rejects")}


def new_lines(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The first arrival of every line of ``batch`` that is not ``stored`` yet.

    Stored lines compete by their key alone, so one aggregate finds repeats
    within the batch and lines that came before.
    """
    if stored is None:
        return st.land_raw_exports(batch)
    # A line is known by its key, or by its id when a part of the key is missing.
    key = ["record_num", "code", "service_date", "clinic_id", "_unkeyed"]
    lines = batch.withColumn("_arrives", F.lit(1)).unionByName(
        stored.select(*st.RAW_KEY, "id", F.lit(0).alias("_arrives")), allowMissingColumns=True)
    lines = lines.withColumn("_unkeyed", F.when(any_null(*st.RAW_KEY), F.col("id")))
    rest = [c for c in batch.columns if c not in key and c != "id"]
    first = lines.repartition(*key).groupBy(*key).agg(F.min(F.struct("_arrives", "id", *rest)).alias("_first"))
    return first.where("_first._arrives = 1").select(
        *(F.col(c) if c in key else F.col("_first").getField(c).alias(c) for c in batch.columns))


def standardize_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target_dir: str) -> None:
    """Land, standardize and reject one micro-batch against everything stored before it."""
    paths = _tables(target_dir)
    write_batch(new_lines(batch, read_state(spark, paths["landed"], SCHEMAS["raw_services"], batch_id)), paths["landed"], batch_id)
    # The rest goes on from the stored lines, so the batch is compared with earlier ones only once.
    schema = StructType([*SCHEMAS["raw_services"].fields, StructField("batch_id", LongType())])
    fresh = spark.read.schema(schema).parquet(paths["landed"]).where(F.col("batch_id") == batch_id).drop("batch_id")

    good = fresh.where(not_blank("code") & F.col("record_num").isNotNull() & ~st.oversized())
    std = st.std_transactions(good)
    old_std = read_state(spark, paths["ledger"], None, batch_id)
    if old_std is not None:
        before = old_std.groupBy("clinic_id", "txn_id").agg(F.count(F.lit(1)).alias("_before"))
        std = std.join(before, ["clinic_id", "txn_id"], "left").withColumn(
            "line_num", (F.coalesce("_before", F.lit(0)) + F.col("line_num")).cast("int")).drop("_before")
    std = std.withColumn("txn_month", F.date_format("txn_date", "yyyy-MM"))
    write_batch(std, paths["ledger"], batch_id, extra_partitions=("txn_month",))
    rejects = st.reject_rows(fresh, {})
    write_batch(rejects, paths["rejects"], batch_id)


def stream_standardize(spark: SparkSession, source: DataFrame, target_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the standardizing stream from a streaming DataFrame of raw lines."""
    writer = source.writeStream.foreachBatch(
        lambda df, bid: standardize_batch(spark, df, bid, target_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ledger(spark: SparkSession, target_dir: str) -> DataFrame:
    """The standard ledger written by the stream so far."""
    return spark.read.parquet(_tables(target_dir)["ledger"]).drop("batch_id", "txn_month").select(
        *st.LEDGER_COLUMNS)


def line_number_law(ledger: DataFrame) -> DataFrame:
    """Records whose line numbers are not 1..n in id order (empty when the stream is consistent)."""
    w = Window.partitionBy("clinic_id", "txn_id").orderBy("id")
    return ledger.withColumn("_expected", F.row_number().over(w)).where(F.col("_expected") != F.col("line_num"))
