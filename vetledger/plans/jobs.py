"""Whole jobs that chain several operators and write their tables.

Each job returns the DataFrame a caller reports on; writing is optional and
goes to folders the caller names (or to the session's shared workspace).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import inventory, quality
from ..operators import standardize as st
from ..session import cut_lineage, scratch_path
from ..sources.tables import SCHEMAS
from ..streaming import entities as ze
from ..streaming import outcome_flags as zf
from ..streaming import service_daily as zd
from ..streaming import standardize as zs
from ..streaming.sink import replay, successive_parts
from .context import Lake

RAW_ENTITY_TABLES = ("raw_services", "raw_visits", "raw_clients", "raw_animals", "raw_appointments", "raw_vaccines")


def raw_entities(lake: Lake) -> dict[str, DataFrame]:
    """The raw rows that each standard table is made from."""
    return {entity: lake.landed if entity == "transactions" else lake.raw(source) for entity, source in st.ENTITY_SOURCES}


def standard_tables(lake: Lake) -> dict[str, DataFrame]:
    """The seven standard tables by entity."""
    return {
        "transactions": lake.std_transactions,
        "services": lake.catalog,
        "visits": lake.visits,
        "clients": lake.clients,
        "patients": lake.patients,
        "appointments": lake.appointments,
        "vaccines": lake.vaccines,
    }


def standardize_all(lake: Lake) -> DataFrame:
    """What standardizing the whole exports gives: rows read, written and rejected per clinic and entity.

    Stores nothing; ``loading.store_all_rows`` stores the tables.
    """
    return st.run_log(raw_entities(lake), standard_tables(lake), lake.rejects)


def data_quality_report(lake: Lake) -> DataFrame:
    return quality.data_quality_report({t: lake.raw(t) for t in RAW_ENTITY_TABLES})


def purchase_orders(lake: Lake, start="2019-01-01", end="2025-07-01"):
    """Orders, matched lines and receipts of headers dated in ``[start, end)``."""
    feed = lake.raw("po_feed")
    heads, lines = inventory.po_orders(feed, start, end)
    headers = inventory.po_headers(heads, lines)
    matched = inventory.po_lines(lines, lake.raw("raw_items"))
    receipts = inventory.inventory_receipts(matched, heads)
    return feed, headers, matched, receipts


def notification_outbox(review: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One outbox row per clinic and kind: a review is ready, or services were newly flagged."""
    ready = review.where("flagged").groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("annual_uplift").cast("decimal(18,2)").alias("opportunity")
    ).withColumn("kind", F.lit("review_ready"))
    alert = outcomes.where("is_new_flag").groupBy("clinic_id").agg(F.count(F.lit(1)).alias("item_count")).withColumn(
        "opportunity", F.lit(None).cast("decimal(18,2)")).withColumn("kind", F.lit("alert"))
    cols = ["clinic_id", "kind", "item_count", "opportunity"]
    return ready.select(*cols).unionByName(alert.select(*cols))


def clinic_onboarding(lake: Lake) -> DataFrame:
    """First-run summary per configured clinic: what loaded, what was rejected, which billed codes
    have no catalog entry, and the first recommendations waiting for the owner."""
    from ..functions.lookups import province_code

    setup = lake.raw("clinic_setup").select("clinic_id", "clinic_name", province_code("province").alias("province"),
                                            "engine_status")
    raw = lake.raw("raw_services").groupBy("clinic_id").agg(F.count(F.lit(1)).alias("raw_lines"))
    led = lake.ledger.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("ledger_lines"))
    rej = lake.rejects.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("rejected_rows"))
    cat = lake.catalog.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("catalog_codes"))
    billed = lake.ledger.select("clinic_id", F.col("service_code").alias("code")).distinct()
    unmapped = billed.join(lake.catalog.select("clinic_id", "code"), ["clinic_id", "code"], "left_anti").groupBy(
        "clinic_id").agg(F.count(F.lit(1)).alias("unmapped_codes"))
    prices = lake.price_list.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("listed_services"))
    queue = lake.queue.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("recommendations"), F.sum("annual_uplift").cast("decimal(18,2)").alias("annual_uplift"))
    out = setup
    for part in (raw, led, rej, cat, unmapped, prices, queue):
        out = out.join(part, "clinic_id", "left")
    counts = ["raw_lines", "ledger_lines", "rejected_rows", "catalog_codes", "unmapped_codes", "listed_services",
              "recommendations"]
    return out.select("clinic_id", "clinic_name", "province", "engine_status",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
                      F.coalesce("annual_uplift", F.lit(0)).cast("decimal(18,2)").alias("annual_uplift"))


# ------------------------------------------------------------------ streams

def run_stream_standardize(spark: SparkSession, raw_dir: str, work_dir: str | None = None,
                           files_per_trigger: int | None = 1) -> DataFrame:
    """Run the standardizing stream over a folder of raw-line files until it is drained.

    Without ``files_per_trigger``, all files that are there make one batch.
    """
    work = work_dir or scratch_path(spark, "stream-standardize")
    reader = spark.readStream.schema(SCHEMAS["raw_services"])
    source = (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(raw_dir)
    q = zs.stream_standardize(spark, source, os.path.join(work, "tables"), os.path.join(work, "checkpoint"))
    q.awaitTermination()
    return zs.read_ledger(spark, os.path.join(work, "tables"))


def run_stream_entities(spark: SparkSession, sources: dict[str, str], work_dir: str | None = None, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Work off the files of each export folder in ``sources`` and return all standard rows; a later run goes on where this one ended.

    A batch takes in files up to ``bytes_per_trigger``, so an export in many small files doesn't pay for a batch per file.
    """
    work = work_dir or scratch_path(spark, "stream-entities")
    streams = {name: spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", bytes_per_trigger).parquet(path)
               for name, path in sources.items()}
    tables = os.path.join(work, "tables")
    for query in ze.stream_entities(streams, tables, os.path.join(work, "checkpoint")):
        query.awaitTermination()
    return ze.all_entities({name: ze.read_entity(spark, tables, name) for name in ze.ENTITIES})


def replay_standardize(lake: Lake, files: int = 4) -> DataFrame:
    """Replay the landed raw export in id order, as ``files`` successive deliveries, through the stream."""
    work = scratch_path(lake.spark, "replay-standardize")
    stage = os.path.join(work, "arrivals")
    replay(successive_parts(lake.raw("raw_services"), "id", files), stage,
           lambda: run_stream_standardize(lake.spark, stage, work, files_per_trigger=None))
    return zs.read_ledger(lake.spark, os.path.join(work, "tables"))


def replay_service_daily(lake: Lake, files: int = 4, start="2019-01-01", end="2025-07-01") -> DataFrame:
    """Replay the ledger in arrival (id) order through the streaming service-daily job."""
    spark = lake.spark
    work = scratch_path(spark, "replay-service-daily")
    stage = os.path.join(work, "arrivals")
    lines = lake.ledger.drop("txn_id", "service_type")
    replay(successive_parts(lines, "id", files), stage, lambda: zd.stream_service_daily(
        spark, spark.readStream.schema(lines.schema).parquet(stage), os.path.join(work, "state"), os.path.join(work, "checkpoint"), start, end).awaitTermination())
    return zd.read_service_daily(spark, os.path.join(work, "state"))


def replay_outcome_flags(spark: SparkSession, measurements: DataFrame) -> DataFrame:
    """Stream measurement rows (one delivery per ``as_of``, in order) through the outcome-flag state."""
    work = scratch_path(spark, "replay-outcome-flags")
    stage = os.path.join(work, "arrivals")
    measured = cut_lineage(measurements, "measurements")
    # The measurement dates are a short schedule, not data-sized.
    dates = [r[0] for r in measured.select("as_of").distinct().orderBy("as_of").collect()]
    replay((measured.where(F.col("as_of") == F.lit(d)) for d in dates), stage, lambda: zf.stream_outcome_flags(
        spark.readStream.schema(measured.schema).parquet(stage), os.path.join(work, "out"), os.path.join(work, "checkpoint")).awaitTermination())
    return zf.read_outcome_flags(spark, os.path.join(work, "out"))

