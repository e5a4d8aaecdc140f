"""Loads that go on where the last one ended: new exports, missed nights and JSON exports.

Every load ends in one commit of all its tables and marks, so a load that stops
halfway changes nothing, and the next one takes the same rows in again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import as_date
from ..operators import json_exports, loads, stored_state
from ..operators import standardize as st
from ..sources.sinks import KEEP_OLD, NEW_IF_NOT_NULL
from ..sources.store import Store, by_key, by_month
from .context import AS_OF, Lake
from .jobs import raw_entities, standard_tables

SERVICE = ["clinic_id", "service_code"]
REJECT = ("source_table", "clinic_id", "row_id")


def slices_of(entity: str) -> Column:
    """How a standard table is stored: the ledger by month, the others by shares of their keys."""
    return by_month("txn_date") if entity == "transactions" else by_key(*loads.STANDARD_TABLES[entity].key)


def newest_arrivals(raw: dict[str, DataFrame]) -> DataFrame:
    """``clinic_id, mark``: when the last row of any export arrived."""
    arrivals = reduce(DataFrame.unionByName, [df.select("clinic_id", "created_at") for df in raw.values()])
    return arrivals.groupBy("clinic_id").agg(F.max("created_at").alias("mark"))


def store_all_rows(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Standardize the whole exports anew, as a first load or after a changed rule; return the run log.

    Replaces the standard tables and the rejected rows, and sets the load marks from
    which ``store_new_rows`` goes on. The log has a row per clinic and table; its
    counts come from the stored rows, so nothing is standardized twice to count it.
    A repeated load writes only its log.
    """
    store, lake = Store(spark, out_dir), Lake.of(spark, base_dir)
    started = dt.datetime.now(dt.timezone.utc)
    with store.commit() as commit:
        for entity, rows in standard_tables(lake).items():
            commit.write(f"standard_{entity}", rows, slices_of(entity))
        commit.write("rejected_rows", lake.rejects, by_key(*REJECT))
        stored = {entity: commit.read(f"standard_{entity}") for entity in loads.STANDARD_TABLES}
        log = st.run_log(raw_entities(lake), stored, commit.read("rejected_rows")).withColumn("started_at", F.lit(started))
        commit.merge("load_log", log, ("clinic_id", "entity", "started_at"), by_month("started_at"))
        commit.mark(newest_arrivals({t.source: lake.raw(t.source) for t in loads.STANDARD_TABLES.values()}))
    return store.read("load_log").where(F.col("started_at") == F.lit(started)).drop("started_at")


def store_new_rows(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Take in all rows that arrived since each clinic's load mark; return what they change, per clinic and table.

    Stores the seven standard tables (``standard_visits`` and so on), the rejected
    rows, the daily service figures that the new lines change, and the new marks.
    """
    store, lake = Store(spark, out_dir), Lake.of(spark, base_dir)
    runs = store.marks().select("clinic_id", F.lit("success").alias("status"), F.col("mark").alias("ended_at"))
    raw = {t.source: lake.raw(t.source) for t in loads.STANDARD_TABLES.values()}
    changes = loads.incremental_standardize(raw, runs)
    with store.commit() as commit:
        for entity, table in loads.STANDARD_TABLES.items():
            rows = table.job(loads.touched_records(loads.with_marks(raw[table.source], runs), table).drop("is_new"))
            policy = {}
            if entity == "services":
                rows = st.with_billed_figures(rows, lake.standard_lines)
                policy = {"category": KEEP_OLD, "price": KEEP_OLD, "cost": NEW_IF_NOT_NULL}
            commit.merge(f"standard_{entity}", rows, table.key, slices_of(entity), policy)
        commit.merge("rejected_rows", loads.new_rejects(raw, runs), REJECT, by_key(*REJECT))

        touched = st.incremental_load(lake.landed, runs).select(*SERVICE, F.col("txn_date").alias("day")).distinct()
        figures = stored_state.incremental_refresh(lake.landed, lake.ledger, runs)
        months = [r[0] for r in touched.select(by_month("day")).distinct().collect()]
        old = commit.read("service_figures", months)
        commit.write("service_figures", figures if old is None else old.join(touched, [*SERVICE, "day"], "left_anti").unionByName(figures),
                     by_month("day"), months)
        commit.mark(newest_arrivals(raw))
    return changes


def store_missed_nights(spark: SparkSession, base_dir: str, out_dir: str, until: str = AS_OF) -> DataFrame:
    """Run every night since the last stored one up to ``until`` in order; return the daily revenue that they changed.

    Each night is a commit of its own: the days that it touches in ``daily_revenue``, and its
    row in ``nights``. The first run starts from the marks of the exported run log.
    """
    store, lake = Store(spark, out_dir), Lake.of(spark, base_dir)
    nights, runs = store.read("nights"), lake.raw("load_runs")
    if nights is not None:
        last = nights.agg(F.max("night")).first()[0]
        # The last night took in what was loaded before it began.
        end = dt.datetime(last.year, last.month, last.day, tzinfo=dt.timezone.utc) - dt.timedelta(microseconds=1)
        runs = lake.landed.select("clinic_id").distinct().select("clinic_id", F.lit("success").alias("status"), F.lit(end).alias("ended_at"))
        if last >= dt.date.fromisoformat(until):
            return loads.nightly_catch_up(lake.loaded_ledger, runs, until)
    changed = loads.nightly_catch_up(lake.loaded_ledger, runs, until).persist(StorageLevel.MEMORY_AND_DISK)
    missed = {r[0] for r in changed.select("night").distinct().collect()} | {dt.date.fromisoformat(until)}  # one for each date
    for night in sorted(missed):
        with store.commit() as commit:
            days = changed.where(F.col("night") == as_date(night))
            commit.merge("daily_revenue", days.select("clinic_id", "day", "lines", "revenue"), ("clinic_id", "day"), by_month("day"))
            commit.merge("nights", days.agg(F.count("*").alias("changed_days")).withColumn("night", as_date(night)), ("night",), by_month("night"))
    return changed


def store_json_lines(lines: DataFrame, out_dir: str) -> None:
    """Store the undeclared fields of ``lines (source_table, line)`` in ``undeclared_fields`` and lines that are no JSON object in ``malformed_lines``."""
    row, line = ("source_table", "clinic_id", "row_id"), ("source_table", "line")
    with Store(lines.sparkSession, out_dir).commit() as commit:
        commit.merge("undeclared_fields", json_exports.undeclared_fields(lines).dropDuplicates(row), row, by_key(*row))
        commit.merge("malformed_lines", json_exports.malformed_lines(lines).distinct(), line, by_key(*line))
