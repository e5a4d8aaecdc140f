"""Streams equal their batch forms, including after a stop and restart."""

import os
import tempfile

from pyspark.sql import functions as F

from vetledger.operators import kpis
from vetledger.operators import standardize as st
from vetledger.plans import jobs
from vetledger.plans.context import Lake
from vetledger.sources.tables import SCHEMAS
from vetledger.streaming import service_daily as zd
from vetledger.streaming import standardize as zs
from vetledger.streaming.sink import replay, stage_arrivals, successive_parts


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_standardize_equals_batch_across_restart(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    raw = spark.read.schema(SCHEMAS["raw_services"]).parquet(os.path.join(base, "raw_services.parquet"))
    work = tempfile.mkdtemp(prefix="stream-std-")
    arrivals = os.path.join(work, "arrivals")
    tables, ckpt = os.path.join(work, "tables"), os.path.join(work, "checkpoint")
    mid = raw.agg(F.percentile_approx("id", 0.5)).first()[0]

    def run():
        src = spark.readStream.schema(SCHEMAS["raw_services"]).option("maxFilesPerTrigger", 1).parquet(arrivals)
        zs.stream_standardize(spark, src, tables, ckpt).awaitTermination()

    stage_arrivals(raw.where(F.col("id") < mid), arrivals, "id", 3)
    run()
    # After the stop, the rest arrives together with replays of rows the stream has already seen.
    replays = raw.where(F.col("id") < mid).where(F.col("id") % 7 == 0)
    stage_arrivals(raw.where(F.col("id") >= mid).unionByName(replays), arrivals, "id", 2)
    run()
    got = zs.read_ledger(spark, tables)
    want = st.std_transactions(st.land_raw_exports(raw)).select(*st.LEDGER_COLUMNS)
    assert _same(got, want)
    assert zs.line_number_law(got).count() == 0


def test_retried_batch_is_idempotent(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    raw = spark.read.schema(SCHEMAS["raw_services"]).parquet(os.path.join(base, "raw_services.parquet"))
    target = tempfile.mkdtemp(prefix="stream-retry-")
    zs.standardize_batch(spark, raw.where(F.col("id") < 5000), 0, target)
    zs.standardize_batch(spark, raw.where(F.col("id") >= 5000), 1, target)
    once = zs.read_ledger(spark, target).count()
    zs.standardize_batch(spark, raw.where(F.col("id") >= 5000), 1, target)
    assert zs.read_ledger(spark, target).count() == once


def test_stream_service_daily_equals_batch(spark, data_dir):
    lake = Lake.of(spark, os.path.join(data_dir, "odd"))
    got = jobs.replay_service_daily(lake, files=3)
    want = kpis.service_daily(lake.ledger, "2019-01-01", "2025-07-01")
    assert _same(got, want.select(*got.columns))


def test_service_daily_late_rows_rewrite_their_day(spark, data_dir):
    lake = Lake.of(spark, os.path.join(data_dir, "odd"))
    work = tempfile.mkdtemp(prefix="stream-late-")
    # Late arrivals: the oldest-dated lines arrive in the last file.
    ledger = lake.ledger.withColumn("arrival", F.when(F.col("txn_date") < F.lit("2020-01-01").cast("date"),
                                                      F.col("id") + 10_000_000).otherwise(F.col("id")))
    stage = stage_arrivals(ledger, os.path.join(work, "arrivals"), "arrival", 3)
    src = spark.readStream.schema(spark.read.parquet(stage).schema).option("maxFilesPerTrigger", 1).parquet(stage)
    q = zd.stream_service_daily(spark, src, os.path.join(work, "state"), os.path.join(work, "ck"))
    q.awaitTermination()
    got = zd.read_service_daily(spark, os.path.join(work, "state"))
    want = kpis.service_daily(lake.ledger, "2019-01-01", "2025-07-01")
    assert _same(got, want.select(*got.columns))


def test_a_delivery_is_written_by_all_its_tasks_and_worked_off_first(spark, tmp_path):
    seen = []
    parts = successive_parts(spark.range(0, 40, 1, 4), "id", 2)
    replay(parts, str(tmp_path / "in"), lambda: seen.append((spark.read.parquet(str(tmp_path / "in")).count(), len(list((tmp_path / "in").glob("*.parquet"))))))
    assert [rows for rows, _ in seen] == [20, 40]
    assert seen[0][1] > 1


def test_a_batch_is_moved_once_to_be_compared_with_stored_lines(spark):
    # Record, code, date and id of made-up lines: a known key, a known line without a code, a new one without, and a new key twice.
    def lines(*rows):
        keys = spark.createDataFrame(rows, "record_num string, code string, service_date string, id long")
        return keys.selectExpr("id", "'c' AS clinic_id", "record_num", "'LAB' AS service_type", "code", "'made up' AS description", "cast(1 AS decimal(18,6)) AS amount",
                               "cast(1 AS decimal(18,6)) AS quantity", "service_date", "timestamp'2024-06-01 00:00:00' AS created_at")

    stored = lines(("1", "A", "2024-05-01", 7), ("1", None, "2024-05-01", 8))
    new = zs.new_lines(lines(("1", "A", "2024-05-01", 3), ("1", None, "2024-05-01", 8), ("1", None, "2024-05-01", 9),
                             ("2", "A", "2024-05-01", 11), ("2", "A", "2024-05-01", 10)), stored)
    assert new._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert new.columns == stored.columns
    assert sorted(r["id"] for r in new.collect()) == [9, 10]


def test_stored_days_are_added_with_one_move_of_each_side(spark):
    days = "'c' AS clinic_id, 'S' AS service_code, date'2024-05-01' + cast(id AS int) AS day"
    parts = "cast({0} AS decimal(28,2)) AS amount, cast(1 AS decimal(28,2)) AS quantity, 1L AS lines, cast({0} AS decimal(28,10)) AS u_min, cast({0} AS decimal(28,10)) AS u_max"
    fresh = spark.range(2).selectExpr(*f"{days}, {parts.format(5)}".split(", ")).repartition(*zd.KEY)
    stored = spark.range(1).selectExpr(*f"{days}, {parts.format(2)}, 0L AS batch_id".split(", ")).unionByName(
        spark.range(1).selectExpr(*f"{days}, {parts.format(3)}, 1L AS batch_id".split(", ")))
    merged = zd.add_stored_days(fresh, stored)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2
    assert [(int(r["amount"]), r["lines"], int(r["u_min"]), int(r["u_max"])) for r in merged.orderBy("day").collect()] == [(8, 2, 3, 5), (5, 1, 5, 5)]
