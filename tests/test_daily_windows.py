"""Event-time daily figures: equal to batch within the allowed lateness, with bounded state."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from vetledger.operators import kpis
from vetledger.streaming import daily_windows as dw

SCHEMA = ("id bigint, clinic_id string, service_code string, amount decimal(12,2), quantity decimal(12,2), "
          "txn_date date, description string")
FIRST = dt.date(2024, 1, 1)


def _line(i, day, code="EXAM", amount="30.00", quantity="1.00"):
    return (i, "c1", code, Decimal(amount), Decimal(quantity),
            day and FIRST + dt.timedelta(days=day), "exam")


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, work, lateness="3 days"):
    src = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
           .parquet(os.path.join(work, "arrivals")))
    q = dw.stream_daily_windows(src, os.path.join(work, "days"), os.path.join(work, "checkpoint"), lateness)
    q.awaitTermination()
    return q


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_equals_batch_within_lateness_across_restart(spark):
    work = tempfile.mkdtemp(prefix="day-windows-")
    arrivals = os.path.join(work, "arrivals")
    first = [_line(i, 1 + i // 3, amount=f"{20 + i % 7}.49", quantity=f"{1 + i % 2}.00") for i in range(90)]
    # Two days late, a zero quantity and a missing date.
    late = [_line(200, 29, amount="99.99"), _line(201, 30, quantity="0.00"), _line(202, None)]
    rest = [_line(300 + i, 31 + i, code="DENTAL" if i % 2 else "EXAM") for i in range(30)]
    _arrive(spark, arrivals, first)
    _run(spark, work)
    _arrive(spark, arrivals, late)
    _run(spark, work)
    _arrive(spark, arrivals, rest)
    q = _run(spark, work)

    lines = spark.createDataFrame(first + late + rest, SCHEMA)
    newest = FIRST + dt.timedelta(days=60)
    batch = kpis.service_daily(lines, "2024-01-01", "2025-01-01")
    got = spark.read.parquet(os.path.join(work, "days"))
    want = batch.where(F.date_add("day", 1) <= F.lit(newest - dt.timedelta(days=3)))
    assert _rows(got.select(*batch.columns)) == _rows(want)
    assert got.count() > 50
    # Only the days that may still change stay in state.
    assert q.lastProgress["stateOperators"][0]["numRowsTotal"] == batch.count() - want.count()
    assert dw.late_lines(q) == 0


def test_lines_after_their_day_was_written_are_counted(spark):
    work = tempfile.mkdtemp(prefix="day-windows-late-")
    arrivals = os.path.join(work, "arrivals")
    _arrive(spark, arrivals, [_line(1, 1), _line(2, 20)])
    _run(spark, work)
    _arrive(spark, arrivals, [_line(3, 1), _line(4, 40)])
    q = _run(spark, work)
    got = spark.read.parquet(os.path.join(work, "days")).where(F.col("day") == F.lit(FIRST + dt.timedelta(days=1)))
    assert [r["lines"] for r in got.collect()] == [1]
    assert dw.late_lines(q) == 1


def test_days_do_not_depend_on_the_time_zone(spark):
    lines = spark.createDataFrame([_line(1, 1), _line(2, 2)], SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Halifax")
        got = _rows(dw.daily_windows(lines).select("day"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(FIRST + dt.timedelta(days=1),), (FIRST + dt.timedelta(days=2),)]
