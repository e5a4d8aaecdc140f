"""Loads of new rows: against whole standard tables before and after, and over several stored runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from test_nightly import changed_exports

from vetledger.operators import loads
from vetledger.plans import queries
from vetledger.plans.loading import store_all_rows, store_json_lines, store_missed_nights, store_new_rows
from vetledger.sources.store import Store

SOURCES = [t.source for t in loads.STANDARD_TABLES.values()]


def run_ends(spark, *ends):
    return spark.createDataFrame([(c, "success", at) for c, at in ends], "clinic_id string, status string, ended_at timestamp")


def by_key(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


@pytest.mark.parametrize("entity", loads.STANDARD_TABLES)
def test_changes_equal_those_between_whole_tables(spark, data_dir, entity):
    base, table = os.path.join(data_dir, "odd"), loads.STANDARD_TABLES[entity]
    raw = {s: spark.read.parquet(os.path.join(base, f"{s}.parquet")) for s in SOURCES}
    mark = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    runs = run_ends(spark, ("vc-000-00", mark))  # the other clinic had no run yet
    old = raw[table.source].where((F.col("clinic_id") == "vc-000-00") & (F.col("created_at") <= F.lit(mark)))
    before, after = by_key(table.job(old), table.key), by_key(table.job(raw[table.source]), table.key)

    def differs(a, b):
        if entity == "services":
            return a["name"] != b["name"] or (b["cost"] is not None and a["cost"] != b["cost"])
        return a != b

    want = {}
    for key, row in after.items():
        counts = want.setdefault(key[0], [0, 0])
        counts[0] += key not in before
        counts[1] += key in before and differs(before[key], row)
    got = loads.incremental_standardize(raw, runs).where(F.col("entity") == entity).collect()
    assert {r["clinic_id"]: [r["rows_inserted"], r["rows_updated"]] for r in got} == want
    assert all(r["rows_new"] >= r["rows_inserted"] > 0 for r in got)


def test_without_new_rows_nothing_changes(spark, data_dir):
    raw = {s: spark.read.parquet(os.path.join(data_dir, "odd", f"{s}.parquet")) for s in SOURCES}
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    got = loads.incremental_standardize(raw, run_ends(spark, ("vc-000-00", late), ("vc-000-01", late))).collect()
    assert len(got) == 14 and all(tuple(r)[2:] == (0, 0, 0, 0) for r in got)


def test_loads_go_on_from_their_marks(spark, data_dir, tmp_path):
    base, out, whole = os.path.join(data_dir, "odd"), str(tmp_path / "stored"), str(tmp_path / "whole")
    cut = {s: spark.read.parquet(os.path.join(base, f"{s}.parquet")).where("created_at <= '2025-01-01'") for s in SOURCES}
    early = changed_exports(spark, base, str(tmp_path / "early"), **cut)
    store_new_rows(spark, early, out)
    store_new_rows(spark, base, out)
    store_new_rows(spark, base, whole)
    for name in ("service_figures", "rejected_rows", *(f"standard_{e}" for e in loads.STANDARD_TABLES if e != "services")):
        got, want = Store(spark, out).read(name), Store(spark, whole).read(name)
        assert not want.isEmpty() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name
    ledger = Store(spark, whole).read("standard_transactions")
    lines = queries.std_transactions(spark, base)
    assert ledger.exceptAll(lines).isEmpty() and lines.exceptAll(ledger).isEmpty()
    assert all(r["rows_new"] == 0 for r in store_new_rows(spark, base, out).collect())


def test_whole_load_can_be_repeated_and_continued(spark, data_dir, tmp_path):
    base, out = os.path.join(data_dir, "odd"), str(tmp_path / "stored")
    log = sorted(map(tuple, store_all_rows(spark, base, out).collect()))
    assert log == sorted(map(tuple, queries.standardize_all(spark, base).collect())) and len(log) == 14
    first = Store(spark, out)
    assert first.read("rejected_rows").count() == sum(r[-1] for r in log) > 0
    assert sorted(map(tuple, store_all_rows(spark, base, out).collect())) == log
    again = Store(spark, out)
    assert again.number == first.number + 1 and again.read("load_log").count() == 28
    unchanged = {name: table for name, table in again.state["tables"].items() if name != "load_log"}
    assert unchanged == {name: table for name, table in first.state["tables"].items() if name != "load_log"}
    assert all(r["rows_new"] == 0 for r in store_new_rows(spark, base, out).collect())


def test_missed_nights_one_by_one_or_together(spark, data_dir, tmp_path):
    base, one, all_at_once = os.path.join(data_dir, "odd"), str(tmp_path / "one"), str(tmp_path / "all")
    late = dt.datetime(2025, 6, 20, tzinfo=dt.timezone.utc)
    runs = spark.read.parquet(os.path.join(base, "load_runs.parquet"))
    last = runs.where("status = 'success'").groupBy("clinic_id").agg(F.first("id").alias("id"))
    ends = runs.join(last, ["clinic_id", "id"], "left_semi").withColumn("ended_at", F.lit(late)).select(runs.columns)
    base = changed_exports(spark, base, str(tmp_path / "exports"), load_runs=ends)
    together = store_missed_nights(spark, base, all_at_once).collect()
    apart = [r for until in ("2025-06-22", "2025-06-27", "2025-07-01") for r in store_missed_nights(spark, base, one, until).collect()]
    assert together and sorted(map(tuple, apart)) == sorted(map(tuple, together))
    got, want = Store(spark, one).read("daily_revenue"), Store(spark, all_at_once).read("daily_revenue")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    number = Store(spark, one).number
    assert store_missed_nights(spark, base, one).isEmpty() and Store(spark, one).number == number  # a repeated night


def test_json_lines_keep_undeclared_fields(spark, tmp_path):
    # Made-up exports: well-formed, cut off, with a tail, two objects, no object, only declared fields.
    lines = ['{"id": 1, "clinic_id": "c", "record_num": " 7", "note": " a \\"b\\"\\n\u00e9 ", "blank": "", "none": null, "more": {"x": [1]}}',
             '{"id": 2, "note": "x"', '{"id": 3, "note": "x"} tail', '{"id": 4}, {"id": 5}', "[1]", "", '{"id": 6, "clinic_id": "c"}']
    df = spark.createDataFrame([("clients", line) for line in lines], "source_table string, line string")
    out = str(tmp_path / "stored")
    for _ in range(2):  # the same lines again change nothing
        store_json_lines(df, out)
    stored = Store(spark, out)
    assert [(r["row_id"], r["record_id"], [tuple(f) for f in r["fields"]]) for r in stored.read("undeclared_fields").collect()] == [
        (1, " 7", [("blank", ""), ("more", '{"x":[1]}'), ("note", ' a "b"\n\u00e9 ')])]
    assert sorted(r["line"] for r in stored.read("malformed_lines").collect()) == sorted(lines[1:6])
