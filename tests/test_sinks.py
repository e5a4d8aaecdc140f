import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from vetledger.sources import sinks
from vetledger.sources.landing import land_export_csv


def test_merge_policies_and_idempotence(spark):
    target = spark.createDataFrame([("c1", "A", "Old", 10, "x"), ("c1", "B", "Keep", 20, "y")],
                                   "clinic_id string, code string, name string, price int, cat string")
    updates = spark.createDataFrame([("c1", "A", "New", None, " "), ("c1", "C", "Fresh", 5, "z")],
                                    "clinic_id string, code string, name string, price int, cat string")
    policy = {"name": sinks.OVERWRITE, "price": sinks.NEW_IF_NOT_NULL, "cat": sinks.NEW_IF_NOT_BLANK}
    once = sinks.merge_by_key(target, updates, ["clinic_id", "code"], policy)
    out = {r["code"]: (r["name"], r["price"], r["cat"]) for r in once.collect()}
    assert out == {"A": ("New", 10, "x"), "B": ("Keep", 20, "y"), "C": ("Fresh", 5, "z")}
    twice = sinks.merge_by_key(once, updates, ["clinic_id", "code"], policy)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_keep_old_never_replaces(spark):
    target = spark.createDataFrame([("A", 1)], "code string, price int")
    updates = spark.createDataFrame([("A", 2), ("B", 3)], "code string, price int")
    out = {r["code"]: r["price"] for r in sinks.merge_by_key(target, updates, ["code"], {"price": sinks.KEEP_OLD}).collect()}
    assert out == {"A": 1, "B": 3}


def test_fold_updates_applies_in_order(spark):
    ups = spark.createDataFrame([("A", 1, "first", "p1"), ("A", 2, "", None), ("A", 3, "third", None)],
                                "code string, seq int, name string, phone string")
    out = sinks.fold_updates(ups, ["code"], "seq", {"name": sinks.NEW_IF_NOT_BLANK, "phone": sinks.NEW_IF_NOT_NULL}).first()
    assert out["name"] == "third" and out["phone"] == "p1"


def test_replace_slice_drops_old_rows_even_when_fresh_is_empty(spark):
    target = spark.createDataFrame([("c1", dt.date(2024, 1, 1), 1), ("c1", dt.date(2024, 2, 1), 2),
                                    ("c2", dt.date(2024, 1, 1), 3)], "clinic_id string, day date, v int")
    fresh = target.limit(0)
    s = (F.col("clinic_id") == "c1") & (F.col("day") < F.lit(dt.date(2024, 2, 1)))
    assert sorted(r["v"] for r in sinks.replace_slice(target, fresh, s).collect()) == [2, 3]


def test_land_export_csv_stamps_and_keeps_first_arrival(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    path = os.path.join(folder, "services.csv")
    # A made-up export: the third row repeats the first line's key.
    with open(path, "w") as f:
        f.write("record_num,service_type,code,description,amount,quantity,service_date\n")
        f.write("100,OV,OV01,Exam,50.00,1,2024-01-02\n")
        f.write("101,LAB,LAB01,Panel,80.00,1,2024-01-02\n")
        f.write("100,OV,OV01,Exam,50.00,1,2024-01-02\n")
    loaded = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    out = land_export_csv(spark, path, "raw_services", "c9", loaded).collect()
    assert len(out) == 2
    assert {r["clinic_id"] for r in out} == {"c9"}
    assert {r["code"] for r in out} == {"OV01", "LAB01"}
