"""Standard tables kept by streams equal the batch ones, whatever arrives when."""

import os

import pytest
from pyspark.sql import functions as F

from vetledger.operators import standardize as st
from vetledger.plans import jobs, queries
from vetledger.sources.tables import SCHEMAS
from vetledger.streaming import entities as ze


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def exports(spark, data_dir):
    return {e.source: spark.read.schema(SCHEMAS[e.source]).parquet(os.path.join(data_dir, "odd", f"{e.source}.parquet")).dropDuplicates(["clinic_id", "id"])
            for e in ze.ENTITIES.values()}


def test_any_order_and_repeated_arrivals_give_the_batch_tables(spark, exports, tmp_path):
    folders = {name: str(tmp_path / name) for name in exports}
    work = str(tmp_path / "work")

    def arrive(part):
        for name, df in exports.items():
            part(df).coalesce(1).write.mode("append").parquet(folders[name])

    arrive(lambda df: df.where("id % 3 = 2"))  # later exports of a record may come first
    jobs.run_stream_entities(spark, folders, work)
    arrive(lambda df: df.where("id % 3 = 0"))
    arrive(lambda df: df.where("id % 3 = 1 or id % 7 = 0"))  # some rows are delivered again
    got = jobs.run_stream_entities(spark, folders, work)
    want = {name: e.standardize(exports[e.source]) for name, e in ze.ENTITIES.items()}
    for name in ze.ENTITIES:
        stored = ze.read_entity(spark, work + "/tables", name)
        assert same(stored, want[name].select(stored.columns)), name
    assert same(got, ze.all_entities(want))
    rejected = st.reject_rows(spark.createDataFrame([], SCHEMAS["raw_services"]), {t: df for t, df in exports.items() if t != "raw_items"})
    stored = ze.read_rejects(spark, work + "/tables")
    assert same(stored.select(rejected.columns), rejected)


def test_the_streamed_catalog_takes_prices_from_the_ledger(spark, exports, data_dir):
    lines = st.std_transactions(st.land_raw_exports(spark.read.parquet(os.path.join(data_dir, "odd", "raw_services.parquet"))))
    assert same(st.with_billed_figures(st.catalog_items(exports["raw_items"]), lines), st.std_service_catalog(exports["raw_items"], lines))


def test_the_costliest_item_row_wins(spark):
    rows = [(1, "c", " X1 ", "cheap", 2.0), (2, "c", "X1", "dear", 9.0), (3, "c", "X1", "as dear", 9.0), (4, "c", "X2", " ", 1.0), (5, "c", "X2", "unknown", None),
            (6, "c", " ", "no code", 1.0)]  # made up
    items = spark.createDataFrame(rows, "id long, clinic_id string, code string, name string, unit_cost double").select(
        "*", F.lit(None).cast("string").alias("service_code"))
    items = items.withColumn("unit_cost", F.col("unit_cost").cast("decimal(18,6)"))
    assert {(r["code"], r["name"]) for r in st.catalog_items(items).collect()} == {("X1", "dear"), ("X2", "unknown")}


def test_the_job_reads_whole_tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = queries.stream_entities(spark, base)
    assert out.where("entity = 'visit'").count() == queries.std_visits(spark, base).count()


def test_many_small_files_make_one_batch(spark, tmp_path):
    folders = {e.source: str(tmp_path / e.source) for e in ze.ENTITIES.values()}
    for name, folder in folders.items():
        made_up = [F.col("id").cast(f.dataType).alias(f.name) for f in SCHEMAS[name]]
        spark.range(30).select(*made_up).repartition(3).write.parquet(folder)
    jobs.run_stream_entities(spark, folders, str(tmp_path / "work"))
    for name in ze.ENTITIES:
        assert [f for f in os.listdir(tmp_path / "work" / "checkpoint" / name / "commits") if f.isdigit()] == ["0"], name
