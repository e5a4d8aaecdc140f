import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from vetledger.operators import inventory
from vetledger.operators import standardize as st
from vetledger.plans import queries
from vetledger.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 9, 3, 12, 0, tzinfo=dt.timezone.utc)


def raw_lines(spark, rows):
    """Raw billed lines: (id, clinic, record_num, code, amount, quantity, service_date)."""
    data = [(i, c, rn, "OV", code, "Exam", None if a is None else Decimal(a), None if q is None else Decimal(q), d, T0)
            for i, c, rn, code, a, q, d in rows]
    return spark.createDataFrame(data, SCHEMAS["raw_services"])


def test_bad_date_falls_back_to_load_day_and_blank_code_is_rejected(spark):
    raw = raw_lines(spark, [(1, "c1", "100", "OV01", "50", "1", "2021-02-30"),
                            (2, "c1", "101", "  ", "50", "1", "2021-02-01"),
                            (3, "c1", None, "OV01", "50", "1", "2021-02-01")])
    landed = st.land_raw_exports(raw)
    std = st.std_transactions(landed).collect()
    assert len(std) == 1 and std[0]["txn_date"] == dt.date(2024, 9, 3)
    rej = {r["row_id"]: (r["error_type"], r["severity"]) for r in st.reject_rows(landed, {}).collect()}
    assert rej == {2: ("null_field", "warning"), 3: ("exception", "critical")}


def test_line_numbers_follow_id_order(spark):
    raw = raw_lines(spark, [(5, "c1", " 7 ", "A", "1", "1", "2024-01-01"), (2, "c1", "7", "B", "1", "1", "2024-01-01")])
    std = {r["id"]: r["line_num"] for r in st.std_transactions(st.land_raw_exports(raw)).collect()}
    assert std == {2: 1, 5: 2}


def test_dedup_keeps_lowest_id(spark):
    raw = raw_lines(spark, [(1, "c1", "7", "A", "10", "1", "2024-01-01"),
                            (2, "c1", "7", "A ", "10", "1", "2024-01-01"),
                            (3, "c1", "7", "A", "10", None, "2024-01-02"),
                            (4, "c1", "7", " A", "10", None, "2024-01-02")])
    kept, report = st.dedup_transactions(st.std_transactions(st.land_raw_exports(raw)))
    assert sorted(r["id"] for r in kept.collect()) == [1, 3]
    assert report.first()["removed"] == 2


def test_landing_is_idempotent_and_clinics_are_independent(spark):
    rows = [(1, "c1", "7", "A", "10", "1", "2024-01-01"), (2, "c1", "7", "A", "10", "1", "2024-01-01"),
            (1, "c1", "7", "A", "10", "1", "2024-01-01"), (3, "c1", None, "A", "10", "1", "2024-01-01")]
    raw = raw_lines(spark, rows)
    once = st.land_raw_exports(raw)
    assert sorted(r["id"] for r in once.collect()) == [1, 3]
    assert sorted(r["id"] for r in st.land_raw_exports(once).collect()) == [1, 3]
    more = raw.unionByName(raw_lines(spark, [(9, "c2", "7", "A", "10", "1", "2024-01-01")]))
    assert sorted(r["id"] for r in st.land_raw_exports(more).where(F.col("clinic_id") == "c1").collect()) == [1, 3]


def test_purchase_order_feed_ownership(spark):
    feed = spark.createDataFrame([
        (1, "c1", 1, "line_item", None, None, None, "X", Decimal(1), Decimal(3), T0),
        (2, "c1", 2, "HEADER", "2024-01-05", "PO-1", "V", None, None, None, T0),
        (3, "c1", 2, "line_item", None, None, None, "A", Decimal(1), Decimal(5), T0),
        (4, "c1", 2, "Line_Item", None, None, None, "B", Decimal(1), Decimal(7), T0),
        (5, "c1", 3, "header", "2024-01-06", "  ", "V", None, None, None, T0),
    ], SCHEMAS["po_feed"])
    heads, lines = inventory.po_orders(feed, "2019-01-01", "2025-07-01")
    out = {r["header_seq"]: r for r in inventory.po_headers(heads, lines).collect()}
    assert out[1]["total_cost"] == Decimal("12.00") and out[1]["line_count"] == 2
    assert out[2]["total_cost"] is None and out[2]["order_id"] == "3" and out[2]["items"] == []


def test_purchase_order_line_status(spark):
    items = spark.createDataFrame([
        (1, "c1", "1", "T", "Pill", "", "Tablets", "100", Decimal(1), None, T0),
        (2, "c1", "2", "M", "Syrup", "", "ml", "1.5L", Decimal(1), None, T0),
        (3, "c1", "3", "D", "Drum", "", "drum", "N/A", Decimal(1), None, T0),
    ], SCHEMAS["raw_items"])
    lines = spark.createDataFrame([
        ("c1", 1, 1, "T", Decimal(2), Decimal(10)), ("c1", 1, 2, "M", Decimal(2), Decimal(10)),
        ("c1", 1, 3, "D", Decimal(2), Decimal(10)), ("c1", 1, 4, "T", Decimal(0), Decimal(10)),
    ], "clinic_id string, header_seq bigint, line_num int, item_code string, quantity decimal(18,6), "
       "cost decimal(18,6)")
    out = {r["line_num"]: r["status"] for r in inventory.po_lines(lines, items).collect()}
    assert out == {1: "clean", 2: "conversion_needed", 3: "legacy_unmatched", 4: "excluded"}


def test_number_lines_matches_row_number_across_ranges(spark):
    """A hot record spread over many id ranges is numbered exactly as one window would number it."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from vetledger.operators.standardize import number_lines

    # One record holds most rows, with gaps in its ids; a second record and a null record are odd rows.
    rows = [("c1", "hot", i) for i in range(0, 400, 3)]
    rows += [("c1", "cold", i) for i in (5, 7, 900)]
    rows += [("c2", "hot", 11), ("c1", None, 13), ("c1", None, 2)]
    df = spark.createDataFrame(rows, "clinic_id string, record_key string, id long")
    got = number_lines(df, ["clinic_id", "record_key"], range_width=16)
    w = Window.partitionBy("clinic_id", "record_key").orderBy("id")
    want = df.withColumn("line_num", F.row_number().over(w))
    def as_set(d):
        return {tuple(r) for r in d.collect()}
    assert as_set(got) == as_set(want.select(*got.columns))
    assert got.count() == df.count()


def test_lowest_id_per_key_keeps_first_arrival(spark):
    from vetledger.operators.standardize import lowest_id_per_key

    # Many copies of one key (distinct ids, plus exact replays of each), a null key value and a lone row.
    rows = [("c1", "A", 10 + (i * 7) % 50, f"copy{i}") for i in range(50)] * 2
    rows += [("c1", None, 30, "n1"), ("c1", None, 20, "n2"), ("c2", "A", 5, "lone")]
    df = spark.createDataFrame(rows, "clinic_id string, code string, id long, note string")
    got = {(r.clinic_id, r.code): (r.id, r.note) for r in lowest_id_per_key(df, ["clinic_id", "code"]).collect()}
    assert got == {("c1", "A"): (10, "copy0"), ("c1", None): (20, "n2"), ("c2", "A"): (5, "lone")}
    assert lowest_id_per_key(df, ["clinic_id", "code"]).columns == df.columns


def test_ledger_lines_are_shuffled_once(spark):
    raw = spark.range(60).selectExpr(
        "id", "concat('c', id % 2) AS clinic_id", "string(id % 5) AS record_num", "'LAB' AS service_type", "if(id % 7 = 0, null, concat(' S', id % 3)) AS code",
        "'made up' AS description", "cast(id % 4 AS decimal(18,6)) AS amount", "cast(1 AS decimal(18,6)) AS quantity",
        "if(id % 11 = 0, '?', concat('2024-05-0', 1 + id % 2)) AS service_date", "timestamp'2024-06-01 00:00:00' AS created_at")
    kept, _ = st.dedup_transactions(st.standard_lines(st.land_raw_exports(raw, keep_line_key=True)))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
    numbered, _ = st.dedup_transactions(st.std_transactions(st.land_raw_exports(raw)))
    columns = [c for c in st.LEDGER_COLUMNS if c != "line_num"]
    assert kept.select(columns).exceptAll(numbered.select(columns)).isEmpty()
    assert numbered.select(columns).exceptAll(kept.select(columns)).isEmpty()


def test_catalog_figures_from_lines_without_repeats_equal_those_of_all_lines(spark):
    lines = spark.createDataFrame(
        [("c", i, "R1", dt.date(2024, 5, 1), "S1", kind, Decimal(amount), Decimal(1)) for i, (kind, amount) in enumerate(
            [("lab", "0.01"), ("exam", "0.01"), ("exam", "0.02"), ("exam", "0.02"), ("exam", "0.02"), ("exam", "9.99")])],
        "clinic_id string, id long, txn_id string, txn_date date, service_code string, service_type string, amount decimal(10,2), quantity decimal(10,2)")
    items = spark.createDataFrame([("c", "S1", "Test item", Decimal(1), "S1")], "clinic_id string, code string, name string, cost decimal(10,2), svc string")
    counted = st.count_repeats(lines)
    assert counted.count() == 3
    row = st.with_billed_figures(items, counted).first()
    assert (row["category"], row["price"]) == ("lab", Decimal("1.68"))  # 10.07 over six lines
    assert row == st.with_billed_figures(items, lines).first()


def test_catalog_and_missed_nights_read_the_written_lines_not_the_exports(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    for job in (queries.std_service_catalog, queries.nightly_catch_up):
        assert not any("raw_services" in f for f in job(spark, base).inputFiles()), job.__name__
