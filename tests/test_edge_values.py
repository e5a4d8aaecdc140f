"""Worked cases at rounding halves, at the edges of types and for tables without recent data."""

import datetime as dt
from decimal import Decimal

from ledger_sample import ledger_rows
from pyspark.sql import functions as F
from vetledger.operators import approvals, demand, health, kpis, recommend, standardize

CPI = "yr int, rate decimal(6,4)"


def test_gain_percentage_rounds_halves_up(spark):
    prices = {"A": "180.00", "B": "7.20", "C": "8.80", "D": "220.00"}
    ledger = ledger_rows(spark, [("2024-03-01", "R1", c, p, 1) for c, p in prices.items()], clinics=("c1",))
    got = {r.service_code: r.pct_increase for r in recommend.price_ending_top(ledger).collect()}
    assert got == {"A": Decimal("0.6"), "B": Decimal("13.8"), "C": Decimal("11.3"), "D": Decimal("0.5")}


def test_health_score_rounds_halves_up(spark):
    review = spark.range(40).select(
        F.lit("c1").alias("clinic_id"), (F.col("id") < 17).alias("flagged"), F.lit(1).alias("annual_uplift"),
        F.lit(dt.date(2025, 6, 30)).alias("hp"))
    cpi = spark.createDataFrame([(2024, Decimal("0.02"))], CPI)
    assert recommend.pricing_health_report(review, cpi).first().health_score == 58


def test_co_purchase_rate_rounds_halves_up(spark):
    """Twenty visits of A: nineteen with two services, one with three."""
    rows = [("c1", f"v{k}", s) for k in range(20) for s in ("A", "B", "C")[:3 if k == 0 else 2]]
    depth = demand.basket_depth(spark.createDataFrame(rows, "clinic_id string, visit_key string, service_code string"))
    assert {r.service_code: r.co_purchase_rate for r in depth.collect()}["A"] == Decimal("1.1")


def test_record_number_without_digits_joins_the_first_visit(spark):
    rows = [("2024-03-01", "RX", "A", "5.00", 1), ("2024-03-01", "R10", "B", "5.00", 1), ("2024-03-01", "R20", "C", "5.00", 1)]
    got = {r.service_code: r.visit_key for r in demand.reconstruct_visits(ledger_rows(spark, rows, clinics=("c1",))).collect()}
    assert got["A"] == got["B"] != got["C"]


def test_oversized_amount_is_rejected(spark):
    kinds = ("id long, clinic_id string, record_num string, service_type string, code string, description string, "
             "amount decimal(18,6), quantity decimal(18,6), service_date string, created_at timestamp")
    now = dt.datetime(2024, 1, 2)
    rows = [(k, "c1", str(k), "OV", "A", "x", Decimal(a), Decimal(1), "2024-01-01", now) for k, a in ((1, "10"), (2, "999999999"))]
    landed = spark.createDataFrame(rows, kinds)
    assert [r.id for r in standardize.std_transactions(landed).collect()] == [1]
    assert [(r.row_id, r.error_type) for r in standardize.reject_rows(landed, {}).collect()] == [(2, "exception")]


def test_no_results_before_implementation(spark):
    ledger = ledger_rows(spark, [("2024-01-07", "R1", "A", "5.00", 1)], clinics=("c1",))
    active = spark.createDataFrame(
        [("q", "c1", "A", dt.date(2024, 1, day), Decimal(1), Decimal(1), Decimal(6)) for day in (6, 10)],
        "queue_id string, clinic_id string, service_code string, implemented_on date, avg_daily_revenue decimal(18,2), "
        "avg_daily_volume decimal(18,2), new_price decimal(10,2)")
    assert [r.day.day for r in approvals.campaign_results(active, kpis.service_days(ledger)).orderBy("day").collect()] == [6, 7]


def test_every_campaign_has_all_baselines(spark):
    campaigns = spark.createDataFrame([("k", "quiet")], "campaign_id string, clinic_id string")
    none = spark.createDataFrame([], "clinic_id string, metric string, baseline_value decimal(18,2)")
    rows = health.campaign_baselines(campaigns, none).collect()
    assert len(rows) == 6 and {r.baseline_value for r in rows} == {Decimal(0)}


def test_staff_cost_sums_shifts(spark):
    day = dt.date(2024, 1, 2)
    rows = [("c1", "S1", day, Decimal("7.5"), Decimal(200)), ("c1", "S1", day, None, Decimal(50)), ("c1", "S2", day, Decimal(4), None)]
    shifts = spark.createDataFrame(rows, "clinic_id string, staff_id string, shift_date date, hours_worked decimal(5,2), cost decimal(10,2)")
    r = kpis.daily_staff_cost(shifts).first()
    assert (r.staff_cost, r.hours_worked, r.staff, r.shifts) == (Decimal(250), Decimal("11.5"), 2, 3)


def test_latest_type_comes_from_the_first_line_of_the_last_day(spark):
    rows = [("2024-01-01", "R1", "A", "5", 1), ("2024-02-01", "R2", "A", "5", 2), ("2024-02-01", "R3", "A", "-5", 1)]
    ledger = ledger_rows(spark, rows, clinics=("c1",)).withColumn("service_type", F.element_at(
        F.array(*map(F.lit, ("zz", "exam", "lab"))), F.col("id").cast("int")))
    r = kpis.service_usage_latest_type(ledger).first()
    assert (r.service_type, r.amount, r.units, r.lines) == ("exam", Decimal(5), Decimal(4), 3)


def test_trailing_baselines_take_the_days_before_approval(spark):
    decided = dt.datetime(2024, 4, 10, 12, tzinfo=dt.timezone.utc)
    decisions = spark.createDataFrame(
        [(q, "c1", s, "approved", decided, Decimal(9), Decimal(10)) for q, s in (("q1", "A"), ("q2", "B"))],
        "queue_id string, clinic_id string, service_code string, status string, decided_at timestamp, old_price decimal(10,2), "
        "suggested_price decimal(10,2)")
    queue = spark.createDataFrame([("q1", Decimal(45)), ("q2", Decimal(30))], "queue_id string, monthly_uplift decimal(18,2)")
    days = [("c1", "A", dt.date(2024, m, d), Decimal(r), Decimal(2), Decimal(5)) for m, d, r in ((1, 10, 99), (1, 11, 10), (4, 9, 11), (4, 10, 99))]
    daily = spark.createDataFrame(days, "clinic_id string, service_code string, day date, revenue decimal(18,2), units decimal(18,2), avg_price decimal(10,2)")
    got = {r.queue_id: r for r in approvals.approval_baselines_trailing(decisions, queue, daily).collect()}
    assert (got["q1"].avg_daily_revenue, got["q1"].avg_unit_price, got["q1"].expected_daily_uplift) == (Decimal("10.5"), 5, Decimal("1.5"))
    assert (got["q2"].avg_daily_revenue, got["q2"].avg_unit_price) == (0, 9)


def test_invoice_sizes_count_lines(spark):
    rows = [("2024-01-01", f"R{k}", "A", "5", 1) for k in range(5)] + [("2024-01-02", "R0", "A", "5", 1), ("2024-01-02", "R0", "B", "5", 1)]
    got = demand.shoppability_by_invoice(ledger_rows(spark, rows)).collect()
    assert len(got) == 2  # a row for A in each clinic; B is on one invoice only
    for r in got:  # four invoices of one line; the fifth has three, two of them A: (4 * 1 + 2 * 3) / 6
        assert (r.invoices, r.standalone_invoices, r.standalone_rate, r.label) == (5, 4, Decimal("0.8"), "shoppable")
        assert r.avg_invoice_size == Decimal("1.7")
