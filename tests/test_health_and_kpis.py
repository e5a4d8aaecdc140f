import datetime as dt
from decimal import Decimal

from ledger_sample import ledger_rows
from vetledger.operators import health, kpis


def test_health_alert_thresholds(spark):
    snaps = spark.createDataFrame(
        [("c1", dt.date(2025, 6, d), Decimal(v), 0, 0, 0, Decimal(0), Decimal(0)) for d, v in ((1, 90), (2, 80), (3, 79))],
        "clinic_id string, day date, daily_revenue decimal(18,2), daily_visits bigint, unique_clients bigint, "
        "exam_count bigint, exam_revenue decimal(18,2), avg_visit_value decimal(18,2)")
    base = spark.createDataFrame([("k1", "daily_revenue", Decimal("100"), Decimal("-10"), "c1")],
                                 "campaign_id string, metric string, baseline_value decimal(18,2), "
                                 "alert_threshold decimal(6,2), clinic_id string")
    out = {r["day"].day: r["severity"] for r in health.health_alerts(snaps, base).collect()}
    assert out == {2: "warning", 3: "critical"}


def test_daily_kpis_zero_fill_inclusive_range(spark):
    ledger = ledger_rows(spark, [("2024-01-01", "R1", "A", "10.00", 1)], clinics=("c1",))
    empty_v = spark.createDataFrame([], "clinic_id string, visit_date date, client_id string")
    empty_x = spark.createDataFrame([], "clinic_id string, vaccine_date date")
    empty_a = spark.createDataFrame([], "clinic_id string, appointment_date date")
    out = sorted(kpis.daily_kpis(ledger, empty_v, empty_x, empty_a, "2024-01-01", "2024-01-03").collect(),
                 key=lambda r: r["day"])
    assert len(out) == 3
    assert out[0]["revenue"] == Decimal("10.00") and out[0]["paid_lines"] == 1
    assert all(r["revenue"] == 0 and r["paid_lines"] == 0 and r["revenue_per_visit"] == 0 for r in out[1:])


def test_monthly_baseline_fills_empty_months(spark):
    rows = [("2024-01-10", "R1", "A", "10.00", 1), ("2024-03-10", "R2", "A", "30.00", 1)]
    out = sorted(kpis.monthly_baseline(ledger_rows(spark, rows, clinics=("c1",))).collect(), key=lambda r: r["month_date"])
    assert [r["lines"] for r in out] == [1, 0, 1]
    assert out[1]["lines_per_day"] == 0
