from decimal import Decimal

from ledger_sample import ledger_rows
from vetledger.operators import recommend


def test_price_ending_summary_worked_case(spark):
    rows = [
        ("2024-03-01", "R1", "A", "90.00", 2),
        ("2024-03-01", "R1", "B", "45.95", 1),
        ("2024-03-01", "R2", "C", "45.99", 1),
        ("2024-03-02", "R3", "D", "4.00", 1),
    ]
    out = {r["clinic_id"]: r for r in recommend.price_ending_summary(ledger_rows(spark, rows)).collect()}
    for c in ("c1", "c2"):
        assert out[c]["clean_lines"] == 4
        assert out[c]["eligible_lines"] == 1
        assert out[c]["total_gain"] == Decimal("1.98")


def test_unit_price_with_half_cent_is_eligible(spark):
    rows = [("2024-05-01", "R1", "A", "91.99", 2)]
    out = recommend.price_ending_summary(ledger_rows(spark, rows, clinics=("c1",))).first()
    assert out["eligible_lines"] == 1
    assert out["total_gain"] == Decimal("1.99")


def test_declined_null_and_fractional_lines_are_not_clean(spark):
    rows = [
        ("2024-05-01", "R1", "A", "50.00", 1, "Exam Declined"),
        ("2024-05-01", "R1", "B", "50.00", "0.5", "Exam"),
    ]
    out = recommend.price_ending_summary(ledger_rows(spark, rows, clinics=("c1",))).first()
    assert out["clean_lines"] == 0


def test_price_ending_campaign_suggests_next_99(spark):
    rows = [("2024-02-01", f"R{i}", "A", "40.00", 1) for i in range(10)]
    out = recommend.price_ending_campaign(ledger_rows(spark, rows, clinics=("c1",))).first()
    assert out["old_price"] == Decimal("40.00")
    assert out["suggested_price"] == Decimal("40.99")
    assert out["annual_uplift"] == Decimal("9.90")
    assert out["priority"] == 10
    assert out["volume_risk"] == "low"


def test_stale_price_review_keyword_halves_catch_up(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    cpi = spark.createDataFrame([(2022, Decimal("0.06")), (2023, Decimal("0.04")), (2024, Decimal("0.03"))],
                                "yr int, rate decimal(6,4)")
    last = spark.createDataFrame([
        ("c1", "A", "Surgery", Decimal("40.0000"), 100, 2022, 2024, dt.date(2024, 12, 31)),
        ("c1", "B", "Annual exam", Decimal("40.0000"), 100, 2022, 2024, dt.date(2024, 12, 31)),
    ], "clinic_id string, service_code string, description string, cur_price decimal(12,4), lines bigint, "
       "last_raise_year int, y int, hp date").withColumn("cur", F.col("cur_price"))
    out = {r["service_code"]: r for r in recommend.stale_price_review(last, cpi).collect()}
    # owed = 1.06 * 1.04 * 1.03 - 1 = 13.55%; 40 * 1.1355 = 45.42 -> 45.50, uplift 100 * 5.50
    assert out["A"]["price_new"] == Decimal("45.50") and out["A"]["annual_uplift"] == 550
    # keyword halves it: 40 * 1.06775 = 42.71 -> 42.50
    assert out["B"]["price_new"] == Decimal("42.50") and out["B"]["annual_uplift"] == 250
