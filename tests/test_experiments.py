import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledger_sample import ledger_rows
from vetledger.operators import experiments, kpis, stored_state

TESTS_DDL = ("id string, clinic_id string, service_code string, experiment_type string, old_price decimal(10,2), "
             "test_price decimal(10,2), start_date date, status string, baseline_revenue decimal(18,6), "
             "baseline_volume bigint, baseline_days int, decision string, decided_at timestamp, "
             "net_revenue_change decimal(18,6)")


def test_test_price_caps_at_ten_percent(spark):
    df = spark.createDataFrame([(Decimal("100.00"), 3.0), (Decimal("5.00"), 1.0)], "p decimal(10,2), n double")
    out = [r[0] for r in df.select(experiments.test_price(F.col("p"), F.col("n"))).collect()]
    assert out == [Decimal("103.99"), Decimal("5.99")]


@pytest.mark.parametrize("revenue,lines,expected,net", [
    ("1100.00", 20, "push", 100.0),
    ("1020.00", 17, "hold", 20.0),
    ("1020.00", 16, "revert", 20.0),
])
def test_measure_decisions(spark, revenue, lines, expected, net):
    # Ten sale days from the start; revenue and lines spread over them.
    per_day_rev = Decimal(revenue) / lines
    rows = []
    for i in range(lines):
        day = dt.date(2025, 6, 1) + dt.timedelta(days=i % 10)
        rows.append((day.isoformat(), f"R{i}", "A", str(per_day_rev), 1))
    days = kpis.service_days(ledger_rows(spark, rows, clinics=("c1",)))
    tests = spark.createDataFrame([("t1", "c1", "A", "nudge", Decimal("10"), Decimal("11"), dt.date(2025, 6, 1),
                                    "running", Decimal("1000"), 20, 10, None, None, None)], TESTS_DDL)
    monthly = spark.createDataFrame([], "clinic_id string, month_date date, lines_per_day decimal(10,1)")
    season = spark.createDataFrame([], "clinic_id string, service_code string, peak_month int, low_month int, "
                                       "volatility decimal(10,3)")
    out = experiments.measure_experiments(tests, days, monthly, season, "2025-07-01").first()
    assert out["outcome"] == expected
    assert out["net_change"] == pytest.approx(net)
    assert out["new_status"] == ("pushed" if expected == "push" else "concluded")


def test_running_tests_and_quota_refuse_requests(spark):
    tests = spark.createDataFrame([("t1", "c1", "A", "nudge", Decimal("10"), Decimal("11"), dt.date(2025, 6, 1),
                                    "running", Decimal("1"), 1, 1, None, None, None)], TESTS_DDL)
    prices = spark.createDataFrame([("c1", c, Decimal("50.00")) for c in "ABC"],
                                   "clinic_id string, service_code string, current_price decimal(10,2)")
    reqs = spark.createDataFrame([(1, "c1", "A", None), (2, "c1", "B", None), (3, "c1", "B", 2.0),
                                  (4, "c1", "C", None), (5, "c1", "Z", None)],
                                 "seq long, clinic_id string, service_code string, nudge_pct double")
    adjusted = spark.createDataFrame([], "clinic_id string, service_code string, adjusted_label string, "
                                         "confidence string, measured_days int, change_date date")
    days = kpis.service_days(ledger_rows(spark, [("2025-06-10", "R1", "B", "50.00", 1)], clinics=("c1",)))
    out = {r["seq"]: r for r in experiments.plan_experiments(
        reqs, prices, adjusted, days, tests, "2025-07-01", max_running=2).collect()}
    assert out[1]["reject_reason"] == "already_running"
    assert out[2]["reject_reason"] is None and out[2]["test_price"] == Decimal("50.99")
    assert out[2]["baseline_volume"] == 1
    assert out[3]["reject_reason"] == "already_running"
    assert out[4]["reject_reason"] == "limit"
    assert out[5]["reject_reason"] == "unknown_service"


STATE_DDL = "id long, kind string, clinic_id string, service_code string, implemented_at timestamp"


@pytest.fixture(scope="module")
def engine(spark):
    """Made-up services A to D of one clinic: A was repriced lately, B runs a test, C ran one that the owner's change ended, D is free."""
    at = lambda month, day: dt.datetime(2025, month, day, tzinfo=dt.timezone.utc)
    tests = spark.createDataFrame([
        ("tB", "c1", "B", "nudge", Decimal("10"), Decimal("11"), dt.date(2025, 6, 28), "running", Decimal("1"), 1, 1, None, None, None),
        ("tC", "c1", "C", "nudge", Decimal("10"), Decimal("11"), dt.date(2025, 4, 1), "running", Decimal("1"), 1, 1, None, None, None)], TESTS_DDL)
    state = spark.createDataFrame([(1, "recommendation", "c1", "A", at(6, 20)), (2, "recommendation", "c1", "C", at(5, 1))], STATE_DDL)
    k = "clinic_id string, service_code string, "
    prices = spark.createDataFrame(
        [("c1", c, c, Decimal("50.00"), dt.date(2024, 1, 1), Decimal(revenue), Decimal("100")) for c, revenue in zip("ABCD", (9000, 8000, 7000, 6000))],
        k + "service_name string, current_price decimal(10,2), price_set_date date, annual_revenue decimal(18,0), annual_volume decimal(10,1)")
    inflation = spark.createDataFrame([("c1", c, Decimal("60.00")) for c in "ABCD"], k + "suggested_price decimal(10,2)")
    adjusted = spark.createDataFrame([], k + "adjusted_label string, confidence string, measured_days int, change_date date")
    metrics = spark.createDataFrame([], k + "rev_trend_90 double, peak_month int, low_month int, volatility double, downstream_multiplier double")
    blocks = stored_state.test_blocks(state, tests, "2025-07-01")
    evaluated = experiments.evaluate_services(prices, inflation, adjusted, metrics, "2025-07-01", blocks)
    return {"tests": tests, "blocks": blocks, "evaluated": evaluated, "adjusted": adjusted, "prices": prices}


def test_evaluation_names_cooldowns_and_live_tests(engine):
    rows = {r["service_code"]: r for r in engine["evaluated"].collect()}
    assert {c: r["blocked_by"] for c, r in rows.items()} == {"A": "cooldown", "B": "already_running", "C": None, "D": None}
    assert rows["A"]["cooldown_until"] == dt.date(2025, 7, 20)
    assert {r["action"] for r in rows.values()} == {"test"}
    summary = experiments.evaluation_summary(engine["evaluated"], "2025-07-01").first()
    assert (summary["in_cooldown"], summary["in_test"], summary["n_test"]) == (1, 1, 4)


@pytest.mark.parametrize("most, started", [(2, ["C"]), (5, ["C", "D"])])
def test_refused_services_take_no_slot(spark, engine, most, started):
    setup = spark.createDataFrame([("c1", "active", most, 5), ("c2", None, 20, 5)],
                                  "clinic_id string, engine_status string, max_concurrent int, max_new_per_week int")
    monthly = spark.createDataFrame([], "clinic_id string, month_date date, lines_per_day decimal(10,1)")
    season = spark.createDataFrame([], "clinic_id string, service_code string, peak_month int, low_month int, volatility decimal(10,3)")
    days = kpis.service_days(ledger_rows(spark, [("2025-06-10", "R1", "B", "50.00", 1)], clinics=("c1",)))
    events = experiments.experiment_cycle(setup, engine["tests"], engine["evaluated"], days, monthly, season, engine["adjusted"], engine["prices"],
                                          "2025-07-01", blocks=engine["blocks"]).collect()
    assert sorted(r["service_code"] for r in events if r["event"] == "started") == started
    assert [r["experiment_id"] for r in events if r["event"] == "overridden"] == ["tC"]
    assert [r["experiment_id"] for r in events if r["event"] == "measured"] == ["tB"]
