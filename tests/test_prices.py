from decimal import Decimal

from ledger_sample import ledger_rows
from vetledger.operators import demand, prices


def _history(spark, rows):
    counts = prices.price_month_counts(ledger_rows(spark, rows))
    return prices.price_history(prices.monthly_mode_price(counts))


def test_mode_tie_takes_higher_price(spark):
    rows = [("2024-01-05", "R1", "A", "10.00", 1), ("2024-01-06", "R2", "A", "10.00", 1),
            ("2024-01-07", "R3", "A", "12.00", 1), ("2024-01-08", "R4", "A", "12.00", 1)]
    out = prices.monthly_mode_price(prices.price_month_counts(ledger_rows(spark, rows))).collect()
    assert {r["mode_price"] for r in out} == {Decimal("12.00")}
    assert all(r["freq"] == 2 and r["lines"] == 4 for r in out)


def test_missing_month_does_not_break_a_run(spark):
    rows = [(f"2024-01-0{i}", f"R{i}", "A", "10.00", 1) for i in range(1, 4)]
    rows += [(f"2024-03-0{i}", f"R{i + 10}", "A", "10.00", 1) for i in range(1, 4)]
    out = _history(spark, rows).where("clinic_id = 'c1'").collect()
    assert len(out) == 1
    r = out[0]
    assert str(r["first_seen"]) == "2024-01-01" and str(r["last_seen"]) == "2024-03-31"
    assert r["transaction_count"] == 6 and r["is_current"]


def test_short_middle_run_is_dropped_without_merging(spark):
    rows = [(f"2024-01-0{i}", f"R{i}", "A", "10.00", 1) for i in range(1, 4)]
    rows += [(f"2024-02-0{i}", f"R{i + 10}", "A", "12.00", 1) for i in range(1, 3)]
    rows += [(f"2024-03-0{i}", f"R{i + 20}", "A", "10.00", 1) for i in range(1, 4)]
    hist = _history(spark, rows)
    out = sorted(hist.where("clinic_id = 'c1'").collect(), key=lambda r: r["first_seen"])
    assert [r["price"] for r in out] == [Decimal("10.00"), Decimal("10.00")]
    assert [r["is_current"] for r in out] == [False, True]
    assert demand.price_change_events(hist).count() == 0


def test_peer_median_leaves_the_row_out(spark):
    pl = spark.createDataFrame(
        [("c1", c, "lab", Decimal(p)) for c, p in (("A", "10"), ("B", "20"), ("C", "30"), ("D", "40"))],
        "clinic_id string, service_code string, category string, current_price decimal(10,2)")
    out = {r["service_code"]: r for r in demand.peer_price_gap(pl).collect()}
    assert [float(out[c]["peer_median"]) for c in "ABCD"] == [30, 30, 20, 20]
    assert [float(out[c]["gap_pct"]) for c in "ABCD"] == [-66.7, -33.3, 50.0, 100.0]


def test_cpi_factor_is_product_to_latest_year(spark):
    cpi = spark.createDataFrame([(2023, Decimal("0.0400")), (2024, Decimal("0.0300"))], "yr int, rate decimal(6,4)")
    out = {r["yr"]: r["factor"] for r in prices.cpi_factors_table(cpi).collect()}
    assert out == {2023: Decimal("1.071200"), 2024: Decimal("1.030000")}
