"""Worked cases of the reports for clinic owners, with several clinics in a region."""

import datetime as dt
from decimal import Decimal

from ledger_sample import ledger_rows

from vetledger.operators.owner_reports import clinic_benchmarks, revenue_share_statement


def benchmarks(spark, sales):
    """Benchmarks of clinics in made-up provinces, from (clinic, amount, quantity) of one service that costs 10."""
    ledger = None
    for clinic, amount, quantity in sales:
        rows = ledger_rows(spark, [("2025-01-05", "R1", "X", amount, quantity)], (clinic,))
        ledger = rows if ledger is None else ledger.unionByName(rows)
    clinics = sorted({c for c, *_ in sales})
    catalog = spark.createDataFrame([(c, "X", Decimal(10)) for c in clinics], "clinic_id string, code string, cost decimal(10,2)")
    provinces = {"a": "Alberta", "b": " ab ", "c": "AB", "d": "Yukon", "e": None, "f": "  "}
    setup = spark.createDataFrame([(c, provinces[c]) for c in clinics], "clinic_id string, province string")
    return {r["clinic_id"]: tuple(r)[2:] for r in clinic_benchmarks(ledger, catalog, setup).collect()}


def test_a_clinic_is_compared_with_the_mean_of_the_others(spark):
    # Margins: a 90, b 80, c 50, d 75, e and f 0 percent.
    got = benchmarks(spark, [("a", 100, 1), ("b", 50, 1), ("c", 20, 1), ("d", 40, 1), ("e", 10, 1), ("f", 10, 1)])
    d = lambda *texts: tuple(None if t is None else Decimal(t) for t in texts)
    assert got["a"] == (*d("100.00", "90.000"), 2, *d("65.000", "38.462", "41.000"))
    assert got["b"] == (*d("50.00", "80.000"), 2, *d("70.000", "14.286", "43.000"))
    assert got["d"] == (*d("40.00", "75.000"), 0, *d(None, None, "44.000"))
    assert got["e"] == (*d("10.00", "0.000"), 0, *d(None, None, "59.000"))  # no province, no region
    assert got["f"] == got["e"]


def test_own_lines_never_change_the_means_beside_them(spark):
    few = benchmarks(spark, [("a", 30, 1), ("b", 70, 3), ("c", 90, 7)])
    more = benchmarks(spark, [("a", 30, 1), ("a", 1, 2), ("b", 70, 3), ("c", 90, 7)])
    assert few["a"][1] != more["a"][1]
    assert (few["a"][3], few["a"][5]) == (more["a"][3], more["a"][5])


def test_a_single_clinic_has_nobody_to_compare_with(spark):
    assert benchmarks(spark, [("a", 100, 1)])["a"][2:] == (0, None, None, None)


def test_statement_counts_days_from_the_change(spark):
    ledger = ledger_rows(spark, [
        ("2025-02-10", "R1", "X", 900, 1),  # 90 days before the change: counts for the baseline
        ("2025-02-09", "R2", "X", 5000, 1),  # a day earlier: doesn't
        ("2025-05-11", "R3", "X", 40, 1), ("2025-06-30", "R4", "X", 7, 1), ("2025-07-01", "R5", "X", 1, 1)], ("c1",))
    at = lambda *day: dt.datetime(*day, tzinfo=dt.timezone.utc)
    state = spark.createDataFrame([
        ("c1", "recommendation", "implemented", "X", at(2025, 5, 11, 23)), ("c1", "recommendation", "implemented", "X", at(2025, 6, 2)),
        ("c1", "recommendation", "implemented", "never billed", at(2025, 6, 2)), ("c1", "recommendation", "implemented", "X", None),
        ("c1", "recommendation", "approved", "Y", at(2025, 1, 1)), ("c1", "recommendation", "implemented", "late", at(2025, 7, 1))],
        "clinic_id string, kind string, status string, service_code string, implemented_at timestamp")
    got = sorted(map(tuple, revenue_share_statement(state, ledger).collect()))
    # 10 a day for 21 days of May and 30 of June.
    assert got == [("c1", dt.date(2025, 5, 1), 1, Decimal("210.00"), Decimal("40.00"), Decimal("-170.00")),
                   ("c1", dt.date(2025, 6, 1), 2, Decimal("300.00"), Decimal("7.00"), Decimal("-293.00"))]
