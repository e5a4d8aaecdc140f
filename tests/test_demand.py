from ledger_sample import ledger_rows
from vetledger.operators import demand


def test_visits_split_on_record_number_jumps(spark):
    rows = [("2024-01-01", t, "A", "10.00", 1) for t in ("R100", "R101", "R104", "R108", "R108")]
    v = demand.reconstruct_visits(ledger_rows(spark, rows, clinics=("c1",))).collect()
    sizes = {}
    for r in v:
        sizes[r["visit_key"]] = sizes.get(r["visit_key"], 0) + 1
    assert sizes == {"2024-01-01_v0": 3, "2024-01-01_v1": 2}


def test_visits_go_on_across_ranges_of_numbers(spark):
    """Every line of a day against a plain walk over its sorted record numbers."""
    numbers = [4090, 4094, 4095, 4096, 4096, 4099, 4103, 8191, 8194, 8198, 20000, 20003, 10 ** 15]
    rows = [("2024-01-01", t, t, "10.00", 1) for t in (*(f"R{n}" for n in numbers), "none")]
    got = {r["service_code"]: r["visit_key"] for r in demand.reconstruct_visits(ledger_rows(spark, rows, clinics=("c1",))).collect()}
    visit, want = 0, {"none": "2024-01-01_v0"}
    for before, n in zip([numbers[0], *numbers], numbers):
        visit += n - before > 3
        want[f"R{n}"] = f"2024-01-01_v{visit}"
    assert got == want


def test_visits_are_found_without_walking_through_a_days_numbers_for_each_line(spark):
    """A line costs the same on a busy day: nothing lists the numbers of a range, whatever the gap between visits."""
    numbers = [*range(0, 300, 7), 62, 63, 64, 127, 128, 400, 470, 600]
    lines = ledger_rows(spark, [("2024-01-01", f"R{n}", f"R{n}", "10.00", 1) for n in numbers], clinics=("c1",))
    for gap in (0, 3, 6, 63, 64, 100):
        visits = demand.reconstruct_visits(lines, gap)
        plan = visits._jdf.queryExecution().optimizedPlan().toString()
        assert "collect_list" not in plan and "lambda" not in plan
        got = {r["service_code"]: r["visit_key"] for r in visits.collect()}
        order, visit, want = sorted(set(numbers)), 0, {}
        for before, n in zip([order[0], *order], order):
            visit += n != before and n - before > gap
            want[f"R{n}"] = f"2024-01-01_v{visit}"
        assert got == want


def test_pairs_count_line_pairs_and_depth_counts_services(spark):
    rows = [("2024-01-01", "R1", "A", "10.00", 1), ("2024-01-01", "R1", "A", "10.00", 1),
            ("2024-01-01", "R2", "B", "10.00", 1)]
    v = demand.reconstruct_visits(ledger_rows(spark, rows))
    pairs = demand.co_purchase_pairs(v).collect()
    assert {(r["clinic_id"], r["service_a"], r["service_b"], r["pair_count"]) for r in pairs} == {
        ("c1", "A", "B", 2), ("c2", "A", "B", 2)}
    depth = {(r["clinic_id"], r["service_code"]): float(r["avg_items"]) for r in demand.basket_depth(v).collect()}
    assert depth[("c1", "A")] == 2.0
    top = {(r["clinic_id"], r["service_code"]): r["top_partners"] for r in demand.top_co_purchased(
        demand.co_purchase_pairs(v)).collect()}
    assert top[("c2", "B")] == "A"


def test_shoppability_needs_five_visits(spark):
    rows = [(f"2024-01-0{d}", "R1", "A", "10.00", 1) for d in range(1, 6)]
    out = demand.shoppability(demand.reconstruct_visits(ledger_rows(spark, rows, clinics=("c1",)))).first()
    assert out["visits"] == 5 and out["standalone_visits"] == 5 and out["label"] == "shoppable"


def test_pairs_and_depth_come_from_baskets_without_a_join(spark):
    v = spark.createDataFrame([("c", "v1", "A"), ("c", "v1", "A"), ("c", "v1", "B"), ("c", None, "A"), ("c", None, "B")],
                              "clinic_id string, visit_key string, service_code string")
    pairs = demand.co_purchase_pairs(v)
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [("c", "A", "B", 2, 1)]


def test_baskets_deal_out_the_lines_once(spark):
    lines = ledger_rows(spark, [("2024-01-01", "R1", "A", "10.00", 1), ("2024-01-01", "R2", "A", "10.00", 1), ("2024-01-01", "R9", "B", "10.00", 1)],
                        clinics=("c1",))
    visits = demand.number_visits(lines)
    baskets = demand.visit_baskets(visits, ("visit", "txn_date"))
    exchanges = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert exchanges(baskets) == exchanges(visits) + 1
    assert sorted([tuple(s) for s in r["services"]] for r in baskets.collect()) == [[("A", 2)], [("B", 1)]]


def test_record_numbers_are_the_digits_of_any_name(spark):
    """Names made up for the test."""
    names = {"R123": 123, "123": 123, "R-5": 5, "R12 34": 1234, "R 7 ": 7, "R1.5": 15, "RX9a1": 91, "R007": 7, "none": None, "R": None, "R" + "9" * 19: None}
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r["name"]: r["n"] for r in rows.select("name", demand.record_number("name").alias("n")).collect()} == names
