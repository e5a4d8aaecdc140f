"""Commits over several tables: all or nothing, and only slices that changed are written."""

import datetime as dt

import pytest

from vetledger.sources.store import Store, by_key, by_month


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_failed_run_changes_nothing(spark, tmp_path):
    path = str(tmp_path)
    with Store(spark, path).commit() as c:
        c.write("a", spark.createDataFrame([(1, "x")], "k long, v string"), by_key("k"))
        c.mark(spark.createDataFrame([("c1", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))], "clinic_id string, mark timestamp"))
    with pytest.raises(RuntimeError), Store(spark, path).commit() as c:
        c.write("a", spark.createDataFrame([(2, "y")], "k long, v string"), by_key("k"))
        assert rows(c.read("a")) == [(2, "y")]
        c.mark(spark.createDataFrame([("c1", dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc))], "clinic_id string, mark timestamp"))
        raise RuntimeError("stopped between two writes")
    store = Store(spark, path)
    assert rows(store.read("a")) == [(1, "x")] and store.read("b") is None
    assert store.marks().selectExpr("cast(mark as date)").first()[0] == dt.date(2025, 1, 1)
    assert store.superseded() == []


def test_merges_write_only_changed_slices(spark, tmp_path):
    kind = "clinic_id string, code string, day date, price int"
    old = [("c", f"s{k}", dt.date(2024, k % 12 + 1, 1), k) for k in range(48)]
    store = Store(spark, str(tmp_path))
    with store.commit() as c:
        assert c.write("t", spark.createDataFrame(old, kind), by_month("day")) == 48
    changed = [("c", "s2", dt.date(2024, 3, 1), 99), ("c", "new", dt.date(2024, 3, 9), 1), ("c", "s5", dt.date(2024, 6, 1), 5)]
    with store.commit() as c:
        c.merge("t", spark.createDataFrame(changed, kind), ("clinic_id", "code"), by_month("day"))
        assert c.written["t"] == ["2024-03"]  # the row of June is as before
    want = {r[1]: r for r in old} | {r[1]: r for r in changed}
    assert rows(Store(spark, str(tmp_path)).read("t")) == sorted(want.values())
    assert [p.rsplit("slice=", 1)[1] for p in store.superseded()] == ["2024-03"]


def test_slices_can_become_empty_and_columns_can_change(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit() as c:
        c.write("t", spark.createDataFrame([(1, None), (2, 5)], "k int, v int"), by_key("k"))
    with store.commit() as c:
        c.write("t", spark.createDataFrame([(2, 5, "more")], "k int, v int, w string"), by_key("k"))
    assert rows(store.read("t")) == [(2, 5, "more")]
    with store.commit() as c:
        c.write("t", store.read("t").limit(0), by_key("k"))
    assert store.read("t").columns == ["k", "v", "w"] and store.read("t").isEmpty()


def test_of_two_runs_at_once_one_fails(spark, tmp_path):
    first, second = Store(spark, str(tmp_path)), Store(spark, str(tmp_path))
    with first.commit() as c:
        c.write("t", spark.range(3), by_key("id"))
    with pytest.raises(Exception, match="(?i)exist"), second.commit() as c:
        c.write("t", spark.range(5), by_key("id"))
    assert Store(spark, str(tmp_path)).read("t").count() == 3
