"""The nightly run over several nights: the same night again, and later ones with changed exports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vetledger.plans.nightly import RESULTS, store_results
from vetledger.sources.store import Store


def tables(spark, out):
    store = Store(spark, out)
    return {r.name: sorted(map(repr, store.read(r.name).collect())) for r in RESULTS}


def changed_exports(spark, base, target, **changed):
    """The tables of ``base`` with some of them replaced."""
    os.makedirs(target)
    for name in os.listdir(base):
        if name.removesuffix(".parquet") not in changed:
            os.symlink(os.path.join(base, name), os.path.join(target, name))
    for name, df in changed.items():
        df.write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


@pytest.fixture(scope="module")
def nights(spark, data_dir, tmp_path_factory):
    """Stored tables after a night, after the same one again, and after a night of the next quarter."""
    work = tmp_path_factory.mktemp("nights")
    out, base = str(work / "stored"), os.path.join(data_dir, "odd")
    store_results(spark, base, out)
    first = tables(spark, out)
    again = store_results(spark, base, out).collect()
    second = tables(spark, out)
    pending = Store(spark, out).read("approval_queue").where("status = 'pending' and strategy = 'price_ending' and queue_id like '%2025-07-01'").orderBy("queue_id").first()
    actions = spark.read.parquet(os.path.join(base, "owner_actions.parquet"))
    approval = actions.limit(1).select(  # made up: the owner approves one of the new recommendations
        F.lit(10**9).cast("long").alias("seq"), F.lit(pending["clinic_id"]).alias("clinic_id"), F.lit("recommendation").alias("target_kind"),
        F.lit(pending["service_code"]).alias("service_code"), F.lit("99_pricing").alias("strategy"), F.lit("approve").alias("action"),
        F.lit("u1").alias("user_id"), F.lit(None).cast("string").alias("reason"), F.lit(None).cast("double").alias("nudge_pct"),
        F.lit(None).cast("decimal(10,2)").alias("new_price"), F.lit("q3-2025").alias("review_id"),
        F.lit(dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)).alias("acted_at"))
    later = changed_exports(spark, base, str(work / "later"), owner_actions=actions.unionByName(approval))
    store_results(spark, later, out, ("approval_queue", "price_reviews", "notifications", "campaign_snapshots"), as_of="2025-10-02")
    return {"first": first, "again": again, "second": second, "store": Store(spark, out), "approved": pending}


def test_the_same_night_again_changes_nothing(nights):
    for name in nights["first"]:
        assert nights["second"][name] == nights["first"][name], name
    assert [r["table_name"] for r in nights["again"] if r["changed_slices"]] == []
    assert sum(map(bool, nights["first"].values())) >= len(RESULTS) - 3


def test_a_new_quarter_gets_its_own_review_and_notices(nights):
    store = nights["store"]
    assert {r[0] for r in store.read("price_reviews").select("review_id").distinct().collect()} == {"q3-2025", "q4-2025"}
    ready = store.read("notifications").where("kind = 'review_ready'").groupBy("clinic_id").agg(F.collect_set("about").alias("about")).collect()
    assert ready and all(set(r["about"]) == {"q3-2025", "q4-2025"} for r in ready)


def test_decisions_on_stored_recommendations_are_kept(nights):
    queue = nights["store"].read("approval_queue")
    row = queue.where(F.col("queue_id") == nights["approved"]["queue_id"]).first()
    assert (row["status"], row["decided_by"]) == ("approved", "u1")
    assert queue.groupBy("queue_id").count().where("count > 1").isEmpty()


def test_campaigns_stay_open_and_get_a_snapshot_each_night(nights):
    store = nights["store"]
    assert store.read("campaigns").groupBy("clinic_id", "campaign_type").count().where("count > 1").isEmpty()
    days = store.read("campaign_snapshots").groupBy("campaign_id").agg(F.countDistinct("day").alias("days"))
    assert days.where("days = 2").count() == store.read("campaigns").where("campaign_id like '%2025-07-01'").count() > 0


def test_a_shorter_review_leaves_no_old_suggestions(spark):
    review = next(r for r in RESULTS if r.name == "price_reviews")
    kind = "clinic_id string, review_id string, position int"
    old = spark.createDataFrame([("c1", "q3-2025", 1), ("c1", "q3-2025", 2), ("c1", "q2-2025", 1), ("c2", "q3-2025", 1)], kind)

    class Stand:
        """A night of which only the review is known."""

        as_of, stored = "2025-07-01", property(lambda self: self)

        def read(self, name):
            return old

        def __call__(self, job):
            return spark.createDataFrame([("c1", "q3-2025", 1)], kind)

    out = review.content(Stand(), spark.createDataFrame([("c1",)], "clinic_id string"))
    assert sorted(map(tuple, out.collect())) == [("c1", "q2-2025", 1), ("c1", "q3-2025", 1), ("c2", "q3-2025", 1)]
