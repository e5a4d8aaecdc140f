"""Campaigns of recommendations and the clinic health monitoring around them.

Health metrics are computed once per clinic and day from daily aggregates;
campaigns only join to those small per-clinic tables.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import as_date, js_round, utc_midnight
from ..functions.lookups import EXAM_MARKERS
from .kpis import clinic_horizon

METRICS = ("daily_revenue", "daily_visits", "exam_count", "exam_revenue", "avg_visit_value", "unique_clients")
DEFAULT_THRESHOLD = -10.0


def _is_exam():
    return reduce(lambda a, b: a | b, [F.col("description").contains(m) for m in EXAM_MARKERS])


def _threshold(c="alert_threshold"):
    t = F.col(c).cast("decimal(10,2)")
    return F.when(t.isNull() | (t == 0), F.lit(DEFAULT_THRESHOLD).cast("decimal(10,2)")).otherwise(t)


def activate_campaigns(queue: DataFrame, as_of="2025-07-01"):
    """One active campaign per clinic and strategy; returns ``(campaigns, items)``."""
    day = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    cid = F.concat_ws(":", "clinic_id", "strategy", F.lit(day.isoformat()))
    q = queue.withColumn("campaign_id", cid)
    campaigns = q.groupBy("campaign_id", "clinic_id", F.col("strategy").alias("campaign_type")).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("annual_uplift").cast("decimal(18,2)").alias("total_potential"),
    ).select("campaign_id", "clinic_id", "campaign_type", "item_count", "total_potential",
             F.lit("active").alias("status"), utc_midnight(day).alias("activated_at"))
    items = q.select(
        "campaign_id", "clinic_id", F.col("service_code").alias("treatment_code"), "old_price", "suggested_price",
        F.lit("pending").alias("status"), F.col("annual_uplift").cast("decimal(18,2)").alias("potential_uplift"),
    )
    return campaigns, items


def campaign_progress(campaigns: DataFrame, items: DataFrame, price_list: DataFrame, actions: DataFrame):
    """Item statuses from live prices and owner actions; returns ``(per_campaign, items)``."""
    live = price_list.select("clinic_id", F.col("service_code").alias("treatment_code"),
                             F.col("current_price").alias("live_price"))
    ci = actions.where(F.col("target_kind") == "campaign_item").groupBy(
        "clinic_id", F.col("service_code").alias("treatment_code")).agg(
        F.max((F.col("action") == "implement").cast("int")).alias("by_hand"),
        F.max((F.col("action") == "skip").cast("int")).alias("skipped"))
    active = campaigns.where(F.col("status") == "active").select("campaign_id")
    it = items.join(active, "campaign_id", "left_semi").join(live, ["clinic_id", "treatment_code"], "left") \
        .join(ci, ["clinic_id", "treatment_code"], "left")
    matched = F.coalesce(F.abs(F.col("live_price") - F.col("suggested_price")) < 0.01, F.lit(False))
    status = (F.when(matched | (F.coalesce("by_hand", F.lit(0)) == 1), "implemented")
              .when(F.coalesce("skipped", F.lit(0)) == 1, "skipped").otherwise("pending"))
    it = it.withColumn("status", status).withColumn(
        "captured_uplift", F.when(F.col("status") == "implemented", F.col("potential_uplift")).otherwise(0))
    per = it.groupBy("campaign_id").agg(
        F.count_if(F.col("status") == "implemented").alias("implemented"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.sum("captured_uplift").cast("decimal(18,2)").alias("captured_uplift"),
    ).join(campaigns.select("campaign_id", "total_potential"), "campaign_id")
    per = per.select(
        "campaign_id", "implemented", "skipped", "pending", "captured_uplift",
        F.when(F.col("total_potential") != 0, F.round(F.col("captured_uplift") / F.col("total_potential") * 100, 1))
        .cast("decimal(10,1)").alias("capture_pct"),
    )
    return per, it.drop("live_price", "by_hand", "skipped")


def _daily_health(ledger: DataFrame, visits: DataFrame, start) -> tuple[DataFrame, DataFrame, DataFrame]:
    s = as_date(start)
    rev = ledger.where((F.col("txn_date") >= s) & (F.col("amount") > 0)).groupBy(
        "clinic_id", F.col("txn_date").alias("day")).agg(F.sum("amount").alias("revenue"))
    exam = ledger.where((F.col("txn_date") >= s) & _is_exam()).groupBy(
        "clinic_id", F.col("txn_date").alias("day")).agg(
        F.count(F.lit(1)).alias("exam_count"), F.sum("amount").alias("exam_revenue"))
    vis = visits.where(F.col("visit_date") >= s).groupBy("clinic_id", F.col("visit_date").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("client_id").alias("clients"))
    return rev, exam, vis


def clinic_health_baselines(ledger: DataFrame, visits: DataFrame, as_of="2025-07-01", days: int = 90) -> DataFrame:
    """The six health metrics per clinic over the ``days`` before ``as_of``."""
    start = F.date_sub(as_date(as_of), days)
    rev, exam, vis = _daily_health(ledger, visits, start)
    r = rev.where(F.col("revenue") > 0).groupBy("clinic_id").agg(
        F.sum("revenue").alias("rev_total"), F.count(F.lit(1)).alias("rev_days"))
    e = exam.groupBy("clinic_id").agg(F.sum("exam_count").alias("ex_n"), F.sum("exam_revenue").alias("ex_rev"),
                                      F.count(F.lit(1)).alias("ex_days"))
    v = vis.groupBy("clinic_id").agg(F.sum("visits").alias("v_total"), F.sum("clients").alias("c_total"),
                                     F.count(F.lit(1)).alias("v_days"))
    j = r.join(e, "clinic_id", "full_outer").join(v, "clinic_id", "full_outer")

    def ratio(a, b):
        den = F.col(b).cast("decimal(24,2)")
        return F.when(F.coalesce(den, F.lit(0)) > 0, F.col(a).cast("decimal(24,2)") / den).otherwise(F.lit(0))

    vals = {
        "daily_revenue": ratio("rev_total", "rev_days"),
        "daily_visits": ratio("v_total", "v_days"),
        "exam_count": ratio("ex_n", "ex_days"),
        "exam_revenue": ratio("ex_rev", "ex_days"),
        "avg_visit_value": ratio("rev_total", "v_total"),
        "unique_clients": ratio("c_total", "v_days"),
    }
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), js_round(vals[m], 2).alias("v")) for m in METRICS]))
    return j.select("clinic_id", rows.alias("r")).select("clinic_id", "r.metric", F.col("r.v").alias("baseline_value"))


def campaign_baselines(campaigns: DataFrame, clinic_baselines: DataFrame) -> DataFrame:
    """A row for every campaign and metric; 0 for clinics without recent data."""
    wanted = campaigns.select("campaign_id", "clinic_id", F.explode(F.array(*map(F.lit, METRICS))).alias("metric"))
    return wanted.join(clinic_baselines, ["clinic_id", "metric"], "left").select(
        "campaign_id", "metric", F.coalesce("baseline_value", F.lit(0)).cast("decimal(18,2)").alias("baseline_value"),
        F.lit(DEFAULT_THRESHOLD).cast("decimal(6,2)").alias("alert_threshold"), "clinic_id")


def health_snapshots(ledger: DataFrame, visits: DataFrame, as_of="2025-07-01", days: int = 30) -> DataFrame:
    """The six metrics for every clinic and every day of ``[as_of - days, as_of)``."""
    asof = as_date(as_of)
    start = F.date_sub(asof, days)
    rev, exam, vis = _daily_health(ledger, visits, start)
    clinics = ledger.select("clinic_id").unionByName(visits.select("clinic_id")).distinct()
    spine = clinics.select("clinic_id", F.explode(F.sequence(start, F.date_sub(asof, 1))).alias("day"))
    j = spine.join(rev, ["clinic_id", "day"], "left").join(exam, ["clinic_id", "day"], "left") \
        .join(vis, ["clinic_id", "day"], "left")
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)")
    nv = F.coalesce("visits", F.lit(0))
    return j.select(
        "clinic_id", "day", revenue.alias("daily_revenue"),
        nv.cast("bigint").alias("daily_visits"),
        F.coalesce("clients", F.lit(0)).cast("bigint").alias("unique_clients"),
        F.coalesce("exam_count", F.lit(0)).cast("bigint").alias("exam_count"),
        F.coalesce("exam_revenue", F.lit(0)).cast("decimal(18,2)").alias("exam_revenue"),
        F.when(nv > 0, js_round(revenue / nv.cast("decimal(20,0)"), 2)).otherwise(0).cast("decimal(18,2)")
        .alias("avg_visit_value"),
    )


def snapshot_values(snapshots: DataFrame) -> DataFrame:
    """Snapshots as (clinic, day, metric, value) rows."""
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(18,2)").alias("value"))
                               for m in METRICS]))
    return snapshots.select("clinic_id", "day", rows.alias("r")).select("clinic_id", "day", "r.metric", "r.value")


def health_alerts(snapshots: DataFrame, baselines: DataFrame) -> DataFrame:
    vals = snapshot_values(snapshots)
    b = baselines.where(F.col("baseline_value") > 0)
    j = vals.join(b, ["clinic_id", "metric"])
    base = F.col("baseline_value").cast("decimal(18,2)")
    chg = (F.col("value") - base) * 100 / base
    th = _threshold()
    j = j.withColumn("chg", chg).withColumn("th", th).where(F.col("chg") < F.col("th"))
    return j.select(
        "campaign_id", "day", "metric", F.col("value").alias("actual"),
        F.col("baseline_value").cast("decimal(18,2)").alias("baseline"),
        F.round("chg", 1).cast("decimal(10,1)").alias("change_pct"),
        F.when(F.col("chg") < 2 * F.col("th"), "critical").otherwise("warning").alias("severity"),
        "clinic_id",
    )


def item_baselines(items: DataFrame, service_days: DataFrame, as_of="2025-07-01", days: int = 90) -> DataFrame:
    """Once per implemented item: daily lines and revenue over days with lines, and mean price."""
    impl = items.where(F.col("status") == "implemented")
    start = F.date_sub(as_date(as_of), days)
    per = service_days.where(F.col("txn_date") >= start).groupBy("clinic_id", F.col("service_code").alias("treatment_code")).agg(
        F.sum("lines").alias("lines"), F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("days"))
    j = impl.join(per, ["clinic_id", "treatment_code"], "left")
    has = F.coalesce(F.col("days"), F.lit(0)) > 0
    return j.select(
        "campaign_id", F.col("treatment_code").alias("service_code"),
        F.when(has, js_round(F.col("lines").cast("decimal(20,0)") / F.col("days"), 2)).otherwise(0).cast("decimal(12,2)")
        .alias("daily_lines"),
        F.when(has, js_round(F.col("amount") / F.col("days"), 2)).otherwise(0).cast("decimal(18,2)")
        .alias("daily_revenue"),
        F.when(has, js_round(F.col("amount") / F.col("lines"), 2))
        .otherwise(js_round(F.col("old_price"), 2)).cast("decimal(12,2)").alias("avg_price"),
        "clinic_id",
    )


def item_alerts(baselines: DataFrame, service_days: DataFrame, warn: float = -10.0, critical: float = -30.0) -> DataFrame:
    """An implemented item's lines and revenue on the clinic's latest ledger day against its baseline."""
    h = clinic_horizon(service_days)
    b = baselines.join(h, "clinic_id")
    day = service_days.join(h, "clinic_id").where(F.col("txn_date") == F.col("h")).select(
        "clinic_id", "service_code", F.col("lines").alias("n"), F.col("amount").alias("amt"))
    j = b.join(day, ["clinic_id", "service_code"], "left")
    rows = F.explode(F.array(
        F.struct(F.lit("lines").alias("metric"), F.coalesce("n", F.lit(0)).cast("decimal(18,2)").alias("actual"),
                 F.col("daily_lines").cast("decimal(18,2)").alias("baseline")),
        F.struct(F.lit("revenue").alias("metric"), F.coalesce("amt", F.lit(0)).cast("decimal(18,2)").alias("actual"),
                 F.col("daily_revenue").cast("decimal(18,2)").alias("baseline")),
    ))
    m = j.select("campaign_id", "service_code", "clinic_id", F.col("h").alias("day"), rows.alias("r")).select(
        "campaign_id", "service_code", "clinic_id", "day", "r.*").where(F.col("baseline") > 0)
    chg = (F.col("actual") - F.col("baseline")) * 100 / F.col("baseline")
    m = m.withColumn("chg", chg).where(F.col("chg") < warn)
    return m.select(
        "campaign_id", "service_code", "metric", "day",
        F.col("actual").cast("decimal(18,2)").alias("actual"), F.col("baseline").cast("decimal(18,2)").alias("baseline"),
        F.round("chg", 1).cast("decimal(10,1)").alias("change_pct"),
        F.when(F.col("chg") < critical, "critical").otherwise("warning").alias("severity"),
        "clinic_id",
    )


def _newest_insights(clinic_alerts: DataFrame, item_alerts_df: DataFrame, read: DataFrame | None, keep: int) -> DataFrame:
    a = clinic_alerts.select(
        "clinic_id", F.concat_ws(":", "campaign_id", "metric", F.date_format("day", "yyyy-MM-dd")).alias("insight_id"),
        "day", "metric", "severity", "change_pct")
    b = item_alerts_df.select(
        "clinic_id",
        F.concat_ws(":", "campaign_id", "metric", F.date_format("day", "yyyy-MM-dd"), "service_code").alias("insight_id"),
        "day", "metric", "severity", "change_pct")
    u = a.unionByName(b)
    if read is not None:
        u = u.join(read.select("clinic_id", "insight_id").distinct(), ["clinic_id", "insight_id"], "left_anti")
    w = Window.partitionBy("clinic_id").orderBy(F.col("day").desc(), "insight_id")
    return u.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= keep).select(
        "clinic_id", "insight_id", F.col("rank").cast("int").alias("rank"), "metric", "day",
        F.lit("down").alias("direction"), "severity", "change_pct")


def alert_insights(clinic_alerts: DataFrame, item_alerts_df: DataFrame, keep: int = 50) -> DataFrame:
    """The newest ``keep`` alerts of each clinic, as inbox entries."""
    return _newest_insights(clinic_alerts, item_alerts_df, None, keep).drop("day")


def unread_alert_insights(clinic_alerts: DataFrame, item_alerts_df: DataFrame, read: DataFrame, keep: int = 50) -> DataFrame:
    """As alert_insights, without the entries that ``read (clinic_id, insight_id)`` names; older ones move up."""
    return _newest_insights(clinic_alerts, item_alerts_df, read, keep)


def campaign_feeds(campaigns: DataFrame, items: DataFrame, clinic_alerts: DataFrame, alerts_per_campaign: int = 10):
    """Screens of the campaign page as one table of ranked entries.

    ``feed`` is ``campaign`` (ranked by recency per clinic and type, the newest
    active one marked), ``item`` (ranked by potential within its campaign) or
    ``alert`` (the newest open alerts of each active campaign).
    """
    wc = Window.partitionBy("clinic_id", "campaign_type").orderBy(F.col("activated_at").desc(), "campaign_id")
    wa = Window.partitionBy("clinic_id", "campaign_type", (F.col("status") == "active").alias("a")).orderBy(
        F.col("activated_at").desc(), "campaign_id")
    c = campaigns.withColumn("rank", F.row_number().over(wc)).withColumn(
        "flag", (F.col("status") == "active") & (F.row_number().over(wa) == 1))
    feed_c = c.select(F.lit("campaign").alias("feed"), "clinic_id", "campaign_id", "rank",
                      F.col("campaign_type").alias("entry"), F.col("total_potential").cast("double").alias("value"),
                      F.when(F.col("flag"), "newest_active").otherwise(F.col("status")).alias("note"))
    wi = Window.partitionBy("campaign_id").orderBy(F.col("potential_uplift").desc(), "treatment_code")
    feed_i = items.select(F.lit("item").alias("feed"), "clinic_id", "campaign_id",
                          F.row_number().over(wi).alias("rank"), F.col("treatment_code").alias("entry"),
                          F.col("potential_uplift").cast("double").alias("value"), F.col("status").alias("note"))
    act = campaigns.where(F.col("status") == "active").select("campaign_id")
    al = clinic_alerts.join(act, "campaign_id", "left_semi")
    wl = Window.partitionBy("campaign_id").orderBy(F.col("day").desc(), "metric")
    feed_a = al.withColumn("rank", F.row_number().over(wl)).where(F.col("rank") <= alerts_per_campaign).select(
        F.lit("alert").alias("feed"), "clinic_id", "campaign_id", "rank",
        F.concat_ws(":", "metric", F.date_format("day", "yyyy-MM-dd")).alias("entry"),
        F.col("change_pct").cast("double").alias("value"), F.col("severity").alias("note"))
    return feed_c.unionByName(feed_i).unionByName(feed_a).withColumn("rank", F.col("rank").cast("int"))


def health_series(snapshots: DataFrame, baselines: DataFrame) -> DataFrame:
    vals = snapshot_values(snapshots)
    j = baselines.join(vals, ["clinic_id", "metric"])
    th = _threshold()
    return j.select(
        "campaign_id", "metric", "day", "value", F.col("baseline_value").cast("decimal(18,2)").alias("baseline"),
        (F.col("value") < F.col("baseline_value").cast("decimal(18,2)") * (th / 100 + 1)).alias("below"),
    )
