"""Owner decisions on recommendations, and tracking of what was approved.

Single-row calls of an interactive tool become jobs over a table of actions:
the first action per target wins, and every figure is a join of small state
tables with per-(service, day) aggregates of the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import as_date, utc_date
from .kpis import clinic_horizon, paid_days

STRATEGY_NAMES = {"99_pricing": "price_ending", "inflation": "inflation_catchup"}


def _strategy(c):
    expr = F.lit(None).cast("string")
    for k, v in STRATEGY_NAMES.items():
        expr = F.when(F.col(c) == k, F.lit(v)).otherwise(expr)
    return expr


def _first(df: DataFrame, keys, order) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def apply_queue_decisions(queue: DataFrame, actions: DataFrame) -> DataFrame:
    """Approve or dismiss pending recommendations; the lowest-seq action per row wins."""
    a = actions.where((F.col("target_kind") == "recommendation") & F.col("action").isin("approve", "dismiss")) \
        .withColumn("strategy", _strategy("strategy"))
    k = ["clinic_id", "strategy", "service_code"]
    a = _first(a.join(queue.select(*k), k, "left_semi"), k, [F.col("seq")])
    j = queue.join(a.select(*k, "action", "acted_at", "user_id", "reason"), k, "left")
    reason = F.when(F.length(F.trim("reason")) > 0, F.col("reason"))
    return j.select(
        "queue_id", "clinic_id", "strategy", "service_code", "old_price", "suggested_price", "annual_uplift",
        F.when(F.col("action") == "approve", "approved").when(F.col("action") == "dismiss", "dismissed")
        .otherwise("pending").alias("status"),
        F.col("acted_at").alias("decided_at"),
        F.when(F.col("action") == "approve", F.col("user_id")).alias("decided_by"),
        F.when(F.col("action") == "dismiss", reason).alias("dismiss_reason"),
    )


def approval_baselines(decisions: DataFrame, price_list: DataFrame) -> DataFrame:
    """Daily revenue, volume and expected uplift for approved recommendations of listed services."""
    k = ["clinic_id", "service_code"]
    ap = decisions.where(F.col("status") == "approved")
    j = ap.join(price_list.select(*k, "annual_revenue", "annual_volume"), k)
    return j.select(
        "queue_id", "clinic_id", "service_code",
        utc_date("decided_at").alias("baseline_date"),
        F.round(F.col("annual_revenue") / 365, 2).cast("decimal(10,2)").alias("avg_daily_revenue"),
        F.round(F.col("annual_volume") / 365, 2).cast("decimal(10,2)").alias("avg_daily_volume"),
        F.round(F.col("annual_uplift") / 365, 2).cast("decimal(10,2)").alias("expected_daily_uplift"),
        F.col("old_price").cast("decimal(10,2)").alias("old_price"),
        F.col("suggested_price").cast("decimal(10,2)").alias("new_price"),
        F.lit("approved").alias("status"),
        "decided_at",
    )


def approval_baselines_trailing(decisions: DataFrame, queue: DataFrame, daily: DataFrame, days: int = 90) -> DataFrame:
    """Baselines from the service's daily figures in the ``days`` before approval, for listed and unlisted services.

    ``daily`` has a row per (clinic, service, day) with sales; other days do not
    count. A service without any has no revenue and its old price.
    """
    ap = decisions.where(F.col("status") == "approved").join(queue.select("queue_id", "monthly_uplift"), "queue_id").select(
        "queue_id", "clinic_id", "service_code", utc_date("decided_at").alias("baseline_date"), "monthly_uplift",
        "old_price", "suggested_price").alias("a")
    d = daily.select("clinic_id", "service_code", "day", "revenue", "units", "avg_price").alias("d")
    j = ap.join(d, F.expr("a.clinic_id = d.clinic_id and a.service_code = d.service_code and d.day < a.baseline_date "
                          f"and d.day >= date_sub(a.baseline_date, {int(days)})"), "left")
    money = lambda c: F.round(c, 2).cast("decimal(18,2)")
    return j.groupBy("a.queue_id", "a.clinic_id", "a.service_code", "a.baseline_date", "a.monthly_uplift", "a.old_price",
                     "a.suggested_price").agg(
        F.avg("d.revenue").alias("revenue"), F.avg("d.units").alias("units"), F.avg("d.avg_price").alias("price")).select(
        "queue_id", "clinic_id", "service_code", "baseline_date",
        money(F.coalesce("revenue", F.lit(0))).alias("avg_daily_revenue"),
        money(F.coalesce("units", F.lit(0))).alias("avg_daily_volume"),
        money(F.coalesce("price", "old_price")).alias("avg_unit_price"),
        money(F.col("monthly_uplift") / 30).alias("expected_daily_uplift"),
        F.col("old_price").cast("decimal(10,2)").alias("old_price"),
        F.col("suggested_price").cast("decimal(10,2)").alias("new_price"), F.lit("active").alias("status"))


def active_baselines(baselines: DataFrame, actions: DataFrame) -> DataFrame:
    """Baselines whose service was implemented by the owner at or after approval, with that date."""
    impl = actions.where((F.col("target_kind") == "recommendation") & (F.col("action") == "implement")).select(
        "clinic_id", "service_code", "acted_at").alias("i")
    b = baselines.alias("b")
    j = b.join(impl, (F.col("b.clinic_id") == F.col("i.clinic_id")) & (F.col("b.service_code") == F.col("i.service_code"))
               & (F.col("i.acted_at") >= F.col("b.decided_at")))
    return j.groupBy(*[F.col(f"b.{c}") for c in baselines.columns]).agg(
        utc_date(F.min("i.acted_at")).alias("implemented_on"))


def campaign_results(active: DataFrame, service_days: DataFrame) -> DataFrame:
    """Per active baseline and day from implementation to the clinic's last ledger day."""
    h = clinic_horizon(service_days)
    days = active.join(h, "clinic_id").where("implemented_on <= h").select(
        "*", F.explode(F.sequence("implemented_on", "h")).alias("day"))
    daily = paid_days(service_days).withColumnRenamed("txn_date", "day")
    j = days.join(daily, ["clinic_id", "service_code", "day"], "left")
    actual = F.coalesce("rev", F.lit(0)).cast("decimal(18,2)")
    base_vol = F.col("avg_daily_volume")
    return j.select(
        "queue_id", "day", F.col("avg_daily_revenue").alias("baseline_revenue"),
        actual.alias("actual_revenue"),
        (actual - F.col("avg_daily_revenue")).cast("decimal(18,2)").alias("uplift"),
        F.when(base_vol != 0, F.round((F.coalesce("n", F.lit(0)) - base_vol) / base_vol * 100, 1)).otherwise(0)
        .cast("decimal(10,1)").alias("volume_change_pct"),
        F.col("new_price").alias("price_implemented"),
    )


def campaign_results_units(active: DataFrame, service_daily: DataFrame, ledger: DataFrame, start, end) -> DataFrame:
    """As campaign_results, on units from the service-daily table, days limited to ``[start, end)``."""
    h = clinic_horizon(ledger)
    days = active.join(h, "clinic_id").where("implemented_on <= h").select(
        "*", F.explode(F.sequence("implemented_on", "h")).alias("day")).where(
        (F.col("day") >= as_date(start)) & (F.col("day") < as_date(end)))
    sd = service_daily.select("clinic_id", "service_code", "day", "revenue", "units", "avg_price")
    j = days.join(sd, ["clinic_id", "service_code", "day"], "left")
    rev = F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)")
    bv = F.col("avg_daily_volume")
    return j.select(
        "queue_id", "day", rev.alias("actual_revenue"),
        (rev - F.col("avg_daily_revenue")).cast("decimal(18,2)").alias("uplift"),
        F.when(bv != 0, F.round((F.coalesce("units", F.lit(0)) - bv) / bv * 100, 1)).otherwise(0)
        .cast("decimal(10,1)").alias("units_change_pct"),
        F.coalesce(F.col("avg_price") == F.col("new_price"), F.lit(False)).alias("price_matches"),
    )


def approved_changes(actions: DataFrame) -> DataFrame:
    """Owner approvals per (clinic, service, review); the lowest seq wins."""
    a = actions.where((F.col("target_kind") == "recommendation") & (F.col("action") == "approve"))
    return _first(a, ["clinic_id", "service_code", "review_id"], [F.col("seq")])


def price_outcomes(approvals: DataFrame, days: DataFrame) -> DataFrame:
    """30-day rates before each approval against the clinic's latest 30 days; flag drops."""
    daily = paid_days(days)
    hp = clinic_horizon(daily, name="hp")
    a = approvals.join(hp, "clinic_id").withColumn("ad", utc_date("acted_at")).where(
        F.datediff("hp", "ad") >= 7)
    aa, dd = a.alias("a"), daily.alias("d")
    d = F.col("d.txn_date")
    in_base = (d >= F.date_sub(F.col("a.ad"), 30)) & (d < F.col("a.ad"))
    in_cur = (d >= F.date_sub(F.col("a.hp"), 30)) & (d < F.col("a.hp"))
    j = aa.join(dd, (F.col("a.clinic_id") == F.col("d.clinic_id")) & (F.col("a.service_code") == F.col("d.service_code"))
                & (in_base | in_cur), "left")
    g = j.groupBy("a.clinic_id", "a.service_code", "a.review_id", "a.new_price").agg(
        F.coalesce(F.sum(F.when(in_base, F.col("d.n"))), F.lit(0)).alias("bn"),
        F.coalesce(F.sum(F.when(in_base, F.col("d.rev"))), F.lit(0)).alias("br"),
        F.coalesce(F.sum(F.when(in_cur, F.col("d.n"))), F.lit(0)).alias("cn"),
        F.coalesce(F.sum(F.when(in_cur, F.col("d.rev"))), F.lit(0)).alias("cr"),
    )

    # Both windows are 30 days long, so the per-day rates' ratio is the ratio of the window totals;
    # decimals keep a drop of exactly 15% from counting as below it.
    def delta(cur, base):
        b = F.col(base).cast("decimal(24,2)")
        return F.when(b != 0, (F.col(cur).cast("decimal(24,2)") - b) / b).otherwise(F.lit(0).cast("decimal(24,2)"))

    g = g.withColumn("vd", delta("cn", "bn")).withColumn("rd", delta("cr", "br"))
    mean_cur = F.when(F.col("cn") > 0, F.col("cr").cast("decimal(24,2)") / F.col("cn")).otherwise(
        F.lit(0).cast("decimal(24,2)"))
    np_ = F.col("new_price")
    gap = F.when(np_ > 0, (mean_cur - np_) / np_).otherwise(F.lit(0).cast("decimal(24,2)"))
    status = (F.when((F.col("bn") == 0) & (F.col("cn") == 0), "no_data")
              .when((F.col("rd") < -0.05) | (F.col("vd") < -0.15), "flagged").otherwise("ok"))
    return g.select(
        "clinic_id", "service_code", "review_id",
        F.round(F.col("vd") * 100, 1).cast("decimal(10,1)").alias("visit_delta_pct"),
        F.round(F.col("rd") * 100, 1).cast("decimal(10,1)").alias("revenue_delta_pct"),
        F.round(gap * 100, 1).cast("decimal(10,1)").alias("charge_gap_pct"),
        status.alias("status"),
        (status == "flagged").alias("is_new_flag"),
    )


def implement_recommendations(decisions: DataFrame, actions: DataFrame, tests: DataFrame, days: DataFrame,
                              cooldown_days: int = 30):
    """Implement approved recommendations the owner marked as implemented.

    Returns ``(implemented, ended_tests, rollouts)``: the price-list changes with
    their cooldown, the running tests on those services ended as reverted, and
    one rollout per change with its baseline over ``[L - 37, L - 7)`` where L is
    the service's last paid day.
    """
    k = ["clinic_id", "service_code"]
    approved = decisions.where(F.col("status") == "approved")
    impl = actions.where((F.col("target_kind") == "recommendation") & (F.col("action") == "implement")).select(
        *k, F.col("acted_at").alias("impl_at"), F.col("new_price").alias("impl_price")).alias("i")
    ap = approved.alias("q")
    j = ap.join(impl, (F.col("q.clinic_id") == F.col("i.clinic_id")) & (F.col("q.service_code") == F.col("i.service_code"))
                & (F.col("i.impl_at") >= F.col("q.decided_at")))
    j = _first(j.select("q.*", "i.impl_at", "i.impl_price"), ["queue_id"], [F.col("impl_at")])
    daily = paid_days(days)
    last_paid = daily.groupBy(*k).agg(F.max("txn_date").alias("last_paid"))
    j = j.join(last_paid, k, "left")
    jj, dd = j.alias("j"), daily.alias("d")
    win = (F.col("d.txn_date") >= F.date_sub(F.col("j.last_paid"), 37)) & (
        F.col("d.txn_date") < F.date_sub(F.col("j.last_paid"), 7))
    b = jj.join(dd, (F.col("j.clinic_id") == F.col("d.clinic_id")) & (F.col("j.service_code") == F.col("d.service_code"))
                & win, "left").groupBy("j.queue_id").agg(
        F.coalesce(F.sum("d.rev"), F.lit(0)).alias("baseline_revenue"),
        F.coalesce(F.sum("d.n"), F.lit(0)).alias("baseline_volume"),
        F.count("d.txn_date").alias("baseline_days"),
    )
    j = j.join(b, "queue_id", "left")
    implemented = j.select(
        "queue_id", "clinic_id", "service_code", "strategy", "old_price",
        F.col("suggested_price").alias("new_price"),
        utc_date("impl_at").alias("implemented_on"),
        F.date_add(utc_date("impl_at"), cooldown_days).alias("cooldown_until"),
    )
    running = tests.where(F.col("status") == "running").alias("t")
    ended = running.join(implemented.alias("m"), (F.col("t.clinic_id") == F.col("m.clinic_id"))
                         & (F.col("t.service_code") == F.col("m.service_code"))).select(
        F.col("t.id").alias("id"), F.col("t.clinic_id").alias("clinic_id"), F.col("t.service_code").alias("service_code"),
        F.lit("reverted").alias("new_status"), F.lit("revert").alias("decision"), F.col("m.queue_id").alias("queue_id"))
    rollouts = j.select(
        F.concat_ws(":", F.lit("rollout"), "queue_id").alias("id"), "clinic_id", "service_code",
        F.lit("phase1_rollout").alias("experiment_type"), "old_price",
        F.col("suggested_price").alias("test_price"), utc_date("impl_at").alias("start_date"),
        F.lit("running").alias("status"),
        F.col("baseline_revenue").cast("decimal(18,6)").alias("baseline_revenue"),
        F.col("baseline_volume").cast("bigint").alias("baseline_volume"),
        F.col("baseline_days").cast("int").alias("baseline_days"),
        F.date_sub("last_paid", 7).alias("baseline_end"),
    )
    return implemented, ended, rollouts
