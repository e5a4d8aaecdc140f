"""Price experiments: evaluation, candidate scoring, planning, measurement and digests.

Experiment state is a small table keyed by id; owners' requests are processed
as a batch per clinic. Sequential admission rules (one test per service, at
most N running) are expressed as window ranks over the requests, which keeps
the whole batch in one distributed plan instead of a loop.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import as_date, pct, utc_date, utc_midnight
from .kpis import paid_days

ROLLOUT = "phase1_rollout"


def confidence_rank():
    return F.when(F.col("confidence") == "high", 3).when(F.col("confidence") == "medium", 2).when(
        F.col("confidence") == "low", 1).otherwise(0)


def _top1(df: DataFrame, keys, order) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def best_raw_elasticity(elasticity: DataFrame) -> DataFrame:
    """Per service: best confidence, then smallest |elasticity| (nulls last), then latest change."""
    return _top1(elasticity.withColumn("_cr", confidence_rank()), ["clinic_id", "service_code"],
                 [F.col("_cr").desc(), F.abs("elasticity").asc_nulls_last(), F.col("change_date").desc()])


def best_adjusted(adjusted: DataFrame, known_only: bool = False) -> DataFrame:
    """Per service: best confidence, then most measured days, then latest change."""
    a = adjusted.where(F.col("adjusted_label") != "unknown") if known_only else adjusted
    return _top1(a.withColumn("_cr", confidence_rank()), ["clinic_id", "service_code"],
                 [F.col("_cr").desc(), F.col("measured_days").desc(), F.col("change_date").desc()])


def highest_target(inflation: DataFrame) -> DataFrame:
    return inflation.groupBy("clinic_id", "service_code").agg(F.max("suggested_price").alias("target"))


# ------------------------------------------------------------------ scoring


def pick_experiments(price_list, inflation, elasticity, tests, k: int = 20) -> DataFrame:
    """Score listed services for price testing; top ``k`` per clinic without a live test."""
    live = tests.where(F.col("status").isin("pending", "running")).select("clinic_id", "service_code")
    cand = price_list.where((F.col("current_price") > 0) & (F.col("annual_volume") >= 5)).join(
        live, ["clinic_id", "service_code"], "left_anti")
    cand = cand.join(highest_target(inflation), ["clinic_id", "service_code"], "left")
    el = best_raw_elasticity(elasticity).select("clinic_id", "service_code", "elasticity_label")
    cand = cand.join(el, ["clinic_id", "service_code"], "left")
    price = F.col("current_price")
    head = F.when(F.col("target").isNotNull(), (F.col("target") - price) * 100 / price)
    label = F.coalesce("elasticity_label", F.lit("unknown"))
    pts = F.when(label == "inelastic", 20).when(label == "moderate", 10).when(label == "unknown", 5).otherwise(0)
    score = (F.least(F.lit(40.0), F.col("annual_revenue").cast("double") / 100)
             + F.least(F.lit(30.0), F.coalesce(2 * head.cast("double"), F.lit(0.0)))
             + pts
             + F.least(F.lit(10.0), F.col("annual_volume").cast("double") / 50))
    cand = cand.withColumn("score", score.cast("double")).withColumn("head", head).withColumn("label", label)
    w = Window.partitionBy("clinic_id").orderBy(F.col("score").desc(), "service_code")
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "clinic_id", "service_code", F.col("rank").cast("int").alias("rank"), "score",
        F.coalesce(F.round("head", 1), F.lit(0)).cast("decimal(10,1)").alias("headroom_pct"),
        F.col("label").alias("elasticity_label"),
    )


def evaluate_services(price_list, inflation, adjusted, metrics, as_of="2025-07-01", blocks=None) -> DataFrame:
    """Recommended action, nudge, ceiling, volume floor, timing, priority and risk per listed service.

    The first matching rule wins and a comparison with null never matches.
    ``blocks`` names services on which no test may start now: ``blocked_by`` tells
    why (``cooldown`` after the owner's own change, or ``already_running``), whatever
    the recommended action is.
    """
    k = ["clinic_id", "service_code"]
    p = price_list.join(highest_target(inflation), k, "left")
    lab = best_adjusted(adjusted, known_only=True).select(
        *k, F.col("adjusted_label").alias("label"), F.col("confidence").alias("label_confidence"))
    m = metrics.select(*k, "rev_trend_90", "peak_month", "low_month", "volatility", "downstream_multiplier")
    p = p.join(lab, k, "left").join(m, k, "left")
    if blocks is None:
        p = p.withColumns({"cooldown_until": F.lit(None).cast("date"), "blocked_by": F.lit(None).cast("string")})
    else:
        p = p.join(blocks.select(*k, "cooldown_until", F.col("reason").alias("blocked_by")), k, "left")
    total = p.groupBy("clinic_id").agg(F.sum("annual_revenue").alias("clinic_revenue"))
    p = p.join(total, "clinic_id", "left")
    asof = as_date(as_of)
    price = F.col("current_price").cast("double")
    gap = pct(F.col("target").cast("double"), price)
    vol = F.col("annual_volume").cast("double")
    rev = F.col("annual_revenue").cast("double")
    meas = F.when(vol >= 52, "high").when(vol >= 26, "medium").when(vol >= 12, "low").otherwise("insufficient")
    p = p.withColumn("gap", gap).withColumn("measurability", meas).withColumn(
        "days_at_price", F.datediff(asof, "price_set_date"))
    month_now = F.month(asof)
    vola = F.col("volatility").cast("double")
    lbl = F.col("label")
    mult = F.col("downstream_multiplier").cast("double")
    trend = F.col("rev_trend_90").cast("double")
    action = (
        F.when((rev < 100) | (vol < 5) | (F.col("measurability") == "insufficient"), "ignore")
        .when(F.col("gap") <= 2, "hold_optimal")
        .when(trend < -30, "hold_declining")
        .when(((F.col("peak_month") == month_now) | (F.col("low_month") == month_now)) & (vola > 0.2), "wait_seasonal")
        .when(F.col("days_at_price") < 60, "hold_recent_change")
        .when((lbl == "elastic") & F.col("measurability").isin("high", "medium"), "test_careful")
        .when(F.col("measurability").isin("high", "medium"), "test")
        .otherwise("hold_low_volume")
    )
    conf = F.col("label_confidence")
    nudge = (
        F.when(lbl == "inelastic", F.when(conf == "high", 4.0).when(conf == "medium", 3.0).otherwise(2.5))
        .when(lbl == "moderate", F.when(conf == "low", 1.5).otherwise(2.0))
        .when(lbl == "elastic", 0.5)
        .otherwise(F.when(mult > 5, 2.0).otherwise(1.0))
    )
    ceiling = F.least(F.col("target").cast("double"), price * 1.1)
    floor_pct = (F.when(lbl == "inelastic", 15.0).when(lbl == "moderate", 10.0).when(lbl == "elastic", 5.0)
                 .otherwise(8.0)) * F.when(vola > 0.25, 1.3).otherwise(1.0)
    timing = F.when(F.col("low_month") == month_now, 1.0).when(F.col("peak_month") == month_now, 0.3).otherwise(0.7)
    priority = (
        F.least(F.lit(25.0), rev / 500)
        + F.least(F.lit(20.0), F.coalesce(F.col("gap"), F.lit(0.0)))
        + F.when(lbl == "inelastic", 15).when(lbl == "moderate", 10).otherwise(5)
        + F.when(F.col("measurability") == "high", 15).when(F.col("measurability") == "medium", 10)
        .when(F.col("measurability") == "low", 5).otherwise(0)
        + F.least(F.lit(10.0), F.col("days_at_price") / 18.0)
        + F.least(F.lit(10.0), 2 * F.coalesce(mult, F.lit(1.0)))
        + F.when(trend > 0, 5).otherwise(0)
    )
    risk = (
        F.when((lbl == "elastic") & (mult > 5), "high")
        .when(lbl == "elastic", "medium")
        .when(lbl.isNull() & (trend < -15), "medium")
        .when((lbl == "moderate") & (conf == "low"), "medium")
        .otherwise("low")
    )
    p = p.withColumn("action", action).withColumn("nudge_pct", nudge).withColumn("risk", risk)
    explanation = F.concat_ws(
        "; ",
        F.concat(F.lit("action "), F.col("action")),
        F.concat(F.lit("demand "), F.coalesce(lbl, F.lit("not measured"))),
        F.concat(F.lit("volume "), F.col("measurability")),
        F.when(F.col("gap").isNotNull(), F.format_string("%.1f%% below inflation target", F.col("gap"))),
        F.when(trend.isNotNull(), F.format_string("90-day revenue trend %.1f%%", trend)),
    )
    return p.select(
        "clinic_id", "service_code", "service_name", "current_price", "annual_revenue", "annual_volume",
        F.round("gap", 1).cast("decimal(10,1)").alias("gap_pct"),
        F.col("label").alias("elasticity_label"), "measurability", "action", "nudge_pct",
        F.round(ceiling, 2).cast("decimal(10,2)").alias("price_ceiling"),
        F.round(floor_pct, 1).alias("volume_floor_pct"),
        timing.alias("timing_score"),
        F.round(priority, 1).alias("priority"),
        "risk",
        F.round(F.when(F.col("clinic_revenue") > 0, rev / F.col("clinic_revenue").cast("double") * 100), 2)
        .alias("revenue_share_pct"),
        F.round(price, 2).cast("decimal(10,2)").alias("price"),
        (F.floor(price) + 0.99 == price).alias("ends_in_99"),
        "cooldown_until", "blocked_by", "days_at_price",
        explanation.alias("explanation"),
    )


def evaluation_summary(evaluated: DataFrame, as_of="2025-07-01") -> DataFrame:
    """Per clinic: counts per action, totals for the two test actions and services in cooldown."""
    actions = ["ignore", "hold_optimal", "hold_declining", "wait_seasonal", "hold_recent_change", "test_careful",
               "test", "hold_low_volume"]
    is_test = F.col("action").isin("test", "test_careful")
    ranked = F.array_sort(F.collect_list(F.when(is_test, F.struct((-F.col("priority")).alias("p"),
                                                                 F.col("service_code").alias("s")))))
    g = evaluated.groupBy("clinic_id").agg(
        *[F.count_if(F.col("action") == a).alias(f"n_{a}") for a in actions],
        F.sum(F.when(is_test, F.col("annual_revenue"))).cast("decimal(18,2)").alias("test_revenue"),
        F.round(F.avg(F.when(is_test, F.col("priority"))), 1).alias("test_mean_priority"),
        F.count_if(is_test & (F.col("risk") == "high")).alias("test_high_risk"),
        ranked.alias("_r"),
        F.count_if(F.col("cooldown_until") > as_date(as_of)).alias("in_cooldown"),
        F.count_if(F.col("blocked_by") == "already_running").alias("in_test"),
    )
    return g.withColumn("test_ranked", F.transform("_r", lambda x: x["s"])).drop("_r")


# ------------------------------------------------------------------ planning


def start_requests(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("action") == "start_test").select(
        "seq", "clinic_id", "service_code", "nudge_pct", "acted_at")


def _nudge_from_label(label, confidence):
    return (F.when(label == "inelastic", F.when(confidence == "high", 4.0).otherwise(3.0))
            .when(label == "moderate", 2.0).when(label == "unknown", 1.5).when(label == "elastic", 0.5)
            .otherwise(1.0))


def test_price(p, nudge_pct):
    """floor(p * (1 + nudge%)) + 0.99, brought down to floor(1.1p) + 0.99 when above 1.1p."""
    p = p.cast("decimal(18,6)")
    raw = F.floor(p * (F.lit(1) + (nudge_pct / 100).cast("decimal(18,6)"))) + F.lit(0.99)
    capped = F.floor(p * F.lit(1.1).cast("decimal(3,1)")) + F.lit(0.99)
    return F.when(raw > p * F.lit(1.1).cast("decimal(3,1)"), capped).otherwise(raw).cast("decimal(10,2)")


def plan_experiments(requests, price_list, adjusted, days, tests, as_of="2025-07-01", max_running: int = 20):
    """Accept or refuse start-test requests in order; accepted ones get a test price and baseline."""
    k = ["clinic_id", "service_code"]
    running = tests.where(F.col("status") == "running")
    run_svc = running.select(*k).distinct().withColumn("svc_running", F.lit(True))
    run_n = running.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("running_n"))
    listed = price_list.select(*k, "current_price").withColumn("listed", F.lit(True))
    r = requests.join(listed, k, "left").join(run_svc, k, "left").join(run_n, "clinic_id", "left")
    r = r.withColumn("running_n", F.coalesce("running_n", F.lit(0)))
    known = F.coalesce(F.col("listed"), F.lit(False))
    free = known & ~F.coalesce(F.col("svc_running"), F.lit(False))
    r = r.withColumn("_free", free).withColumn(
        "_first", F.when(F.col("_free"), F.row_number().over(Window.partitionBy(*k, "_free").orderBy("seq")) == 1)
        .otherwise(False))
    order = Window.partitionBy("clinic_id", "_first").orderBy("seq")
    r = r.withColumn("_slot", F.when(F.col("_first"), F.row_number().over(order)))
    r = r.withColumn("_ok_first", F.col("_first") & (F.col("running_n") + F.col("_slot") <= max_running))
    svc_ok = Window.partitionBy(*k)
    r = r.withColumn("_svc_accepted", F.max(F.col("_ok_first").cast("int")).over(svc_ok) == 1)
    reason = (
        F.when(~known, "unknown_service")
        .when(F.coalesce(F.col("svc_running"), F.lit(False)), "already_running")
        .when(F.col("_ok_first"), F.lit(None))
        .when(~F.col("_first") & F.col("_svc_accepted"), "already_running")
        .otherwise("limit")
    )
    r = r.withColumn("reject_reason", reason)
    adj = best_adjusted(adjusted).select(*k, F.col("adjusted_label").alias("_lab"), F.col("confidence").alias("_conf"))
    r = r.join(adj, k, "left")
    nudge = F.coalesce(F.col("nudge_pct"), _nudge_from_label(F.col("_lab"), F.col("_conf")))
    r = r.withColumn("nudge", nudge)
    asof = as_date(as_of)
    base = paid_days(days).where((F.col("txn_date") >= F.date_sub(asof, 37)) & (F.col("txn_date") < F.date_sub(asof, 7))).groupBy(*k).agg(
        F.sum("rev").alias("b_rev"), F.sum("n").alias("b_lines"), F.count("txn_date").alias("b_days"))
    r = r.join(base, k, "left")
    acc = F.col("reject_reason").isNull()
    tp = test_price(F.col("current_price"), F.col("nudge"))
    return r.select(
        "seq", "clinic_id", "service_code", "reject_reason", F.col("nudge").cast("double").alias("nudge_pct"),
        F.when(acc, F.col("current_price")).cast("decimal(10,2)").alias("old_price"),
        F.when(acc, tp).alias("test_price"),
        F.when(acc, tp > F.col("current_price") * F.lit(1.1).cast("decimal(3,1)")).alias("exceeds_cap"),
        F.when(acc, F.coalesce("b_rev", F.lit(0))).cast("decimal(18,2)").alias("baseline_revenue"),
        F.when(acc, F.coalesce("b_lines", F.lit(0))).cast("bigint").alias("baseline_volume"),
        F.when(acc, F.coalesce("b_days", F.lit(0))).cast("int").alias("baseline_days"),
    )


def plan_directional_experiments(requests, price_list, days, max_move_pct: float = 15.0) -> DataFrame:
    """Up or down tests by a fixed percentage, ending in .99; moves above ``max_move_pct`` are refused."""
    k = ["clinic_id", "service_code"]
    if "direction" not in requests.columns:
        requests = requests.withColumn("direction", F.lit("up"))
    r = requests.join(price_list.select(*k, "current_price"), k, "left")
    p = F.col("current_price").cast("decimal(18,6)")
    step = (F.coalesce(F.col("nudge_pct"), F.lit(2.0)) / 100).cast("decimal(18,6)")
    factor = F.when(F.col("direction") == "down", F.lit(1) - step).otherwise(F.lit(1) + step)
    tp = (F.floor(F.round(p * factor, 2)) + F.lit(0.99)).cast("decimal(10,2)")
    chg = F.round((tp - p) / p * 100, 2).cast("decimal(10,2)")
    h = days.groupBy("clinic_id").agg(F.max("txn_date").alias("h"))
    vol = paid_days(days).join(h, "clinic_id").where(F.col("txn_date") >= F.date_sub("h", 30)) \
        .groupBy(*k).agg(F.sum("n").alias("bv"))
    r = r.join(vol, k, "left").withColumn("tp", tp).withColumn("chg", chg)
    reason = F.when(F.col("current_price").isNull(), "unknown_service").when(F.abs("chg") > max_move_pct, "too_large")
    return r.select(
        "seq", "clinic_id", "service_code", reason.alias("reject_reason"),
        F.col("current_price").cast("decimal(10,2)").alias("old_price"),
        F.col("tp").alias("test_price"), F.col("chg").alias("change_pct"),
        F.when(F.col("current_price").isNotNull(), F.coalesce("bv", F.lit(0))).cast("bigint").alias("baseline_volume"),
    )


# ------------------------------------------------------------------ measurement

_E6 = dict(min_days=7, min_sale_days=5, cut=-15.0, rev_win=3.0, adj_win=-5.0,
           labels=("review", "revert", "push", "hold", "revert", "push", "review"))
_E7 = dict(min_days=30, min_sale_days=15, cut=-20.0, rev_win=5.0, adj_win=-10.0,
           labels=("review", "alert", "success", "monitor", "alert", "success", "review"))


def _measure(tests, days, monthly, seasonality, as_of, rules, rollouts: bool) -> DataFrame:
    k = ["clinic_id", "service_code"]
    run = tests.where(F.col("status") == "running")
    run = run.where(F.col("experiment_type") == ROLLOUT) if rollouts else run.where(
        F.coalesce(F.col("experiment_type") != ROLLOUT, F.lit(True)))
    asof = as_date(as_of)
    h = days.groupBy("clinic_id").agg(F.max("txn_date").alias("h"))
    t = run.join(h, "clinic_id", "left")
    tt, dd = t.alias("t"), paid_days(days).alias("d")
    j = tt.join(dd, (F.col("t.clinic_id") == F.col("d.clinic_id")) & (F.col("t.service_code") == F.col("d.service_code"))
                & (F.col("d.txn_date") >= F.col("t.start_date")) & (F.col("d.txn_date") <= F.col("t.h")), "left")
    figs = j.groupBy("t.id").agg(
        F.coalesce(F.sum("d.rev"), F.lit(0)).alias("revenue"),
        F.coalesce(F.sum("d.n"), F.lit(0)).alias("lines"),
        F.count("d.txn_date").alias("sale_days"),
    )
    t = t.join(figs, "id", "left")
    mm, tm = monthly.select("clinic_id", "month_date", "lines_per_day").alias("m"), t.select(
        "id", "clinic_id", "start_date").alias("s")
    gj = tm.join(mm, (F.col("s.clinic_id") == F.col("m.clinic_id"))
                 & (F.col("m.month_date") >= F.date_sub(F.col("s.start_date"), 30)), "left")
    after = F.col("m.month_date") >= F.col("s.start_date")
    growth = gj.groupBy("s.id").agg(
        F.avg(F.when(after, F.col("m.lines_per_day"))).alias("g_after"),
        F.avg(F.when(~after, F.col("m.lines_per_day"))).alias("g_before"),
    )
    t = t.join(growth, "id", "left").join(seasonality.select(*k, "peak_month", "low_month", "volatility"), k, "left")
    # Rates and percentages stay in decimals so that boundaries such as exactly -15% compare exactly.
    days = F.col("sale_days").cast("decimal(20,0)")
    bdays = F.col("baseline_days").cast("decimal(20,0)")
    rev = pct(F.try_divide(F.col("revenue").cast("decimal(24,6)"), days),
              F.try_divide(F.col("baseline_revenue").cast("decimal(24,6)"), bdays))
    vol = pct(F.try_divide(F.col("lines").cast("decimal(20,0)"), days),
              F.try_divide(F.col("baseline_volume").cast("decimal(20,0)"), bdays))
    growth_pct = pct(F.col("g_after").cast("decimal(20,6)"), F.col("g_before").cast("decimal(20,6)"))
    v = F.col("volatility").cast("decimal(10,3)")
    smonth = F.month("start_date")
    zero = F.lit(0).cast("decimal(10,3)")
    season = (F.when((v > 0.2) & (smonth == F.col("peak_month")), v * 20)
              .when((v > 0.2) & (smonth == F.col("low_month")), v * -20).otherwise(zero))
    t = t.withColumn("rev", rev).withColumn("vol", vol).withColumn("growth", growth_pct).withColumn("season", season)
    adj = F.col("vol") - F.coalesce("growth", zero) - F.coalesce("season", zero)
    t = t.withColumn("adj", adj)
    net = F.col("revenue").cast("double") - F.try_divide(F.col("baseline_revenue").cast("double"),
                                                          F.col("baseline_days").cast("double")) * days.cast("double")
    lab = rules["labels"]
    decision = (
        F.when(F.col("vol").isNull(), lab[0])
        .when(F.col("adj") < rules["cut"], lab[1])
        .when((F.col("rev") > rules["rev_win"]) & (F.col("adj") >= rules["adj_win"]), lab[2])
        .when(F.col("rev") > 0, lab[3])
        .when(F.col("rev") <= 0, lab[4])
        .when(F.col("adj") >= 0, lab[5])
        .otherwise(lab[6])
    )
    too_early = F.datediff(asof, "start_date") < rules["min_days"]
    thin = F.col("sale_days") < rules["min_sale_days"]
    outcome = F.when(too_early, "too_early").when(thin, "insufficient_data").otherwise(decision)
    decided = ~too_early & ~thin
    if rollouts:
        status = F.when(decided, "concluded")
    else:
        status = F.when(decided & (decision == "push"), "pushed").when(decided, "concluded")
    return t.select(
        "id", "clinic_id", "service_code", outcome.alias("outcome"),
        F.when(decided, F.col("rev")).cast("double").alias("rev_change_pct"),
        F.when(decided, F.col("vol")).cast("double").alias("vol_change_pct"),
        F.when(decided, F.col("growth")).cast("double").alias("clinic_growth"),
        F.when(decided, F.col("adj")).cast("double").alias("adj_vol_change"),
        F.when(decided, net).alias("net_change"),
        status.alias("new_status"),
    )


def measure_experiments(tests, days, monthly, seasonality, as_of="2025-07-01") -> DataFrame:
    return _measure(tests, days, monthly, seasonality, as_of, _E6, rollouts=False)


def measure_rollouts(tests, days, monthly, seasonality, as_of="2025-07-01") -> DataFrame:
    return _measure(tests, days, monthly, seasonality, as_of, _E7, rollouts=True)


# ------------------------------------------------------------------ engine cycle

def overridden_tests(tests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Running tests that started before the owner changed the price of their service."""
    changed = blocks.where("changed_on is not null").select("clinic_id", "service_code", "changed_on")
    return tests.where("status = 'running'").join(changed, ["clinic_id", "service_code"]).where("start_date < changed_on")


def experiment_cycle(setup, tests, evaluated, days, monthly, seasonality, adjusted, price_list,
                     as_of="2025-07-01", max_running: int = 20, blocks=None) -> DataFrame:
    """One engine cycle per active, configured clinic: measure live tests, then start the best
    evaluated test candidates within the weekly and concurrency quotas.

    The owner's own price change ends older tests of the service (see ``blocks``, as
    of ``test_blocks``) and keeps new ones away until its cooldown is over. A
    service that is refused takes no slot, so the next best one gets it.
    """
    active = setup.where(F.col("engine_status") == "active").select(
        "clinic_id",
        F.least(F.coalesce("max_concurrent", F.lit(20)), F.lit(max_running)).alias("max_conc"),
        F.coalesce("max_new_per_week", F.lit(5)).alias("max_week"),
    )
    t = tests.join(active.select("clinic_id"), "clinic_id", "left_semi")
    measured = measure_experiments(t, days, monthly, seasonality, as_of).unionByName(
        measure_rollouts(t, days, monthly, seasonality, as_of))
    k = ["clinic_id", "service_code"]
    ended = measured.where(F.col("new_status").isNotNull()).select("id")
    cooling = None
    if blocks is not None:
        overridden = overridden_tests(t, blocks)
        measured = measured.join(overridden.select("id"), "id", "left_anti")
        ended = ended.union(overridden.select("id"))
        cooling = blocks.where(F.col("cooldown_until") > as_date(as_of)).select(*k)
    live = t.where(F.col("status").isin("pending", "running")).join(ended, "id", "left_anti")
    still = live.where(F.col("status") == "running")
    asof = as_date(as_of)
    week_start = F.date_sub(asof, F.dayofweek(asof) - 1)
    quota = active.join(still.groupBy("clinic_id").agg(F.count(F.lit(1)).alias("running")), "clinic_id", "left") \
        .join(t.where(F.col("start_date") >= week_start).groupBy("clinic_id").agg(F.count(F.lit(1)).alias("started")),
              "clinic_id", "left")
    quota = quota.select("clinic_id", F.least(
        F.col("max_conc") - F.coalesce("running", F.lit(0)), F.col("max_week") - F.coalesce("started", F.lit(0))
    ).alias("slots"))
    cand = evaluated.where(F.col("action").isin("test", "test_careful")).join(
        active.select("clinic_id"), "clinic_id", "left_semi").join(live.select(*k).distinct(), k, "left_anti")
    if cooling is not None:
        cand = cand.join(cooling, k, "left_anti")
    w = Window.partitionBy("clinic_id").orderBy(F.col("priority").desc(), "service_code")
    cand = cand.withColumn("slot", F.row_number().over(w)).join(quota, "clinic_id").where(F.col("slot") <= F.col("slots"))
    adj = best_adjusted(adjusted).select(*k, F.col("adjusted_label").alias("_lab"), F.col("confidence").alias("_conf"))
    cand = cand.join(adj, k, "left").withColumn("nudge", _nudge_from_label(F.col("_lab"), F.col("_conf")))
    starts = cand.select(
        "clinic_id", F.lit("started").alias("event"),
        F.concat_ws(":", "clinic_id", "service_code", F.lit(str(as_of))).alias("experiment_id"),
        "service_code", F.lit(None).cast("string").alias("outcome"),
        test_price(F.col("current_price"), F.col("nudge")).alias("test_price"),
        F.col("slot").cast("int").alias("slot"),
    )
    meas = measured.select(
        "clinic_id", F.lit("measured").alias("event"), F.col("id").alias("experiment_id"), "service_code", "outcome",
        F.lit(None).cast("decimal(10,2)").alias("test_price"), F.lit(None).cast("int").alias("slot"))
    events = meas.unionByName(starts)
    if blocks is None:
        return events
    return events.unionByName(overridden.select(
        "clinic_id", F.lit("overridden").alias("event"), F.col("id").alias("experiment_id"), "service_code", F.lit("revert").alias("outcome")),
        allowMissingColumns=True)


# ------------------------------------------------------------------ digests and inbox


def weekly_digest(tests: DataFrame, as_of="2025-07-01") -> DataFrame:
    asof = as_date(as_of)
    t = tests.where(F.coalesce(F.col("experiment_type") != ROLLOUT, F.lit(True)))
    lo = F.date_sub(asof, 7)
    dd = utc_date("decided_at")
    in_week = (dd >= lo) & (dd <= asof)

    def dec(name):
        return in_week & (F.col("decision") == name)

    counts = t.groupBy("clinic_id").agg(
        F.count_if((F.col("start_date") >= lo) & (F.col("start_date") <= asof)).alias("started"),
        F.count_if(dec("push")).alias("pushed"),
        F.count_if(dec("revert")).alias("reverted"),
        F.count_if(dec("hold")).alias("held"),
        F.count_if(dec("review")).alias("reviewed"),
        F.sum(F.when(dec("push"), F.col("net_revenue_change"))).alias("push_net"),
        F.count_if(F.col("status") == "running").alias("running"),
    )
    clinics = tests.select("clinic_id").distinct()
    return clinics.join(counts, "clinic_id", "left").select(
        "clinic_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("started", "pushed", "reverted", "held", "reviewed")],
        F.coalesce("push_net", F.lit(0)).cast("decimal(18,2)").alias("push_net"),
        F.coalesce("running", F.lit(0)).cast("bigint").alias("running"),
    )


def rollout_digest(tests: DataFrame) -> DataFrame:
    t = tests.where(F.col("experiment_type") == ROLLOUT)
    conc = F.col("status") == "concluded"

    def dec(name):
        return conc & (F.col("decision") == name)

    return t.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("tracked"),
        F.count_if(F.col("status") == "running").alias("running"),
        F.count_if(dec("success")).alias("success"),
        F.count_if(dec("monitor")).alias("monitor"),
        F.count_if(dec("alert")).alias("alert"),
        F.count_if(dec("review")).alias("review"),
        F.coalesce(F.sum(F.when(dec("success"), F.col("net_revenue_change"))), F.lit(0)).cast("decimal(18,2)")
        .alias("success_net"),
    )


def insights_inbox(tests: DataFrame, actions: DataFrame, as_of="2025-07-01") -> DataFrame:
    """Experiment results that need the owner, most urgent first, with their allowed actions."""
    d = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    recent = F.col("decided_at") >= utc_midnight(d - _dt.timedelta(days=7))
    roll = F.col("experiment_type").eqNullSafe(ROLLOUT)
    dec = F.col("decision")
    kind = (
        F.when(roll & (dec == "alert"), 1)
        .when(~roll & (dec == "review"), 2)
        .when(~roll & (dec == "revert") & recent, 3)
        .when(dec.isin("success", "push") & recent, 4)
        .when(dec.isin("monitor", "hold") & recent, 5)
    )
    t = tests.withColumn("_k", kind).where(F.col("_k").isNotNull())
    names = F.element_at(F.array(*[F.lit(x) for x in ("rollout_alert", "engine_review", "engine_revert", "success",
                                                      "monitor")]), F.col("_k"))
    prio = F.element_at(F.array(*[F.lit(x) for x in ("urgent", "high", "medium", "low", "low")]), F.col("_k"))
    acts = (F.when(F.col("_k") == 1, F.array(F.lit("revert_price"), F.lit("dismiss")))
            .when(F.col("_k") == 2, F.array(F.lit("keep_price"), F.lit("revert_price"), F.lit("dismiss")))
            .otherwise(F.array(F.lit("dismiss"))))
    dis = actions.where(F.col("action") == "dismiss_insight").select("clinic_id", "service_code", "acted_at").alias("a")
    tt = t.alias("t")
    j = tt.join(dis, (F.col("t.clinic_id") == F.col("a.clinic_id")) & (F.col("t.service_code") == F.col("a.service_code"))
                & (F.col("a.acted_at") >= F.col("t.decided_at")), "left")
    g = j.groupBy("t.id", "t.clinic_id", "t.service_code", "t._k", "t.decided_at").agg(
        (F.count("a.acted_at") > 0).alias("dismissed"))
    w = Window.partitionBy("clinic_id").orderBy("_k", F.col("decided_at").desc(), "id")
    return g.select(
        "clinic_id", F.row_number().over(w).cast("int").alias("position"),
        names.alias("insight_type"), prio.alias("priority"), F.col("id").alias("experiment_id"), "service_code",
        acts.alias("actions"), "dismissed",
    )


def apply_insight_actions(actions: DataFrame, tests: DataFrame) -> DataFrame:
    """Apply the first insight action per service: audit event, and the old price back for reverts."""
    a = actions.where(F.col("target_kind") == "insight")
    a = _top1(a, ["clinic_id", "service_code"], [F.col("seq")])
    target = _top1(tests.where(F.col("decision").isNotNull()), ["clinic_id", "service_code"],
                   [F.col("decided_at").desc(), F.col("id").desc()]).select(
        "clinic_id", "service_code", F.col("id").alias("experiment_id"), "old_price")
    j = a.join(target, ["clinic_id", "service_code"], "left")
    applied = F.col("experiment_id").isNotNull()
    return j.select(
        "seq", "clinic_id", "service_code", "experiment_id", F.col("action").alias("event_type"),
        applied.alias("applied"),
        F.when(applied & (F.col("action") == "revert_price"), F.col("old_price")).cast("decimal(10,2)")
        .alias("restored_price"),
    )
