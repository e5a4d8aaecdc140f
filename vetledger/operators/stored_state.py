"""Jobs that carry stored state forward: price marks, the approval queue, outcomes, campaigns and read alerts.

``pricing_state`` holds one row per stored thing, told apart by ``kind``. Every
job takes the stored rows and fresh figures and returns the rows to store next,
so a repeated run on unchanged exports changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import as_date, utc_date, utc_midnight
from .experiments import measure_experiments, measure_rollouts, pick_experiments, plan_directional_experiments
from .kpis import paid, service_daily_of, valid_sale
from .standardize import ENTITY_SOURCES, incremental_load

SERVICE = ["clinic_id", "service_code"]


def stored(state: DataFrame, kind: str) -> DataFrame:
    return state.where(F.col("kind") == kind)


def _zero(c, kind: str):
    return F.coalesce(c, F.lit(0)).cast(kind)


# ------------------------------------------------------------------ live prices

def latest_live_prices(live_prices: DataFrame) -> DataFrame:
    """The price each service has now: its last updated row, if that has a price above 0."""
    last = F.max_by(F.struct("price", "updated_at"), F.struct("updated_at", "id")).alias("last")
    return live_prices.groupBy(*SERVICE).agg(last).select(*SERVICE, "last.price", "last.updated_at").where("price > 0")


def live_price_audit(live_prices: DataFrame, ledger: DataFrame) -> DataFrame:
    """What was billed since each live price was set, and how far that is from the price."""
    live = latest_live_prices(live_prices).select(*SERVICE, "price", utc_date("updated_at").alias("price_changed"))
    daily = paid(ledger).where("quantity > 0").groupBy(*SERVICE, "txn_date").agg(
        F.count("*").alias("n"), F.sum("quantity").alias("q"), F.sum("amount").alias("a"))
    since = live.alias("p").join(daily.alias("d"), F.expr(
        "p.clinic_id = d.clinic_id and p.service_code = d.service_code and (p.price_changed is null or d.txn_date >= p.price_changed)"),
        "left")
    out = since.groupBy("p.clinic_id", "p.service_code", "p.price", "p.price_changed").agg(
        _zero(F.sum("n"), "bigint").alias("sales_since"), _zero(F.sum("q"), "decimal(18,2)").alias("units"),
        _zero(F.sum("a"), "decimal(18,2)").alias("billed"))
    return out.select(
        *SERVICE, "price", "price_changed", "sales_since", "units",
        F.when(F.col("units") > 0, F.round(F.col("billed") / F.col("units"), 2)).cast("decimal(18,2)").alias("billed_price"),
        F.round(F.col("price") * F.col("units") - F.col("billed"), 2).cast("decimal(18,2)").alias("revenue_gap"))


# ------------------------------------------------------------------ ledger figures

def daily_clinic_margin(ledger: DataFrame, catalog: DataFrame, shifts: DataFrame) -> DataFrame:
    """Revenue, cost of goods, staff cost and what remains, for each day with sales or staff."""
    sold = paid(ledger).groupBy(*SERVICE, F.col("txn_date").alias("day")).agg(
        F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"))
    cost = catalog.select("clinic_id", F.col("code").alias("service_code"), "cost")
    sales = sold.join(cost, SERVICE, "left").groupBy("clinic_id", "day").agg(
        F.sum("amount").alias("revenue"), F.sum(F.col("quantity").cast("decimal(18,2)") * F.col("cost")).alias("cogs"))
    staff = shifts.groupBy("clinic_id", F.col("shift_date").alias("day")).agg(
        F.sum("cost").alias("staff_cost"), F.sum("hours_worked").alias("staff_hours"))
    figures = sales.join(staff, ["clinic_id", "day"], "full_outer").select(
        "clinic_id", "day", *(_zero(F.round(c, 2), "decimal(18,2)").alias(c) for c in ("revenue", "cogs", "staff_cost", "staff_hours")))
    gross = F.col("revenue") - F.col("cogs")
    return figures.select("*", gross.cast("decimal(18,2)").alias("gross_margin"),
                          (gross - F.col("staff_cost")).cast("decimal(18,2)").alias("operating_margin"))


def incremental_refresh(landed: DataFrame, ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """Daily figures of the services and days that lines since each clinic's last successful run touch."""
    touched = incremental_load(landed, runs).select(*SERVICE, "txn_date").distinct()
    return service_daily_of(ledger.where(valid_sale()).join(touched, [*SERVICE, "txn_date"], "left_semi"))


# ------------------------------------------------------------------ load checks

def standardization_alerts(setup: DataFrame, read: dict[str, DataFrame], rejects: DataFrame, runs: DataFrame) -> DataFrame:
    """Missing exports, high error rates (above 1%, critical above 5%) and error types that no earlier run logged.

    ``read`` has the raw rows of each entity.
    """
    clinics = setup.select("clinic_id").distinct()
    failed = rejects.groupBy("clinic_id", "source_table", "error_type").agg(F.count("*").alias("n"))
    counts = reduce(DataFrame.unionByName, [
        read[entity].groupBy("clinic_id").agg(F.count("*").alias("rows_read")).withColumn("entity", F.lit(entity))
        for entity, _ in ENTITY_SOURCES])
    pairs = F.explode(F.array(*(F.struct(F.lit(e).alias("entity"), F.lit(s).alias("source_table")) for e, s in ENTITY_SOURCES)))
    rates = (clinics.select("clinic_id", pairs.alias("e")).select("clinic_id", "e.*")
             .join(counts, ["clinic_id", "entity"], "left")
             .join(failed.groupBy("clinic_id", "source_table").agg(F.sum("n").alias("bad")), ["clinic_id", "source_table"], "left")
             .withColumn("bad", F.coalesce("bad", F.lit(0))))
    rates = rates.where("rows_read is null or bad * 100 > rows_read").select(
        "clinic_id", F.when(F.col("rows_read").isNull(), "no_rows").otherwise("error_rate").alias("kind"),
        F.col("entity").alias("subject"),
        F.when(F.col("rows_read").isNull() | (F.col("bad") * 20 > F.col("rows_read")), "critical").otherwise("warning").alias("severity"),
        F.when(F.col("rows_read").isNull(), 0).otherwise(F.col("bad")).cast("bigint").alias("error_rows"))
    known = runs.select("clinic_id", F.explode("errors").alias("e")).select("clinic_id", "e.error_type").distinct()
    new = (failed.join(clinics, "clinic_id", "left_semi").join(known, ["clinic_id", "error_type"], "left_anti")
           .groupBy("clinic_id", "error_type").agg(F.sum("n").alias("error_rows")))
    return rates.unionByName(new.select(
        "clinic_id", F.lit("new_error_type").alias("kind"), F.col("error_type").alias("subject"), F.lit("warning").alias("severity"),
        "error_rows"))


# ------------------------------------------------------------------ approval queue and outcomes

def approval_queue_refresh(state: DataFrame, fresh: DataFrame) -> DataFrame:
    """The approval queue after a night: owners' decisions stay, pending inflation rows are replaced.

    A fresh row is left out if the same recommendation is already approved. A
    clinic with pending .99-ending rows gets no new ones.
    """
    queue = stored(state, "recommendation")
    key = ["clinic_id", "strategy", "service_code"]
    pending = F.coalesce(F.col("status") == "pending", F.lit(False))
    replaced = pending & F.coalesce(F.col("strategy") == "inflation_catchup", F.lit(False))
    waiting = queue.where(pending & (F.col("strategy") == "price_ending")).select("clinic_id", "strategy").distinct()
    added = (fresh.join(queue.where("status = 'approved'").select(*key).distinct(), key, "left_anti")
             .join(waiting, ["clinic_id", "strategy"], "left_anti"))
    prices = [F.col(c).cast("decimal(10,2)").alias(c) for c in ("old_price", "suggested_price")]
    return queue.where(~replaced).select(F.col("id").alias("stored_id"), *key, "status", *prices).unionByName(
        added.select(F.lit(None).cast(state.schema["id"].dataType).alias("stored_id"), *key, F.lit("pending").alias("status"), *prices))


def outcome_monitor(state: DataFrame, outcomes: DataFrame, as_of="2025-07-01", quiet_days: int = 30) -> DataFrame:
    """Stored outcomes of price changes after measuring again, with new and cleared flags.

    Adjusted prices are not measured any more, nor are flags that the owner
    dismissed less than ``quiet_days`` ago.
    """
    key = ["clinic_id", "service_code", "review_id"]
    now = utc_midnight(as_of)
    old = stored(state, "outcome").dropna(subset=key).groupBy(*key).agg(
        F.max_by(F.struct("status", "last_flagged_at", "dismissed_at"), "id").alias("old"))
    new = outcomes.select(*key, F.struct("status", "visit_delta_pct", "revenue_delta_pct").alias("new"))
    before = F.col("old.status")
    recent = F.col("old.dismissed_at") > now - F.expr(f"interval {24 * quiet_days - 12} hours")  # days are rounded
    quiet = F.coalesce((before == "adjusted") | ((before == "monitoring") & recent), F.lit(False))
    both = old.join(new, key, "full_outer").withColumn("new", F.when(~quiet, F.col("new")))
    measured, status = F.col("new").isNotNull(), F.col("new.status")
    flagged = F.coalesce(status == "flagged", F.lit(False))
    return both.select(
        *key, F.when(measured, status).otherwise(before).alias("status"), "new.visit_delta_pct", "new.revenue_delta_pct",
        F.when(flagged, now).otherwise(F.col("old.last_flagged_at")).alias("last_flagged_at"),
        F.when(~flagged, F.col("old.dismissed_at")).alias("dismissed_at"),
        F.when(~measured, "kept").when(flagged & ~before.eqNullSafe("flagged"), "new_flag")
        .when((status == "ok") & before.isin("flagged", "monitoring"), "cleared").otherwise("measured").alias("change"))


# ------------------------------------------------------------------ campaigns

def campaign_sync(state: DataFrame, live_prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Items of active campaigns after a night: done if the live price is the suggested one or the owner says so."""
    items = stored(state, "campaign").where("status = 'active'").select(
        F.col("id").alias("campaign"), "clinic_id", "activated_at", F.posexplode("items").alias("position", "item")).where("item is not null")
    items = items.select("campaign", (F.col("position") + 1).alias("position"), "clinic_id", "activated_at", "item.*")
    live = latest_live_prices(live_prices).select(*SERVICE, F.col("price").alias("live_price"))
    last = lambda action: F.max(F.when(F.col("action") == action, F.col("acted_at")))
    by_hand = actions.where("target_kind = 'campaign_item'").groupBy(*SERVICE).agg(
        last("implement").alias("implemented_at"), last("skip").alias("skipped_at"))
    true = lambda c: F.coalesce(c, F.lit(False))
    was_done, was_skipped = true(F.col("status") == "implemented"), true(F.col("status") == "skipped")
    done = was_done | true(F.abs(F.col("live_price") - F.col("suggested_price")) < 0.01) | true(
        F.col("implemented_at") >= F.col("activated_at"))
    skipped = was_skipped | true(F.col("skipped_at") >= F.col("activated_at"))
    return items.join(live, SERVICE, "left").join(by_hand, SERVICE, "left").select(
        "campaign", "position", *SERVICE,
        F.when(done, "implemented").when(skipped, "skipped").otherwise("pending").alias("status"),
        _zero(F.when(was_done, F.col("captured")).when(done, F.col("potential")), "decimal(18,2)").alias("captured"),
        F.when(done & ~was_done, "item_implemented").when(~done & skipped & ~was_skipped, "item_skipped").alias("event"))


# ------------------------------------------------------------------ price tests

def test_blocks(state: DataFrame, tests: DataFrame, as_of="2025-07-01", cooldown_days: int = 30) -> DataFrame:
    """Services that the owner repriced lately or that run a test, and the running tests which the owner's change ends."""
    changes = stored(state, "recommendation").where("service_code is not null and implemented_at is not null").groupBy(*SERVICE).agg(
        utc_date(F.max("implemented_at")).alias("changed_on"))
    running = tests.where("status = 'running'").join(changes, SERVICE, "left").groupBy(*SERVICE).agg(
        F.count("*").alias("running_tests"), F.count_if(F.col("start_date") < F.col("changed_on")).alias("overridden_tests"))
    out = changes.join(running, SERVICE, "full_outer").select(
        *SERVICE, "changed_on", F.date_add("changed_on", cooldown_days).alias("cooldown_until"),
        *(_zero(F.col(c), "bigint").alias(c) for c in ("running_tests", "overridden_tests")))
    cooling = F.coalesce(F.col("cooldown_until") > as_date(as_of), F.lit(False))
    reason = F.when(cooling, "cooldown").when(F.col("running_tests") > F.col("overridden_tests"), "already_running")
    return out.where(cooling | (F.col("running_tests") > 0)).select(
        *SERVICE, reason.alias("reason"), "changed_on", "cooldown_until", "running_tests", "overridden_tests")


def experiment_cycle_fill(price_list, inflation, elasticity, tests, days, monthly, seasonality, as_of="2025-07-01",
                          most: int = 20) -> DataFrame:
    """Measure running tests, then fill every clinic up to ``most`` tests with its best-scored services."""
    figures = (tests, days, monthly, seasonality, as_of)
    ended = measure_experiments(*figures).unionByName(measure_rollouts(*figures)).where("new_status is not null").select("id")
    live = tests.where(F.col("status").isin("pending", "running")).join(ended, "id", "left_anti")
    busy = live.groupBy("clinic_id").agg(F.count("*").alias("busy"))
    label = F.col("elasticity_label")
    picked = (pick_experiments(price_list, inflation, elasticity, live, most).join(busy, "clinic_id", "left")
              .where(F.col("rank") <= most - F.coalesce("busy", F.lit(0)))
              .select(*SERVICE, "rank", "elasticity_label",
                      F.when(label == "inelastic", 3.0).when(label == "moderate", 2.0).otherwise(1.0).alias("nudge_pct")))
    planned = plan_directional_experiments(picked.withColumn("seq", F.col("rank")), price_list, days).drop("seq")
    return picked.join(planned, SERVICE).select(
        *SERVICE, "rank", "elasticity_label", "nudge_pct", "old_price", "test_price", "change_pct", "baseline_volume", "reject_reason")
