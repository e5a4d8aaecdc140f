"""Named jobs over a folder of landed tables: each takes ``(spark, base_dir)`` and returns a DataFrame.

Defaults follow the nightly setup: reports are as of 2025-07-01, .99-ending
analysis looks at 2024, and inflation catch-up targets 2026.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approvals, demand, experiments, health, inventory, kpis, loads, owner_reports, prices, recommend, stored_state
from ..operators import standardize as st
from ..streaming.entities import ENTITIES
from . import jobs
from .context import Lake


def _lake(spark: SparkSession, base_dir: str) -> Lake:
    return Lake.of(spark, base_dir)


# ------------------------------------------------------------------ standardization

def land_raw_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrival of every raw transaction line key."""
    return _lake(spark, base_dir).landed.drop(*st.LINE_KEY)


def std_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard ledger rows before de-duplication and purging."""
    return _lake(spark, base_dir).std_transactions.select(*st.LEDGER_COLUMNS)


def reject_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows that fail standardization, with the reason."""
    return _lake(spark, base_dir).rejects


def dedup_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-clinic counts before and after removing repeated ledger lines."""
    return _lake(spark, base_dir).dedup_report


def purge_date_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-clinic counts of lines removed as known import dumps."""
    return _lake(spark, base_dir).purge_report


def resolve_service_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).service_names


def std_service_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).catalog


def std_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).visits


def std_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).clients


def std_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).patients


def std_appointments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).appointments


def std_vaccines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).vaccines


def tenant_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return st.tenant_scope(lake.ledger, lake.raw("clinic_setup"))


# ------------------------------------------------------------------ KPIs

def daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return kpis.daily_kpis(lake.ledger, lake.visits, lake.vaccines, lake.appointments, "2024-01-01", "2024-12-31")


def daily_line_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.daily_line_kpis(_lake(spark, base_dir).ledger)


def new_clients_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.new_clients_daily(_lake(spark, base_dir).visits)


def service_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.service_daily(_lake(spark, base_dir).ledger, "2024-07-01", "2025-07-01")


def service_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.service_usage(_lake(spark, base_dir).ledger)


def service_usage_latest_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.service_usage_latest_type(_lake(spark, base_dir).ledger)


def daily_staff_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost, hours and number of staff per clinic and day."""
    return kpis.daily_staff_cost(_lake(spark, base_dir).raw("staff_shifts"))


def monthly_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).monthly


def baseline_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.baseline_trends(_lake(spark, base_dir).monthly)


def active_services(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).active


def monthly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return kpis.monthly_kpis(lake.ledger, lake.visits)


def usage_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.usage_by_period(_lake(spark, base_dir).ledger)


# ------------------------------------------------------------------ prices

def monthly_mode_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).mode_prices


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).history


def current_price_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).price_list


def modal_price_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.modal_price_list(_lake(spark, base_dir).price_counts)


def cpi_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return prices.cpi_factors_table(_lake(spark, base_dir).raw("cpi_rates"))


# ------------------------------------------------------------------ recommendations

def price_ending_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.price_ending_summary(_lake(spark, base_dir).ledger)


def price_ending_top(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.price_ending_top(_lake(spark, base_dir).ledger)


def price_ending_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which services should move to a .99 price, and what would that earn."""
    return _lake(spark, base_dir).price_ending


def inflation_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).inflation


def last_raise_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).last_raise.select(
        "clinic_id", "service_code", "description", "cur_price", "lines", "last_raise_year")


def stale_price_review(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).stale_review.where("flagged").select(
        "clinic_id", "service_code", "description", "price_old", "price_new", "lines", "annual_uplift", "owed_pct",
        "years_stale")


def pricing_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return recommend.pricing_health_report(lake.stale_review, lake.raw("cpi_rates"), lake.as_of)


def recommendation_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).queue.select(
        "queue_id", "clinic_id", "strategy", "service_code", "service_name", "old_price", "suggested_price",
        "annual_uplift", "priority", "status")


def quarterly_price_review(spark: SparkSession, base_dir: str) -> DataFrame:
    from pyspark.sql import Window

    lake = _lake(spark, base_dir)
    rev = lake.stale_review.where("flagged")
    w = Window.partitionBy("clinic_id").orderBy(F.col("annual_uplift").desc(), "service_code", "description")
    return rev.select(
        "clinic_id", F.lit(recommend.review_id_of(lake.as_of)).alias("review_id"),
        F.row_number().over(w).alias("position"), "service_code", "description", "price_old", "price_new",
        "annual_uplift")


# ------------------------------------------------------------------ demand

_ELASTICITY_COLUMNS = (
    "clinic_id", "service_code", "price_before", "price_after", "price_change_pct", "volume_before", "volume_after",
    "volume_change_pct", "elasticity", "elasticity_label", "measured_days", "confidence",
)


def price_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).change_events


def price_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).elasticity.select(*_ELASTICITY_COLUMNS)


def adjusted_elasticity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).adjusted.select(
        "clinic_id", "service_code", "price_before", "price_after", "clinic_growth", "adjusted_change",
        "adjusted_elasticity", "adjusted_label", "confidence", "measured_days")


def reconstruct_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).visit_lines


def shoppability(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.shoppability(_lake(spark, base_dir).visit_lines)


def shoppability_by_invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand.shoppability_by_invoice(_lake(spark, base_dir).ledger)


def co_purchase_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).pairs


def top_co_purchased(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).top_partners


def basket_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).depth


def service_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).trends


def service_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).seasonality


def repricing_cadence(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).cadence


def peer_price_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).peer_gap


def service_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).metrics


def basket_guardrail(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return demand.basket_guardrail(lake.raw("price_tests"), lake.ledger)


def demand_analysis_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-clinic summary of the demand analysis: elasticity labels, profiled services, basket depth."""
    lake = _lake(spark, base_dir)
    adj = lake.adjusted.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("elasticity_records"),
        *[F.count_if(F.col("elasticity_label") == lab).alias(f"raw_{lab}") for lab in ("inelastic", "moderate", "elastic")],
        *[F.count_if(F.col("adjusted_label") == lab).alias(f"adj_{lab}")
          for lab in ("inelastic", "moderate", "elastic", "unknown")],
    )
    met = lake.metrics.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("services_analyzed"),
        F.count(F.col("top_partners")).alias("with_co_purchase"),
        F.round(F.avg("avg_items"), 1).cast("decimal(10,1)").alias("avg_items"),
    )
    clinics = lake.ledger.select("clinic_id").distinct()
    out = clinics.join(adj, "clinic_id", "left").join(met, "clinic_id", "left")
    counts = ["elasticity_records", "raw_inelastic", "raw_moderate", "raw_elastic", "adj_inelastic", "adj_moderate",
              "adj_elastic", "adj_unknown", "services_analyzed", "with_co_purchase"]
    return out.select("clinic_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                      "avg_items")


# ------------------------------------------------------------------ experiments

def evaluate_services(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).evaluated


def evaluation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return experiments.evaluation_summary(lake.evaluated, lake.as_of)


def pick_experiments(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return experiments.pick_experiments(lake.price_list, lake.inflation, lake.elasticity, lake.tests)


def plan_experiments(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return experiments.plan_experiments(experiments.start_requests(lake.actions), lake.price_list, lake.adjusted,
                                        lake.service_days, lake.tests, lake.as_of)


def measure_experiments(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return experiments.measure_experiments(lake.tests, lake.service_days, lake.monthly, lake.seasonality, lake.as_of).drop(
        "clinic_id", "service_code")


def measure_rollouts(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return experiments.measure_rollouts(lake.tests, lake.service_days, lake.monthly, lake.seasonality, lake.as_of).drop(
        "clinic_id", "service_code")


def experiment_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return experiments.experiment_cycle(lake.raw("clinic_setup"), lake.tests, lake.evaluated, lake.service_days,
                                        lake.monthly, lake.seasonality, lake.adjusted, lake.price_list, lake.as_of,
                                        blocks=lake.blocks)


def weekly_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return experiments.weekly_digest(lake.tests, lake.as_of)


def rollout_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiments.rollout_digest(_lake(spark, base_dir).tests)


def insights_inbox(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return experiments.insights_inbox(lake.tests, lake.actions, lake.as_of)


def apply_insight_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return experiments.apply_insight_actions(lake.actions, lake.tests)


# ------------------------------------------------------------------ approvals

def apply_queue_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).decisions.select("queue_id", "status", "decided_at", "decided_by", "dismiss_reason")


def approval_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).approval_baselines.drop("decided_at")


def approval_baselines_trailing(spark: SparkSession, base_dir: str) -> DataFrame:
    """What approved services earned a day in the 90 days before, to measure the new price against."""
    lake = _lake(spark, base_dir)
    daily = kpis.service_daily_of(lake.ledger.where(kpis.valid_sale()))
    return approvals.approval_baselines_trailing(lake.decisions, lake.queue, daily)


def implement_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price-list changes of implemented recommendations, with the tests they end and the rollout they open."""
    lake = _lake(spark, base_dir)
    implemented, ended, rollouts = approvals.implement_recommendations(lake.decisions, lake.actions, lake.tests,
                                                                       lake.service_days)
    ended_n = ended.groupBy("queue_id").agg(F.count(F.lit(1)).alias("tests_reverted"))
    roll = rollouts.select(F.col("id").alias("rollout_id"), "baseline_revenue", "baseline_volume", "baseline_days",
                           F.regexp_replace("id", "^rollout:", "").alias("queue_id"))
    return implemented.join(ended_n, "queue_id", "left").join(roll, "queue_id", "left").select(
        "queue_id", "clinic_id", "service_code", "strategy", "old_price", "new_price", "implemented_on",
        "cooldown_until", F.coalesce("tests_reverted", F.lit(0)).cast("bigint").alias("tests_reverted"),
        "rollout_id", "baseline_revenue", "baseline_volume", "baseline_days")


def campaign_results(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return approvals.campaign_results(lake.active_baselines, lake.service_days)


def campaign_results_units(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    sd = kpis.service_daily(lake.ledger, "2024-07-01", "2025-07-01")
    return approvals.campaign_results_units(lake.active_baselines, sd, lake.ledger, "2024-07-01", "2025-07-01")


def price_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return approvals.price_outcomes(approvals.approved_changes(lake.actions), lake.service_days)


# ------------------------------------------------------------------ campaigns and health

def activate_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).campaigns


def campaign_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).progress


def campaign_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).health_baselines.drop("clinic_id")


def health_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).snapshots


def health_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).clinic_alerts.drop("clinic_id")


def item_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).item_baselines.drop("clinic_id")


def item_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lake(spark, base_dir).item_alerts.drop("clinic_id")


def alert_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return health.alert_insights(lake.clinic_alerts, lake.item_alerts)


def campaign_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return health.campaign_feeds(lake.campaigns, lake.progress_items, lake.clinic_alerts)


def health_series(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return health.health_series(lake.snapshots, lake.health_baselines)


def daily_health_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts of the day before the report date, counted per campaign, source and severity."""
    lake = _lake(spark, base_dir)
    day = F.date_sub(F.lit(lake.as_of).cast("date"), 1)
    clinic = lake.clinic_alerts.where(F.col("day") == day).select("campaign_id", F.lit("clinic").alias("source"),
                                                                  "severity")
    items = lake.item_alerts.select("campaign_id", F.lit("item").alias("source"), "severity")
    return clinic.unionByName(items).groupBy("campaign_id", "source", "severity").agg(
        F.count(F.lit(1)).alias("alerts"))


# ------------------------------------------------------------------ whole jobs, quality, inventory

def standardize_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run log of a dry standardization run: rows read, written and rejected per clinic and entity."""
    return jobs.standardize_all(_lake(spark, base_dir))


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.data_quality_report(_lake(spark, base_dir))


def po_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.purchase_orders(_lake(spark, base_dir))[1]


def po_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.purchase_orders(_lake(spark, base_dir))[2]


def inventory_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.purchase_orders(_lake(spark, base_dir))[3]


def purchase_order_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    feed, headers, lines, receipts = jobs.purchase_orders(_lake(spark, base_dir))
    return inventory.purchase_order_intake(feed, headers, lines, receipts)


def notification_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    outcomes = approvals.price_outcomes(approvals.approved_changes(lake.actions), lake.service_days)
    return jobs.notification_outbox(lake.stale_review, outcomes)


def clinic_onboarding(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.clinic_onboarding(_lake(spark, base_dir))


def plan_directional_experiments(spark: SparkSession, base_dir: str) -> DataFrame:
    lake = _lake(spark, base_dir)
    return experiments.plan_directional_experiments(experiments.start_requests(lake.actions), lake.price_list,
                                                    lake.service_days)


# ------------------------------------------------------------------ stored state

def live_price_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue lost to prices that were set but not charged."""
    lake = _lake(spark, base_dir)
    return stored_state.live_price_audit(lake.raw("live_prices"), lake.ledger)


def daily_clinic_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each day's revenue after goods and staff."""
    lake = _lake(spark, base_dir)
    return stored_state.daily_clinic_margin(lake.ledger, lake.catalog, lake.raw("staff_shifts"))


def incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily service figures that lines since the last successful run change."""
    lake = _lake(spark, base_dir)
    return stored_state.incremental_refresh(lake.landed, lake.ledger, lake.raw("load_runs"))


def standardization_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is wrong with the latest exports: missing ones, high error rates, new kinds of errors."""
    lake = _lake(spark, base_dir)
    return stored_state.standardization_alerts(lake.raw("clinic_setup"), jobs.raw_entities(lake), lake.rejects, lake.raw("load_runs"))


def approval_queue_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored approval queue with tonight's recommendations."""
    lake = _lake(spark, base_dir)
    return stored_state.approval_queue_refresh(lake.raw("pricing_state"), lake.queue)


def outcome_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored outcomes of approved price changes, measured again."""
    lake = _lake(spark, base_dir)
    outcomes = approvals.price_outcomes(approvals.approved_changes(lake.actions), lake.service_days)
    return stored_state.outcome_monitor(lake.raw("pricing_state"), outcomes, lake.as_of)


def campaign_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the items of stored campaigns have come."""
    lake = _lake(spark, base_dir)
    return stored_state.campaign_sync(lake.raw("pricing_state"), lake.raw("live_prices"), lake.actions)


def test_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Services on which no price test may start now."""
    lake = _lake(spark, base_dir)
    return lake.blocks


def unread_alert_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert inbox without what owners marked as read."""
    lake = _lake(spark, base_dir)
    read = stored_state.stored(lake.raw("pricing_state"), "insight")
    return health.unread_alert_insights(lake.clinic_alerts, lake.item_alerts, read)


def experiment_cycle_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tests that fill every clinic up to twenty."""
    lake = _lake(spark, base_dir)
    return stored_state.experiment_cycle_fill(lake.price_list, lake.inflation, lake.elasticity, lake.tests, lake.service_days,
                                              lake.monthly, lake.seasonality, lake.as_of)


# ------------------------------------------------------------------ owner reports and loads

def clinic_benchmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Margins of the last year per category, beside those of other clinics."""
    lake = _lake(spark, base_dir)
    year_ago = F.add_months(F.lit(lake.as_of).cast("date"), -12)
    return owner_reports.clinic_benchmarks(lake.ledger, lake.catalog, lake.raw("clinic_setup"), year_ago, lake.as_of)


def revenue_share_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue of repriced services against their baseline, for revenue-share invoices."""
    lake = _lake(spark, base_dir)
    return owner_reports.revenue_share_statement(lake.raw("pricing_state"), lake.ledger, lake.as_of)


def inventory_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units bought and billed per service."""
    lake = _lake(spark, base_dir)
    return inventory.inventory_usage(inventory_receipts(spark, base_dir), lake.raw("raw_items"), lake.ledger)


def incremental_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard rows that exports since each clinic's last successful run add or change."""
    lake = _lake(spark, base_dir)
    return loads.incremental_standardize({t.source: lake.raw(t.source) for t in loads.STANDARD_TABLES.values()}, lake.raw("load_runs"))


def nightly_catch_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily revenue that each missed night changes."""
    lake = _lake(spark, base_dir)
    return loads.nightly_catch_up(lake.loaded_ledger, lake.raw("load_runs"), lake.as_of)


# ------------------------------------------------------------------ streams

def stream_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard ledger built by replaying the raw export through the standardizing stream."""
    return jobs.replay_standardize(_lake(spark, base_dir))


def stream_service_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service-daily table kept current by replaying the ledger as a stream."""
    return jobs.replay_service_daily(_lake(spark, base_dir))


def stream_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items, visits, clients, patients, appointments and vaccines, standardized as streams."""
    # A stream reads a folder or a pattern; the pattern also fits an export that is one file.
    return jobs.run_stream_entities(spark, {e.source: f"{base_dir}/{e.source}.parque[t]" for e in ENTITIES.values()})
