"""The nightly run: compute the results of all jobs as of a day, and store them in one commit.

Each stored table has a rule for rows that are there already, so a second run on
the same exports and day changes no table. Owners' decisions, tests, campaigns and
notifications are carried from night to night.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import as_date, utc_date
from ..operators import experiments, health, inventory, kpis, recommend, stored_state
from ..sources.sinks import KEEP_OLD, NEW_IF_NOT_BLANK, NEW_IF_NOT_NULL, merge_by_key, replace_slice
from ..sources.store import Commit, Store, by_key, by_month
from . import queries as Q
from .context import AS_OF, Lake

UPSERT = "upsert"    # rows with a stored key take its place, column by column
ADD = "add"          # rows with a stored key are left out
REPLACE = "replace"  # the loaded clinics' stored rows (those of this run's days or review) go
WHOLE = "whole"      # the job has worked the stored rows in already


@dataclass
class Night:
    """One run: its day, the tables it reads, and the stored tables as they are so far."""

    lake: Lake
    stored: Commit

    @property
    def as_of(self) -> str:
        return self.lake.as_of

    def ago(self, days: int) -> str:
        return (dt.date.fromisoformat(self.as_of) - dt.timedelta(days=days)).isoformat()

    def __call__(self, job: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        return job(self.lake.spark, self.lake.base_dir)


@dataclass(frozen=True)
class Result:
    """A stored table, the job that fills it, and what happens to rows that it holds already."""

    name: str
    job: Callable[[Night], DataFrame]
    rule: str
    key: tuple[str, ...] = ()
    policy: dict[str, str] = field(default_factory=dict)
    covers: Callable[[Night], Column] | None = None  # which stored rows this run works out again; all, if None
    month_of: str | None = None  # the day column by which the table is sliced; by key otherwise

    @property
    def slices(self) -> Column:
        return by_month(self.month_of) if self.month_of else by_key(*(self.key or ("clinic_id",)))

    def content(self, night: Night, clinics: DataFrame) -> DataFrame:
        old, fresh = night.stored.read(self.name), self.job(night)
        if old is None or self.rule == WHOLE:
            return fresh
        if self.rule == UPSERT:
            return merge_by_key(old, fresh, self.key, self.policy)
        if self.rule == ADD:
            return old.unionByName(fresh.join(old.select(*self.key), list(self.key), "left_anti"))
        gone = F.col("loaded") if self.covers is None else F.col("loaded") & self.covers(night)
        marked = old.join(clinics.withColumn("loaded", F.lit(True)), "clinic_id", "left")
        return replace_slice(marked, fresh.withColumn("loaded", F.lit(True)), gone).select(old.columns)


def last_year(column: str) -> Callable[[Night], Column]:
    return lambda night: (F.col(column) >= as_date(night.ago(365))) & (F.col(column) < as_date(night.as_of))


# ------------------------------------------------------------------ tables that carry state

SERVICE = ["clinic_id", "service_code"]


def approval_queue(night: Night) -> DataFrame:
    """The stored queue with the owners' decisions since, and tonight's recommendations.

    A decision counts for pending rows that were there when it was made, the
    first one first. So a recommendation that comes back later waits for a new decision.
    """
    columns = ["queue_id", *SERVICE, "strategy", "status", "old_price", "suggested_price", "created_on", "decided_at", "decided_by"]
    old = night.stored.read("approval_queue")
    if old is None:
        old = stored_state.stored(night.lake.raw("pricing_state"), "recommendation").select(
            F.col("id").cast("string").alias("queue_id"), *SERVICE, "strategy", "status", "old_price", "suggested_price",
            utc_date("created_at").alias("created_on"), F.col("approved_at").alias("decided_at"), F.lit(None).cast("string").alias("decided_by"))
    names = {"99_pricing": "price_ending", "inflation": "inflation_catchup"}
    strategy = F.coalesce(*(F.when(F.col("strategy") == k, v) for k, v in names.items()))
    acts = night.lake.actions.where("target_kind = 'recommendation' and action in ('approve', 'dismiss')").select(
        *SERVICE, strategy.alias("strategy"), "seq", "action", "acted_at", "user_id")
    pending = old.where("status = 'pending'").select("queue_id", *SERVICE, "strategy", "created_on")
    first = (pending.join(acts, [*SERVICE, "strategy"]).where(utc_date("acted_at") >= F.col("created_on"))
             .groupBy("queue_id").agg(F.min_by(F.struct("action", "acted_at", "user_id"), "seq").alias("act")))
    decided = old.join(first, "queue_id", "left").withColumns({
        "status": F.when(F.col("act.action") == "approve", "approved").when(F.col("act.action") == "dismiss", "dismissed").otherwise(F.col("status")),
        "decided_at": F.coalesce("act.acted_at", "decided_at"), "decided_by": F.coalesce("act.user_id", "decided_by")}).select(columns)
    state = decided.withColumns({"kind": F.lit("recommendation"), "id": F.col("queue_id")})
    refreshed = stored_state.approval_queue_refresh(state, night.lake.queue)
    kept = decided.join(refreshed.where("stored_id is not null").select(F.col("stored_id").alias("queue_id")), "queue_id", "left_semi")
    new = refreshed.where("stored_id is null").select(
        F.concat_ws(":", *SERVICE, "strategy", F.lit(night.as_of)).alias("queue_id"), *SERVICE, "strategy", "status", "old_price", "suggested_price",
        as_date(night.as_of).alias("created_on"), F.lit(None).cast("timestamp").alias("decided_at"), F.lit(None).cast("string").alias("decided_by"))
    return kept.unionByName(new.join(kept.select("queue_id"), "queue_id", "left_anti"))


def price_list(night: Night) -> DataFrame:
    """Current prices with what owners changed since: implemented and restored prices, and how long tests must wait."""
    implemented = night(Q.implement_recommendations).select(*SERVICE, F.col("new_price").alias("price"), F.col("implemented_on").alias("day"))
    restored = night(Q.apply_insight_actions).where("restored_price is not null").join(
        night.lake.actions.select("seq", utc_date("acted_at").alias("day")), "seq").select(*SERVICE, F.col("restored_price").alias("price"), "day")
    changed = implemented.unionByName(restored).groupBy(*SERVICE).agg(F.max(F.struct("day", "price")).alias("change"))
    listed = night.lake.price_list.join(changed, SERVICE, "left").join(night.lake.blocks.select(*SERVICE, "cooldown_until"), SERVICE, "left")
    newer = F.coalesce(F.col("change.day") > F.col("price_set_date"), F.lit(False))
    own = F.when(F.col("change").isNotNull(), F.date_add("change.day", 30))
    return listed.withColumns({
        "current_price": F.when(newer, F.col("change.price")).otherwise(F.col("current_price")).cast("decimal(10,2)"),
        "price_set_date": F.when(newer, F.col("change.day")).otherwise(F.col("price_set_date")),
        "cooldown_until": F.greatest("cooldown_until", own)}).drop("change")


def price_tests(night: Night) -> DataFrame:
    """Price tests with the status that measuring or the owner's own change gave them, and the accepted new ones."""
    lake = night.lake
    measured = night(Q.measure_experiments).unionByName(night(Q.measure_rollouts))
    overridden = experiments.overridden_tests(lake.tests, lake.blocks).select("id", F.lit("reverted").alias("overridden"))
    columns = ["id", *SERVICE, "old_price", "test_price", "start_date", "status", "outcome", "net_change"]
    known = lake.tests.join(measured.select("id", "outcome", "net_change", "new_status"), "id", "left").join(overridden, "id", "left").withColumn(
        "status", F.coalesce("overridden", "new_status", "status")).select(*columns)
    started = night(Q.plan_experiments).where("reject_reason is null").select(
        F.concat_ws(":", F.lit("request"), "seq").alias("id"), *SERVICE, "old_price", "test_price",
        as_date(night.as_of).alias("start_date"), F.lit("running").alias("status"), F.lit(None).cast("string").alias("outcome"),
        F.lit(None).cast("double").alias("net_change"))
    return known.unionByName(started)


def campaign_items(night: Night) -> DataFrame:
    """Items of all stored campaigns: new ones as pending, then by live price and owner action."""
    campaigns, old, new = night.stored.read("campaigns"), night.stored.read("campaign_items"), night.lake.campaign_items
    if old is not None:
        known = old.select("campaign_id").distinct()
        new = old.select(new.columns).unionByName(new.join(known, "campaign_id", "left_anti"))
    items = new.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
    return health.campaign_progress(campaigns, items, night.lake.price_list, night.lake.actions)[1]


def campaign_snapshots(night: Night) -> DataFrame:
    """The day's progress of each stored campaign."""
    items = night.stored.read("campaign_items")
    return items.groupBy("campaign_id", "clinic_id").agg(
        *(F.count_if(F.col("status") == s).alias(s) for s in ("implemented", "skipped", "pending")),
        F.sum("captured_uplift").cast("decimal(18,2)").alias("captured_uplift")).withColumn("day", as_date(night.as_of))


def notifications(night: Night) -> DataFrame:
    """Notices to deliver, each about one review or one day."""
    about = F.when(F.col("kind") == "review_ready", recommend.review_id_of(night.as_of)).otherwise(night.as_of)
    return night(Q.notification_outbox).withColumn("about", about)


def audit_events(night: Night) -> DataFrame:
    """One event for each started, refused or ended test, activated campaign, changed campaign item and applied owner action."""
    def events(df: DataFrame, kind, *subject: str) -> DataFrame:
        kind = F.lit(kind) if isinstance(kind, str) else kind
        return df.select(F.concat_ws(":", kind, *subject).alias("event_id"), "clinic_id", kind.alias("kind"))

    tests, items = night.stored.read("price_tests"), night.stored.read("campaign_items").where("status <> 'pending'")
    parts = [
        events(tests.where("status <> 'running' and (outcome is not null or status = 'reverted')"), F.concat(F.lit("test_"), F.col("status")), "id"),
        events(tests.where("id like 'request:%'"), "test_started", "id"),
        events(night(Q.plan_experiments).where("reject_reason is not null"), F.concat(F.lit("test_refused_"), F.col("reject_reason")), "seq"),
        events(night.stored.read("campaigns"), "campaign_activated", "campaign_id"),
        events(items, F.concat(F.lit("item_"), F.col("status")), "campaign_id", "treatment_code"),
        events(night(Q.apply_insight_actions).where("applied"), F.col("event_type"), "seq"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def inventory_movements(night: Night) -> DataFrame:
    """Units received through purchase orders, and units that went out with invoices."""
    lake, receipts = night.lake, night(Q.inventory_receipts)
    return receipts.unionByName(inventory.invoice_dispenses(receipts, lake.raw("raw_items"), lake.ledger), allowMissingColumns=True)


def run(query: Callable[[SparkSession, str], DataFrame]) -> Callable[[Night], DataFrame]:
    return lambda night: night(query)


RESULTS = (
    Result("raw_lines", run(Q.land_raw_exports), ADD, ("clinic_id", "id"), month_of="created_at"),
    Result("ledger", lambda night: night.lake.numbered_ledger, REPLACE, month_of="txn_date"),
    Result("rejects", run(Q.reject_rows), REPLACE, key=("source_table", "clinic_id", "row_id")),
    Result("clients", run(Q.std_clients), UPSERT, ("clinic_id", "client_id"), {
        **dict.fromkeys(("first_name", "last_name", "city", "province", "phone"), NEW_IF_NOT_BLANK),
        "postal_code": KEEP_OLD, "first_visit": KEEP_OLD}),
    Result("catalog", run(Q.std_service_catalog), UPSERT, ("clinic_id", "code"),
           {"category": KEEP_OLD, "price": KEEP_OLD, "cost": NEW_IF_NOT_NULL}),
    Result("purchase_orders", run(Q.po_headers), REPLACE, month_of="order_date"),
    Result("inventory_movements", inventory_movements, REPLACE, month_of="movement_date"),
    Result("daily_kpis", lambda night: kpis.daily_kpis(
        night.lake.ledger, night.lake.visits, night.lake.vaccines, night.lake.appointments, night.ago(365), night.ago(1)),
        REPLACE, covers=last_year("day"), month_of="day"),
    Result("service_daily", lambda night: kpis.service_daily(night.lake.ledger, night.ago(365), night.as_of),
           REPLACE, covers=last_year("day"), month_of="day"),
    Result("clinic_benchmarks", run(Q.clinic_benchmarks), REPLACE),
    Result("revenue_share_statements", run(Q.revenue_share_statement), REPLACE),
    Result("price_history", run(Q.price_history), REPLACE),
    Result("price_list", price_list, REPLACE),
    Result("price_elasticity", run(Q.price_elasticity), REPLACE),
    Result("service_metrics", run(Q.service_metrics), REPLACE),
    Result("approval_queue", approval_queue, WHOLE, ("queue_id",)),
    Result("price_reviews", run(Q.quarterly_price_review), REPLACE,
           covers=lambda night: F.col("review_id") == recommend.review_id_of(night.as_of)),
    Result("pricing_health", run(Q.pricing_health_report), UPSERT, ("clinic_id", "review_id")),
    Result("price_tests", price_tests, UPSERT, ("id",)),
    Result("price_outcomes", run(Q.outcome_monitor), UPSERT, (*SERVICE, "review_id")),
    Result("campaigns", run(Q.activate_campaigns), ADD, ("clinic_id", "campaign_type")),  # one is active at a time
    Result("campaign_items", campaign_items, WHOLE, ("campaign_id", "treatment_code")),
    Result("campaign_snapshots", campaign_snapshots, UPSERT, ("campaign_id", "day")),
    Result("campaign_results", run(Q.campaign_results), UPSERT, ("queue_id", "day"), month_of="day"),
    Result("item_baselines", run(Q.item_baselines), ADD, ("campaign_id", "service_code")),
    Result("health_snapshots", run(Q.health_snapshots), UPSERT, ("clinic_id", "day")),
    Result("health_alerts", run(Q.health_alerts), ADD, ("campaign_id", "day", "metric")),
    Result("notifications", notifications, ADD, ("clinic_id", "kind", "about")),
    Result("events", audit_events, ADD, ("event_id",)),
)
_NEEDS = {"campaign_items": ("campaigns",), "campaign_snapshots": ("campaigns", "campaign_items"), "events": ("price_tests", "campaigns", "campaign_items")}


def store_results(spark: SparkSession, base_dir: str, out_dir: str, names: Iterable[str] | None = None, as_of: str = AS_OF) -> DataFrame:
    """Store the results over ``base_dir`` as of a day (all, or those named and what they need) under ``out_dir``; return the run log.

    All tables change together at the end; if the run fails, none does. Read them with ``Store(spark, out_dir).read(name)``.
    """
    wanted = {r.name for r in RESULTS} if names is None else set(names).union(*(_NEEDS.get(n, ()) for n in names))
    started, log = dt.datetime.now(dt.timezone.utc), []
    with Lake.dated(spark, base_dir, as_of) as lake, Store(spark, out_dir).commit() as commit:
        night, clinics = Night(lake, commit), lake.landed.select("clinic_id").distinct()
        for result in RESULTS:
            if result.name in wanted:
                rows = commit.write(result.name, result.content(night, clinics), result.slices)
                log.append((as_of, result.name, rows, len(commit.written[result.name]), started))
        runs = spark.createDataFrame(log, "as_of string, table_name string, stored_rows long, changed_slices long, started_at timestamp")
        old = commit.read("run_log")
        commit.write("run_log", runs if old is None else old.unionByName(runs), F.col("as_of"))
    return runs
