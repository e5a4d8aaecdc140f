"""One place that turns a folder of landed tables into the standard layer.

``Lake`` builds each derived table lazily, once per session and folder, and
cuts the lineage of the ledger with a reliable checkpoint so every later job
starts from the written standard table instead of re-running standardization.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approvals, demand, experiments, health, kpis, prices, recommend, stored_state
from ..operators import standardize as st
from ..session import remove_written, scratch_path, spark_read_written
from ..sources.tables import read_table

_LAKES: dict[tuple[int, str], "Lake"] = {}

# Reports and decisions are dated to this day unless a job says otherwise.
AS_OF = "2025-07-01"


def by_service_and_day() -> Column:
    """Brings the lines of a service together, in order of their days; one number sorts much faster than three columns."""
    service = F.shiftleft(F.hash("service_code", "clinic_id").cast("bigint"), 32)
    return service.bitwiseOR(F.unix_date("txn_date").cast("bigint"))


class Lake:
    """Standard and derived tables over one folder of landed tables."""

    def __init__(self, spark: SparkSession, base_dir: str, materialize: bool = True, as_of: str = AS_OF):
        self.as_of = as_of
        self.spark = spark
        self.base_dir = base_dir
        self.materialize = materialize
        self._written: list[str] = []
        self._cached: list[DataFrame] = []

    @classmethod
    def of(cls, spark: SparkSession, base_dir: str) -> "Lake":
        key = (id(spark._jsparkSession), base_dir)
        lake = _LAKES.get(key)
        if lake is None:
            lake = _LAKES[key] = cls(spark, base_dir)
        return lake

    @classmethod
    @contextmanager
    def dated(cls, spark: SparkSession, base_dir: str, as_of: str) -> Iterator["Lake"]:
        """In the block, all named jobs over ``base_dir`` report as of another day, from tables of their own."""
        key = (id(spark._jsparkSession), base_dir)
        other = _LAKES.pop(key, None)
        _LAKES[key] = cls(spark, base_dir, as_of=as_of)
        try:
            yield _LAKES[key]
        finally:
            cls.forget(spark, base_dir)
            if other is not None:
                _LAKES[key] = other

    @classmethod
    def forget(cls, spark: SparkSession, base_dir: str) -> None:
        """Drop the derived tables remembered for ``base_dir`` so the next job rebuilds them,
        releasing cached stages and deleting the stage tables this lake wrote."""
        lake = _LAKES.pop((id(spark._jsparkSession), base_dir), None)
        if lake is None:
            return
        for df in lake._cached:
            df.unpersist()
        for path in lake._written:
            remove_written(spark, path)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def _keep(self, df: DataFrame, name: str, sort_by=()) -> DataFrame:
        """Ledger-sized stages read by several jobs: written once as a table in the shared workspace."""
        if not self.materialize:
            return df
        path = scratch_path(self.spark, name)
        self._written.append(path)
        return spark_read_written(df, path, sort_by)

    def _cache(self, df: DataFrame) -> DataFrame:
        """Small derived tables read by several jobs: kept in executor memory, spilling to disk.

        Losing an executor only means recomputing the lost blocks from lineage.
        """
        if not self.materialize:
            return df
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(kept)
        return kept

    # -------------------------------------------------------- transactions
    @cached_property
    def landed(self) -> DataFrame:
        return st.land_raw_exports(self.raw("raw_services"), keep_line_key=True)

    @cached_property
    def standard_lines(self) -> DataFrame:
        return st.standard_lines(self.landed)

    @cached_property
    def std_transactions(self) -> DataFrame:
        return st.std_transactions(self.landed)

    @cached_property
    def _dedup(self):
        return st.dedup_transactions(self.standard_lines)

    @cached_property
    def _purge(self):
        return st.purge_date_ranges(self._dedup[0])

    @cached_property
    def billed_lines(self) -> DataFrame:
        """Standard lines without repeats, with their copies and load times: the one table behind the ledger and the
        catalog's figures, so that the exports are standardized once.

        No job needs line numbers, which cost more than all the rest; ``numbered_ledger`` has them.
        """
        return self._keep(st.count_repeats(self.standard_lines).drop("record_key"), "billed_lines", (by_service_and_day(),))

    @cached_property
    def loaded_ledger(self) -> DataFrame:
        """The ledger with the load time of each line."""
        return st.purge_date_ranges(self.billed_lines)[0].drop("copies")

    @cached_property
    def ledger(self) -> DataFrame:
        """Standardized, de-duplicated and purged lines: the basis of every pricing job."""
        return self.loaded_ledger.drop("created_at")

    @property
    def numbered_ledger(self) -> DataFrame:
        """The ledger with its line numbers, as it is stored."""
        kept, _ = st.dedup_transactions(self.std_transactions)
        return st.purge_date_ranges(kept)[0].select(*st.LEDGER_COLUMNS)

    @property
    def dedup_report(self) -> DataFrame:
        return self._dedup[1]

    @property
    def purge_report(self) -> DataFrame:
        return self._purge[1]

    # -------------------------------------------------------- entities
    @cached_property
    def visits(self) -> DataFrame:
        return st.std_visits(self.raw("raw_visits"))

    @cached_property
    def clients(self) -> DataFrame:
        return st.std_clients(self.raw("raw_clients"), self.as_of)

    @cached_property
    def patients(self) -> DataFrame:
        return st.std_patients(self.raw("raw_animals"))

    @cached_property
    def appointments(self) -> DataFrame:
        return st.std_appointments(self.raw("raw_appointments"))

    @cached_property
    def vaccines(self) -> DataFrame:
        return st.std_vaccines(self.raw("raw_vaccines"))

    @cached_property
    def catalog(self) -> DataFrame:
        return st.std_service_catalog(self.raw("raw_items"), self.billed_lines)

    @cached_property
    def rejects(self) -> DataFrame:
        return st.reject_rows(
            self.landed.drop(*st.LINE_KEY),
            {t: self.raw(t) for t in ("raw_visits", "raw_clients", "raw_animals", "raw_appointments", "raw_vaccines")},
        )

    @cached_property
    def service_names(self) -> DataFrame:
        return st.resolve_service_names(self.ledger)

    # -------------------------------------------------------- KPIs and prices
    @cached_property
    def monthly(self) -> DataFrame:
        return self._cache(kpis.monthly_baseline(self.ledger))

    @cached_property
    def active(self) -> DataFrame:
        return kpis.active_services(self.ledger)

    @cached_property
    def price_counts(self) -> DataFrame:
        """(clinic, service, month, list price) counts: the one ledger scan behind all price inference."""
        return self._keep(prices.price_month_counts(self.ledger), "price_counts")

    @cached_property
    def mode_prices(self) -> DataFrame:
        return prices.monthly_mode_price(self.price_counts)

    @cached_property
    def history(self) -> DataFrame:
        return self._cache(prices.price_history(self.mode_prices))

    @cached_property
    def price_list(self) -> DataFrame:
        return self._cache(prices.current_price_list(self.ledger, self.history, self.price_counts, self.catalog))

    @cached_property
    def cpi(self) -> DataFrame:
        return prices.cpi_factors(self.raw("cpi_rates"))

    # -------------------------------------------------------- recommendations
    @cached_property
    def price_ending(self) -> DataFrame:
        return recommend.price_ending_campaign(self.ledger, year=int(self.as_of[:4]) - 1)

    @cached_property
    def inflation(self) -> DataFrame:
        return recommend.inflation_campaign(self.price_list, self.cpi, self.service_names, year=int(self.as_of[:4]) + 1)

    @cached_property
    def queue(self) -> DataFrame:
        """Pending approval queue: .99-ending and inflation recommendations."""
        cols = list(recommend.RECOMMENDATION_COLUMNS)
        q = self.price_ending.select(*cols).unionByName(self.inflation.select(*cols))
        return self._cache(q.withColumn(
            "queue_id", F.concat_ws(":", F.col("clinic_id"), F.col("strategy"), F.col("service_code"))))

    @cached_property
    def last_raise(self) -> DataFrame:
        return recommend.last_raise_year(self.ledger, self.active)

    @cached_property
    def stale_review(self) -> DataFrame:
        return recommend.stale_price_review(self.last_raise, self.raw("cpi_rates"))

    # -------------------------------------------------------- demand
    @cached_property
    def service_days(self) -> DataFrame:
        """The one table of daily sums behind all jobs that look at windows of days."""
        return self._keep(kpis.service_days(self.ledger), "service_days", (by_service_and_day(),))

    @cached_property
    def change_events(self) -> DataFrame:
        return demand.price_change_events(self.history)

    @cached_property
    def elasticity(self) -> DataFrame:
        return self._cache(demand.price_elasticity(kpis.paid_days(self.service_days), self.change_events))

    @cached_property
    def adjusted(self) -> DataFrame:
        return self._cache(demand.adjusted_elasticity(self.elasticity, self.monthly))

    @cached_property
    def visit_lines(self) -> DataFrame:
        return self._keep(demand.reconstruct_visits(self.ledger), "visit_lines")

    @cached_property
    def baskets(self) -> DataFrame:
        return self._keep(demand.visit_baskets(demand.number_visits(self.ledger), ("visit", "txn_date")), "baskets")

    @cached_property
    def pairs(self) -> DataFrame:
        return demand.pairs_in_baskets(self.baskets)

    @cached_property
    def top_partners(self) -> DataFrame:
        return demand.top_co_purchased(self.pairs)

    @cached_property
    def depth(self) -> DataFrame:
        return demand.depth_of_baskets(self.baskets)

    @cached_property
    def trends(self) -> DataFrame:
        return demand.service_trends(self.ledger)

    @cached_property
    def seasonality(self) -> DataFrame:
        return self._cache(demand.service_seasonality(self.ledger))

    @cached_property
    def cadence(self) -> DataFrame:
        return demand.repricing_cadence(self.history)

    @cached_property
    def peer_gap(self) -> DataFrame:
        return demand.peer_price_gap(self.price_list)

    @cached_property
    def metrics(self) -> DataFrame:
        return self._cache(demand.service_metrics(self.price_list, self.top_partners, self.depth, self.trends,
                                                 self.seasonality, self.cadence, self.peer_gap))

    # -------------------------------------------------------- experiments
    @cached_property
    def tests(self) -> DataFrame:
        return self.raw("price_tests")

    @cached_property
    def actions(self) -> DataFrame:
        return self.raw("owner_actions")

    @cached_property
    def blocks(self) -> DataFrame:
        """Services that the owner repriced lately or that run a test."""
        return stored_state.test_blocks(self.raw("pricing_state"), self.tests, self.as_of)

    @cached_property
    def evaluated(self) -> DataFrame:
        return self._cache(experiments.evaluate_services(self.price_list, self.inflation, self.adjusted, self.metrics,
                                                        self.as_of, self.blocks))

    # -------------------------------------------------------- approvals and campaigns
    @cached_property
    def decisions(self) -> DataFrame:
        return approvals.apply_queue_decisions(self.queue, self.actions)

    @cached_property
    def approval_baselines(self) -> DataFrame:
        return approvals.approval_baselines(self.decisions, self.price_list)

    @cached_property
    def active_baselines(self) -> DataFrame:
        return approvals.active_baselines(self.approval_baselines, self.actions)

    @cached_property
    def _campaigns(self):
        return health.activate_campaigns(self.queue, self.as_of)

    @property
    def campaigns(self) -> DataFrame:
        return self._campaigns[0]

    @property
    def campaign_items(self) -> DataFrame:
        return self._campaigns[1]

    @cached_property
    def _progress(self):
        return health.campaign_progress(self.campaigns, self.campaign_items, self.price_list, self.actions)

    @property
    def progress(self) -> DataFrame:
        return self._progress[0]

    @property
    def progress_items(self) -> DataFrame:
        return self._progress[1]

    @cached_property
    def health_baselines(self) -> DataFrame:
        return health.campaign_baselines(self.campaigns, health.clinic_health_baselines(self.ledger, self.visits, self.as_of))

    @cached_property
    def snapshots(self) -> DataFrame:
        return health.health_snapshots(self.ledger, self.visits, self.as_of)

    @cached_property
    def clinic_alerts(self) -> DataFrame:
        return health.health_alerts(self.snapshots, self.health_baselines)

    @cached_property
    def item_baselines(self) -> DataFrame:
        return health.item_baselines(self.progress_items, self.service_days, self.as_of)

    @cached_property
    def item_alerts(self) -> DataFrame:
        return health.item_alerts(self.item_baselines, self.service_days)
