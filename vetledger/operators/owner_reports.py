"""Reports for clinic owners: how a clinic compares with others, and what its price changes brought in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import as_date, blank_to_null, month_start, utc_date, utc_midnight
from ..functions.lookups import province_code
from .kpis import paid

SERVICE = ["clinic_id", "service_code"]
SHARE = "decimal(38,20)"  # sums of shares stay exact, so taking one clinic out of a sum leaves nothing of it


def _rounded(c: Column, places: int) -> Column:
    # The first rounding removes the cut-off digits of thirds and the like, which would turn a half into less than a half.
    return F.round(F.round(c, 12), places).cast(f"decimal(18,{places})")


def clinic_benchmarks(ledger: DataFrame, catalog: DataFrame, setup: DataFrame, start="2024-07-01", end="2025-07-01") -> DataFrame:
    """Each clinic's margin per service category beside the mean of the other clinics, in its region and overall.

    Every clinic weighs the same. The mean of the others is the sum over all clinics
    without the clinic's own margin, so no clinic is paired with another.
    A clinic without a province has no region.
    """
    sold = paid(ledger).where((F.col("txn_date") >= as_date(start)) & (F.col("txn_date") < as_date(end))).groupBy(
        *SERVICE, F.col("service_type").alias("category")).agg(F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"))
    cost = catalog.select("clinic_id", F.col("code").alias("service_code"), "cost")
    margins = sold.join(cost, SERVICE, "left").groupBy("clinic_id", "category").agg(
        F.sum("amount").cast("decimal(18,2)").alias("revenue"),
        F.coalesce(F.round(F.sum(F.col("quantity").cast("decimal(18,2)") * F.col("cost")), 2), F.lit(0)).cast("decimal(18,2)").alias("cost"))
    margins = margins.withColumn("margin", (100 * (F.col("revenue") - F.col("cost")) / F.col("revenue")).cast(SHARE))
    regions = setup.groupBy("clinic_id").agg(F.min(blank_to_null(province_code("province"))).alias("region"))
    margins = margins.join(regions, "clinic_id", "left")

    def sums(name: str, *by: str) -> DataFrame:
        return margins.groupBy(*by).agg(F.sum("margin").cast(SHARE).alias(f"{name}_sum"), F.count("*").alias(f"{name}_clinics"))

    def others(name: str) -> Column:
        peers = F.col(f"{name}_clinics") - 1
        return F.when(peers > 0, (F.col(f"{name}_sum") - F.col("margin")).cast(SHARE) / peers)

    compared = (margins.join(sums("region", "region", "category").where("region is not null"), ["region", "category"], "left")
                .join(sums("overall", "category"), "category")
                .withColumns({"region_mean": others("region"), "overall_mean": others("overall")}))
    gap = 100 * (F.col("margin") - F.col("region_mean")).cast("double") / F.col("region_mean").cast("double")
    return compared.select(
        "clinic_id", "category", "revenue", _rounded(F.col("margin"), 3).alias("margin_pct"),
        F.coalesce(F.col("region_clinics") - 1, F.lit(0)).cast("bigint").alias("region_peers"),
        _rounded(F.col("region_mean"), 3).alias("region_margin_pct"),
        F.when(F.col("region_mean") > 0, F.round(gap, 3)).cast("decimal(18,3)").alias("region_gap_pct"),
        _rounded(F.col("overall_mean"), 3).alias("overall_margin_pct"))


def revenue_share_statement(state: DataFrame, ledger: DataFrame, as_of="2025-07-01", baseline_days: int = 90) -> DataFrame:
    """What services with an implemented price change earned each month, beside their revenue before the change.

    A service counts from the day of its first implemented change. Its baseline is
    its mean revenue per day over the ``baseline_days`` before.
    """
    last_day = dt.date.fromisoformat(as_of) - dt.timedelta(days=1)
    changed = state.where("kind = 'recommendation' and status = 'implemented' and service_code is not null").where(
        F.col("implemented_at") < utc_midnight(as_of)).groupBy(*SERVICE).agg(utc_date(F.min("implemented_at")).alias("start"))
    day, month = F.col("txn_date"), F.when(F.col("txn_date") >= F.col("start"), month_start("txn_date"))  # none: baseline
    billed = paid(ledger).join(changed, SERVICE).where((day >= F.date_sub("start", baseline_days)) & (day < as_date(as_of))).groupBy(
        *SERVICE, month.alias("month")).agg(F.sum("amount").alias("amount"))
    before = billed.where("month is null").select(*SERVICE, F.col("amount").alias("before"))
    counted = changed.select(*SERVICE, "start", F.explode(F.sequence(
        month_start("start"), month_start(as_date(last_day)), F.expr("interval 1 month"))).alias("month"))
    days = F.datediff(F.least(F.add_months("month", 1), as_date(as_of)), F.greatest("month", "start"))
    sums = counted.join(before, SERVICE, "left").join(billed, [*SERVICE, "month"], "left").groupBy("clinic_id", "month").agg(
        F.count("*").alias("services"),
        F.round(F.coalesce(F.sum(F.col("before") * days), F.lit(0)) / baseline_days, 2).cast("decimal(18,2)").alias("baseline_revenue"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("actual_revenue"))
    return sums.withColumn("captured_uplift", (F.col("actual_revenue") - F.col("baseline_revenue")).cast("decimal(18,2)"))
