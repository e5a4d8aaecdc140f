"""Price recommendations: .99 endings, inflation catch-up and stale-price review.

Gains are computed per ledger line (never on mean prices) and summed per
service or clinic in one map-side-combined aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import EXACT, as_date, contains_any_ci, decimal_power, is_charm, next99, not_blank
from ..functions.lookups import PRICE_SENSITIVE_WORDS
from .kpis import clinic_horizon
from .prices import cpi_factors


def clean_rule():
    """Paid, whole quantity and not declined."""
    return (F.col("amount") > 0) & (F.col("quantity") >= 1) & ~contains_any_ci("description", ["declined"])

RECOMMENDATION_COLUMNS = (
    "clinic_id", "service_code", "service_name", "strategy", "old_price", "suggested_price", "increase_pct",
    "monthly_uplift", "annual_uplift", "volume_risk", "priority", "status",
)


def _year_lines(ledger: DataFrame, year: int) -> DataFrame:
    d = F.col("txn_date")
    return ledger.where((d >= as_date(_dt.date(year, 1, 1))) & (d < as_date(_dt.date(year + 1, 1, 1))))


def _with_terms(lines: DataFrame, min_unit) -> DataFrame:
    """Adds u, charm, gain and eligibility to each line."""
    return (
        lines.withColumn("clean", clean_rule())
        .withColumn("u", F.when(F.col("quantity") != 0, F.col("amount") / F.col("quantity")))
        .withColumn("charm", is_charm("u"))
        .withColumn("gain", next99("u") * F.col("quantity") - F.col("amount"))
        .withColumn("eligible", F.col("clean") & (F.col("u") >= F.lit(min_unit)) & ~F.col("charm"))
    )


def price_ending_summary(ledger: DataFrame, year: int = 2024, min_unit=5) -> DataFrame:
    t = _with_terms(_year_lines(ledger, year), min_unit)
    s = F.sum(F.when(F.col("eligible"), F.col("gain")))
    return t.groupBy("clinic_id").agg(
        F.count_if(F.col("clean")).alias("clean_lines"),
        F.count_if(F.col("eligible")).alias("eligible_lines"),
        F.coalesce(F.round(s, 2), F.lit(0)).cast("decimal(18,2)").alias("total_gain"),
        F.coalesce(F.round(s / 12, 2), F.lit(0)).cast("decimal(18,2)").alias("monthly_gain"),
    )


def price_ending_top(ledger: DataFrame, year: int = 2024, min_unit=5, k: int = 15) -> DataFrame:
    t = _with_terms(_year_lines(ledger, year), min_unit).where("clean")
    per = t.groupBy("clinic_id", "service_code").agg(
        F.min("description").alias("name"),
        F.avg("u").alias("mean_u"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("decimal(18,2)").alias("units"),
        F.sum(F.when(F.col("eligible"), F.col("gain"))).alias("potential_raw"),
        F.sum(F.when(~F.col("charm"), F.col("gain"))).alias("rank_gain"),
    ).where((F.col("mean_u") >= F.lit(min_unit)) & (F.col("rank_gain") > 0))
    w = Window.partitionBy("clinic_id").orderBy(F.col("rank_gain").desc(), F.col("service_code"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "clinic_id", "rank", "service_code", "name",
        F.round("mean_u", 2).cast("decimal(10,2)").alias("unit_price"),
        "lines", "units",
        F.round(_gain_pct("mean_u"), 1).cast("decimal(10,1)").alias("pct_increase"),
        F.coalesce(F.round("potential_raw", 2), F.lit(0)).cast("decimal(18,2)").alias("potential"),
    )


def _gain_pct(mean_price):
    """99 cents as a percentage of a mean price, as an exact decimal."""
    return F.lit(99).cast("decimal(2,0)") / F.col(mean_price).cast("decimal(20,10)")


def _risk(r):
    return F.when(r < 3, "low").when(r < 8, "medium").otherwise("high")


def price_ending_campaign(ledger: DataFrame, queue: DataFrame | None = None, year: int = 2024,
                          min_unit=5) -> DataFrame:
    """Pending .99-ending recommendations per service, from eligible lines of ``year``."""
    t = _with_terms(_year_lines(ledger, year), min_unit).where("eligible")
    per = t.groupBy("clinic_id", "service_code").agg(
        (F.sum("amount") / F.sum("quantity")).alias("w"),
        F.sum("gain").alias("g"),
        F.max("description").alias("service_name"),
        F.avg("u").alias("mean_u"),
    ).where(F.col("g") > 0)
    nx = next99("w")
    out = per.select(
        "clinic_id", "service_code", "service_name",
        F.lit("price_ending").alias("strategy"),
        F.round("w", 2).cast("decimal(10,2)").alias("old_price"),
        nx.cast("decimal(10,2)").alias("suggested_price"),
        F.round((nx - F.col("w")) / F.col("w") * 100, 1).cast("decimal(10,1)").alias("increase_pct"),
        F.round(F.col("g") / 12, 2).cast("decimal(18,2)").alias("monthly_uplift"),
        F.round("g", 2).cast("decimal(18,2)").alias("annual_uplift"),
        _risk(_gain_pct("mean_u")).alias("volume_risk"),
        F.round("g", 0).cast("int").alias("priority"),
        F.lit("pending").alias("status"),
    )
    if queue is not None:
        busy = queue.where((F.col("strategy") == "price_ending") & (F.col("status") == "pending")).select(
            "clinic_id").distinct()
        out = out.join(busy, "clinic_id", "left_anti")
    return out


def inflation_campaign(price_list: DataFrame, factors: DataFrame, names: DataFrame, year: int = 2026) -> DataFrame:
    """Inflation catch-up for listed services whose price was set before ``year``.

    ``factors`` is the small per-year CPI table (one row per year), joined by year.
    """
    p = price_list.withColumn("set_year", F.year("price_set_date")).where(
        (F.col("set_year") < year) & (F.col("current_price") >= 5) & (F.col("total_transactions") >= 10))
    f_tab = F.broadcast(factors.select(F.col("yr").alias("set_year"), "factor_raw"))
    p = p.join(f_tab, "set_year", "left").withColumn(
        "f", F.coalesce(F.col("factor_raw"), decimal_power("1.03", F.lit(year) - F.col("set_year"))))
    price = F.col("current_price")
    uplift = (F.col("annual_volume") * price).cast("decimal(24,3)") * (F.col("f") - 1)
    p = p.where((price * (F.col("f") - 1) > 0.5) & (uplift > 5))
    nm = names.select("clinic_id", "service_code", F.col("name").alias("resolved"))
    p = p.join(nm, ["clinic_id", "service_code"], "left")
    fm1 = F.col("f") - 1
    return p.select(
        "clinic_id", "service_code",
        F.coalesce("resolved", "service_name", "service_code").alias("service_name"),
        F.lit("inflation_catchup").alias("strategy"),
        F.col("current_price").alias("old_price"),
        F.round(price * F.col("f"), 2).cast("decimal(10,2)").alias("suggested_price"),
        F.round(fm1 * 100, 1).cast("decimal(10,1)").alias("increase_pct"),
        F.round(uplift / 12, 2).cast("decimal(18,2)").alias("monthly_uplift"),
        F.round(uplift, 2).cast("decimal(18,2)").alias("annual_uplift"),
        F.when(fm1 > 0.15, "high").when(fm1 > 0.08, "medium").otherwise("low").alias("volume_risk"),
        F.when(fm1 > 0.15, 1).when(fm1 > 0.08, 2).otherwise(3).alias("priority"),
        F.lit("pending").alias("status"),
    )


def last_raise_year(ledger: DataFrame, active: DataFrame) -> DataFrame:
    """Year each active service's price last moved by more than 1%, walking back up to five years.

    One pass over the paid lines of the last six years gives the recent mean
    per (service, description) and the five yearly snapshot means per service.
    """
    hp = clinic_horizon(ledger, paid_only=True)
    p = ledger.where((F.col("amount") > 0) & not_blank("service_code")).join(hp, "clinic_id")
    d = F.col("txn_date")
    p = p.where(d >= F.add_months("hp", -72))
    # Means are kept as (sum, count) so the 1% comparisons are exact: |a/n - b/m| <= b/m / 100
    # is 100 * |a*m - b*n| <= b*n.
    recent = p.where((d >= F.add_months("hp", -12)) & (d < F.col("hp"))).groupBy(
        "clinic_id", "service_code", "description", "hp").agg(
        F.sum("amount").alias("cur_sum"), F.count(F.lit(1)).alias("lines"))
    aggs = []
    for k in range(1, 6):
        in_k = (d >= F.add_months("hp", -12 * (k + 1))) & (d < F.add_months("hp", -12 * k))
        aggs += [F.sum(F.when(in_k, F.col("amount"))).alias(f"s{k}_sum"), F.count_if(in_k).alias(f"s{k}_n")]
    snaps = p.groupBy("clinic_id", "service_code").agg(*aggs)
    r = recent.join(active, ["clinic_id", "service_code"], "left_semi").join(snaps, ["clinic_id", "service_code"], "left")
    steps = []
    ok = F.lit(True)
    prev_sum, prev_n = F.col("cur_sum"), F.col("lines")
    for k in range(1, 6):
        b, m = F.col(f"s{k}_sum"), F.col(f"s{k}_n")
        close = F.abs(prev_sum * m - b * prev_n) * 100 <= b * prev_n
        ok = ok & (m > 0) & (b > 0) & close
        steps.append(F.when(ok, 1).otherwise(0))
        prev_sum, prev_n = b, m
    r = r.withColumn("cur", F.col("cur_sum") / F.col("lines").cast("decimal(20,0)"))
    moved = steps[0] + steps[1] + steps[2] + steps[3] + steps[4]
    return r.select(
        "clinic_id", "service_code", "description",
        F.round("cur", 4).cast("decimal(12,4)").alias("cur_price"),
        "lines",
        (F.year("hp") - moved).cast("int").alias("last_raise_year"),
        "cur", F.year("hp").alias("y"), "hp",
    )


def stale_price_review(last_raise: DataFrame, cpi: DataFrame, words=PRICE_SENSITIVE_WORDS) -> DataFrame:
    """Flag services whose price lags inflation since the last raise; suggest a price and uplift.

    Returns every analyzed row with a ``flagged`` column; callers keep the flagged ones.
    """
    # The CPI table has one row per year; its first and last year enter as scalar subqueries.
    fac = cpi_factors(cpi)
    a = last_raise.where((F.col("lines") >= 15) & (F.col("cur_price") > 0)).withColumns({
        "y_lo": cpi.agg(F.min("yr")).scalar(),
        "y_hi": cpi.agg(F.max("yr")).scalar(),
    })
    a = a.withColumn("from_yr", F.greatest("last_raise_year", "y_lo"))
    a = a.join(F.broadcast(fac.select(F.col("yr").alias("from_yr"), "factor_raw")), "from_yr", "left")
    owed = F.when(F.col("last_raise_year") > F.col("y_hi"), F.lit(0).cast(EXACT)).otherwise(F.col("factor_raw") - 1)
    a = a.withColumn("owed", owed)
    adj = F.when(contains_any_ci("description", words), F.col("owed") / 2).otherwise(F.col("owed"))
    cur = F.col("cur").cast("decimal(24,12)")
    scaled = (cur * 2).cast("decimal(24,12)") * (adj + 1).cast("decimal(16,14)")
    half = F.lit("0.5").cast("decimal(2,1)")
    new_price = F.greatest((F.floor(scaled + half) * half).cast("decimal(24,12)"), (cur + half).cast("decimal(24,12)"))
    uplift = F.round(F.col("lines").cast("decimal(12,0)") * (F.col("new_price_raw") - cur), 6)
    a = a.withColumn("new_price_raw", new_price)
    return a.select(
        "clinic_id", "service_code", "description",
        F.round("cur", 2).cast("decimal(10,2)").alias("price_old"),
        F.round("new_price_raw", 2).cast("decimal(10,2)").alias("price_new"),
        "lines",
        F.floor(uplift + half).cast("bigint").alias("annual_uplift"),
        F.round(F.col("owed") * 100, 1).cast("decimal(6,1)").alias("owed_pct"),
        (F.col("y") - F.col("last_raise_year")).cast("int").alias("years_stale"),
        (F.col("owed") > 0.02).alias("flagged"),
        "hp",
    )


def pricing_health_report(review: DataFrame, cpi: DataFrame, as_of="2025-07-01") -> DataFrame:
    """One health row per clinic with analyzed services."""
    review_id = review_id_of(as_of)
    latest_rate = cpi.agg(F.max_by("rate", "yr")).scalar()
    per = review.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("analyzed"),
        F.count_if("flagged").alias("flagged"),
        F.coalesce(F.sum(F.when(F.col("flagged"), F.col("annual_uplift"))), F.lit(0)).cast("bigint")
        .alias("total_uplift"),
        F.max("hp").alias("report_date"),
    )
    return per.withColumn("cpi_rate", latest_rate).select(
        "clinic_id", F.lit(review_id).alias("review_id"), "report_date",
        F.expr("(200 * (analyzed - flagged) + analyzed) div (2 * analyzed)").cast("int").alias("health_score"),
        "analyzed", "flagged", "total_uplift", F.col("cpi_rate").cast("decimal(6,4)").alias("cpi_rate"),
    )


def review_id_of(as_of) -> str:
    d = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return f"q{(d.month - 1) // 3 + 1}-{d.year}"
