"""Price inference: monthly modal prices, price periods and the current price list.

The ledger is scanned once into (clinic, service, month, list price) counts;
every later step works on that small table, so run detection windows are
partitioned by (clinic, service) and hold at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import contains_any_ci, decimal_product
from .kpis import clinic_horizon


def priced_rule():
    """Paid lines that show a list price: no refunds, credits or discounts."""
    return (
        (F.col("amount") > 0)
        & (F.col("quantity") > 0)
        & F.col("service_code").isNotNull()
        & (F.col("service_code") != "")
        & (F.col("service_code") != "(N/A)")
        & F.col("description").isNotNull()
        & ~contains_any_ci("description", ["refund", "credit", "discount"])
    )


def list_price():
    return F.round(F.col("amount") / F.greatest(F.col("quantity"), F.lit(1)), 2).cast("decimal(10,2)")


def price_month_counts(ledger: DataFrame) -> DataFrame:
    """Priced lines per (clinic, service, month, list unit price), with first and last day."""
    return ledger.where(priced_rule()).groupBy(
        "clinic_id", "service_code", F.trunc("txn_date", "month").alias("month_date"), list_price().alias("price")
    ).agg(
        F.count(F.lit(1)).alias("freq"),
        F.min("txn_date").alias("first_day"),
        F.max("txn_date").alias("last_day"),
    )


def monthly_mode_price(counts: DataFrame) -> DataFrame:
    """Commonest list price per service and month; the higher price wins a tie."""
    return counts.groupBy("clinic_id", "service_code", "month_date").agg(
        F.max(F.struct("freq", "price")).alias("m"),
        F.sum("freq").alias("lines"),
    ).select(
        "clinic_id", "service_code", "month_date",
        F.col("m.price").alias("mode_price"), F.col("m.freq").alias("freq"), "lines",
    )


def price_history(mode: DataFrame) -> DataFrame:
    """Runs of observed months with one modal price; short runs dropped; latest survivor current."""
    w = Window.partitionBy("clinic_id", "service_code").orderBy("month_date")
    starts = mode.withColumn(
        "new_run",
        F.when(F.lag("mode_price").over(w).eqNullSafe(F.col("mode_price")), 0).otherwise(1),
    ).withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = starts.groupBy("clinic_id", "service_code", "run").agg(
        F.first("mode_price").alias("price"),
        F.min("month_date").alias("first_seen"),
        F.last_day(F.max("month_date")).alias("last_seen"),
        F.sum("freq").alias("transaction_count"),
    ).where(F.col("transaction_count") >= 3)
    latest = Window.partitionBy("clinic_id", "service_code")
    return runs.select(
        "clinic_id", "service_code", F.col("price").cast("decimal(10,2)").alias("price"), "first_seen", "last_seen",
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        (F.col("first_seen") == F.max("first_seen").over(latest)).alias("is_current"),
    )


def _price_totals(counts: DataFrame) -> DataFrame:
    """Per (clinic, service, list price): lines, first and last year, first and last day."""
    return counts.groupBy("clinic_id", "service_code", "price").agg(
        F.sum("freq").alias("n"),
        F.min(F.year("month_date")).alias("y0"),
        F.max(F.year("month_date")).alias("y1"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def _annualize(df: DataFrame, price_col: str = "current_price") -> DataFrame:
    years = F.col("y1") - F.col("y0") + 1
    return df.withColumn("annual_volume", F.round(F.col("n").cast("decimal(20,0)") / years, 1).cast("decimal(10,1)")) \
        .withColumn("annual_revenue",
                    F.round(F.col("n").cast("decimal(20,0)") * F.col(price_col) / years, 0).cast("decimal(18,0)"))


def current_price_list(ledger: DataFrame, history: DataFrame, counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Price list from each service's current run, for services paid within the last year."""
    cur = history.where("is_current").select(
        "clinic_id", "service_code", F.col("price").alias("current_price"), F.col("first_seen").alias("price_set_date"))
    totals = _price_totals(counts).withColumnRenamed("price", "current_price")
    h = clinic_horizon(ledger)
    recent = ledger.where(F.col("amount") > 0).groupBy("clinic_id", "service_code").agg(
        F.max("txn_date").alias("last_charged_date"))
    out = (
        cur.join(totals, ["clinic_id", "service_code", "current_price"], "left")
        .join(recent, ["clinic_id", "service_code"], "left")
        .join(h, "clinic_id", "left")
        .where((F.col("current_price") >= 1) & (F.col("n") >= 3)
               & (F.col("last_charged_date") >= F.add_months("h", -12)))
    )
    out = _annualize(out)
    cat = catalog.select("clinic_id", F.col("code").alias("service_code"), F.col("name").alias("service_name"),
                         "category")
    return out.join(cat, ["clinic_id", "service_code"], "left").select(
        "clinic_id", "service_code", "service_name", "category", "current_price", "price_set_date",
        "last_charged_date", F.col("n").cast("bigint").alias("total_transactions"), "annual_volume",
        "annual_revenue",
    )


def modal_price_list(counts: DataFrame) -> DataFrame:
    """All-time modal price per service; set the day after the last sale at another price."""
    totals = _price_totals(counts)
    mode = totals.groupBy("clinic_id", "service_code").agg(
        F.max(F.struct("n", "price")).alias("m"), F.min("first_day").alias("first_sale"))
    t = totals.join(mode, ["clinic_id", "service_code"])
    other = t.groupBy("clinic_id", "service_code").agg(
        F.max(F.when(F.col("price") != F.col("m.price"), F.col("last_day"))).alias("last_other"))
    chosen = t.where(F.col("price") == F.col("m.price")).join(other, ["clinic_id", "service_code"])
    chosen = _annualize(chosen.withColumn("current_price", F.col("price")))
    return chosen.where((F.col("current_price") >= 1) & (F.col("n") >= 3)).select(
        "clinic_id", "service_code", F.col("current_price").cast("decimal(10,2)").alias("current_price"),
        F.coalesce(F.date_add("last_other", 1), F.col("first_sale")).alias("price_set_date"),
        F.col("n").cast("bigint").alias("total_transactions"), "annual_volume", "annual_revenue",
    )


def cpi_factors(cpi: DataFrame) -> DataFrame:
    """Cumulative factor from each year through the newest CPI year.

    The CPI table has one row per year and does not grow with the data, so
    one ordered window over it is cheap.
    """
    w = Window.orderBy(F.col("yr").desc()).rowsBetween(Window.unboundedPreceding, 0)
    growth = F.collect_list(F.lit(1) + F.col("rate")).over(w)
    return cpi.select("yr", decimal_product(growth).alias("factor_raw"))


def cpi_factors_table(cpi: DataFrame) -> DataFrame:
    return cpi_factors(cpi).select("yr", F.round("factor_raw", 6).cast("decimal(12,6)").alias("factor"))
