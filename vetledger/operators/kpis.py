"""Daily and monthly clinic figures from the ledger and the entity tables.

Dense series are built from a per-clinic calendar spine (one row per clinic and
day or month, a few thousand rows) left-joined to aggregates that were reduced
on the map side first, so no ledger row is joined to the spine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import as_date, contains_any_ci, not_blank, utc_date


def paid_rule():
    return F.col("amount") > 0


def paid(ledger: DataFrame) -> DataFrame:
    return ledger.where(paid_rule())


def service_days(ledger: DataFrame) -> DataFrame:
    """Lines and amount, of all lines and of paid ones, per service and day with lines.

    Every job that sums a service's lines over a window of days starts from this
    table, so the ledger itself is read once for all of them.
    """
    paid_line = paid_rule()
    return ledger.groupBy("clinic_id", "service_code", "txn_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"),
        F.count_if(paid_line).alias("paid_lines"), F.sum(F.when(paid_line, F.col("amount"))).alias("paid_amount"))


def paid_days(days: DataFrame) -> DataFrame:
    """Paid lines ``n`` and revenue ``rev`` per service and day with paid lines, from ``service_days``."""
    return days.where("paid_lines > 0").select(
        "clinic_id", "service_code", "txn_date", F.col("paid_lines").alias("n"), F.col("paid_amount").alias("rev"))


def clinic_horizon(ledger: DataFrame, paid_only: bool = False, name: str | None = None) -> DataFrame:
    """Latest ledger date per clinic (H), or latest paid date (Hp)."""
    src = paid(ledger) if paid_only else ledger
    # One row per clinic: a size bound by the number of tenants, so it is broadcast to the ledger side.
    return F.broadcast(src.groupBy("clinic_id").agg(F.max("txn_date").alias(name or ("hp" if paid_only else "h"))))


def day_spine(clinics: DataFrame, start, end_inclusive) -> DataFrame:
    """Every day of ``[start, end_inclusive]`` for every clinic."""
    return clinics.select(
        "clinic_id", F.explode(F.sequence(as_date(start), as_date(end_inclusive))).alias("day")
    )


def _clinics(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), [d.select("clinic_id") for d in dfs]).distinct()


def new_clients_daily(visits: DataFrame) -> DataFrame:
    """Clients counted on the day of their first visit, over all history."""
    first = visits.where(F.col("client_id").isNotNull()).groupBy("clinic_id", "client_id").agg(
        F.min("visit_date").alias("day")
    )
    return first.groupBy("clinic_id", "day").agg(F.count(F.lit(1)).alias("new_clients"))


def daily_kpis(ledger, visits, vaccines, appointments, start, end) -> DataFrame:
    """Zero-filled daily KPIs for every clinic and every day of ``[start, end]`` (both included)."""
    s, e = as_date(start), as_date(end)

    def in_range(c):
        return (F.col(c) >= s) & (F.col(c) <= e)

    sales = paid(ledger).where(in_range("txn_date")).groupBy("clinic_id", F.col("txn_date").alias("day")).agg(
        F.sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("paid_lines"),
        F.countDistinct("service_code").alias("services"),
    )
    v = visits.where(in_range("visit_date")).groupBy("clinic_id", F.col("visit_date").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"))
    nc = new_clients_daily(visits).where(in_range("day"))
    vx = vaccines.where(in_range("vaccine_date")).groupBy("clinic_id", F.col("vaccine_date").alias("day")).agg(
        F.count(F.lit(1)).alias("vaccines"))
    ap = appointments.where(in_range("appointment_date")).groupBy(
        "clinic_id", F.col("appointment_date").alias("day")).agg(F.count(F.lit(1)).alias("appointments"))
    spine = day_spine(_clinics(ledger, visits, vaccines, appointments), start, end)
    out = reduce(lambda a, b: a.join(b, ["clinic_id", "day"], "left"), [spine, sales, v, nc, vx, ap])

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(18,2)")
    visits_n = F.coalesce(F.col("visits"), F.lit(0))
    return out.select(
        "clinic_id", "day",
        revenue.alias("revenue"),
        z("paid_lines"), z("services"), z("visits"), z("new_clients"), z("vaccines"), z("appointments"),
        F.when(visits_n > 0, F.round(revenue / visits_n, 2)).otherwise(F.lit(0)).cast("decimal(18,2)")
        .alias("revenue_per_visit"),
    )


def daily_line_kpis(ledger: DataFrame) -> DataFrame:
    """Per clinic and day with any line: revenue, lines, mean line and distinct services."""
    return ledger.groupBy("clinic_id", F.col("txn_date").alias("day")).agg(
        F.sum("amount").cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.round(F.sum("amount") / F.count(F.lit(1)), 2).cast("decimal(18,2)").alias("mean_line"),
        F.countDistinct("service_code").alias("services"),
    )


def valid_sale():
    """Paid, positive quantity and not declined."""
    return (F.col("amount") > 0) & (F.col("quantity") > 0) & ~contains_any_ci("description", ["declined"])


def service_daily(ledger: DataFrame, start, end) -> DataFrame:
    """Per service and day of ``[start, end)``: unit revenue, unit price range, units, revenue, lines."""
    d = F.col("txn_date")
    lines = ledger.where(valid_sale() & (d >= as_date(start)) & (d < as_date(end)))
    return service_daily_of(lines)


def daily_figures() -> list[Column]:
    """Aggregates over one service's valid paid lines of one day."""
    u = F.col("amount") / F.col("quantity")
    return [
        F.round(F.sum("amount") / F.sum("quantity"), 2).cast("decimal(10,2)").alias("avg_price"),
        F.round(F.min(u), 2).cast("decimal(10,2)").alias("min_price"),
        F.round(F.max(u), 2).cast("decimal(10,2)").alias("max_price"),
        F.sum("quantity").cast("decimal(18,2)").alias("units"),
        F.sum("amount").cast("decimal(18,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    ]


def service_daily_of(valid_lines: DataFrame) -> DataFrame:
    return valid_lines.groupBy("clinic_id", "service_code", F.col("txn_date").alias("day")).agg(*daily_figures())


def service_usage(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("clinic_id", "service_code").agg(
        F.max("service_type").alias("service_type"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
        F.sum("quantity").cast("decimal(18,2)").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def service_usage_latest_type(ledger: DataFrame) -> DataFrame:
    """As service_usage, with the type on each service's latest line; the lowest id of that day decides."""
    latest = F.max_by("service_type", F.struct("txn_date", -F.col("id"))).alias("service_type")
    return ledger.groupBy("clinic_id", "service_code").agg(
        latest,
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
        F.sum("quantity").cast("decimal(18,2)").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def sales_since_change(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Catalog rows with the number of lines billed on or after their ``updated_at`` date."""
    daily = ledger.groupBy("clinic_id", F.col("service_code").alias("code"), "txn_date").agg(
        F.count(F.lit(1)).alias("n"))
    cat = catalog.withColumn("since", utc_date("updated_at"))
    j = cat.alias("c").join(
        daily.alias("d"),
        (F.col("c.clinic_id") == F.col("d.clinic_id")) & (F.col("c.code") == F.col("d.code"))
        & (F.col("d.txn_date") >= F.col("c.since")),
        "left",
    )
    return j.groupBy(F.col("c.clinic_id").alias("clinic_id"), F.col("c.code").alias("code"),
                     F.col("c.price").alias("price")).agg(
        F.coalesce(F.sum("d.n"), F.lit(0)).cast("bigint").alias("sales_since"))


def monthly_baseline(ledger: DataFrame) -> DataFrame:
    """Zero-filled monthly baseline per clinic from its first to its last paid month."""
    p = paid(ledger).withColumn("month_date", F.trunc("txn_date", "month"))
    agg = p.groupBy("clinic_id", "month_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").alias("revenue"),
        F.countDistinct("txn_date").alias("sale_days"),
        F.countDistinct("service_code").alias("services"),
    )
    bounds = agg.groupBy("clinic_id").agg(F.min("month_date").alias("lo"), F.max("month_date").alias("hi"))
    spine = bounds.select("clinic_id", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month_date"))
    out = spine.join(agg, ["clinic_id", "month_date"], "left")
    days = F.coalesce("sale_days", F.lit(0))
    lines = F.coalesce("lines", F.lit(0))
    rev = F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)")
    return out.select(
        "clinic_id", "month_date",
        lines.cast("bigint").alias("lines"),
        rev.alias("revenue"),
        days.cast("int").alias("sale_days"),
        F.coalesce("services", F.lit(0)).cast("int").alias("services"),
        F.when(days > 0, F.round(lines.cast("decimal(20,0)") / days, 1)).otherwise(0).cast("decimal(10,1)")
        .alias("lines_per_day"),
        F.when(days > 0, F.round(rev / days, 2)).otherwise(0).cast("decimal(18,2)").alias("revenue_per_day"),
    )


def baseline_trends(monthly: DataFrame) -> DataFrame:
    w = Window.partitionBy("clinic_id").orderBy("month_date")
    roll = w.rowsBetween(-11, 0)
    whole = Window.partitionBy("clinic_id")
    r12 = F.lag("revenue", 12).over(w)
    l12 = F.lag("lines", 12).over(w)
    mean_rev = F.avg("revenue").over(whole)
    return monthly.select(
        "clinic_id", "month_date",
        F.sum("revenue").over(roll).cast("decimal(18,2)").alias("rolling_revenue"),
        F.sum("lines").over(roll).cast("bigint").alias("rolling_lines"),
        F.when(r12 > 0, F.round((F.col("revenue") - r12) / r12 * 100, 1)).cast("decimal(10,1)").alias("revenue_yoy"),
        F.when(l12 > 0, F.round((F.col("lines") - l12).cast("decimal(20,0)") / l12 * 100, 1)).cast("decimal(10,1)")
        .alias("lines_yoy"),
        F.when(mean_rev != 0, F.round(F.col("revenue") / mean_rev, 3)).cast("decimal(10,3)").alias("seasonal_index"),
    )


def active_services(ledger: DataFrame, days: int = 90) -> DataFrame:
    """Services with a paid line within ``days`` of the clinic's last paid day."""
    hp = clinic_horizon(ledger, paid_only=True)
    p = paid(ledger).where(not_blank("service_code")).join(hp, "clinic_id")
    return p.where(F.col("txn_date") >= F.date_sub("hp", days)).select("clinic_id", "service_code").distinct()


def monthly_kpis(ledger: DataFrame, visits: DataFrame) -> DataFrame:
    sales = paid(ledger).groupBy("clinic_id", F.trunc("txn_date", "month").alias("month_date")).agg(
        F.sum("amount").alias("revenue"),
        F.countDistinct("txn_id").alias("invoices"),
        F.countDistinct("service_code").alias("services"),
    )
    v = visits.groupBy("clinic_id", F.trunc("visit_date", "month").alias("month_date")).agg(
        F.count(F.lit(1)).alias("visits"))
    out = sales.join(v, ["clinic_id", "month_date"], "full_outer")
    rev = F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)")
    inv = F.coalesce("invoices", F.lit(0))
    return out.select(
        "clinic_id", "month_date", rev.alias("revenue"),
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        inv.cast("bigint").alias("invoices"),
        F.when(inv > 0, F.round(rev / inv, 2)).cast("decimal(18,2)").alias("mean_invoice"),
        F.coalesce("services", F.lit(0)).cast("bigint").alias("services"),
    )


USAGE_PERIODS = (("all", None), ("30d", 30), ("90d", 90), ("365d", 365))


def usage_by_period(ledger: DataFrame) -> DataFrame:
    """Usage and mean unit price per service for all time and the last 30, 90 and 365 days.

    One pass of conditional sums per service, then a four-way unpivot of that
    small result; ledger rows are never multiplied.
    """
    h = clinic_horizon(ledger)
    df = ledger.join(h, "clinic_id")
    priced = (F.col("quantity") > 0) & (F.col("amount") > 0)
    aggs = []
    for name, days in USAGE_PERIODS:
        inp = F.lit(True) if days is None else (F.col("txn_date") > F.date_sub("h", days))
        aggs += [
            F.sum(F.when(inp, F.col("amount"))).alias(f"amount_{name}"),
            F.sum(F.when(inp, F.col("quantity"))).alias(f"units_{name}"),
            F.count_if(inp).alias(f"lines_{name}"),
            F.sum(F.when(inp & priced, F.col("amount"))).alias(f"pa_{name}"),
            F.sum(F.when(inp & priced, F.col("quantity"))).alias(f"pq_{name}"),
        ]
    wide = df.groupBy("clinic_id", "service_code").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("period"),
            F.col(f"amount_{name}").cast("decimal(18,2)").alias("amount"),
            F.col(f"units_{name}").cast("decimal(18,2)").alias("units"),
            F.col(f"lines_{name}").alias("lines"),
            F.when(F.col(f"pq_{name}") > 0, F.round(F.col(f"pa_{name}") / F.col(f"pq_{name}"), 2))
            .cast("decimal(10,2)").alias("avg_price"),
        ) for name, _ in USAGE_PERIODS
    ]))
    return wide.select("clinic_id", "service_code", rows.alias("r")).select(
        "clinic_id", "service_code", "r.*").where(F.col("lines") > 0)


def daily_staff_cost(shifts: DataFrame) -> DataFrame:
    """Per clinic and day: staff cost, hours worked, distinct staff and number of shifts."""
    return shifts.groupBy("clinic_id", F.col("shift_date").alias("day")).agg(
        F.sum("cost").cast("decimal(18,2)").alias("staff_cost"),
        F.sum("hours_worked").cast("decimal(12,2)").alias("hours_worked"),
        F.countDistinct("staff_id").alias("staff"),
        F.count(F.lit(1)).alias("shifts"),
    )
