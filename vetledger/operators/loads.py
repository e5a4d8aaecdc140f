"""What new exports change: in the standard tables, and in the daily revenue of each night that was missed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import utc_date, utc_midnight
from . import standardize as st


@dataclass(frozen=True)
class StandardTable:
    """How one export becomes a standard table. Raw rows with equal ``record`` (trimmed) decide the same standard rows."""

    source: str
    record: str
    job: Callable[[DataFrame], DataFrame]
    key: tuple[str, str]


def _transactions(raw: DataFrame) -> DataFrame:
    return st.std_transactions(st.land_raw_exports(raw)).select(*st.LEDGER_COLUMNS)


STANDARD_TABLES = {
    "transactions": StandardTable("raw_services", "record_num", _transactions, ("clinic_id", "id")),
    "services": StandardTable("raw_items", "code", st.catalog_items, ("clinic_id", "code")),
    "visits": StandardTable("raw_visits", "record_num", st.std_visits, ("clinic_id", "visit_id")),
    "clients": StandardTable("raw_clients", "record_num", st.std_clients, ("clinic_id", "client_id")),
    "patients": StandardTable("raw_animals", "record_num", st.std_patients, ("clinic_id", "patient_id")),
    "appointments": StandardTable("raw_appointments", "record_num", st.std_appointments, ("clinic_id", "appointment_id")),
    "vaccines": StandardTable("raw_vaccines", "record_num", st.std_vaccines, ("clinic_id", "id")),
}


def with_marks(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Adds ``is_new``: did the row arrive after its clinic's last successful run? All rows of a clinic without one did."""
    marked = raw.join(st.high_water_marks(runs), "clinic_id", "left")
    return marked.withColumn("is_new", F.col("mark").isNull() | F.coalesce(F.col("created_at") > F.col("mark"), F.lit(True))).drop("mark")


def touched_records(raw: DataFrame, table: StandardTable) -> DataFrame:
    """All rows, old and new, of records that have a new row; only these can change the standard table."""
    keyed = raw.withColumn("touched_record", F.trim(table.record))
    touched = keyed.where("is_new").select("clinic_id", "touched_record").distinct()
    return keyed.join(touched, ["clinic_id", "touched_record"], "left_semi").drop("touched_record")


def _changes(raw: DataFrame, entity: str) -> DataFrame:
    """Standard rows per clinic that the new raw rows add or change."""
    table = STANDARD_TABLES[entity]
    rows = touched_records(raw, table)

    def version(of: DataFrame, name: str) -> DataFrame:
        made = table.job(of.drop("is_new"))
        return made.select(*table.key, F.struct(*(c for c in made.columns if c not in table.key)).alias(name))

    both = version(rows.where("not is_new"), "before").unionByName(version(rows, "after"), allowMissingColumns=True).groupBy(
        *table.key).agg(F.max("before").alias("before"), F.max("after").alias("after")).where("after is not null")
    differs = ~F.col("before").eqNullSafe(F.col("after"))
    if entity == "services":  # stored prices and categories stay, and so does a known cost when the new one is missing
        cost = F.col("after.cost")
        differs = ~F.col("before.name").eqNullSafe(F.col("after.name")) | (cost.isNotNull() & ~cost.eqNullSafe(F.col("before.cost")))
    known = F.col("before").isNotNull()
    return both.groupBy("clinic_id").agg(F.count_if(~known).alias("rows_inserted"), F.count_if(known & differs).alias("rows_updated"))


def new_rejects(raw: dict[str, DataFrame], runs: DataFrame) -> DataFrame:
    """New rows that fail standardization."""
    new = lambda df: with_marks(df, runs).where("is_new").drop("is_new")
    others = {name: new(df) for name, df in raw.items() if name not in ("raw_services", "raw_items")}
    return st.reject_rows(new(st.land_raw_exports(raw["raw_services"])), others)


def incremental_standardize(raw: dict[str, DataFrame], runs: DataFrame) -> DataFrame:
    """What the rows since each clinic's last successful run change in the seven standard tables.

    ``raw`` has the export of each table by its name. Rows count as new by their
    load time, however old their dates. Only records with new rows are standardized again.
    """
    marked = {name: with_marks(df, runs) for name, df in raw.items()}
    counted = marked | {"raw_services": with_marks(st.land_raw_exports(raw["raw_services"]), runs)}  # a replayed line counts once
    rejected = new_rejects(raw, runs).groupBy("clinic_id", "source_table").agg(F.count("*").alias("rows_rejected"))
    parts = []
    for entity, table in STANDARD_TABLES.items():
        arrived = counted[table.source].groupBy("clinic_id").agg(F.count_if("is_new").alias("rows_new"))
        bad = rejected.where(F.col("source_table") == table.source).drop("source_table")
        parts.append(arrived.join(_changes(marked[table.source], entity), "clinic_id", "left").join(bad, "clinic_id", "left").select(
            "clinic_id", F.lit(entity).alias("entity"),
            *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_new", "rows_inserted", "rows_updated", "rows_rejected"))))
    return reduce(DataFrame.unionByName, parts)


def _sum(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(18,2)")


def nightly_catch_up(ledger: DataFrame, runs: DataFrame, until="2025-07-01") -> DataFrame:
    """The daily revenue that each missed night up to ``until`` changes, as it was known that night.

    ``ledger`` has the load time of each line as ``created_at``.

    A night starts at 00:00 UTC and takes in the lines loaded on the day before, so
    late lines change their day's revenue on the night after they came. Lines
    are summed per day and night first; running totals then go over these few sums.
    """
    lines = with_marks(ledger.select("clinic_id", F.col("txn_date").alias("day"), "amount", "created_at").where(
        F.col("created_at") < utc_midnight(until)), runs)
    paid = F.when(F.col("amount") > 0, F.col("amount"))
    nights = lines.groupBy("clinic_id", F.date_add(utc_date("created_at"), 1).alias("night"), "day").agg(
        F.count(paid).alias("lines"), _sum(paid).alias("revenue"), _sum(F.when(F.col("is_new"), paid)).alias("revenue_change"),
        F.max("is_new").alias("is_new"))
    so_far = Window.partitionBy("clinic_id", "day").orderBy("night").rowsBetween(Window.unboundedPreceding, 0)
    return nights.select(
        "clinic_id", "night", "day", F.sum("lines").over(so_far).alias("lines"),
        F.sum("revenue").over(so_far).cast("decimal(18,2)").alias("revenue"), "revenue_change", "is_new").where("is_new").drop("is_new")
