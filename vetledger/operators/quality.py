"""Data-quality checks over the landed exports, counted per clinic, table and check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import is_blank, parse_date

# Per table: the required text column, the date column (if any), the duplicate key, and the range rule.
CHECKS = {
    "raw_services": ("code", "service_date", ("record_num", "code", "service_date"),
                     lambda: F.col("amount").isNull() | F.col("quantity").isNull() | (F.col("quantity") <= 0)),
    "raw_visits": ("record_num", "visit_date", ("record_num",), None),
    "raw_clients": ("record_num", None, ("record_num",), None),
    "raw_animals": ("record_num", None, ("record_num",), lambda: (F.col("weight") <= 0) | (F.col("weight") > 500)),
    "raw_appointments": ("record_num", "appt_date", ("record_num",), None),
    "raw_vaccines": ("record_num", "vaccine_date", ("record_num",), None),
}


def _table_counts(name: str, df: DataFrame) -> DataFrame:
    required, date_col, dup_key, range_rule = CHECKS[name]
    aggs = [F.count(F.lit(1)).alias("raw_rows"), F.count_if(is_blank(required)).alias("e_required")]
    if date_col:
        aggs.append(F.count_if(parse_date(date_col).isNull()).alias("e_date"))
    if range_rule is not None:
        aggs.append(F.count_if(F.coalesce(range_rule(), F.lit(False))).alias("e_range"))
    main = df.groupBy("clinic_id").agg(*aggs)
    dups = df.groupBy("clinic_id", *dup_key).agg(F.count(F.lit(1)).alias("n")).groupBy("clinic_id").agg(
        F.sum(F.col("n") - 1).alias("e_duplicate"))
    j = main.join(dups, "clinic_id", "left")
    checks = ["required"] + (["date"] if date_col else []) + ["duplicate"] + (["range"] if range_rule is not None else [])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("check_type"), F.coalesce(F.col(f"e_{c}"), F.lit(0)).cast("bigint").alias("error_rows"))
        for c in checks]))
    return j.select("clinic_id", F.lit(name).alias("table_name"), "raw_rows", rows.alias("r")).select(
        "clinic_id", "table_name", "r.check_type", "raw_rows", "r.error_rows")


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (clinic, table, check) with error counts, rate and alert level.

    Every clinic seen in any table gets a row for every table; a table with no
    rows for a clinic is critical.
    """
    parts = [_table_counts(n, df) for n, df in tables.items()]
    counted = reduce(lambda a, b: a.unionByName(b), parts)
    clinics = reduce(lambda a, b: a.unionByName(b), [df.select("clinic_id") for df in tables.values()]).distinct()
    grid = reduce(lambda a, b: a.unionByName(b), [
        clinics.select("clinic_id", F.lit(n).alias("table_name"), F.explode(F.array(*[
            F.lit(c) for c in (["required"] + (["date"] if CHECKS[n][1] else []) + ["duplicate"]
                               + (["range"] if CHECKS[n][3] is not None else []))])).alias("check_type"))
        for n in tables])
    j = grid.join(counted, ["clinic_id", "table_name", "check_type"], "left")
    raw = F.coalesce("raw_rows", F.lit(0)).cast("bigint")
    err = F.coalesce("error_rows", F.lit(0)).cast("bigint")
    pct = F.when(raw > 0, F.round(err.cast("decimal(20,0)") * 100 / raw, 2)).otherwise(F.lit(0)).cast("decimal(7,2)")
    return j.select(
        "clinic_id", "table_name", "check_type", raw.alias("raw_rows"), err.alias("error_rows"), pct.alias("error_pct"),
        F.when(raw == 0, "critical").when(pct > 5, "critical").when(pct > 1, "warning").otherwise("none").alias("alert"),
    )
