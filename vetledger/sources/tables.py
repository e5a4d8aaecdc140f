"""Declared schemas of the landed exports and state tables, and their readers.

Reading with a declared schema keeps the scan independent of file footers and
lets Catalyst prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NUM = T.DecimalType(18, 6)
_MONEY = T.DecimalType(10, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_S, _L, _TS, _D, _I = T.StringType(), T.LongType(), T.TimestampType(), T.DateType(), T.IntegerType()

SCHEMAS: dict[str, T.StructType] = {
    "raw_services": _schema(
        ("id", _L), ("clinic_id", _S), ("record_num", _S), ("service_type", _S), ("code", _S),
        ("description", _S), ("amount", _NUM), ("quantity", _NUM), ("service_date", _S), ("created_at", _TS),
    ),
    "raw_items": _schema(
        ("id", _L), ("clinic_id", _S), ("record_num", _S), ("code", _S), ("name", _S), ("dosage_form", _S),
        ("uom", _S), ("pack_size", _S), ("unit_cost", _NUM), ("service_code", _S), ("created_at", _TS),
    ),
    "raw_visits": _schema(
        ("id", _L), ("clinic_id", _S), ("record_num", _S), ("visit_date", _S), ("type_code", _S),
        ("ref_id", _S), ("doctor", _S), ("created_at", _TS),
    ),
    "raw_clients": _schema(
        ("id", _L), ("clinic_id", _S), ("record_num", _S), ("first_name", _S), ("last_name", _S), ("city", _S),
        ("province", _S), ("postal_code", _S), ("phone", _S), ("phone2", _S), ("created_at", _TS),
    ),
    "raw_animals": _schema(
        ("id", _L), ("clinic_id", _S), ("record_num", _S), ("client_record_num", _S), ("name", _S),
        ("species", _S), ("breed", _S), ("weight", _NUM), ("created_at", _TS),
    ),
    "raw_appointments": _schema(
        ("id", _L), ("clinic_id", _S), ("record_num", _S), ("appt_date", _S), ("doctor", _S), ("reason", _S),
        ("created_at", _TS),
    ),
    "raw_vaccines": _schema(
        ("id", _L), ("clinic_id", _S), ("record_num", _S), ("vaccine_date", _S), ("doctor", _S),
        ("manufacturer", _S), ("created_at", _TS),
    ),
    "po_feed": _schema(
        ("id", _L), ("clinic_id", _S), ("record_num", _L), ("record_type", _S), ("order_date", _S),
        ("po_number", _S), ("vendor_code", _S), ("item_code", _S), ("quantity", _NUM), ("cost", _NUM),
        ("created_at", _TS),
    ),
    "cpi_rates": _schema(("yr", _I), ("rate", T.DecimalType(6, 4))),
    "staff_shifts": _schema(
        ("id", _L), ("clinic_id", _S), ("staff_id", _S), ("shift_date", _D), ("hours_worked", T.DecimalType(5, 2)),
        ("cost", _MONEY)),
    "load_runs": _schema(
        ("id", _L), ("clinic_id", _S), ("started_at", _TS), ("ended_at", _TS), ("status", _S), ("rows_processed", _L),
        ("errors", T.ArrayType(_schema(("error_type", _S), ("rows", _L)))),
    ),
    "live_prices": _schema(
        ("id", _L), ("clinic_id", _S), ("service_code", _S), ("price", _MONEY), ("updated_at", _TS)),
    "pricing_state": _schema(
        ("id", _L), ("clinic_id", _S), ("kind", _S), ("status", _S), ("service_code", _S), ("strategy", _S),
        ("old_price", _MONEY), ("suggested_price", _MONEY), ("created_at", _TS), ("approved_at", _TS),
        ("implemented_at", _TS), ("review_id", _S), ("last_flagged_at", _TS), ("dismissed_at", _TS),
        ("activated_at", _TS),
        ("items", T.ArrayType(_schema(
            ("service_code", _S), ("old_price", _MONEY), ("suggested_price", _MONEY), ("potential", T.DecimalType(18, 2)),
            ("status", _S), ("captured", T.DecimalType(18, 2))))),
        ("insight_id", _S), ("user_id", _S), ("acknowledged_at", _TS),
    ),
    "price_tests": _schema(
        ("id", _S), ("clinic_id", _S), ("service_code", _S), ("experiment_type", _S), ("old_price", _MONEY),
        ("test_price", _MONEY), ("change_pct", _NUM), ("direction", _S), ("start_date", _D), ("status", _S),
        ("baseline_revenue", _NUM), ("baseline_volume", _L), ("baseline_days", _I), ("baseline_end", _D),
        ("net_revenue_change", _NUM), ("decision", _S), ("decided_at", _TS),
    ),
    "owner_actions": _schema(
        ("seq", _L), ("clinic_id", _S), ("target_kind", _S), ("service_code", _S), ("strategy", _S),
        ("action", _S), ("user_id", _S), ("reason", _S), ("nudge_pct", T.DoubleType()), ("new_price", _MONEY),
        ("review_id", _S), ("acted_at", _TS),
    ),
    "clinic_setup": _schema(
        ("clinic_id", _S), ("clinic_name", _S), ("province", _S), ("engine_status", _S),
        ("max_concurrent", _I), ("max_new_per_week", _I), ("min_days_before_measure", _I),
        ("members", T.ArrayType(_schema(("user_id", _S), ("role", _S), ("accepted_at", _TS)))),
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_export_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw CSV export (header row, columns named as the landed table, without the stamps)."""
    fields = [f for f in SCHEMAS[name].fields if f.name not in ("id", "clinic_id", "created_at")]
    return spark.read.schema(T.StructType(fields)).option("header", True).option("mode", "PERMISSIVE").csv(path)
