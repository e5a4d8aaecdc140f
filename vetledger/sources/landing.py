"""Landing a clinic's export file as raw rows: declared schema, clinic and load stamps, arrival order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.standardize import RAW_KEY, land_raw_exports
from .tables import SCHEMAS, read_export_csv


def stamp_export(export: DataFrame, name: str, clinic_id: str, loaded_at: dt.datetime, first_id: int = 0) -> DataFrame:
    """Add ``clinic_id``, ``created_at`` and an arrival ``id`` to export rows.

    Ids increase in file order and are unique, but not consecutive: each
    input split numbers its own rows, so no single task has to count the file.
    """
    stamped = export.select(
        (F.monotonically_increasing_id() + F.lit(first_id)).alias("id"), F.lit(clinic_id).alias("clinic_id"), "*",
        F.lit(loaded_at).cast("timestamp").alias("created_at"),
    )
    return stamped.select(*[f.name for f in SCHEMAS[name].fields])


def land_export_csv(spark: SparkSession, path: str, name: str, clinic_id: str, loaded_at: dt.datetime,
                    first_id: int = 0) -> DataFrame:
    """Read one CSV export with its declared schema, stamp it, and for billed lines keep the first
    arrival of every raw line key."""
    stamped = stamp_export(read_export_csv(spark, path, name), name, clinic_id, loaded_at, first_id)
    return land_raw_exports(stamped, RAW_KEY) if name == "raw_services" else stamped
