"""Standardize catalog items, visits, clients, patients, appointments and vaccines as they arrive.

The batch operators run unchanged on streams: each standard row is an aggregate
over the exported rows of its record, led by their ids. So Spark's state store
holds one small row per record, and late, repeated or shuffled arrivals give the
same table as one batch over all exports. Nothing that was stored before is read
again. Every micro-batch writes the rows that it changed under its own id, so a
retried one replaces what it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import standardize as st
from ..sources.tables import SCHEMAS
from .sink import latest_version, read_versions, state_per_core, write_batch


@dataclass(frozen=True)
class Entity:
    """A standard table: the export it comes from, the operator that makes it, and its key besides the clinic."""

    source: str
    standardize: Callable[[DataFrame], DataFrame]
    key: str


ENTITIES = {
    "services": Entity("raw_items", st.catalog_items, "code"),
    "visits": Entity("raw_visits", st.std_visits, "visit_id"),
    "clients": Entity("raw_clients", st.std_clients, "client_id"),
    "patients": Entity("raw_animals", st.std_patients, "patient_id"),
    "appointments": Entity("raw_appointments", st.std_appointments, "appointment_id"),
    "vaccines": Entity("raw_vaccines", st.std_vaccines, "id"),
}
REJECT_KEY = ["source_table", "clinic_id", "row_id"]


def _start(rows: DataFrame, name: str, target_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    path = os.path.join(target_dir, name)
    writer = rows.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: write_batch(df, path, batch_id))
    writer = writer.option("checkpointLocation", os.path.join(checkpoint_dir, name))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def stream_entities(sources: dict[str, DataFrame], target_dir: str, checkpoint_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start one stream per standard table, and one for the rejected rows of all exports.

    ``sources`` has a streaming DataFrame for each export in ``ENTITIES``, by the
    export's name. Rows may come in any order and more than once, however old
    their dates are. With ``available_now`` the streams end when all that has arrived is worked off.
    """
    with state_per_core(sources["raw_items"].sparkSession):
        started = [_start(entity.standardize(sources[entity.source]), name, target_dir, checkpoint_dir, available_now)
                   for name, entity in ENTITIES.items()]
    rejects = [st.entity_rejects(df, table) for table, df in sources.items() if table != "raw_items"]  # an item without a code is no service
    return [*started, _start(reduce(DataFrame.unionByName, rejects), "rejects", target_dir, checkpoint_dir, available_now)]


def read_entity(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """One of the standard tables as the streams have it now, in the columns of its batch operator."""
    entity = ENTITIES[name]
    columns = entity.standardize(spark.createDataFrame([], SCHEMAS[entity.source])).schema
    stored = read_versions(spark, os.path.join(target_dir, name))
    return spark.createDataFrame([], columns) if stored is None else latest_version(stored, ["clinic_id", entity.key]).select(columns.names)


def read_rejects(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The rejected rows so far, each once; None before the first."""
    stored = read_versions(spark, os.path.join(target_dir, "rejects"))
    return None if stored is None else latest_version(stored, REJECT_KEY)


def all_entities(tables: dict[str, DataFrame]) -> DataFrame:
    """``clinic_id, entity, entity_id, related_id, entity_date, label, detail`` for every row of the standard ``tables``."""
    shapes = {
        "services": ("service", "code", None, None, "name", None),
        "visits": ("visit", "visit_id", "client_id", "visit_date", "doctor", "patient_id"),
        "clients": ("client", "client_id", None, None, "last_name", "province"),
        "patients": ("patient", "patient_id", "client_id", None, "name", "species"),
        "appointments": ("appointment", "appointment_id", None, "appointment_date", "doctor", "reason"),
        "vaccines": ("vaccine", "id", "patient_id", "vaccine_date", "vaccine_name", "doctor"),
    }
    names = ("entity_id", "related_id", "entity_date", "label", "detail")
    parts = []
    for table, (entity, *columns) in shapes.items():
        values = [(F.col(c) if c else F.lit(None)).cast("date" if name == "entity_date" else "string").alias(name) for name, c in zip(names, columns)]
        parts.append(tables[table].select("clinic_id", F.lit(entity).alias("entity"), *values))
    return reduce(DataFrame.unionByName, parts)
