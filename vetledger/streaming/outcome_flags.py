"""Keep price-outcome status per (service, review) as measurements stream in.

State per key lives in Spark's state store (``applyInPandasWithState``), so it
survives restarts through the checkpoint. Each key's measurements are folded
in ``as_of`` order; an alert is counted only when the status enters
``flagged`` from anything else. The sink writes the touched keys' state and
the batch's new alerts under the batch id, so a retried batch is idempotent.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .sink import latest_version, state_per_core, write_batch

KEY = ["clinic_id", "service_code", "review_id"]

STATE_SCHEMA = T.StructType([
    T.StructField("last_status", T.StringType()),
    T.StructField("flag_events", T.LongType()),
    T.StructField("last_flagged_as_of", T.DateType()),
    T.StructField("last_as_of", T.DateType()),
])

OUTPUT_SCHEMA = T.StructType([
    T.StructField("clinic_id", T.StringType()),
    T.StructField("service_code", T.StringType()),
    T.StructField("review_id", T.StringType()),
    T.StructField("last_status", T.StringType()),
    T.StructField("flag_events", T.LongType()),
    T.StructField("last_flagged_as_of", T.DateType()),
    T.StructField("new_flags", T.LongType()),
])


def fold_measurements(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold one key's new measurements into its state, in ``as_of`` order."""
    if state.exists:
        last_status, events, last_flagged, last_as_of = state.get
    else:
        last_status, events, last_flagged, last_as_of = None, 0, None, None
    rows = pd.concat(list(batches), ignore_index=True).sort_values("as_of", kind="stable")
    new_flags = 0
    for status, as_of in zip(rows["status"], rows["as_of"]):
        if status == "flagged" and last_status != "flagged":
            events += 1
            new_flags += 1
        if status == "flagged":
            last_flagged = as_of
        last_status, last_as_of = status, as_of
    state.update((last_status, int(events), last_flagged, last_as_of))
    yield pd.DataFrame([{
        "clinic_id": key[0], "service_code": key[1], "review_id": key[2], "last_status": last_status,
        "flag_events": int(events), "last_flagged_as_of": last_flagged, "new_flags": int(new_flags),
    }])


def _sink(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    batch = batch.persist()
    write_batch(batch.drop("new_flags"), os.path.join(out_dir, "state"), batch_id)
    write_batch(batch.where("new_flags > 0"), os.path.join(out_dir, "alerts"), batch_id)
    batch.unpersist()


def stream_outcome_flags(measurements: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream over measurement rows (key columns, ``status``, ``as_of``)."""
    folded = measurements.select(*KEY, "status", "as_of").groupBy(*KEY).applyInPandasWithState(
        fold_measurements, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    writer = folded.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: _sink(df, bid, out_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_per_core(measurements.sparkSession):
        return writer.start()


def read_outcome_flags(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current status per key: the latest state written for it."""
    cur = latest_version(spark.read.parquet(os.path.join(out_dir, "state")), KEY)
    return cur.select(*KEY, "last_status", "flag_events", "last_flagged_as_of")
