"""Stored tables that change together.

A table lies in slices, such as months or shares of its keys. A commit writes only
slices whose rows changed, and then one list that names the folder of every slice of
every table. Readers follow the newest list. So a run that stops halfway changes
nothing that anyone reads, and the next one starts again from the old load marks.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sinks import merge_by_key


def by_key(*keys: str, slices: int = 64) -> Column:
    """Slices that each hold an equal share of the keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(slices)).cast("string")


def by_month(day: str) -> Column:
    """A slice for each month, so that new rows change only recent slices."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))


class Store:
    """Tables under ``path``, as the newest complete commit left them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        done = self._commits()
        self.number = int(done[-1].rsplit("commit-", 1)[1]) if done else 0
        self.state = json.loads(spark.read.text(done[-1], wholetext=True).first()[0]) if done else {"tables": {}, "marks": {}}

    def _commits(self) -> list[str]:
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/commits/commit-*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(f.getPath().getParent().toString() for f in found or [])

    def read(self, name: str, slices: list[str] | None = None) -> DataFrame | None:
        """A stored table, or only some slices of it; None if there is no such table."""
        table = self.state["tables"].get(name)
        if table is None:
            return None
        schema = T.StructType.fromJson(table["schema"])
        folders = [f"{s['folder']}/slice={key}" for key, s in sorted(table["slices"].items()) if slices is None or key in slices]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def marks(self) -> DataFrame:
        """``clinic_id, mark``: up to which arrival time each clinic's lines are loaded."""
        rows = [(clinic, at) for clinic, at in self.state["marks"].items()]
        return self.spark.createDataFrame(rows, "clinic_id string, at string").select("clinic_id", F.col("at").cast("timestamp").alias("mark"))

    def superseded(self) -> list[str]:
        """Slice folders of earlier commits that the newest one doesn't use; they may be deleted once nobody reads them."""
        used, known = set(), set()
        for folder in self._commits():
            tables = json.loads(self.spark.read.text(folder, wholetext=True).first()[0])["tables"]
            used = {f"{s['folder']}/slice={key}" for table in tables.values() for key, s in table["slices"].items()}
            known |= used
        return sorted(known - used)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Changes made in the block become visible together at its end, or not at all if it fails."""
        changes = Commit(self)
        yield changes
        text = self.spark.createDataFrame([(json.dumps(changes.state),)], "value string").coalesce(1)
        text.write.mode("errorifexists").text(f"{self.path}/commits/commit-{self.number + 1:08d}")  # fails if another run was faster
        self.number, self.state = self.number + 1, changes.state


class Commit(Store):
    """The tables as they will be after the commit."""

    def __init__(self, store: Store):
        self.spark, self.path, self.number = store.spark, store.path, store.number
        self.state = copy.deepcopy(store.state)
        self.written: dict[str, list[str]] = {}  # the slices written for each table

    def write(self, name: str, content: DataFrame, slice_by: Column, within: list[str] | None = None) -> int:
        """Make ``content`` the rows of the table, or of its slices ``within``; return their number.

        Slices that have the same rows as before are not written again.
        """
        sliced = content.withColumn("slice", slice_by).persist(StorageLevel.MEMORY_AND_DISK)
        sums = sliced.groupBy("slice").agg(F.count("*").alias("rows"), F.sum(F.xxhash64(*content.columns).cast("decimal(38,0)")).cast("string").alias("sum"))
        found = {r["slice"]: [r["rows"], r["sum"]] for r in sums.collect()}  # at most one row for each slice
        table = self.state["tables"].get(name, {"slices": {}})
        kept = {key: s for key, s in table["slices"].items() if key in found or (within is not None and key not in within)}
        columns = [[f.name, f.dataType.simpleString()] for f in content.schema]
        same_columns = columns == table.get("columns")
        changed = [key for key, stats in found.items() if not same_columns or key not in kept or kept[key]["stats"] != stats]
        if changed:
            folder = f"{self.path}/{name}/{self.number + 1:08d}-{uuid.uuid4().hex[:8]}"
            sliced.where(F.col("slice").isin(changed)).hint("rebalance", "slice").write.partitionBy("slice").parquet(folder)
            kept |= {key: {"folder": folder, "stats": found[key]} for key in changed}
        sliced.unpersist()
        self.state["tables"][name] = {"schema": content.schema.jsonValue(), "columns": columns, "slices": kept}
        self.written[name] = sorted(changed)
        return sum(rows for rows, _ in found.values())

    def merge(self, name: str, updates: DataFrame, keys: tuple[str, ...], slice_by: Column, policy: dict[str, str] | None = None) -> int:
        """Upsert rows by key, reading and writing only the slices that they fall in; a key must not change its slice."""
        touched = [r[0] for r in updates.select(slice_by).distinct().collect()]
        old = self.read(name, touched)
        return self.write(name, updates if old is None else merge_by_key(old, updates, keys, policy or {}), slice_by, touched)

    def mark(self, loaded: DataFrame) -> None:
        """Set the load marks of ``loaded (clinic_id, mark)``."""
        rows = loaded.where("mark is not null").select("clinic_id", F.date_format(F.to_utc_timestamp("mark", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
        self.state["marks"] |= {clinic: at for clinic, at in rows.collect()}  # one for each clinic
