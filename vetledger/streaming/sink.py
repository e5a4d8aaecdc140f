"""Parquet state written by micro-batches, partitioned by batch id.

Plain Parquet has no MERGE, so each micro-batch owns the partitions tagged
with its id. A retried batch overwrites only its own partitions (dynamic
partition overwrite), which makes every sink idempotent by batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@contextmanager
def state_per_core(spark: SparkSession) -> Iterator[None]:
    """Streams that first start in the block keep their state in one partition per core of the cluster.

    Every batch commits a file for each partition of the state, so the usual
    number of shuffle partitions costs far more than the work itself.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_state(spark: SparkSession, path: str, schema, before_batch: int) -> DataFrame | None:
    """Rows written by batches before ``before_batch``, or None when nothing was written yet."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    df = df.where(F.col("batch_id") < before_batch)
    cols = [f.name for f in schema.fields] if schema is not None else [c for c in df.columns if c != "batch_id"]
    return df.select(*[c for c in cols if c in df.columns])


def read_versions(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame | None:
    """All versions, or those written before ``before_batch``, with their ``batch_id``; None when empty."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    return df if before_batch is None else df.where(F.col("batch_id") < before_batch)


def write_batch(df: DataFrame, path: str, batch_id: int, extra_partitions=()) -> None:
    """Write one batch's rows under ``batch_id=<id>``, replacing what an earlier attempt wrote."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*extra_partitions, "batch_id").parquet(path))


def latest_version(df: DataFrame, keys) -> DataFrame:
    """The row of the highest batch id per key: the current view of a versioned table."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")


def successive_parts(df: DataFrame, order_col: str, parts: int) -> list[DataFrame]:
    """``df`` cut into up to ``parts`` ranges of ``order_col``, lowest first; one empty part when it has no rows."""
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return [df.limit(0)]
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    step = max(1, (hi - lo + parts) // parts)
    return [df.where((F.col(order_col) >= start) & (F.col(order_col) < start + step)) for start in range(lo, hi + 1, step)]


def replay(parts: Iterable[DataFrame], path: str, work_off: Callable[[], object]) -> None:
    """Let each part arrive in the folder ``path``, in as many files as it has tasks, and work it off before the next one comes."""
    for part in parts:
        part.write.mode("append").parquet(path)
        work_off()


def stage_arrivals(df: DataFrame, path: str, order_col: str, files: int) -> str:
    """Write ``df`` as ``files`` successive Parquet files, each a range of ``order_col``.

    Files are written one after another so their modification times follow
    ``order_col``; a file stream with one file per trigger then replays the
    table in that order.
    """
    for part in successive_parts(df, order_col, files):
        part.coalesce(1).sortWithinPartitions(order_col).write.mode("append").parquet(path)
    return path
