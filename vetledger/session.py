"""Session helpers: the shared working folder and lineage cuts.

Jobs write intermediate tables and streaming checkpoints under the folder the
cluster names in ``spark.checkpoint.dir``. Only when a session has none (a
laptop or a test) is a private folder created and registered; on a cluster that is
an error, as executors would write to their own disks.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job over the full ledger expects: adaptive execution re-plans joins
# and coalesces shuffle partitions at run time, and splits skewed join keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        conf = tempfile.mkdtemp(prefix="vetledger-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the workspace for one run of ``name``."""
    base = workspace_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run, on whatever filesystem holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def cut_lineage(df: DataFrame, name: str = "stage", sort_by=()) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared workspace and continue from the written copy.

    The written table survives the loss of executors and ends the lineage;
    later scans of it prune columns and push filters into the reader.
    ``sort_by`` orders rows within each file so Parquet row-group statistics
    can skip data for filters on those columns.
    """
    return spark_read_written(df, scratch_path(df.sparkSession, name), sort_by)


def spark_read_written(df: DataFrame, path: str, sort_by=()) -> DataFrame:
    """Write ``df`` to ``path`` (which must not exist) and return a DataFrame reading it back."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
