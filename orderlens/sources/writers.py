"""Writing the engine's derived tables.

Derived tables are partitioned.  Tables that long-running jobs keep are only
appended to; others are rewritten one partition at a time with dynamic
partition overwrite, so a job replaces exactly what it recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.rollups import with_window_date


def overwrite_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    """Replace the partitions of ``path`` present in ``df``; keep all others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def store_rollup(rollup: DataFrame, path: str) -> None:
    """Store a rollup partitioned by window date, replacing only the dates it holds."""
    overwrite_partitions(with_window_date(rollup), path, "window_date")


def append_by(df: DataFrame, path: str, partition: str) -> None:
    """Add rows to ``path`` by ``partition``, in files of even size however the rows are spread."""
    df.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` completed (its job left the success marker)."""
    return path_exists(spark, f"{path}/_SUCCESS")
