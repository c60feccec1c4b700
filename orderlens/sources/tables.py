"""Stored tables: where they live and how to read them.

A table is addressed by a folder (or a single parquet file) and read with
its columns pruned and filters pushed into the parquet scan by Catalyst.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_topic(spark: SparkSession, base: str, name: str = "order_messages") -> DataFrame:
    """The order topic as a bounded DataFrame, one row per message."""
    return read_table(spark, base, name).select("msg_partition", "msg_offset", "published_at", "value")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system, so a session that names
    none is refused.  Only in local mode is a local folder made and registered.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        path = tempfile.mkdtemp(prefix="orderlens-")
        spark.sparkContext.setCheckpointDir(path)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/orderlens/{job}-{uuid.uuid4().hex[:12]}"
