"""The detection job: re-score the settled windows of the last day and store the verdicts.

Verdicts are stored partitioned by window date.  A run appends its verdicts and
then its heartbeat, and replaces nothing, so a failed run loses no verdict and
leaves the previous heartbeat in place.  Readers see each window's last verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlens.config import DetectorConfig, HorizonConfig
from orderlens.functions.time import collected, instant, utc_date
from orderlens.operators.detection import last_verdicts, settled_verdicts
from orderlens.schemas import HEARTBEAT, VERDICT, VERDICT_COLUMNS
from orderlens.sources.writers import append_by, committed
from orderlens.streaming.ingest import IngestTables

VERDICT_STORED = T.StructType(VERDICT.fields + [
    T.StructField("stored_at", T.TimestampType()), T.StructField("window_date", T.DateType())])


@dataclass(frozen=True)
class VerdictStore:
    root: str

    @property
    def verdicts_path(self) -> str:
        return f"{self.root}/verdicts"

    @property
    def heartbeat_path(self) -> str:
        return f"{self.root}/heartbeat"

    def create(self, spark: SparkSession, initial: DataFrame | None = None) -> "VerdictStore":
        """Create the verdict table, optionally from existing verdicts; an existing table is kept."""
        if not committed(spark, self.verdicts_path):
            self.append(initial if initial is not None else spark.createDataFrame([], VERDICT))
        return self

    def append(self, verdicts: DataFrame) -> None:
        append_by(verdicts.select(*VERDICT_COLUMNS, F.current_timestamp().alias("stored_at"),
                                  utc_date("window_start").alias("window_date")), self.verdicts_path, "window_date")

    def verdicts(self, spark: SparkSession) -> DataFrame:
        """The last verdict of every window, detector and version (readable even when empty)."""
        return last_verdicts(spark.read.schema(VERDICT_STORED).parquet(self.verdicts_path))

    def last_run(self, spark: SparkSession) -> datetime | None:
        """When the last successful run was, or None before the first."""
        return collected(self.heartbeat(spark).first()[0]) if committed(spark, self.heartbeat_path) else None

    def heartbeat(self, spark: SparkSession) -> DataFrame:
        """The last successful run (one row)."""
        runs = spark.read.schema(HEARTBEAT).parquet(self.heartbeat_path)
        return runs.orderBy(F.col("last_successful_run").desc()).limit(1)


def run_detection(spark: SparkSession, minutes: DataFrame, store: VerdictStore, now: str | datetime,
                  config: DetectorConfig = DetectorConfig(),
                  horizon_config: HorizonConfig = HorizonConfig()) -> None:
    """One detection run at ``now`` over the overall minute series: store fresh verdicts, then the heartbeat."""
    now = instant(now)
    fresh = settled_verdicts(minutes, now, 60, config, horizon_config)
    store.append(fresh.withColumn("evaluated_at", F.lit(now)).withColumn(
        "first_flagged_at", F.when(F.col("status") == "flagged", F.lit(now))))
    spark.createDataFrame([(now, config.version)], HEARTBEAT).coalesce(1).write.mode("append") \
        .parquet(store.heartbeat_path)


def start_detection(spark: SparkSession, minutes: Callable[[datetime], DataFrame], store: VerdictStore,
                    checkpoint: str, trigger: str = "30 seconds",
                    clock: Callable[[int], datetime] | None = None,
                    config: DetectorConfig = DetectorConfig(),
                    max_ticks: int | None = None) -> StreamingQuery:
    """Run the detection job on the clock, whether or not data arrives.

    A ``rate`` source ticks the stream; each micro-batch takes the stored
    minute series from ``minutes(now)`` (re-read, so it sees what was added since
    the last tick) and runs :func:`run_detection` at ``now = clock(batch_id)``
    (the wall clock by default).  With ``max_ticks``, later ticks do
    nothing, so a caller that stops the stream after that many ticks never
    interrupts a write.
    """
    now_of = clock or (lambda _batch: datetime.now(timezone.utc))

    def tick(_batch: DataFrame, batch_id: int) -> None:
        if max_ticks is not None and batch_id >= max_ticks:
            return
        now = now_of(batch_id)
        run_detection(spark, minutes(now), store, now, config)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    return (ticks.writeStream.foreachBatch(tick).option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger).start())


def detect_as_ingested(spark: SparkSession, tables: IngestTables, store: VerdictStore, schedule: Iterable[datetime],
                       ingest: StreamingQuery, config: DetectorConfig = DetectorConfig(), poll_seconds: float = 0.5) -> None:
    """Run the detection job at each time of a schedule while ``ingest`` fills the tables.

    A run waits until the ingest has read past its time, or has ended, and
    reads the rollup as of then.  So its verdicts don't depend on how messages
    were cut into batches, or on how far ahead the ingest is.  A new call goes
    on after the last heartbeat; a run that stopped before its heartbeat is repeated.
    """
    last = store.last_run(spark)
    for now in schedule:
        if last is not None and now <= last:
            continue
        while ingest.isActive and (tables.read_until(spark) or now) <= now:
            time.sleep(poll_seconds)
        if ingest.exception() is not None:
            raise ingest.exception()
        run_detection(spark, tables.minutes(spark, now), store, now, config)
