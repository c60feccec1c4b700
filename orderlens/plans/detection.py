"""Detection jobs: scoring backfills, the stored-verdict job, replay, and verdict reports."""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.config import HOUR, MINUTE, DetectorConfig
from orderlens.functions.time import TimeRange, collected, instant
from orderlens.operators import detection as det
from orderlens.operators import reports, trained_detector
from orderlens.operators.rollups import window_rollup
from orderlens.plans.ingest import new_events_for_ledger
from orderlens.schemas import PAYLOAD_COLUMNS, REVENUE, VERDICT_COLUMNS
from orderlens.sources.tables import job_dir, read_table, table_path
from orderlens.streaming.detection import VerdictStore, run_detection, start_detection
from orderlens.streaming.ingest import IngestTables

REPORT_START = "2026-03-08T00:00:00Z"
REPORT_END = "2026-03-09T00:00:00Z"
RUN_AT = "2026-03-09T00:00:00Z"
FIRST_TICK = "2026-03-08T08:00:00Z"


def _ledger(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ledger_events")


def score_minute_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Both detectors over every overall minute window of the ledger, with no horizon."""
    return det.detect(_ledger(spark, tables), MINUTE)


def score_hourly_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Both detectors over every overall hourly window, with sixty hourly windows of lookback."""
    return det.detect(_ledger(spark, tables), HOUR)


def score_category_hourly_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Both detectors on each category's own hourly series."""
    return det.detect(_ledger(spark, tables), HOUR, ("category",))


def score_product_hourly_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Both detectors on each product's own hourly series; one product is very busy."""
    return det.detect(_ledger(spark, tables), HOUR, ("product",))


def trailing_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """The baseline statistics each overall hourly window is compared against."""
    series = det.window_series(_ledger(spark, tables), HOUR)
    base = det.trailing_baseline(series, HOUR, (), DetectorConfig().lookback_windows)
    return base.select(
        "window_start", F.col("n").cast("long").alias("current_orders"), "baseline_windows",
        "baseline_orders", "baseline_failed", "revenue_mean", "revenue_sd",
        det.eligible().alias("eligible"))


def run_anomaly_detection(spark: SparkSession, tables: str, now: str = RUN_AT,
                          root: str | None = None) -> DataFrame:
    """The stored verdict table after one detection run at ``now`` over the stored verdicts."""
    store = VerdictStore(root or job_dir(spark, "detection"))
    store.create(spark, read_table(spark, tables, "verdict_history"))
    stored = IngestTables(f"{store.root}/orders", table_path(tables, "ledger_events")).create(spark)
    run_detection(spark, stored.minutes(spark), store, now)
    return store.verdicts(spark)


def verdict_revisions(spark: SparkSession, tables: str, now: str = RUN_AT) -> DataFrame:
    """Stored verdicts whose status a run at ``now`` would change."""
    fresh = det.fresh_verdicts(_ledger(spark, tables), now)
    return det.verdict_revisions(read_table(spark, tables, "verdict_history"), fresh, now)


def replay_detection_history(spark: SparkSession, tables: str,
                             first_run: str = "2026-03-02T01:00:00Z", runs: int = 168,
                             every_minutes: int = 60) -> DataFrame:
    """The verdict table an hourly detector would have left, each run seeing only events ingested by then."""
    return det.replay_runs(_ledger(spark, tables), instant(first_run), runs,
                           timedelta(minutes=every_minutes))


def score_detectors(spark: SparkSession, tables: str) -> DataFrame:
    """Confusion counts, abstentions, precision and recall against labelled minutes."""
    return det.score_detectors(score_minute_windows(spark, tables),
                               read_table(spark, tables, "spike_labels"))


def compare_trained_detector(spark: SparkSession, tables: str, learn_until: str = "2026-03-10T00:00:00Z",
                             root: str | None = None) -> DataFrame:
    """Labels from ``learn_until`` on, as a model trained on the earlier ones and the statistical detectors see them.

    The minutes of the ledger, the topic's new events included, and the models
    are stored under ``root``, so later minutes can be scored without training again.
    """
    folder = root or job_dir(spark, "trained-detector")
    events = _ledger(spark, tables).select(*PAYLOAD_COLUMNS).unionByName(
        new_events_for_ledger(spark, tables).select(*PAYLOAD_COLUMNS))
    det.window_series(events, MINUTE).write.parquet(f"{folder}/minutes")
    minutes = det.trailing_baseline(spark.read.parquet(f"{folder}/minutes"), MINUTE)
    trained_detector.describe_labels(read_table(spark, tables, "spike_labels"), trained_detector.window_features(
        minutes)).write.parquet(f"{folder}/labels")
    described = spark.read.parquet(f"{folder}/labels")
    early = F.col("window_start") < F.lit(instant(learn_until))
    models = trained_detector.train(described.filter(early), f"{folder}/models")
    verdicts = det.score_windows(minutes).select("window_start", "detector", F.col("status").alias("statistical_status"))
    return trained_detector.score(described.filter(~early), models).join(
        verdicts, ["window_start", "detector"], "left").fillna("no_verdict", ["statistical_status"]).select(
        "window_start", "detector", "is_anomaly", "score", "predicted", "statistical_status")


def trained_detector_report(spark: SparkSession, tables: str) -> DataFrame:
    """Precision and recall of the trained and the statistical detectors over the same held-out labels."""
    return trained_detector.side_by_side(compare_trained_detector(spark, tables))


def _active(spark: SparkSession, tables: str) -> DataFrame:
    return det.active_checks(read_table(spark, tables, "verdict_history"),
                             read_table(spark, tables, "detector_heartbeat"))


def active_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts of the version named by the heartbeat; no heartbeat is an error."""
    return _active(spark, tables).select(*VERDICT_COLUMNS)


def check_counts(spark: SparkSession, tables: str, start: str = REPORT_START,
                 end: str = REPORT_END) -> DataFrame:
    """Checked, insufficient, flagged and assessed verdicts of the active version in a range."""
    return det.check_counts(_active(spark, tables), TimeRange.of(start, end)).select(
        "checked_count", "insufficient_count", "flagged_count", "assessed_count")


def checks_in_range(spark: SparkSession, tables: str, start: str = REPORT_START,
                    end: str = REPORT_END, status: str = "all") -> DataFrame:
    """Active verdicts of a range, newest first, then by detector, with their position.

    The range is at most 31 days, so the numbered rows are bounded by the
    range, not by the size of the verdict table.
    """
    rows = det.filter_checks(_active(spark, tables), TimeRange.of(start, end), status)
    order = Window.orderBy(F.col("window_start").desc(), F.col("detector").asc())
    return rows.select(*VERDICT_COLUMNS, F.row_number().over(order).cast("int").alias("position"))


def anomaly_page(spark: SparkSession, tables: str, start: str = REPORT_START, end: str = REPORT_END,
                 status: str = "flagged", limit: int = 20, offset: int = 0) -> DataFrame:
    """A page of active verdicts of a range and status, with range counts and the last run time."""
    rng = TimeRange.of(start, end)
    reports.check_page(limit, offset)
    heartbeat = read_table(spark, tables, "detector_heartbeat")
    version, last_run = det.active_version(heartbeat)
    active = read_table(spark, tables, "verdict_history").filter(F.col("detector_version") == F.lit(version))
    counts = det.check_counts(active, rng).first()
    rows = det.filter_checks(active, rng, status)
    order = [F.col("window_start").desc(), F.col("detector").asc()]
    page = reports.paginate(rows, order, limit, offset)
    return page.select(
        *VERDICT_COLUMNS,
        F.lit(counts["checked_count"]).cast("long").alias("checked_count"),
        F.lit(counts["insufficient_count"]).cast("long").alias("insufficient_count"),
        F.lit(counts["flagged_count"]).cast("long").alias("flagged_count"),
        F.lit(last_run).cast("timestamp").alias("last_successful_run"), "has_more")


def verdict_status_by_version(spark: SparkSession, tables: str, start: str = REPORT_START,
                              end: str = REPORT_END) -> DataFrame:
    """Verdict counts per detector version, detector and status over a range.

    Compares a candidate detector version with the active one before the
    heartbeat is switched to it.
    """
    rng = TimeRange.of(start, end)
    verdicts = read_table(spark, tables, "verdict_history").filter(rng.contains("window_start"))
    return verdicts.groupBy("detector_version", "detector", "status").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count_if(F.col("first_flagged_at").isNotNull()).alias("ever_flagged"),
        F.avg("observed_value").alias("mean_observed"))


def _health(spark: SparkSession, tables: str, start: str, end: str, now: str) -> dict:
    heartbeat = read_table(spark, tables, "detector_heartbeat")
    try:
        version, last_run = det.active_version(heartbeat)
    except RuntimeError:
        return det.health_state(None, None, instant(now))
    active = read_table(spark, tables, "verdict_history").filter(F.col("detector_version") == F.lit(version))
    counts = det.check_counts(active, TimeRange.of(start, end)).first().asDict()
    return det.health_state(counts, last_run, instant(now))


def detector_health(spark: SparkSession, tables: str, start: str = REPORT_START,
                    end: str = REPORT_END, now: str = RUN_AT) -> DataFrame:
    """Detector state for a range: unavailable, nothing checked, building a baseline, signals or clear."""
    h = _health(spark, tables, start, end, now)
    return spark.createDataFrame(
        [(h["state"], h["checked_count"], h["assessed_count"], h["insufficient_count"],
          h["flagged_count"], h["stale"])],
        "state string, checked_count bigint, assessed_count bigint, insufficient_count bigint, "
        "flagged_count bigint, stale boolean")


def hourly_spike_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Flagged hourly windows with the category that contributed most to each spike."""
    ledger = _ledger(spark, tables)
    overall = det.window_series(ledger, HOUR)
    scored = det.score_windows(det.trailing_baseline(overall, HOUR))
    flagged = scored.filter(F.col("status") == "flagged").select(
        "window_start", "detector", "observed_value", "threshold")
    per_cat = det.window_series(ledger, HOUR, ("category",)).join(
        flagged.select("window_start").distinct(), "window_start", "left_semi")
    contrib = per_cat.select("window_start", "category", F.inline(F.array(
        F.struct(F.lit(det.FAILURE).alias("detector"), F.col("f").cast("double").alias("x")),
        F.struct(F.lit(det.REVENUE).alias("detector"), F.col("v").alias("x")))))
    top = contrib.groupBy("window_start", "detector").agg(
        F.min(F.struct((-F.col("x")).alias("neg"), F.col("category"))).alias("_top"))
    totals = overall.select("window_start", F.inline(F.array(
        F.struct(F.lit(det.FAILURE).alias("detector"), F.col("f").cast("double").alias("total")),
        F.struct(F.lit(det.REVENUE).alias("detector"), F.col("v").alias("total")))))
    out = flagged.join(top, ["window_start", "detector"], "left").join(
        totals, ["window_start", "detector"], "left")
    return out.select(
        "window_start", "detector", "observed_value", "threshold",
        F.col("_top.category").alias("top_category"),
        F.when(F.col("total") != 0, -F.col("_top.neg") / F.col("total")).alias("top_category_share"))


def dashboard_snapshot(spark: SparkSession, tables: str, start: str = REPORT_START,
                       end: str = REPORT_END, now: str = RUN_AT) -> DataFrame:
    """One row of dashboard figures for a range, all from one read of the inputs."""
    rng = TimeRange.of(start, end)
    ledger = _ledger(spark, tables).filter(rng.contains("event_timestamp"))
    rollup = window_rollup(ledger, MINUTE, dimensions=()).cache()
    try:
        summary = reports.range_summary(rollup, rng).first()
        series = reports.revenue_series(spark, rollup, rng, timedelta(minutes=15))
        peak = series.agg(F.max("completed_revenue")).first()[0]
    finally:
        rollup.unpersist()
    pending = max(0, summary["order_count"] - summary["completed_order_count"]
                  - summary["failed_order_count"])
    last = summary["last_updated"]
    if last is None:
        fresh_state = "no_data"
    else:
        age = (instant(now) - collected(last)).total_seconds()
        fresh_state = "stale" if age > 120 else "fresh"
    h = _health(spark, tables, start, end, now)
    return spark.createDataFrame(
        [(summary["order_count"], summary["completed_revenue"], summary["average_order_value"],
          summary["failed_order_rate"], pending, peak, fresh_state, h["state"], h["flagged_count"])],
        f"order_count bigint, completed_revenue {REVENUE.simpleString()}, average_order_value double, "
        f"failed_order_rate double, pending_orders bigint, peak_revenue {REVENUE.simpleString()}, "
        "freshness_state string, detector_state string, flagged_count bigint")


def start_detection_on_clock(spark: SparkSession, tables: str, ticks: int = 3,
                             every_seconds: int = 30, first_now: str = FIRST_TICK,
                             root: str | None = None, grace_seconds: int = 300,
                             step_seconds: int = 8 * HOUR) -> DataFrame:
    """Run the detection job as a clock-driven stream for ``ticks`` ticks; return the verdicts.

    The stream ticks every ``every_seconds``.  Tick ``i`` runs at
    ``first_now + i * step_seconds`` over the stored rollup as of that time
    (events ingested by then), re-read at each tick, so events that land
    between ticks are scored by the next one and late ones revise verdicts.
    A stored ledger is thus replayed faster than it grew; with
    ``step_seconds = every_seconds`` it grows at its own pace.  The wait
    gives up after the ticks' time plus ``grace_seconds``.
    """
    path = root or job_dir(spark, "detection-clock")
    store = VerdictStore(path).create(spark, read_table(spark, tables, "verdict_history"))
    stored = IngestTables(f"{path}/orders", table_path(tables, "ledger_events")).create(spark)
    start_at = instant(first_now)
    query = start_detection(
        spark, lambda now: stored.minutes(spark, now), store, f"{path}/_checkpoint", f"{every_seconds} seconds",
        clock=lambda batch_id: start_at + timedelta(seconds=step_seconds * batch_id), max_ticks=ticks)
    deadline = time.monotonic() + ticks * every_seconds + grace_seconds
    try:
        while sum(1 for p in query.recentProgress if p.get("batchId") is not None) < ticks:
            if query.exception() is not None:
                raise query.exception()
            if time.monotonic() > deadline:
                raise TimeoutError("detection stream did not complete its ticks in time")
            time.sleep(0.5)
    finally:
        query.stop()
    return store.verdicts(spark)
