"""Audits: the rollup against the ledger, producer runs against the stores, ingest timing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import MINUTE
from orderlens.functions.metrics import with_ratios
from orderlens.functions.time import floor_time, seconds_between
from orderlens.operators.quantiles import exact_percentiles
from orderlens.schemas import REVENUE, ROLLUP_KEY

COMPARED = ("order_count", "completed_order_count", "completed_revenue", "failed_order_count",
            "average_order_value", "failed_order_rate")


def recompute_rollup(ledger: DataFrame, grain_seconds: int = MINUTE) -> DataFrame:
    """The rollup recomputed from the ledger by a path independent of the ingest's.

    Orders are first totalled by status, and these totals are then added up
    for each dimension, so a fault in one path shows up as a difference.
    """
    window = floor_time("event_timestamp", grain_seconds).alias("window_start")
    totals = ledger.groupBy(window, "category", "product", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount"))
    series = F.array(*(F.struct(F.lit(name).alias("dimension"), value.alias("dimension_value")) for name, value in (
        ("all", F.lit("")), ("category", F.col("category")), ("product", F.col("product")))))
    of = lambda column, status: F.expr(f"coalesce(sum({column}) FILTER (WHERE status = '{status}'), 0)")
    return with_ratios(totals.select("*", F.inline(series)).groupBy(*ROLLUP_KEY).agg(
        F.sum("orders").alias("order_count"), of("orders", "completed").alias("completed_order_count"),
        of("amount", "completed").cast(REVENUE).alias("completed_revenue"), of("orders", "failed").alias("failed_order_count")))


def diff_rollups(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys missing from the stored rollup, extra in it, or with any metric different.

    Metrics compare null-safely; an empty result means the stored rollup passes.
    """
    e = expected.select(*ROLLUP_KEY, F.struct(*COMPARED).alias("_e"))
    s = stored.select(*ROLLUP_KEY, F.struct(*COMPARED).alias("_s"))
    j = e.join(s, list(ROLLUP_KEY), "full")
    kind = (F.when(F.col("_s").isNull(), "missing").when(F.col("_e").isNull(), "extra")
            .when(~F.col("_e").eqNullSafe(F.col("_s")), "wrong"))
    return j.select(*ROLLUP_KEY, kind.alias("kind"),
                    F.col("_e.order_count").alias("expected_order_count"),
                    F.col("_s.order_count").alias("stored_order_count")).filter(F.col("kind").isNotNull())


def reconcile(ledger: DataFrame, stored: DataFrame, grain_seconds: int = MINUTE) -> DataFrame:
    return diff_rollups(recompute_rollup(ledger, grain_seconds), stored)


def events_in_manifest(table: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows of ``table`` whose lower-cased ID is in ``manifest`` (a semi join)."""
    ids = manifest.select(F.lower("event_id").alias("_id")).distinct()
    return table.join(ids, F.lower(table["event_id"]) == ids["_id"], "left_semi")


def sent_ids(send_log: DataFrame) -> DataFrame:
    """Distinct lower-cased IDs per producer run; resends count once."""
    return send_log.select("run_id", F.lower("event_id").alias("event_id")).distinct()


def delivery_completeness(send_log: DataFrame, ledger: DataFrame, archive: DataFrame) -> DataFrame:
    """Per run: distinct sent IDs, how many reached the ledger and the archive, and what is missing.

    Store IDs are first reduced to the sent ones (semi joins), so only those
    are deduplicated and joined back.
    """
    ids = sent_ids(send_log)
    wanted = ids.select("event_id").distinct()

    def held(store: DataFrame, flag: str) -> DataFrame:
        keys = store.select(F.lower("event_id").alias("event_id"))
        return keys.join(wanted, "event_id", "left_semi").distinct().withColumn(flag, F.lit(1))

    led = held(ledger, "_l")
    arc = held(archive, "_a")
    j = ids.join(led, "event_id", "left").join(arc, "event_id", "left")
    out = j.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("sent_ids"), F.count("_l").alias("in_ledger"),
        F.count("_a").alias("in_archive"))
    out = out.withColumn("missing_ledger", F.col("sent_ids") - F.col("in_ledger")) \
        .withColumn("missing_archive", F.col("sent_ids") - F.col("in_archive"))
    return out.withColumn("complete", (F.col("missing_ledger") == 0) & (F.col("missing_archive") == 0))


def control_totals(send_log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per run: sent and stored order counts and completed revenue, and whether they match."""
    sends = send_log.select("run_id", F.lower("event_id").alias("event_id"), "status", "total_amount")
    sent_side = sends.groupBy("run_id").agg(F.countDistinct("event_id").alias("sent_orders"))
    revenue = sends.filter(F.col("status") == "completed").distinct().groupBy("run_id").agg(
        F.sum(F.coalesce("total_amount", F.lit(0))).alias("sent_revenue"))
    stored = sent_ids(send_log).join(
        ledger.select(F.lower("event_id").alias("event_id"), "status", "total_amount"), "event_id")
    stored_side = stored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("stored_orders"),
        F.sum(F.when(F.col("status") == "completed", F.col("total_amount"))).alias("stored_revenue"))
    out = sent_side.join(revenue, "run_id", "left").join(stored_side, "run_id", "left")
    out = out.select(
        "run_id", "sent_orders", F.coalesce("stored_orders", F.lit(0)).cast("long").alias("stored_orders"),
        F.coalesce("sent_revenue", F.lit(0)).cast(REVENUE).alias("sent_revenue"),
        F.coalesce("stored_revenue", F.lit(0)).cast(REVENUE).alias("stored_revenue"))
    return out.withColumn("matches", (F.col("sent_orders") == F.col("stored_orders"))
                          & (F.col("sent_revenue") == F.col("stored_revenue")))


def first_seen(send_log: DataFrame, sightings: DataFrame) -> DataFrame:
    """Per lower-cased ID and store: earliest send and earliest sighting, with the latency in micros."""
    sent = send_log.groupBy(F.lower("event_id").alias("event_id")).agg(F.min("sent_at").alias("sent_at"))
    seen = sightings.groupBy(F.lower("event_id").alias("event_id"), "store").agg(
        F.min("observed_at").alias("seen_at"))
    return seen.join(sent, "event_id").withColumn(
        "latency_us", F.unix_micros("seen_at") - F.unix_micros("sent_at"))


def ingest_latency(send_log: DataFrame, sightings: DataFrame) -> DataFrame:
    """Per store: events, nearest-rank p50 and p95 and the maximum latency, in seconds.

    A store that saw none of the sent events has 0 events and no latencies.
    """
    lat = first_seen(send_log, sightings)
    totals = lat.groupBy("store").agg(F.count(F.lit(1)).alias("events"), (F.max("latency_us") / 1e6).alias("max_latency"))
    found = exact_percentiles(lat, "store", "latency_us", (50, 95)).groupBy("store").agg(
        *[(F.max(F.when(F.col("percent") == p, F.col("value"))) / 1e6).alias(f"p{p}") for p in (50, 95)])
    return _every_store(sightings, totals.join(found, "store"))


def _every_store(sightings: DataFrame, latencies: DataFrame) -> DataFrame:
    return sightings.select("store").distinct().join(latencies, "store", "left").select(
        "store", F.coalesce("events", F.lit(0).cast("long")).alias("events"), "p50", "p95", "max_latency")


def ingest_latency_approx(send_log: DataFrame, sightings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The same percentiles from a mergeable sketch; count and maximum stay exact.

    The rank error of each percentile is at most ``events / accuracy``.
    """
    lat = first_seen(send_log, sightings)
    return _every_store(sightings, lat.groupBy("store").agg(
        F.count(F.lit(1)).alias("events"),
        (F.percentile_approx("latency_us", [0.5, 0.95], accuracy)).alias("_q"),
        (F.max("latency_us") / 1e6).alias("max_latency"),
    ).select("store", "events", (F.col("_q")[0] / 1e6).alias("p50"),
             (F.col("_q")[1] / 1e6).alias("p95"), "max_latency"))


def ingest_throughput(send_log: DataFrame, sightings: DataFrame, store: str = "ledger") -> DataFrame:
    """Per run: events per second over the publish span, and from first send to last first sighting."""
    runs = send_log.groupBy("run_id").agg(
        F.countDistinct(F.lower("event_id")).alias("sent_ids"),
        F.min("sent_at").alias("_first_sent"), F.max("sent_at").alias("_last_sent"))
    seen = sightings.filter(F.col("store") == store).groupBy(
        F.lower("event_id").alias("event_id")).agg(F.min("observed_at").alias("_seen"))
    per_run = sent_ids(send_log).join(seen, "event_id").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("seen_ids"), F.max("_seen").alias("_last_seen"))
    out = runs.join(per_run, "run_id", "left")
    publish = seconds_between(F.col("_last_sent"), F.col("_first_sent"))
    complete = seconds_between(F.col("_last_seen"), F.col("_first_sent"))
    return out.select(
        "run_id", "sent_ids", publish.alias("publish_seconds"),
        F.when(publish != 0, F.col("sent_ids") / publish).alias("publish_rate"),
        F.coalesce("seen_ids", F.lit(0)).cast("long").alias("seen_ids"),
        complete.alias("complete_seconds"),
        F.when(complete != 0, F.col("seen_ids") / complete).alias("completion_rate"))
