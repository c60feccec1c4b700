WITH ev AS (
  SELECT * FROM ledger_events
  WHERE event_timestamp >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
    AND event_timestamp < TIMESTAMPTZ '2026-03-09 00:00:00+00'
), s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE status = 'completed') AS c,
         count(*) FILTER (WHERE status = 'failed') AS f,
         CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(24,2)) AS revenue,
         max(ingested_at) AS last_updated
  FROM ev
), bins AS (
  SELECT CAST(floor((epoch_us(event_timestamp) - epoch_us(TIMESTAMPTZ '2026-03-08 00:00:00+00')) / 900000000) AS INTEGER) AS b,
         CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(24,2)) AS revenue
  FROM ev GROUP BY 1
), peak AS (
  -- Bins without events are zeros; the series is empty when the range has no events.
  SELECT CASE WHEN (SELECT count(*) FROM ev) = 0 THEN NULL
              WHEN (SELECT count(*) FROM bins) < 96 THEN greatest(max(revenue), CAST(0 AS DECIMAL(24,2)))
              ELSE max(revenue) END AS peak_revenue
  FROM bins
), h AS (
  SELECT detector_version, last_successful_run FROM detector_heartbeat
  ORDER BY last_successful_run DESC LIMIT 1
), checks AS (
  SELECT count(*) AS checked,
         count(*) FILTER (WHERE status = 'insufficient_data') AS insufficient,
         count(*) FILTER (WHERE status = 'flagged') AS flagged
  FROM verdict_history
  WHERE detector_version = (SELECT detector_version FROM h)
    AND window_start >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
    AND window_start < TIMESTAMPTZ '2026-03-09 00:00:00+00'
)
SELECT CAST(s.n AS BIGINT) AS order_count,
       s.revenue AS completed_revenue,
       CASE WHEN s.c > 0 THEN CAST(s.revenue AS DOUBLE) / s.c END AS average_order_value,
       CASE WHEN s.n > 0 THEN CAST(s.f AS DOUBLE) / s.n END AS failed_order_rate,
       CAST(greatest(s.n - s.c - s.f, 0) AS BIGINT) AS pending_orders,
       peak.peak_revenue,
       CASE WHEN s.last_updated IS NULL THEN 'no_data'
            WHEN (epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00') - epoch_us(s.last_updated)) / 1e6 > 120 THEN 'stale'
            ELSE 'fresh' END AS freshness_state,
       CASE WHEN (SELECT count(*) FROM h) = 0 THEN 'unavailable'
            WHEN checks.checked = 0 THEN 'nothing_checked'
            WHEN checks.checked - checks.insufficient = 0 THEN 'building_baseline'
            WHEN checks.flagged > 0 THEN 'signals'
            ELSE 'clear' END AS detector_state,
       CAST(CASE WHEN (SELECT count(*) FROM h) = 0 THEN 0 ELSE checks.flagged END AS BIGINT) AS flagged_count
FROM s, peak, checks
