WITH a AS (
  SELECT * FROM verdict_history
  WHERE detector_version = (SELECT detector_version FROM detector_heartbeat ORDER BY last_successful_run DESC LIMIT 1)
    AND window_start >= TIMESTAMPTZ '2026-03-08 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-09 00:00:00+00'
), c AS (
  SELECT count(*) AS checked_count,
         count(*) FILTER (WHERE status = 'insufficient_data') AS insufficient_count,
         count(*) FILTER (WHERE status = 'flagged') AS flagged_count
  FROM a
), f AS (
  SELECT *, row_number() OVER (ORDER BY window_start DESC, detector ASC) AS pos
  FROM a WHERE status = 'flagged'
)
SELECT f.window_start, f.detector, f.detector_version, f.status, f.unit, f.observed_value, f.baseline_value, f.threshold, f.baseline_windows, f.baseline_orders, f.current_orders, f.explanation, f.first_flagged_at, f.evaluated_at,
       CAST(c.checked_count AS BIGINT) AS checked_count,
       CAST(c.insufficient_count AS BIGINT) AS insufficient_count,
       CAST(c.flagged_count AS BIGINT) AS flagged_count,
       (SELECT max(last_successful_run) FROM detector_heartbeat) AS last_successful_run,
       (SELECT count(*) FROM f) > 20 AS has_more
FROM f, c
WHERE f.pos <= 20
