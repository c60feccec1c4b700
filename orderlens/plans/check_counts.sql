SELECT CAST(count(*) AS BIGINT) AS checked_count,
       CAST(count(*) FILTER (WHERE status = 'insufficient_data') AS BIGINT) AS insufficient_count,
       CAST(count(*) FILTER (WHERE status = 'flagged') AS BIGINT) AS flagged_count,
       CAST(count(*) - count(*) FILTER (WHERE status = 'insufficient_data') AS BIGINT) AS assessed_count
FROM verdict_history
WHERE detector_version = (SELECT detector_version FROM detector_heartbeat ORDER BY last_successful_run DESC LIMIT 1)
  AND window_start >= TIMESTAMPTZ '2026-03-08 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-09 00:00:00+00'
