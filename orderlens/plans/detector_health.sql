WITH h AS (
  SELECT detector_version, last_successful_run FROM detector_heartbeat
  ORDER BY last_successful_run DESC LIMIT 1
), c AS (
  SELECT count(*) AS checked_count,
         count(*) FILTER (WHERE status = 'insufficient_data') AS insufficient_count,
         count(*) FILTER (WHERE status = 'flagged') AS flagged_count
  FROM verdict_history
  WHERE detector_version = (SELECT detector_version FROM h)
    AND window_start >= TIMESTAMPTZ '2026-03-08 00:00:00+00' AND window_start < TIMESTAMPTZ '2026-03-09 00:00:00+00'
), x AS (
  SELECT (SELECT count(*) FROM h) = 0 AS missing,
         (SELECT max(last_successful_run) FROM h) AS last_run,
         c.* FROM c
)
SELECT CASE WHEN missing THEN 'unavailable'
            WHEN checked_count = 0 THEN 'nothing_checked'
            WHEN checked_count - insufficient_count = 0 THEN 'building_baseline'
            WHEN flagged_count > 0 THEN 'signals'
            ELSE 'clear' END AS state,
       CAST(CASE WHEN missing THEN 0 ELSE checked_count END AS BIGINT) AS checked_count,
       CAST(CASE WHEN missing THEN 0 ELSE checked_count - insufficient_count END AS BIGINT) AS assessed_count,
       CAST(CASE WHEN missing THEN 0 ELSE insufficient_count END AS BIGINT) AS insufficient_count,
       CAST(CASE WHEN missing THEN 0 ELSE flagged_count END AS BIGINT) AS flagged_count,
       missing OR (epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00') - epoch_us(last_run)) / 1e6 > 90 AS stale
FROM x
