SELECT detector_version, detector, status,
       CAST(count(*) AS BIGINT) AS verdicts,
       CAST(count(first_flagged_at) AS BIGINT) AS ever_flagged,
       avg(observed_value) AS mean_observed
FROM verdict_history
WHERE window_start >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
  AND window_start < TIMESTAMPTZ '2026-03-09 00:00:00+00'
GROUP BY ALL
