WITH fresh AS (
  SELECT * FROM (
WITH s AS (
  SELECT to_timestamp(floor(epoch_us(event_timestamp) / 60000000) * 60) AS window_start,
         count(*) AS n,
         count(*) FILTER (WHERE status = 'failed') AS f,
         CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DOUBLE) AS v
  FROM ledger_events
  WHERE event_timestamp >= TIMESTAMPTZ '2026-03-07 23:00:00+00'
    AND event_timestamp < TIMESTAMPTZ '2026-03-08 23:58:00+00'
  GROUP BY ALL
), w AS (
  SELECT *,
         count(*) OVER win AS bw,
         coalesce(sum(n) OVER win, 0) AS bo,
         coalesce(sum(f) OVER win, 0) AS bf,
         avg(v) OVER win AS mean,
         stddev_pop(v) OVER win AS sd
  FROM (SELECT *, CAST(floor(epoch_us(window_start) / 60000000) AS BIGINT) AS idx FROM s)
  WINDOW win AS (ORDER BY idx RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING)
), e AS (
  SELECT *,
         bw >= 5 AND bo >= 100 AND n >= 10 AS ok,
         CAST(bf + 1 AS DOUBLE) / CAST(bo + 2 AS DOUBLE) AS p,
         CASE WHEN n > 0 THEN CAST(f AS DOUBLE) / n ELSE 0.0 END AS rate
  FROM w
), t AS (
  SELECT *,
         least(1.0, p + greatest(0.15, 3.0 * sqrt(p * (1.0 - p) / greatest(CAST(n AS DOUBLE), 1.0)))) AS rate_thr,
         greatest(mean * 1.5, mean + 3.0 * sd) AS rev_thr
  FROM e
)
SELECT window_start, 'failure_rate_spike' AS detector, 'statistical-v1' AS detector_version,
       CASE WHEN NOT ok THEN 'insufficient_data' WHEN rate > rate_thr THEN 'flagged' ELSE 'normal' END AS status,
       'fraction' AS unit, rate AS observed_value,
       CASE WHEN ok THEN p END AS baseline_value, CASE WHEN ok THEN rate_thr END AS threshold,
       CAST(bw AS INTEGER) AS baseline_windows, CAST(bo AS BIGINT) AS baseline_orders, CAST(n AS BIGINT) AS current_orders,
       CASE WHEN NOT ok THEN concat(n, ' orders against ', bo, ' in ', bw, ' earlier windows; needed: 10 against 100 in 5')
            WHEN rate > rate_thr THEN concat(n, ' orders against ', bo, ' in ', bw, ' earlier windows; limit: rate + max(0.15, 3 sd)')
            ELSE concat(n, ' orders against ', bo, ' in ', bw, ' earlier windows; limit: rate + max(0.15, 3 sd)') END AS explanation
FROM t
UNION ALL
SELECT window_start, 'revenue_spike', 'statistical-v1',
       CASE WHEN NOT (ok AND mean > 0) THEN 'insufficient_data' WHEN v > rev_thr THEN 'flagged' ELSE 'normal' END,
       'INR', v,
       CASE WHEN ok AND mean > 0 THEN mean END, CASE WHEN ok AND mean > 0 THEN rev_thr END,
       CAST(bw AS INTEGER), CAST(bo AS BIGINT), CAST(n AS BIGINT),
       CASE WHEN NOT (ok AND mean > 0) THEN concat(n, ' orders against ', bo, ' in ', bw, ' earlier windows; needed: 10 against 100 in 5, with revenue')
            WHEN v > rev_thr THEN concat(n, ' orders against ', bo, ' in ', bw, ' earlier windows; limit: max(1.5 mean, mean + 3 sd)')
            ELSE concat(n, ' orders against ', bo, ' in ', bw, ' earlier windows; limit: max(1.5 mean, mean + 3 sd)') END
FROM t

  ) WHERE window_start >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
      AND window_start <= TIMESTAMPTZ '2026-03-08 23:57:00+00'
)
SELECT coalesce(f.window_start, s.window_start) AS window_start,
       coalesce(f.detector, s.detector) AS detector,
       coalesce(f.detector_version, s.detector_version) AS detector_version,
       CASE WHEN f.window_start IS NOT NULL THEN f.status ELSE s.status END AS status,
       CASE WHEN f.window_start IS NOT NULL THEN f.unit ELSE s.unit END AS unit,
       CASE WHEN f.window_start IS NOT NULL THEN f.observed_value ELSE s.observed_value END AS observed_value,
       CASE WHEN f.window_start IS NOT NULL THEN f.baseline_value ELSE s.baseline_value END AS baseline_value,
       CASE WHEN f.window_start IS NOT NULL THEN f.threshold ELSE s.threshold END AS threshold,
       CASE WHEN f.window_start IS NOT NULL THEN f.baseline_windows ELSE s.baseline_windows END AS baseline_windows,
       CASE WHEN f.window_start IS NOT NULL THEN f.baseline_orders ELSE s.baseline_orders END AS baseline_orders,
       CASE WHEN f.window_start IS NOT NULL THEN f.current_orders ELSE s.current_orders END AS current_orders,
       CASE WHEN f.window_start IS NOT NULL THEN f.explanation ELSE s.explanation END AS explanation,
       CASE WHEN f.window_start IS NOT NULL
            THEN coalesce(s.first_flagged_at, CASE WHEN f.status = 'flagged' THEN TIMESTAMPTZ '2026-03-09 00:00:00+00' END)
            ELSE s.first_flagged_at END AS first_flagged_at,
       CASE WHEN f.window_start IS NOT NULL THEN TIMESTAMPTZ '2026-03-09 00:00:00+00' ELSE s.evaluated_at END AS evaluated_at
FROM verdict_history s
FULL OUTER JOIN fresh f
  ON s.window_start = f.window_start AND s.detector = f.detector AND s.detector_version = f.detector_version
