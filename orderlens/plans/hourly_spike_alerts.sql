WITH v AS (
WITH s AS (
  SELECT to_timestamp(floor(epoch_us(event_timestamp) / 3600000000) * 3600) AS window_start,
         count(*) AS n,
         count(*) FILTER (WHERE status = 'failed') AS f,
         CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DOUBLE) AS v
  FROM ledger_events GROUP BY ALL
), w AS (
  SELECT *,
         count(*) OVER win AS bw,
         coalesce(sum(n) OVER win, 0) AS bo,
         coalesce(sum(f) OVER win, 0) AS bf,
         avg(v) OVER win AS mean,
         stddev_pop(v) OVER win AS sd
  FROM (SELECT *, CAST(floor(epoch_us(window_start) / 3600000000) AS BIGINT) AS idx FROM s)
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

), flagged AS (
  SELECT window_start, detector, observed_value, threshold FROM v WHERE status = 'flagged'
), cat AS (
  SELECT to_timestamp(floor(epoch_us(event_timestamp) / 3600000000) * 3600) AS window_start, category,
         CAST(count(*) FILTER (WHERE status = 'failed') AS DOUBLE) AS f,
         CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DOUBLE) AS v
  FROM ledger_events GROUP BY 1, 2
), contrib AS (
  SELECT window_start, category, 'failure_rate_spike' AS detector, f AS x FROM cat
  UNION ALL SELECT window_start, category, 'revenue_spike', v FROM cat
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, detector ORDER BY x DESC, category ASC) AS r
  FROM contrib
), totals AS (
  SELECT window_start, detector, sum(x) AS total FROM contrib GROUP BY 1, 2
)
SELECT fl.window_start, fl.detector, fl.observed_value, fl.threshold,
       r.category AS top_category,
       CASE WHEN t.total <> 0 THEN r.x / t.total END AS top_category_share
FROM flagged fl
LEFT JOIN ranked r ON r.window_start = fl.window_start AND r.detector = fl.detector AND r.r = 1
LEFT JOIN totals t ON t.window_start = fl.window_start AND t.detector = fl.detector
