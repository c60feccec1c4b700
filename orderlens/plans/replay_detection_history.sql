WITH runs AS (
  SELECT k, epoch(TIMESTAMPTZ '2026-03-02 01:00:00+00') + 3600 * k AS now_s FROM range(168) t(k)
), ev AS (
  SELECT CAST(floor(epoch_us(event_timestamp) / 60000000) * 60 AS BIGINT) AS m,
         epoch_us(ingested_at) / 1e6 AS ing_s, status, total_amount
  FROM ledger_events
), snap AS (
  -- Each run sees the events ingested by then, in the minutes of its horizon and baseline hour.
  SELECT r.k, r.now_s, ev.m,
         count(*) AS n,
         count(*) FILTER (WHERE ev.status = 'failed') AS f,
         CAST(coalesce(sum(ev.total_amount) FILTER (WHERE ev.status = 'completed'), 0) AS DOUBLE) AS v
  FROM runs r JOIN ev
    ON ev.ing_s <= r.now_s AND ev.m >= r.now_s - 86400 - 3600 AND ev.m <= r.now_s - 180
  GROUP BY r.k, r.now_s, ev.m
), w AS (
  SELECT *,
         count(*) OVER win AS bw,
         coalesce(sum(n) OVER win, 0) AS bo,
         coalesce(sum(f) OVER win, 0) AS bf,
         avg(v) OVER win AS mean,
         stddev_pop(v) OVER win AS sd
  FROM (SELECT *, m // 60 AS idx FROM snap)
  WINDOW win AS (PARTITION BY k ORDER BY idx RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING)
), e AS (
  SELECT *,
         bw >= 5 AND bo >= 100 AND n >= 10 AS ok,
         CAST(bf + 1 AS DOUBLE) / CAST(bo + 2 AS DOUBLE) AS p,
         CASE WHEN n > 0 THEN CAST(f AS DOUBLE) / n ELSE 0.0 END AS rate
  FROM w WHERE m >= now_s - 86400
), t AS (
  SELECT *,
         least(1.0, p + greatest(0.15, 3.0 * sqrt(p * (1.0 - p) / greatest(CAST(n AS DOUBLE), 1.0)))) AS rate_thr,
         greatest(mean * 1.5, mean + 3.0 * sd) AS rev_thr
  FROM e
), v AS (
  SELECT k, now_s, m, 'failure_rate_spike' AS detector,
         CASE WHEN NOT ok THEN 'insufficient_data' WHEN rate > rate_thr THEN 'flagged' ELSE 'normal' END AS status,
         'fraction' AS unit, rate AS observed_value,
         CASE WHEN ok THEN p END AS baseline_value, CASE WHEN ok THEN rate_thr END AS threshold,
         bw, bo, n,
         CASE WHEN NOT ok THEN concat(n, ' orders against ', bo, ' in ', bw, ' earlier windows; needed: 10 against 100 in 5')
              WHEN rate > rate_thr THEN concat(n, ' orders against ', bo, ' in ', bw, ' earlier windows; limit: rate + max(0.15, 3 sd)')
              ELSE concat(n, ' orders against ', bo, ' in ', bw, ' earlier windows; limit: rate + max(0.15, 3 sd)') END AS explanation
  FROM t
  UNION ALL
  SELECT k, now_s, m, 'revenue_spike',
         CASE WHEN NOT (ok AND mean > 0) THEN 'insufficient_data' WHEN v > rev_thr THEN 'flagged' ELSE 'normal' END,
         'INR', v,
         CASE WHEN ok AND mean > 0 THEN mean END, CASE WHEN ok AND mean > 0 THEN rev_thr END,
         bw, bo, n,
         CASE WHEN NOT (ok AND mean > 0) THEN concat(n, ' orders against ', bo, ' in ', bw, ' earlier windows; needed: 10 against 100 in 5, with revenue')
              WHEN v > rev_thr THEN concat(n, ' orders against ', bo, ' in ', bw, ' earlier windows; limit: max(1.5 mean, mean + 3 sd)')
              ELSE concat(n, ' orders against ', bo, ' in ', bw, ' earlier windows; limit: max(1.5 mean, mean + 3 sd)') END
  FROM t
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY m, detector ORDER BY k DESC) AS r,
         min(CASE WHEN status = 'flagged' THEN now_s END) OVER (PARTITION BY m, detector) AS flagged_s
  FROM v
)
SELECT to_timestamp(m) AS window_start, detector, 'statistical-v1' AS detector_version, status, unit,
       observed_value, baseline_value, threshold, CAST(bw AS INTEGER) AS baseline_windows,
       CAST(bo AS BIGINT) AS baseline_orders, CAST(n AS BIGINT) AS current_orders, explanation,
       to_timestamp(flagged_s) AS first_flagged_at, to_timestamp(now_s) AS evaluated_at
FROM latest WHERE r = 1
