WITH s AS (
  SELECT to_timestamp(floor(epoch_us(event_timestamp) / 3600000000) * 3600) AS window_start,
         count(*) AS n,
         count(*) FILTER (WHERE status = 'failed') AS f,
         CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DOUBLE) AS v
  FROM ledger_events GROUP BY 1
), w AS (
  SELECT *,
         count(*) OVER win AS bw,
         coalesce(sum(n) OVER win, 0) AS bo,
         coalesce(sum(f) OVER win, 0) AS bf,
         avg(v) OVER win AS mean,
         stddev_pop(v) OVER win AS sd
  FROM (SELECT *, CAST(floor(epoch_us(window_start) / 3600000000) AS BIGINT) AS idx FROM s)
  WINDOW win AS (ORDER BY idx RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT window_start, CAST(n AS BIGINT) AS current_orders, CAST(bw AS INTEGER) AS baseline_windows,
       CAST(bo AS BIGINT) AS baseline_orders, CAST(bf AS BIGINT) AS baseline_failed,
       mean AS revenue_mean, sd AS revenue_sd,
       bw >= 5 AND bo >= 100 AND n >= 10 AS eligible
FROM w
