WITH s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE status = 'completed') AS c,
         count(*) FILTER (WHERE status = 'failed') AS f
  FROM ledger_events
  WHERE event_timestamp >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
    AND event_timestamp < TIMESTAMPTZ '2026-03-09 00:00:00+00'
), o AS (
  SELECT 'completed' AS outcome, c AS order_count, n FROM s
  UNION ALL SELECT 'failed', f, n FROM s
  UNION ALL SELECT 'pending', greatest(n - c - f, 0), n FROM s
)
SELECT outcome, CAST(order_count AS BIGINT) AS order_count,
       CASE WHEN n > 0 THEN CAST(order_count AS DOUBLE) / n ELSE 0.0 END AS share
FROM o
