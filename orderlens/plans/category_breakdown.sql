WITH g AS (
  SELECT category AS dimension_value,
         CAST(count(*) AS BIGINT) AS order_count,
         CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_order_count,
         CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(24,2)) AS completed_revenue,
         CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_order_count,
         max(ingested_at) AS last_updated
  FROM ledger_events
  WHERE event_timestamp >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
    AND event_timestamp < TIMESTAMPTZ '2026-03-09 00:00:00+00'
  GROUP BY 1
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY completed_revenue DESC, dimension_value ASC) AS INTEGER) AS rank
  FROM g
)
SELECT dimension_value, order_count, completed_order_count, completed_revenue, failed_order_count,
       CASE WHEN completed_order_count > 0 THEN CAST(completed_revenue AS DOUBLE) / completed_order_count END AS average_order_value,
       CAST(failed_order_count AS DOUBLE) / order_count AS failed_order_rate,
       last_updated, rank, failed_order_count > 0 AS has_failures,
       (SELECT count(*) FROM g) > 100 AS has_more
FROM r WHERE rank > 0 AND rank <= 100
