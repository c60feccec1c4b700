WITH e AS (
  SELECT to_timestamp(floor(epoch_us(event_timestamp) / 60000000) * 60) AS window_start,
         category, product, status, total_amount
  FROM ledger_events
), x AS (
  SELECT 'all' AS dimension, '' AS dimension_value, status, total_amount FROM e
  UNION ALL SELECT 'category', category, status, total_amount FROM e
  UNION ALL SELECT 'product', product, status, total_amount FROM e
)
SELECT dimension,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_order_count,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_order_count,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(24,2)) AS completed_revenue,
       CAST(count(DISTINCT dimension_value) AS BIGINT) AS value_count
FROM x GROUP BY dimension
