SELECT TIMESTAMPTZ '2026-03-08 00:00:00+00' AS range_start,
       TIMESTAMPTZ '2026-03-09 00:00:00+00' AS range_end,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_order_count,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(24,2)) AS completed_revenue,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_order_count,
       CAST(sum(total_amount) FILTER (WHERE status = 'completed') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE status = 'completed'), 0) AS average_order_value,
       CAST(count(*) FILTER (WHERE status = 'failed') AS DOUBLE) / nullif(count(*), 0) AS failed_order_rate,
       max(ingested_at) AS last_updated,
       'INR' AS currency
FROM ledger_events
WHERE event_timestamp >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
  AND event_timestamp < TIMESTAMPTZ '2026-03-09 00:00:00+00'
