SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_timestamp) / 86400000000) AS INTEGER) AS DATE) AS day,
       category,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_order_count,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(24,2)) AS completed_revenue,
       CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failed_order_count,
       CAST(sum(total_amount) FILTER (WHERE status = 'completed') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE status = 'completed'), 0) AS average_order_value,
       CAST(count(*) FILTER (WHERE status = 'failed') AS DOUBLE) / count(*) AS failed_order_rate,
       max(ingested_at) AS last_updated
FROM ledger_events
GROUP BY 1, 2
