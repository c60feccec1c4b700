WITH e AS (
  SELECT *, md5(CAST(event_id AS VARCHAR)) AS h,
         TRY_CAST(json_extract(props, '$.k') AS BIGINT) AS k,
         CAST(1 + ((event_id % 4) + 4) % 4 AS INTEGER) AS q,
         TRY_CAST(value AS DECIMAL(12,2)) AS price
  FROM events
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
         || '-' || substr(h, 21, 12) AS event_id,
       CAST(e.event_id AS VARCHAR) AS order_id,
       CAST(e.user_id AS VARCHAR) AS customer_id,
       p.p_name AS product,
       p.p_type AS category,
       CASE WHEN e.event_type = 'error' THEN 'failed' WHEN e.event_type = 'signup' THEN 'pending'
            ELSE 'completed' END AS status,
       e.q AS quantity,
       e.price AS unit_price,
       TRY_CAST(e.q * e.price AS DECIMAL(12,2)) AS total_amount,
       CASE WHEN e.ts IS NOT NULL THEN strftime(e.ts, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' END AS timestamp
FROM e LEFT JOIN part p ON p.p_partkey = e.k
