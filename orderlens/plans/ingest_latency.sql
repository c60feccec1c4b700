WITH sent AS (
  SELECT lower(event_id) AS id, min(sent_at) AS sent_at FROM send_log GROUP BY 1
), seen AS (
  SELECT lower(event_id) AS id, store, min(observed_at) AS seen_at FROM sightings GROUP BY 1, 2
), lat AS (
  SELECT seen.store, (epoch_us(seen.seen_at) - epoch_us(sent.sent_at)) AS us
  FROM seen JOIN sent ON seen.id = sent.id
), r AS (
  SELECT store, us, row_number() OVER (PARTITION BY store ORDER BY us) AS pos,
         count(*) OVER (PARTITION BY store) AS n
  FROM lat
)
, found AS (
  SELECT store, CAST(max(n) AS BIGINT) AS events,
         max(CASE WHEN pos = (n + 1) // 2 THEN us END) / 1e6 AS p50,
         max(CASE WHEN pos = (95 * n + 99) // 100 THEN us END) / 1e6 AS p95,
         max(us) / 1e6 AS max_latency
  FROM r GROUP BY store
)
SELECT store, coalesce(events, 0) AS events, p50, p95, max_latency
FROM (SELECT DISTINCT store FROM sightings) LEFT JOIN found USING (store)
