WITH ids AS (
  SELECT DISTINCT run_id, lower(event_id) AS id FROM send_log
), runs AS (
  SELECT run_id, count(DISTINCT lower(event_id)) AS sent_ids, min(sent_at) AS first_sent, max(sent_at) AS last_sent
  FROM send_log GROUP BY run_id
), seen AS (
  SELECT lower(event_id) AS id, min(observed_at) AS seen_at FROM sightings WHERE store = 'ledger' GROUP BY 1
), per_run AS (
  SELECT ids.run_id, count(*) AS seen_ids, max(seen.seen_at) AS last_seen
  FROM ids JOIN seen ON ids.id = seen.id GROUP BY ids.run_id
), x AS (
  SELECT runs.run_id, runs.sent_ids,
         (epoch_us(last_sent) - epoch_us(first_sent)) / 1e6 AS publish_seconds,
         coalesce(per_run.seen_ids, 0) AS seen_ids,
         (epoch_us(last_seen) - epoch_us(first_sent)) / 1e6 AS complete_seconds
  FROM runs LEFT JOIN per_run ON runs.run_id = per_run.run_id
)
SELECT run_id, CAST(sent_ids AS BIGINT) AS sent_ids, publish_seconds,
       CASE WHEN publish_seconds <> 0 THEN sent_ids / publish_seconds END AS publish_rate,
       CAST(seen_ids AS BIGINT) AS seen_ids, complete_seconds,
       CASE WHEN complete_seconds <> 0 THEN seen_ids / complete_seconds END AS completion_rate
FROM x
