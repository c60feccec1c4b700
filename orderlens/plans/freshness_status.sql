WITH s AS (
  SELECT max(ingested_at) AS last_updated
  FROM ledger_events
  WHERE event_timestamp >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
    AND event_timestamp < TIMESTAMPTZ '2026-03-09 00:00:00+00'
)
SELECT last_updated,
       (epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00') - epoch_us(last_updated)) / 1e6 AS age_seconds,
       CASE WHEN last_updated IS NULL THEN 'no_data'
            WHEN (epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00') - epoch_us(last_updated)) / 1e6 > 120 THEN 'stale'
            ELSE 'fresh' END AS state
FROM s
