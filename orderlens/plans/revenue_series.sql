WITH ev AS (
  SELECT CAST(floor((epoch_us(event_timestamp) - epoch_us(TIMESTAMPTZ '2026-03-08 00:00:00+00')) / 900000000) AS INTEGER) AS bin_index,
         status, total_amount
  FROM ledger_events
  WHERE event_timestamp >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
    AND event_timestamp < TIMESTAMPTZ '2026-03-09 00:00:00+00'
), b AS (
  SELECT CAST(i AS INTEGER) AS bin_index FROM range(96) t(i)
), s AS (
  SELECT b.bin_index,
         to_timestamp(epoch(TIMESTAMPTZ '2026-03-08 00:00:00+00') + 900 * b.bin_index) AS bin_start,
         CAST(coalesce(sum(ev.total_amount) FILTER (WHERE ev.status = 'completed'), 0) AS DECIMAL(24,2)) AS completed_revenue
  FROM b LEFT JOIN ev ON ev.bin_index = b.bin_index
  GROUP BY 1, 2
)
SELECT bin_index, bin_start, completed_revenue,
       completed_revenue = max(completed_revenue) OVER () AS is_peak
FROM s
WHERE EXISTS (SELECT 1 FROM ev)
