SELECT window_start, detector, detector_version, status, unit, observed_value, baseline_value, threshold, baseline_windows, baseline_orders, current_orders, explanation, first_flagged_at, evaluated_at
FROM verdict_history
WHERE detector_version = (SELECT detector_version FROM detector_heartbeat ORDER BY last_successful_run DESC LIMIT 1)
