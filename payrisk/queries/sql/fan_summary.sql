SELECT account_key, detector, min(detect_ts) AS first_detect_ts,
    max(new_counterparties_window) AS peak_counterparties, count(*) AS n_events
FROM fan_events
GROUP BY ALL
