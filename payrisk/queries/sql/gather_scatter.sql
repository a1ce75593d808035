SELECT gather.account_key, min(gather.detect_ts) AS first_gather_ts,
    count(*) AS n_gather_events_followed_by_scatter
FROM fan_in gather
ASOF JOIN fan_out scatter
    ON scatter.account_key = gather.account_key AND gather.detect_ts <= scatter.detect_ts
WHERE date_diff('minute', gather.detect_ts, scatter.detect_ts) <= 60 * $graph_window_hours
GROUP BY ALL
