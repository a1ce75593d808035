SELECT peaks[ceil(n * $velocity_percentile)::BIGINT] AS velocity_threshold, n AS n_senders,
    coalesce(len([p FOR p IN peaks IF p > velocity_threshold]), 0) AS n_senders_above,
    peaks[-1] AS max_peak
FROM (SELECT list(peak ORDER BY peak) AS peaks, count(*) AS n FROM sender_peaks)
