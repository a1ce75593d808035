SELECT source_key, sink_key, intermediary_key,
    count(*) OVER (PARTITION BY source_key, sink_key) AS n_intermediaries,
    least(scatter_first, gather_first) AS start_ts
FROM account_pairs scatter(source_key, intermediary_key, n, scatter_first, scatter_last)
JOIN account_pairs gather(intermediary_key, sink_key, n, gather_first, gather_last)
    USING (intermediary_key)
WHERE source_key <> sink_key AND scatter_first <= gather_last
    AND date_diff('minute', scatter_last, gather_first) <= 60 * $graph_window_hours
QUALIFY n_intermediaries >= $scatter_gather_k
