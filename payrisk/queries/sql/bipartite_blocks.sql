SELECT a.from_account_key AS sender_a, b.from_account_key AS sender_b,
    to_account_key AS receiver_key,
    count(*) OVER (PARTITION BY a.from_account_key, b.from_account_key) AS n_receivers,
    least(a.first_ts, b.first_ts) AS start_ts, a.usd_paid + b.usd_paid AS usd_paid
FROM account_pairs a JOIN account_pairs b USING (to_account_key)
WHERE a.from_account_key < b.from_account_key
    AND date_diff('minute', least(a.last_ts, b.last_ts), greatest(a.first_ts, b.first_ts))
        <= 60 * $graph_window_hours
QUALIFY n_receivers >= $bipartite_k
