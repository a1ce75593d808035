SELECT from_account_key AS account_key, min(txn_ts) AS first_breach_ts, count(*) AS n_breaches,
    max(n_out_24h) AS peak_out_24h, velocity_threshold AS frozen_threshold
FROM monitored__payment_edges
JOIN monitored__trailing_counts USING (from_account_key, txn_ts)
JOIN train__velocity_threshold ON n_out_24h > velocity_threshold
GROUP BY ALL
