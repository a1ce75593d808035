SELECT txn_id, from_account_key, txn_ts, n_out_24h, v.velocity_threshold
FROM payment_edges
JOIN trailing_counts USING (from_account_key, txn_ts)
JOIN velocity_threshold v ON n_out_24h > v.velocity_threshold
