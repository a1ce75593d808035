SELECT from_account_key, to_account_key, len(times) AS n_txns, times[1] AS first_ts,
    times[-1] AS last_ts, list_sum(amounts) AS usd_paid
FROM (
    SELECT from_account_key, to_account_key, list(txn_ts ORDER BY txn_ts) AS times,
        list(amount_paid_usd) AS amounts
    FROM payment_edges
    GROUP BY ALL
)
