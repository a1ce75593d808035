WITH moment AS (SELECT DISTINCT from_account_key AS account, txn_ts AS until FROM payment_edges),
flow AS (
    SELECT account AS from_account_key, until AS txn_ts,
        (SELECT fsum(amount_received_usd) FROM payment_edges e WHERE to_account_key = account
            AND e.txn_ts BETWEEN until - to_hours($pass_through_window_hours) AND until
        ) AS in_usd_48h,
        (SELECT coalesce(fsum(amount_paid_usd), 0) FROM payment_edges e
            WHERE e.from_account_key = account
            AND e.txn_ts BETWEEN until - to_hours($pass_through_window_hours) AND until
        ) AS out_usd_48h
    FROM moment
)
SELECT txn_id, from_account_key, txn_ts, in_usd_48h, out_usd_48h,
    (in_usd_48h - out_usd_48h) / in_usd_48h AS retention_48h
FROM payment_edges JOIN flow USING (from_account_key, txn_ts)
WHERE round(in_usd_48h, 9) >= $pass_through_min_inflow_usd
    AND round(abs(retention_48h), 13) <= $pass_through_max_retention
