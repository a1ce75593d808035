SELECT txn_id, window_name, txn_ts, from_account_key, to_account_key, amount_paid_usd,
    amount_received_usd, is_laundering
FROM (
    SELECT 'train' AS window_name, * FROM train__payment_edges
    UNION ALL SELECT 'test', * FROM test__payment_edges
)
