SELECT txn_id, from_account_key, txn_ts, payment_currency, amount_paid_usd
FROM payment_edges
WHERE is_cross_currency
