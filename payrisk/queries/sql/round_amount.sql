SELECT txn_id, from_account_key, txn_ts, amount_paid, payment_currency
FROM payment_edges
WHERE amount_paid > 0 AND mod(amount_paid, $round_amount_unit) = 0
