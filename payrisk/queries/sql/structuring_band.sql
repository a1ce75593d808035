SELECT txn_id, from_account_key, txn_ts, amount_paid_usd
FROM payment_edges
WHERE $structuring_band_low_usd <= amount_paid_usd AND amount_paid_usd < $reporting_threshold_usd
