SELECT txn_id, signal AS rule_name, txn_ts, from_account_key, to_account_key, amount_paid_usd
FROM rule_hits JOIN payment_edges USING (txn_id)
WHERE signal IN ('structuring_band', 'round_amount', 'cross_currency')
