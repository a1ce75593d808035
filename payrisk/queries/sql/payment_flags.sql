SELECT txn_id, txn_ts, from_account_key, to_account_key, amount_paid_usd, payment_format,
    is_laundering,
    'structuring_band' IN tripped AS flag_structuring_band,
    'structuring_24h' IN tripped AS flag_structuring_24h,
    'pass_through' IN tripped AS flag_pass_through,
    'high_velocity' IN tripped AS flag_high_velocity,
    'round_amount' IN tripped AS flag_round_amount,
    'cross_currency' IN tripped AS flag_cross_currency
FROM (
    SELECT *, ARRAY(SELECT signal FROM rule_hits WHERE txn_id = e.txn_id) AS tripped
    FROM payment_edges e
)
