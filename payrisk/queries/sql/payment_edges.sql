SELECT txn_id, txn_ts, from_account_key, to_account_key, amount_paid, payment_currency,
    amount_paid_usd, amount_received_usd, payment_format, is_cross_currency, is_laundering
FROM payments_usd
WHERE NOT (is_self_transfer AND $exclude_self_transfers)
    AND txn_ts >= '$window_start' AND txn_ts < '$window_end'
