SELECT line_no AS txn_id,
    try_strptime(ts, '%Y/%m/%d %H:%M') AS txn_ts,
    try_cast(from_bank AS BIGINT) AS from_bank_id,
    from_acct AS from_account,
    format('{}_{}', from_bank_id, from_acct) AS from_account_key,
    try_cast(to_bank AS BIGINT) AS to_bank_id,
    to_acct AS to_account,
    format('{}_{}', to_bank_id, to_acct) AS to_account_key,
    try_cast(amt_recv AS DOUBLE) AS amount_received,
    nullif(recv_cur, '') AS receiving_currency,
    try_cast(amt_paid AS DOUBLE) AS amount_paid,
    nullif(pay_cur, '') AS payment_currency,
    nullif(pay_fmt, '') AS payment_format,
    try_cast(is_laundering AS INTEGER) AS is_laundering,
    from_account_key = to_account_key AS is_self_transfer,
    receiving_currency <> payment_currency AS is_cross_currency
FROM judged_payments
WHERE is_valid
