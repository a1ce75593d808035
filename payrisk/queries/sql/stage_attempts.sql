SELECT file_line, attempt_id, typology, typology_detail,
    try_strptime(field[1], '%Y/%m/%d %H:%M') AS txn_ts,
    format('{}_{}', try_cast(field[2] AS BIGINT), field[3]) AS from_account_key,
    format('{}_{}', try_cast(field[4] AS BIGINT), field[5]) AS to_account_key,
    try_cast(field[6] AS DOUBLE) AS amount_received, nullif(field[7], '') AS receiving_currency,
    try_cast(field[8] AS DOUBLE) AS amount_paid, nullif(field[9], '') AS payment_currency,
    nullif(field[10], '') AS payment_format, try_cast(field[11] AS INTEGER) AS is_laundering
FROM judged_attempt_lines
WHERE is_valid
