SELECT line_no, field[1] AS column_name,
    if(field[2] <> '', 'malformed', 'missing') AS problem, nullif(field[2], '') AS raw_value
FROM (
    SELECT line_no, unnest([
        ('ts', ts, ts_ok), ('from_bank', from_bank, from_bank_ok),
        ('from_acct', from_acct, from_acct_ok), ('to_bank', to_bank, to_bank_ok),
        ('to_acct', to_acct, to_acct_ok), ('amt_recv', amt_recv, amt_recv_ok),
        ('amt_paid', amt_paid, amt_paid_ok), ('is_laundering', is_laundering, is_laundering_ok)
    ]) AS field
    FROM judged_payments
)
WHERE NOT field[3]
