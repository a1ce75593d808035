SELECT *, n_violations = 0 AS passed
FROM (
    SELECT 'payment_row_parity' AS test_name, count(*) AS n_violations
    FROM judged_payments WHERE NOT is_valid
    UNION ALL SELECT 'txn_id_unique', count(*)
    FROM (SELECT txn_id FROM stage_payments GROUP BY txn_id HAVING count(*) > 1)
    UNION ALL SELECT 'account_key_not_null', count(*)
    FROM raw_accounts ANTI JOIN valid_account_lines USING (line_no)
    UNION ALL SELECT 'account_key_unique', count(*) FROM stage_accounts WHERE n_lines > 1
    UNION ALL SELECT 'fx_rate_per_currency', count(*) FROM fx_rates WHERE usd_per_unit IS NULL
    UNION ALL SELECT 'paid_usd_not_null', count(*) - count(amount_paid_usd) FROM payments_usd
    UNION ALL SELECT 'received_usd_not_null', count(*) - count(amount_received_usd) FROM payments_usd
    UNION ALL SELECT 'attempt_line_valid', count(*) FROM judged_attempt_lines WHERE NOT is_valid
    UNION ALL SELECT 'typology_accepted', count(*)
    FROM stage_attempts ANTI JOIN known_typologies USING (typology)
    UNION ALL SELECT 'attempt_line_illicit', count(*) FROM stage_attempts WHERE is_laundering = 0
)
