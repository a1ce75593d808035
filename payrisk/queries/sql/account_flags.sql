SELECT account_key, COLUMNS('^f_')::INTEGER
FROM (
    SELECT account_key, 'f_' || signal AS flag
    FROM account_activity LEFT JOIN raised_signals USING (account_key)
) PIVOT (count(*) FOR flag IN (
    'f_structuring_band', 'f_structuring_24h', 'f_pass_through', 'f_high_velocity',
    'f_round_amount', 'f_cross_currency', 'f_fan_out', 'f_fan_in', 'f_gather_scatter',
    'f_cycle_2', 'f_cycle_3', 'f_scatter_gather'
))
