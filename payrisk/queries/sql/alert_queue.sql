SELECT account_key,
    if(earlier.risk_rank IS NULL, 'new', if(later.risk_rank IS NULL, 'dropped', 'kept')) AS status,
    earlier.risk_rank AS previous_rank, earlier.risk_score AS previous_score,
    later.risk_rank, later.risk_score
FROM train__alerts earlier FULL JOIN alerts later USING (account_key)
