WITH points AS (
    SELECT account_key, coalesce(sum(weight), 0)::INTEGER AS risk_score,
        count(signal)::INTEGER AS n_flag_types
    FROM account_activity LEFT JOIN raised_signals USING (account_key)
    GROUP BY ALL
)
SELECT rank() OVER (
    ORDER BY (-risk_score, -n_flag_types, -round(usd_out + usd_in, 2), account_key)
) AS risk_rank, *
FROM account_flags NATURAL JOIN points NATURAL JOIN account_activity
