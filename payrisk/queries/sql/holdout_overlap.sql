WITH seen AS (
    SELECT account_key, if(count(DISTINCT window_name) = 2, 'both', min(window_name) || '_only')
        AS presence
    FROM (
        SELECT window_name, unnest([from_account_key, to_account_key]) AS account_key
        FROM holdout_edges
    )
    GROUP BY ALL
)
SELECT presence, count(account_key) AS n_accounts,
    count(*) FILTER (is_laundering_account) AS n_illicit,
    n_accounts / (SELECT nullif(count(*), 0) FROM account_activity) AS account_share,
    n_illicit / (SELECT nullif(count(*), 0) FROM account_activity WHERE is_laundering_account)
        AS illicit_share
FROM (VALUES ('train_only'), ('test_only'), ('both')) kinds(presence)
LEFT JOIN (seen JOIN account_activity USING (account_key)) USING (presence)
GROUP BY presence
