-- For each ranker, the labels of all accounts in its order.
SELECT unnest(['model', 'txn_count', 'usd_volume', 'random_expected']) AS ranker,
    unnest([
        list(label ORDER BY risk_rank),
        list(label ORDER BY -(n_txns_out + n_txns_in), account_key),
        list(label ORDER BY -round(usd_out + usd_in, 2), account_key),
        NULL
    ]) AS labels,
    count(*) AS n_accounts, count(*) FILTER (label = 1) AS n_pos
FROM (SELECT *, is_laundering_account::INTEGER AS label FROM account_risk)
