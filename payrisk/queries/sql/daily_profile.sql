SELECT txn_ts::DATE AS txn_date, count(*) AS n_payments,
    count(*) FILTER (is_laundering = 1) AS n_illicit, n_illicit / n_payments AS illicit_rate,
    list_unique(list(from_account_key) || list(to_account_key))::BIGINT AS n_accounts
FROM payment_edges
GROUP BY txn_date
