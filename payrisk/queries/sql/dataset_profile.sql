SELECT count(*) AS n_payments, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts,
    coalesce(list_unique(list(payment_currency) || list(receiving_currency)), 0)::BIGINT
        AS n_currencies,
    count(DISTINCT payment_format) AS n_formats,
    count(*) FILTER (is_laundering = 1) AS n_illicit,
    n_illicit / nullif(n_payments, 0) AS illicit_share,
    count(*) FILTER (is_laundering = 1 AND linked) AS n_illicit_in_attempts,
    n_illicit - n_illicit_in_attempts AS n_illicit_outside,
    (SELECT count(DISTINCT attempt_id) FROM stage_attempts) AS n_attempts,
    (SELECT count(*) FROM stage_accounts) AS n_listed_accounts,
    median(amount_paid_usd) AS median_paid_usd
FROM (SELECT *, txn_id IN (SELECT a.txn_id FROM attempt_payments a) AS linked FROM payments_usd)
