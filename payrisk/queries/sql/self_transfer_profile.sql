SELECT grouping(kind) = 1 AS is_total, coalesce(kind, '(all)') AS payment_format,
    count(*) AS n_payments, count(*) FILTER (is_self_transfer) AS n_self,
    count(*) FILTER (is_self_transfer AND is_laundering = 1) AS n_self_illicit,
    n_self / nullif(n_payments, 0) AS self_share
FROM (SELECT *, coalesce(payment_format, '(none)') AS kind FROM stage_payments)
GROUP BY ROLLUP (kind)
