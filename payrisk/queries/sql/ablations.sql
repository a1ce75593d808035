-- One run's alerts with each group of signals left out.
WITH trial AS (
    SELECT dropped, is_laundering_account AS positive, $alert_cutoff <= (
        SELECT sum(weight) FROM raised_signals r
        WHERE r.account_key = a.account_key AND r.signal NOT IN split(dropped, '+')
    ) AS alerted
    FROM (
        SELECT signal AS dropped FROM signal_weights
        UNION VALUES ('none'), ('round_amount+cross_currency')
    )
    LEFT JOIN account_activity a ON true
)
SELECT dropped, count(*) FILTER (alerted) AS alerts, count(*) FILTER (alerted AND positive) AS tp,
    tp / nullif(alerts, 0) AS "precision", tp / nullif(count(*) FILTER (positive), 0) AS recall
FROM trial
GROUP BY dropped
