SELECT deal[3] AS currency, deal[2] / deal[4] AS rate
FROM (
    SELECT unnest([
        (payment_currency, amount_paid, receiving_currency, amount_received),
        (receiving_currency, amount_received, payment_currency, amount_paid)
    ]) AS deal
    FROM stage_payments
    WHERE is_cross_currency
)
WHERE deal[1] = '$base_currency' AND deal[4] <> 0
