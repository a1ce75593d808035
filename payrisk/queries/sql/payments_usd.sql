SELECT *,
    amount_paid * (SELECT usd_per_unit FROM fx_rates WHERE currency = payment_currency)
        AS amount_paid_usd,
    amount_received * (SELECT usd_per_unit FROM fx_rates WHERE currency = receiving_currency)
        AS amount_received_usd
FROM stage_payments
