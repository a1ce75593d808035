SELECT unnest([
    'structuring_band', 'structuring_24h', 'pass_through', 'high_velocity', 'round_amount',
    'cross_currency'
]) AS signal
