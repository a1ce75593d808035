FROM (VALUES $weights) weights(signal, weight)
