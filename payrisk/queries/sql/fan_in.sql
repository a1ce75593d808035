SELECT * EXCLUDE (detector) FROM fan_events WHERE detector = 'fan_in'
