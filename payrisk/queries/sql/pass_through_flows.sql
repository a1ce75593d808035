SELECT * EXCLUDE (retention_48h) FROM pass_through
