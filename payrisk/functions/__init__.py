"""Building blocks that know nothing about payments: expressions, numbering, windows, quantiles."""
