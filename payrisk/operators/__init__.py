"""Transaction monitoring steps, implemented as DataFrame transformations."""
