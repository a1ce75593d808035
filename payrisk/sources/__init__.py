"""Raw input readers, result writers and storage for intermediate tables."""
