"""Incremental processing of payment and review streams, without dropping late-arriving data."""
