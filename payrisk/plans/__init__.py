"""Pipelines composed from operators: a run, the persisted build, the time holdout and data tests."""
