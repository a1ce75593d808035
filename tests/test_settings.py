from __future__ import annotations

from datetime import datetime

import pytest

from payrisk.settings import DEFAULTS, Settings


def test_default_weights_sum_to_23():
    assert DEFAULTS.max_score == 23


def test_overrides_preserve_unspecified_settings():
    settings = Settings(weights={"cycle_2": 5}, window_start="2022-09-06").changed(
        weights={"fan_in": 0}, fan_k=8
    )
    assert (settings.weights["cycle_2"], settings.weights["fan_in"]) == (5, 0)
    assert (settings.fan_k, settings.window_start) == (8, datetime(2022, 9, 6))
    assert DEFAULTS.weights["cycle_2"] == 1


@pytest.mark.parametrize(
    "values",
    [
        {"weights": {"no_such_signal": 1}},
        {"weights": {"fan_in": 1.5}},
        {"fan_k": 0},
        {"ranked_list_size": 10**9},
        {"reporting_threshold_usd": "10k"},
        {"graph_window_hours": "72"},
        {"velocity_percentile": 99},
        {"exclude_self_transfers": "no"},
        {"round_amount_unit": 0},
        {"sample_rows": 0},
        {"window_start": "2022-09-06", "window_end": "2022-09-01"},
        {"window_start": "2022-09-06T00:00+02:00"},
    ],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError):
        Settings(**values)


def test_fingerprint_depends_only_on_requested_stages():
    reweighted = DEFAULTS.changed(weights={"fan_in": 0})
    upstream_stages = ["staging", "rules"]
    assert reweighted.fingerprint(upstream_stages) == DEFAULTS.fingerprint(
        upstream_stages
    )
    assert reweighted.fingerprint(["scoring"]) != DEFAULTS.fingerprint(["scoring"])
    assert reweighted.fingerprint() != DEFAULTS.fingerprint()
