"""Thresholds, windows and weights that configure a monitoring run."""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import datetime
from typing import Any

from payrisk.signals import DEFAULT_WEIGHTS

# Upper bounds for integer settings. The limits on hours and list lengths bound the size of window
# partitions, per-account lists and broadcasts.
_MAX_HOURS = 180 * 24
_COUNT_LIMITS = {
    "structuring_min_payments": math.inf,
    "structuring_window_hours": _MAX_HOURS,
    "pass_through_window_hours": _MAX_HOURS,
    "velocity_window_hours": _MAX_HOURS,
    "graph_window_hours": _MAX_HOURS,
    "fan_k": math.inf,
    "scatter_gather_k": 1_000,
    "bipartite_k": 1_000,
    "alert_cutoff": math.inf,
    "ranked_list_size": 10_000,
    "evidence_items": 1_000,
    "case_items_shown": 1_000,
}


def _setting(stage: str, default: Any) -> Any:
    """Declare a setting, tagged with the first build stage whose tables depend on it."""
    return field(default_factory=lambda: default, metadata={"stage": stage})


@dataclass(frozen=True)
class Settings:
    """Configuration for a single run.

    Timestamps may be ISO strings. Windows and periods are start-inclusive and end-exclusive.
    ``weights`` only needs to list the signals that override the defaults.
    """

    # Input filters for detection, and the base currency for comparing amounts.
    base_currency: str = _setting("staging", "US Dollar")
    exclude_self_transfers: bool = _setting("staging", True)
    window_start: datetime | None = _setting("staging", None)
    window_end: datetime | None = _setting("staging", None)
    sample_rows: int | None = _setting("staging", None)
    sample_seed: int = _setting("staging", 42)

    # Thresholds for the six payment rules.
    reporting_threshold_usd: float = _setting("rules", 10_000)
    structuring_band_low_usd: float = _setting("rules", 9_000)
    structuring_floor_usd: float = _setting("rules", 5_000)
    structuring_min_payments: int = _setting("rules", 3)
    structuring_window_hours: int = _setting("rules", 24)
    pass_through_window_hours: int = _setting("rules", 48)
    pass_through_max_retention: float = _setting("rules", 0.10)
    pass_through_min_inflow_usd: float = _setting("rules", 1_000)
    velocity_window_hours: int = _setting("rules", 24)
    velocity_percentile: float = _setting("rules", 0.99)
    round_amount_unit: float = _setting("rules", 1_000)

    # Time window for all network typologies, and width thresholds for fans and scatter-gather.
    graph_window_hours: int = _setting("network", 72)
    fan_k: int = _setting("network", 5)
    scatter_gather_k: int = _setting("network", 3)
    # Minimum number of receivers two senders must share to form a bipartite block (not scored).
    bipartite_k: int = _setting("reporting", 3)

    # Risk scoring, and limits on the output shown to analysts.
    weights: Mapping[str, int] = _setting("scoring", DEFAULT_WEIGHTS)
    alert_cutoff: int = _setting("scoring", 6)
    ranked_list_size: int = _setting("scoring", 100)
    evidence_items: int = _setting("scoring", 20)
    case_items_shown: int = _setting("reporting", 10)

    # Fraction of accounts that analysts can review, and additional alert budgets to evaluate.
    alert_budget_share: float = _setting("evaluation", 0.01)
    extra_budgets: tuple[int, ...] = _setting("evaluation", (100,))
    # Baseline true-positive counts for the risk score, keyed by alert budget.
    metric_anchors: Mapping[int, int] = _setting("reporting", {100: 41, 2147: 270})

    # Train and test periods for the temporal holdout.
    train_start: datetime = _setting("reporting", datetime(2022, 9, 1))
    train_end: datetime = _setting("reporting", datetime(2022, 9, 6))
    test_start: datetime = _setting("reporting", datetime(2022, 9, 6))
    test_end: datetime = _setting("reporting", datetime(2022, 9, 11))

    def __post_init__(self) -> None:
        datetime_fields = [
            setting.name
            for setting in fields(self)
            if setting.type.startswith("datetime")
        ]
        normalized = {
            **{
                name: _parse_naive_datetime(getattr(self, name))
                for name in datetime_fields
            },
            "weights": {**DEFAULT_WEIGHTS, **self.weights},
            "extra_budgets": tuple(int(budget) for budget in self.extra_budgets),
            "metric_anchors": {
                int(budget): int(tp) for budget, tp in self.metric_anchors.items()
            },
        }
        for name, value in normalized.items():
            object.__setattr__(self, name, value)
        self._validate()

    def _validate(self) -> None:
        if unknown := sorted(set(self.weights) - set(DEFAULT_WEIGHTS)):
            raise ValueError(f"weights name unknown signals: {unknown}")
        if not all(
            isinstance(weight, int) and weight >= 0 for weight in self.weights.values()
        ):
            raise ValueError("weights must be whole numbers of 0 or more")
        for name, limit in _COUNT_LIMITS.items():
            value = getattr(self, name)
            if not isinstance(value, int) or not 1 <= value <= limit:
                raise ValueError(
                    f"{name} must be a whole number from 1 to {limit}, not {value!r}"
                )
        for setting in fields(self):
            if setting.type == "float" and not isinstance(
                getattr(self, setting.name), int | float
            ):
                raise ValueError(f"{setting.name} must be a number")
        for name in ("velocity_percentile", "alert_budget_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")
        if not isinstance(self.exclude_self_transfers, bool):
            raise ValueError("exclude_self_transfers must be true or false")
        if self.bipartite_k < 2:
            raise ValueError("bipartite_k must be 2 or more")
        if self.round_amount_unit <= 0:
            raise ValueError("round_amount_unit must be above 0")
        if self.sample_rows is not None and self.sample_rows < 1:
            raise ValueError("sample_rows must be 1 or more")
        if (
            self.window_start
            and self.window_end
            and self.window_start >= self.window_end
        ):
            raise ValueError("window_start must lie before window_end")
        if not self.train_start < self.train_end <= self.test_start < self.test_end:
            raise ValueError(
                "the train and test periods must be in order and must not overlap"
            )

    @property
    def max_score(self) -> int:
        """The risk score of an account that triggers every signal."""
        return sum(self.weights.values())

    def changed(self, **overrides: Any) -> Settings:
        """Return a copy with the given overrides; unspecified weights keep their values."""
        weights = {**self.weights, **overrides.pop("weights", {})}
        return replace(self, weights=weights, **overrides)

    def periods(self) -> dict[str, Settings]:
        """Return these settings restricted to each holdout period, keyed by period name."""
        return {
            "train": self.changed(
                window_start=self.train_start, window_end=self.train_end
            ),
            "test": self.changed(
                window_start=self.test_start, window_end=self.test_end
            ),
        }

    def fingerprint(self, stages: Collection[str] | None = None, salt: str = "") -> str:
        """Return a short hash of the settings tagged with the given build stages (default: all)."""
        values = {
            setting.name: getattr(self, setting.name)
            for setting in fields(self)
            if stages is None or setting.metadata["stage"] in stages
        }
        serialized = json.dumps([salt, values], sort_keys=True, default=str)
        return hashlib.sha256(serialized.encode()).hexdigest()[:16]


def _parse_naive_datetime(value: datetime | str | None) -> datetime | None:
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    if parsed is not None and parsed.tzinfo is not None:
        raise ValueError("payment times have no zone, so window bounds cannot have one")
    return parsed


DEFAULTS = Settings()
