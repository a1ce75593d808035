"""The twelve account risk signals and the money laundering typologies they target."""

RULES = (
    "structuring_band",
    "structuring_24h",
    "pass_through",
    "high_velocity",
    "round_amount",
    "cross_currency",
)
FAN_SIGNALS = ("fan_out", "fan_in", "gather_scatter")
NETWORK_SIGNALS = (*FAN_SIGNALS, "cycle_2", "cycle_3", "scatter_gather")
SIGNALS = RULES + NETWORK_SIGNALS
FLAG_COLUMNS = tuple(f"f_{signal}" for signal in SIGNALS)

# Points that each signal adds to an account's risk score, in descending order.
DEFAULT_WEIGHTS = {
    "pass_through": 3,
    "cycle_3": 3,
    "scatter_gather": 3,
    "gather_scatter": 3,
    "structuring_24h": 2,
    "fan_out": 2,
    "fan_in": 2,
    "cycle_2": 1,
    "structuring_band": 1,
    "high_velocity": 1,
    "round_amount": 1,
    "cross_currency": 1,
}

# Maps each typology of labelled laundering attempts to the signals designed to detect it.
TYPOLOGY_SIGNALS = {
    "FAN-OUT": ("fan_out",),
    "FAN-IN": ("fan_in",),
    "GATHER-SCATTER": ("gather_scatter",),
    "SCATTER-GATHER": ("scatter_gather",),
    "CYCLE": ("cycle_2", "cycle_3"),
    "STACK": (),
    "BIPARTITE": (),
    "RANDOM": (),
}
