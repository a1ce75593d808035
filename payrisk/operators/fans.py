"""Fan-in and fan-out detection: accounts that gain many new counterparties in a short time.

A counterparty is new only at the first payment ever made between the two accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from payrisk.functions.expressions import (
    add_hours,
    timestamp_to_minutes,
    inline_rows,
    text,
    minutes_to_timestamp,
)
from payrisk.functions.frames import aggregate, hot_join, union
from payrisk.functions.sieve import KeyBloomFilter
from payrisk.functions.trailing import TrailingSum, add_trailing_sums
from payrisk.operators.pairs import PAIR_KEY
from payrisk.operators.timeline import both_legs
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import materialize

# The account column of a pair that each detector groups by.
FAN_ACCOUNT_COLUMNS = {"fan_out": "from_account_key", "fan_in": "to_account_key"}
FAN_KEY = ("account_key", "detector")
_DEGREE_COLUMNS = {"fan_out": "n_out", "fan_in": "n_in"}
# Each minute's events are exploded in chunks of this size to bound the row size.
_EVENTS_PER_LIST = 1024


def count_first_contacts(
    pairs: DataFrame,
    detectors: Sequence[str] = tuple(FAN_ACCOUNT_COLUMNS),
    candidate_keys: DataFrame | None = None,
) -> DataFrame:
    """Count new pairs (``n_pairs``) per account, detector and minute (``detect_ts``).

    If ``candidate_keys`` is given, a Bloom filter drops other (account, detector) keys entirely.
    False positives may remain.
    """
    endpoints_expr = inline_rows(
        {"account_key": FAN_ACCOUNT_COLUMNS[name], "detector": text(name)}
        for name in detectors
    )
    contacts = pairs.selectExpr(endpoints_expr, "first_ts as detect_ts")
    if candidate_keys is not None:
        contacts = KeyBloomFilter(candidate_keys, FAN_KEY).passed(contacts)
    return aggregate(contacts, [*FAN_KEY, "detect_ts"], "count(*) as n_pairs")


def fan_bursts(
    pairs: DataFrame,
    settings: Settings = DEFAULTS,
    detectors: Sequence[str] = tuple(FAN_ACCOUNT_COLUMNS),
    degrees: DataFrame | None = None,
) -> DataFrame:
    """Return the :func:`count_first_contacts` rows whose trailing count is at least ``fan_k``.

    Pass materialized ``degrees`` to prune accounts with too few counterparties before the shuffle.
    """
    candidate_keys = None
    if degrees is not None:
        degrees_expr = inline_rows(
            {"detector": text(name), "n": _DEGREE_COLUMNS[name]} for name in detectors
        )
        candidate_keys = degrees.selectExpr("account_key", degrees_expr).where(
            f"n >= {settings.fan_k}"
        )
    return detect_bursts_from_contacts(
        count_first_contacts(pairs, detectors, candidate_keys), settings
    )


def detect_bursts_from_contacts(
    contacts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute :func:`fan_bursts` from precomputed first-contact counts."""
    window_sums = {
        "new_counterparties_window": TrailingSum("n_pairs", settings.graph_window_hours)
    }
    window_counts = add_trailing_sums(contacts, FAN_KEY, "detect_ts", window_sums)
    return window_counts.where(f"new_counterparties_window >= {settings.fan_k}")


def explode_fan_events(bursts: DataFrame, detector: str) -> DataFrame:
    """Explode bursts into one row per new pair; pairs in the same minute give duplicate rows."""
    chunks = bursts.where(f"detector = '{detector}'").dropna(
        subset=["account_key", "detect_ts"]
    )
    chunks = chunks.selectExpr(
        "*", f"explode(sequence(1, n_pairs, {_EVENTS_PER_LIST})) as start"
    )
    chunk_end = f"least(start + {_EVENTS_PER_LIST - 1}, n_pairs)"
    events = chunks.selectExpr(
        "*", f"explode(sequence(start, {chunk_end})) as event_no"
    )
    return events.select("account_key", "detect_ts", "new_counterparties_window")


def fan_out(pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return events where a sender paid at least ``fan_k`` new receivers within the window."""
    return explode_fan_events(fan_bursts(pairs, settings, ["fan_out"]), "fan_out")


def fan_in(pairs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return events where at least ``fan_k`` new senders paid a receiver within the window."""
    return explode_fan_events(fan_bursts(pairs, settings, ["fan_in"]), "fan_in")


def fan_summary(bursts: DataFrame) -> DataFrame:
    """Return the first detection time, peak fan size and event count per account and detector."""
    return aggregate(
        bursts,
        FAN_KEY,
        "min(detect_ts) as first_detect_ts",
        "max(new_counterparties_window) as peak_counterparties",
        "sum(n_pairs) as n_events",
    )


def fan_counterparties(
    pairs: DataFrame, accounts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pairs that contributed to a fan event, with the owner of each counterparty.

    ``n_same_owner`` is the number of other counterparties of that account and detector with the
    same ``entity_id``, or 0 if the owner is unknown. ``pairs`` should be materialized.
    """
    endpoints_expr = inline_rows(
        {
            "detector": text(name),
            "account_key": account_column,
            "counterparty": counterparty_column,
        }
        for (name, account_column), counterparty_column in zip(
            FAN_ACCOUNT_COLUMNS.items(), reversed(FAN_ACCOUNT_COLUMNS.values())
        )
    )
    contact_minutes = _find_burst_contact_minutes(
        materialize(count_first_contacts(pairs), "contacts"), settings
    )
    legs = pairs.selectExpr(endpoints_expr, "first_ts", "n_txns", "usd_paid")
    burst_legs = hot_join(legs, contact_minutes, [*FAN_KEY, "first_ts"])
    owners = accounts.selectExpr("account_key as counterparty", "entity_id")
    legs_with_owner = materialize(
        hot_join(burst_legs, owners, ["counterparty"], "left"), "counterparties"
    )
    owner_key = [*FAN_KEY, "entity_id"]
    shared_owners = aggregate(
        legs_with_owner, owner_key, "count(*) - 1 as n_others"
    ).where("n_others > 0")
    return hot_join(legs_with_owner, shared_owners, owner_key, "left").selectExpr(
        "detector",
        "account_key",
        "counterparty",
        "first_ts",
        "first_detect_ts",
        "n_txns",
        "usd_paid",
        "entity_id",
        "coalesce(n_others, 0) as n_same_owner",
    )


def _find_burst_contact_minutes(contacts: DataFrame, settings: Settings) -> DataFrame:
    """Return first-contact minutes that fall in a burst's window, with the earliest such burst.

    Time is bucketed into window-sized blocks, and each burst is replicated to the previous block.
    """
    window_hours = settings.graph_window_hours
    block_expr = f"{timestamp_to_minutes('detect_ts')} div {60 * window_hours}"
    contact_minutes = contacts.selectExpr(
        *FAN_KEY, "detect_ts as first_ts", f"{block_expr} as block"
    )
    bursts = detect_bursts_from_contacts(contacts, settings).selectExpr(
        *FAN_KEY,
        "detect_ts",
        f"explode(array({block_expr} - 1, {block_expr})) as block",
    )
    window_spec = f"partition by {', '.join(FAN_KEY)}, block order by coalesce(first_ts, detect_ts) desc"
    with_next_burst = union([contact_minutes, bursts]).selectExpr(
        *FAN_KEY, "first_ts", f"min(detect_ts) over ({window_spec}) as first_detect_ts"
    )
    return with_next_burst.where(
        f"first_detect_ts <= {add_hours('first_ts', window_hours)}"
    )


def gather_scatter(bursts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find accounts whose fan-in events are followed by a fan-out event within the window.

    Uses a forward-looking window; joining fan-ins to fan-outs would be quadratic for hub accounts.
    """
    minute_counts = aggregate(
        bursts,
        ["account_key", "detect_ts"],
        "sum(if(detector = 'fan_in', n_pairs, 0)) as n_gathers",
        "count_if(detector = 'fan_out') as n_scatters",
    )
    window_sums = {
        "scatters_ahead": TrailingSum("n_scatters", settings.graph_window_hours)
    }
    window_counts = add_trailing_sums(
        minute_counts, ["account_key"], "detect_ts", window_sums, ahead=True
    )
    return aggregate(
        window_counts.where("n_gathers > 0 and scatters_ahead > 0"),
        ["account_key"],
        "min(detect_ts) as first_gather_ts",
        "sum(n_gathers) as n_gather_events_followed_by_scatter",
    )


def distinct_fan_peaks(edges: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each account's peak count of distinct counterparties in the window, new or not.

    Time is bucketed into window-sized blocks. A counterparty is active from the start of a block
    until its last payment in the previous block expires, and again from its first payment in the
    current one. These +1/-1 deltas are summed per minute, so a running sum per account and block
    gives the exact count without collecting a set of counterparties.
    """
    window_minutes = 60 * settings.graph_window_hours
    pair_blocks = aggregate(
        edges.selectExpr(*PAIR_KEY, f"{timestamp_to_minutes('txn_ts')} as minute"),
        [*PAIR_KEY, f"minute div {window_minutes} as paid_in"],
        "min(minute) as earliest",
        "max(minute) as latest",
    )
    blocks_expr = inline_rows(
        [
            {"block": "paid_in", "renewed": "earliest", "expired": "bigint(null)"},
            {
                "block": "paid_in + 1",
                "renewed": "bigint(null)",
                "expired": f"latest + {window_minutes + 1}",
            },
        ]
    )
    active_intervals = aggregate(
        pair_blocks.selectExpr(*PAIR_KEY, blocks_expr),
        [*PAIR_KEY, "block"],
        "min(renewed) as renewed",
        "max(expired) as expired",
    )
    carryover_expr = "int(expired is not null)"
    deltas_expr = inline_rows(
        [
            {"minute": f"block * {window_minutes}", "change": carryover_expr},
            {"minute": "least(expired, renewed)", "change": f"-{carryover_expr}"},
            {"minute": "renewed", "change": "int(renewed is not null)"},
        ]
    )
    deltas = aggregate(
        both_legs(
            active_intervals.selectExpr(*PAIR_KEY, "block", deltas_expr).where(
                "change <> 0"
            )
        ),
        ["account_key", "sent", "block", "minute"],
        "sum(change) as change",
    )
    running_sum_expr = (
        "sum(change) over (partition by account_key, sent, block order by minute)"
    )
    counts = deltas.selectExpr("*", f"{running_sum_expr} as n").where(
        f"n >= {settings.fan_k}"
    )
    peaks = aggregate(
        counts, ["account_key", "sent"], "min(struct(-n as rank, minute)) as peak"
    )
    return peaks.selectExpr(
        "account_key",
        "if(sent, 'out', 'in') as direction",
        "-peak.rank as peak_counterparties",
        f"{minutes_to_timestamp('peak.minute')} as peak_ts",
    )
