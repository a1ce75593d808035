"""Tests for the six network typologies: boundary cases and brute-force parity on random graphs."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import product

import pytest

from payrisk.functions import intervals
from payrisk.functions.frames import create_small_dataframe, union
from payrisk.operators import cycles, fans, routes
from payrisk.operators.pairs import (
    PAIR_KEY,
    PairGraph,
    account_pairs,
    build_pair_graph,
    with_degrees,
)
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import materialize
from tests.deliveries import (
    timestamp_at,
    make_edges,
    make_payment,
    make_star_pairs,
    values,
)


def make_pairs(spark, payments, settings=DEFAULTS):
    return materialize(account_pairs(make_edges(spark, payments, settings)), "pairs")


def test_fans_count_only_first_payments_and_emit_one_row_per_pair(spark):
    payments = [make_payment("wide", f"R{n}") for n in range(5)] + [
        make_payment("loyal", "R0")
    ] * 5
    payments += [
        make_payment("edge", f"R{n}", when=timestamp_at(18 * n)) for n in range(5)
    ]
    payments += [
        make_payment("slow", f"R{n}", when=timestamp_at(18 * n, n)) for n in range(5)
    ]
    payments += [
        make_payment("slow", f"R{n}", when=timestamp_at(100)) for n in range(5)
    ]
    reversed_payments = [
        row | {"from_acct": row["to_acct"], "to_acct": row["from_acct"]}
        for row in payments
    ]

    expected = [("1_edge", timestamp_at(72), 5)] + [("1_wide", timestamp_at(0), 5)] * 5
    for fans_df in (
        fans.fan_out(make_pairs(spark, payments)),
        fans.fan_in(make_pairs(spark, reversed_payments)),
    ):
        assert values(fans_df, *fans_df.columns) == expected


def test_scatter_must_follow_gather_within_window(spark):
    delays = {"before": -1, "at_once": 0, "edge": 72 * 60, "late": 72 * 60 + 1}
    payments = []
    for (name, minutes), n in product(delays.items(), range(5)):
        payments += [
            make_payment(f"S{n}", name, when=timestamp_at(1)),
            make_payment(name, f"R{n}", when=timestamp_at(1, minutes)),
        ]
    result_df = fans.gather_scatter(fans.fan_bursts(make_pairs(spark, payments)))
    assert values(result_df, *result_df.columns) == [
        ("1_at_once", timestamp_at(1), 5),
        ("1_edge", timestamp_at(1), 5),
    ]


def test_cycle_2_uses_pair_time_ranges_and_orders_keys_lexicographically(spark):
    forward = {"from_bank": "2", "to_bank": "10"}
    reverse = {"from_bank": "10", "to_bank": "2"}
    payments = [
        make_payment("x", "x", when=timestamp_at(hours), **forward)
        for hours in (0, 480)
    ]
    payments += [
        make_payment("x", "x", when=timestamp_at(240), pay_cur="Scrip", **reverse)
    ]
    payments += [make_payment("A", "B"), make_payment("B", "A", when=timestamp_at(72))]
    payments += [
        make_payment("C", "D"),
        make_payment("D", "C", when=timestamp_at(72, 1)),
    ]
    cycles_df = cycles.cycle_2(make_pairs(spark, payments))
    assert values(cycles_df, *cycles_df.columns) == [
        ("10_x", "2_x", timestamp_at(0), 3, None),
        ("1_A", "1_B", timestamp_at(0), 2, 200),
    ]


@pytest.mark.parametrize("search", ["plain", "few hubs", "many hubs"])
@pytest.mark.parametrize(
    ("k", "self_transfers"), [(1, False), (2, True), (3, False), (4, True)]
)
def test_cycles_and_routes_match_brute_force(
    spark, monkeypatch, search, k, self_transfers
):
    monkeypatch.setattr(intervals, "MAX_PAIRS_PER_ROW", 0.5 if k % 2 else 64)
    rng = random.Random(k)
    accounts = [f"N{n}" for n in range(24)] + ["hub1", "hub2", "hub3"] * 5
    payments = [
        make_payment(
            rng.choice(accounts),
            rng.choice(accounts),
            when=timestamp_at(24 * rng.randrange(8)),
        )
        for _ in range(330)
    ]
    settings = Settings(scatter_gather_k=k, exclude_self_transfers=not self_transfers)
    pairs_df = make_pairs(spark, payments, settings)
    graph = PairGraph(pairs_df, has_hubs=False)
    if search != "plain":
        hub_options = {"light_degree": 5} if search == "many hubs" else {"n_heavy": 0}
        graph = PairGraph(with_degrees(pairs_df), has_hubs=True, **hub_options)

    spans = {
        row[:2]: row[2:] for row in values(pairs_df, *PAIR_KEY, "first_ts", "last_ts")
    }
    window = timedelta(hours=72)
    two_hop_paths = [
        (a, b, c)
        for (a, b), (intermediary, c) in product(spans, spans)
        if b == intermediary
    ]
    expected_cycles = []
    for a, b, c in two_hop_paths:
        if a < min(b, c) and (c, a) in spans:
            starts, ends = zip(spans[a, b], spans[b, c], spans[c, a])
            expected_cycles += [(a, b, c, min(starts))] * (
                max(starts) <= min(ends) + window
            )
    paths = [
        (a, c, b)
        for a, b, c in two_hop_paths
        if a != c
        and spans[b, c][1] >= spans[a, b][0]
        and spans[b, c][0] <= spans[a, b][1] + window
    ]
    path_counts = Counter(path[:2] for path in paths)
    expected_routes = [
        (*path, path_counts[path[:2]]) for path in paths if path_counts[path[:2]] >= k
    ]

    assert expected_cycles and expected_routes
    result_df = cycles.cycle_3(graph, settings)
    assert values(result_df, *result_df.columns[:4]) == sorted(expected_cycles)
    result_df = routes.scatter_gather(graph, settings)
    assert values(result_df, *result_df.columns[:4]) == sorted(expected_routes)


def test_finds_all_cycles_and_routes_through_hub_with_billions_of_paths(spark):
    star_df = spark.range(60_000).selectExpr(
        "inline(array(struct(concat('S', id), 'hub'), struct('hub', concat('T', id))))"
    )
    extra_pairs_df = spark.sql(
        "values ('S1', 'M1'), ('S1', 'M2'), ('M1', 'T1'), ('M2', 'T1'), ('T7', 'S9'), ('S2', 'M1')"
    )
    ts_literal = "timestamp_ntz'2022-09-01'"
    pairs_df = star_df.union(extra_pairs_df).toDF(*PAIR_KEY)
    graph = build_pair_graph(
        pairs_df.selectExpr(
            "*",
            f"{ts_literal} as first_ts",
            f"{ts_literal} as last_ts",
            "1d as usd_paid",
        )
    )

    assert graph.has_hubs
    assert values(cycles.cycle_3(graph), "account_a", "account_b", "account_c") == [
        ("S9", "hub", "T7")
    ]
    assert values(
        routes.scatter_gather(graph), *routes.ROUTE_KEY, "intermediary_key"
    ) == [("S1", "T1", intermediary) for intermediary in ("M1", "M2", "hub")]


def test_scatter_gather_finds_routes_across_five_hubs_without_join_explosion(spark):
    n = 60_000
    pair_dfs = [make_star_pairs(spark, n, "S#", hub) for hub in ("H1", "H2", "H3")]
    pair_dfs += [make_star_pairs(spark, n, hub, "T#") for hub in ("H3", "H4", "H5")]
    pair_dfs += [make_star_pairs(spark, 2 * n, hub, "X#") for hub in ("H1", "H2")]
    pair_dfs += [make_star_pairs(spark, 2 * n, "Y#", hub) for hub in ("H4", "H5")]
    pair_dfs += [
        make_star_pairs(spark, 1, "S7", "H4"),
        make_star_pairs(spark, 1, "H1", "T9"),
    ]

    routes_df = routes.scatter_gather(
        build_pair_graph(materialize(union(pair_dfs), "pairs"))
    )
    assert values(routes_df, *routes.ROUTE_KEY, "intermediary_key") == [
        ("S7", "T9", hub) for hub in ("H1", "H3", "H4")
    ]


@pytest.mark.parametrize(("k", "light_degree"), [(3, 1000), (3, 6), (2, 0)])
def test_bipartite_blocks_match_brute_force(spark, monkeypatch, k, light_degree):
    monkeypatch.setattr(intervals, "MAX_PAIRS_PER_ROW", 0.5)
    rng = random.Random(light_degree)
    accounts = [f"N{n}" for n in range(24)] + ["hub1", "hub2", "hub3"] * 5
    payments = [
        make_payment(
            rng.choice(accounts),
            rng.choice(accounts),
            when=timestamp_at(24 * rng.randrange(12)),
        )
        for _ in range(330)
    ]
    pairs_df = make_pairs(spark, payments)
    spans = values(pairs_df, *PAIR_KEY, "first_ts", "last_ts")
    shared_receivers = [
        (a, b, to_a)
        for (a, to_a, first_a, last_a), (b, to_b, first_b, last_b) in product(
            spans, spans
        )
        if a < b
        and to_a == to_b
        and max(first_a, first_b) - min(last_a, last_b) <= timedelta(3)
    ]
    receiver_counts = Counter(row[:2] for row in shared_receivers)
    expected = [
        (*row, receiver_counts[row[:2]])
        for row in shared_receivers
        if receiver_counts[row[:2]] >= k
    ]

    blocks_df = routes.bipartite_blocks(pairs_df, Settings(bipartite_k=k), light_degree)
    assert expected and values(blocks_df, *blocks_df.columns[:4]) == sorted(expected)


def test_senders_that_share_only_two_hubs_are_not_paired(spark):
    pair_dfs = [
        make_star_pairs(spark, 60_000, "S#", receiver)
        for receiver in ("H1", "H2", "own#")
    ]
    pair_dfs += [make_star_pairs(spark, 1, "S7", "own9")]
    blocks_df = routes.bipartite_blocks(materialize(union(pair_dfs), "pairs"))
    assert values(blocks_df, *blocks_df.columns) == [
        ("S7", "S9", receiver, 3, timestamp_at(0), 2)
        for receiver in ("H1", "H2", "own9")
    ]


def stagger_pairs(pairs_df, side):
    """Shift account n's pair by 4 * n days so that no two accounts share a time window."""
    offset_expr = f"int(substring({side}_account_key, 2)) * interval 4 days"
    shifted_exprs = (
        f"{column} + {offset_expr} as {column}" for column in ("first_ts", "last_ts")
    )
    return pairs_df.selectExpr(*PAIR_KEY, *shifted_exprs, "usd_paid")


@pytest.mark.parametrize("paid_on_one_day", ["none", "H1"])
def test_senders_that_share_three_hubs_are_paired_only_within_window(
    spark, paid_on_one_day
):
    hubs = ("H1", "H2", "H3")
    pair_dfs = []
    for hub in hubs:
        star_df, is_same_day = (
            make_star_pairs(spark, 60_000, "S#", hub),
            hub == paid_on_one_day,
        )
        pair_dfs += [star_df if is_same_day else stagger_pairs(star_df, "from")]
        pair_dfs += [
            make_star_pairs(spark, 1, "mule", hub, day=0 if is_same_day else 4 * 777)
        ]

    blocks_df = routes.bipartite_blocks(materialize(union(pair_dfs), "pairs"))
    assert values(blocks_df, *blocks_df.columns[:4]) == [
        ("S777", "mule", hub, 3) for hub in hubs
    ]


def test_scatter_gather_through_three_shared_hubs_scales_with_matching_paths(spark):
    n, pair_dfs = 60_000, []
    for hub in ("H1", "H2", "H3"):
        pair_dfs += [stagger_pairs(make_star_pairs(spark, n, "S#", hub), "from")]
        pair_dfs += [stagger_pairs(make_star_pairs(spark, n, hub, "T#"), "to")]

    routes_df = routes.scatter_gather(
        build_pair_graph(materialize(union(pair_dfs), "pairs"))
    )
    suffix_match_df = routes_df.selectExpr(
        "substring(source_key, 2) = substring(sink_key, 2) as alike", "*"
    )
    counts_df = suffix_match_df.groupBy("alike", "n_intermediaries").count()
    assert values(counts_df, *counts_df.columns) == [(True, 3, 3 * n)]


def test_fan_counterparties_returns_counted_accounts_and_owners(spark):
    starts = {
        "old": timestamp_at(0),
        "A": timestamp_at(0, 1),
        "B": timestamp_at(70),
        "C": timestamp_at(71),
        "D": timestamp_at(72, 1),
    }
    starts |= {
        "E": timestamp_at(72, 1),
        "F": timestamp_at(100),
        "late": timestamp_at(200),
    }
    pairs_df = make_pairs(
        spark, [make_payment("fan", name, when=ts) for name, ts in starts.items()]
    )
    owners = {"old": "one", "A": "one", "B": "one", "C": "two", "D": None}
    account_rows = [
        {"account_key": f"1_{name}", "entity_id": owner}
        for name, owner in owners.items()
    ]

    accounts_df = create_small_dataframe(
        spark, account_rows, "account_key string, entity_id string"
    )
    counterparties_df = fans.fan_counterparties(pairs_df, accounts_df)
    assert values(
        counterparties_df,
        "counterparty",
        "first_detect_ts",
        "entity_id",
        "n_same_owner",
    ) == [
        ("1_A", timestamp_at(72, 1), "one", 1),
        ("1_B", timestamp_at(72, 1), "one", 1),
        ("1_C", timestamp_at(72, 1), "two", 0),
        ("1_D", timestamp_at(72, 1), None, 0),
        ("1_E", timestamp_at(72, 1), None, 0),
        ("1_F", timestamp_at(100), None, 0),
    ]
