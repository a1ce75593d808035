"""Test graph algorithms against brute-force implementations on small graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from payrisk.functions.frames import create_small_dataframe, union
from payrisk.operators.graph import communities, components, cores, loops, tracing
from payrisk.operators.pairs import PAIR_KEY, account_pairs, with_degrees
from payrisk.queries import network
from tests.comparison import run_named_query
from tests.deliveries import (
    timestamp_at,
    make_edges,
    make_payment,
    make_star_pairs,
    values,
)


def make_pairs(spark, arcs):
    rows = [dict(zip(PAIR_KEY, arc)) for arc in sorted(arcs)]
    return create_small_dataframe(
        spark, rows, "from_account_key string, to_account_key string"
    )


def random_arcs(seed, n_accounts, n_arcs):
    rng = random.Random(seed)
    return {
        tuple(f"N{n}" for n in rng.sample(range(n_accounts), 2)) for _ in range(n_arcs)
    }


def build_adjacency(arcs, both_ways=False):
    adjacency = defaultdict(set)
    for source, target in arcs:
        adjacency[source].add(target)
        adjacency[target] |= {source} if both_ways else set()
    return adjacency


def reachable(adjacency, start, within=None):
    visited, stack = {start}, [start]
    while stack:
        for neighbour in adjacency[stack.pop()] - visited:
            if within is None or neighbour in within:
                visited.add(neighbour)
                stack.append(neighbour)
    return visited


def test_circular_flow_groups_match_strongly_connected_components_with_long_cycle(
    spark,
):
    cycle = [f"L{n}" for n in range(400)]
    arcs = random_arcs(1, 60, 80) | set(pairwise([*cycle, cycle[0]])) | {("N1", "L5")}
    for n in range(6):
        arcs |= {(f"A{n}", f"B{n}"), (f"B{n}", f"A{n}"), (f"B{n}", f"A{n + 1}")}
    adjacency = build_adjacency(arcs)
    closure = {node: reachable(adjacency, node) for node in adjacency}
    sccs = {
        node: [other for other in closure[node] if node in closure[other]]
        for node in closure
    }

    actual = components.circular_flow_groups(make_pairs(spark, arcs))
    assert values(actual, *actual.columns) == sorted(
        (node, min(scc), len(scc)) for node, scc in sccs.items() if len(scc) > 1
    )


def test_alert_rings_span_long_chains_only_through_alerted_accounts(spark):
    chain = [f"C{n}" for n in range(300)]
    ranked = random.Random(2).sample([*chain, "left", "right"], 302)
    rows = [
        {"account_key": k, "risk_rank": n, "risk_score": 6}
        for n, k in enumerate(ranked, 1)
    ]
    alerts = create_small_dataframe(
        spark, rows, "account_key string, risk_rank bigint, risk_score int"
    )
    arcs = {arc[:: 1 if n % 3 else -1] for n, arc in enumerate(pairwise(chain))}
    arcs |= {("left", "quiet"), ("quiet", "right")}

    actual = components.alert_rings(alerts, make_pairs(spark, arcs))
    top_ranked_key = min(chain, key=ranked.index)
    assert Counter(values(actual, "ring_key", "n_accounts", "ring_score")) == {
        (top_ranked_key, 300, 1800): 300,
        ("left", 1, 6): 1,
        ("right", 1, 6): 1,
    }


@pytest.mark.parametrize("levels_per_pass", [2, 12])
def test_core_numbers_match_sequential_k_core_peeling(spark, levels_per_pass):
    arcs = random_arcs(3, 80, 190) | set(combinations([f"N{n}" for n in range(9)], 2))
    arcs |= {("hub", f"leaf{n}") for n in range(30)} | {
        ("hub", "N0"),
        ("N1", "N0"),
        ("X", "Y"),
    }
    neighbours = build_adjacency(arcs, both_ways=True)
    remaining = set(neighbours)
    core_number = 0
    expected = []
    while remaining:
        min_degree_node = min(
            remaining, key=lambda node: len(neighbours[node] & remaining)
        )
        core_number = max(core_number, len(neighbours[min_degree_node] & remaining))
        expected.append(
            (min_degree_node, len(neighbours[min_degree_node]), core_number)
        )
        remaining.remove(min_degree_node)

    actual = cores.dense_cores(make_pairs(spark, arcs), levels_per_pass)
    assert values(actual, *actual.columns) == sorted(expected)


def test_communities_are_connected_modular_and_deterministic(spark, small_data):
    pairs = run_named_query("account_pairs", small_data).to_pylist()
    arcs = {(pair["from_account_key"], pair["to_account_key"]) for pair in pairs}
    neighbours = build_adjacency(arcs, both_ways=True)
    columns = ("account_key", "community_key", "n_accounts")
    actual = values(network.account_communities(spark, small_data), *columns)

    members = defaultdict(set)
    for node, key, size in actual:
        members[key, size].add(node)
    total_degree = sum(map(len, neighbours.values()))
    modularity = 0.0
    for (key, size), community in members.items():
        assert (key, size) == (min(community), len(community))
        assert reachable(neighbours, key, within=community) == community
        modularity += (
            sum(len(neighbours[node] & community) for node in community) / total_degree
        )
        modularity -= (
            sum(len(neighbours[node]) for node in community) / total_degree
        ) ** 2

    assert [row[0] for row in actual] == sorted(neighbours)
    assert modularity >= 0.4
    rerun = communities.detect_communities(make_pairs(spark, arcs).repartition(5))
    assert values(rerun, *columns) == actual


@pytest.mark.parametrize("lengths", [(4, 5, 6), (7,)])
def test_long_cycles_match_depth_first_search(spark, lengths):
    rng = random.Random(4)
    arcs = random_arcs(4, 22, 55) | {("hub", f"N{n}") for n in range(12)}
    hours = {
        arc: 24 * rng.randrange(5)
        for arc in sorted(arcs | {("N3", "hub"), ("N15", "hub")})
    }
    adjacency, expected = build_adjacency(hours), []

    def find_cycles(path):
        for neighbour in adjacency[path[-1]]:
            if neighbour == path[0] and len(path) in lengths:
                times = [hours[arc] for arc in pairwise([*path, neighbour])]
                if max(times) - min(times) <= 72:
                    cycle_path = ">".join(f"1_{node}" for node in path)
                    expected.append(
                        (
                            cycle_path,
                            len(path),
                            timestamp_at(min(times)),
                            100 * len(path),
                        )
                    )
            elif (
                neighbour > path[0]
                and neighbour not in path
                and len(path) < max(lengths)
            ):
                find_cycles([*path, neighbour])

    for node in adjacency:
        find_cycles([node])
    pairs = account_pairs(
        make_edges(
            spark,
            [make_payment(*arc, when=timestamp_at(h)) for arc, h in hours.items()],
        )
    )
    actual = loops.long_cycles(with_degrees(pairs), lengths=lengths)
    assert expected and values(actual, *actual.columns) == sorted(expected)


def test_trace_funds_requires_increasing_times_and_minimizes_arrival_and_hops_separately(
    spark,
):
    hops = [("O", "A", 1), ("A", "B", 2), ("B", "C", 3), ("O", "C", 9), ("C", "D", 4)]
    hops += [("A", "same_minute", 1), ("B", "earlier", 1), ("D", "O", 5)]
    edges = make_edges(
        spark,
        [make_payment(src, dst, when=timestamp_at(hours)) for src, dst, hours in hops],
    )

    actual = tracing.trace_funds(edges, spark.sql("select '1_O' as account_key"))
    assert values(actual, *actual.columns) == [
        ("1_A", timestamp_at(1), 1),
        ("1_B", timestamp_at(2), 2),
        ("1_C", timestamp_at(3), 1),
        ("1_D", timestamp_at(4), 4),
    ]


def test_half_paths_between_hubs_are_not_joined_outside_time_window(spark):
    n = 60_000
    pairs = [
        make_star_pairs(spark, n, "H1", "A#", day=0),
        make_star_pairs(spark, n, "A#", "H2", day=0),
    ]
    pairs += [
        make_star_pairs(spark, n, "H2", "B#", day=9),
        make_star_pairs(spark, n, "B#", "H1", day=9),
    ]
    pairs += [
        make_star_pairs(spark, 1, *arc, day=4)
        for arc in pairwise(["H1", "P", "H2", "Q", "H1"])
    ]

    actual = loops.long_cycles(with_degrees(union(pairs)))
    assert values(actual, "cycle_path") == ["H1>P>H2>Q"]
