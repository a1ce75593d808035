"""Assign integer vertex ids to accounts to reduce shuffle size in iterative jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from payrisk.functions.frames import aggregate, hot_join
from payrisk.functions.numbering import number_rows
from payrisk.operators.pairs import PAIR_KEY, compute_account_degrees
from payrisk.sources.scratch import materialize


class IndexedGraph(NamedTuple):
    """A graph of ``accounts`` (``id``, ``account_key``) and per-pair ``arcs`` (``src``, ``dst``)."""

    accounts: DataFrame
    arcs: DataFrame

    def links(self) -> DataFrame:
        """Return the undirected graph, with each link appearing exactly once in each direction."""
        return symmetrize_arcs(self.arcs).distinct()


def build_indexed_graph(pairs: DataFrame) -> IndexedGraph:
    """Build a graph with ids in descending degree order, breaking ties by a deterministic hash."""
    pairs = materialize(pairs.select(*PAIR_KEY), "pair-keys")
    sort_keys = ["-(n_in + n_out)", "xxhash64(account_key)", "account_key"]
    accounts = number_rows(compute_account_degrees(pairs), sort_keys, "id").select(
        "id", "account_key"
    )
    arcs = pairs.join(
        accounts.toDF("src", "from_account_key"), "from_account_key"
    ).join(accounts.toDF("dst", "to_account_key"), "to_account_key")
    return IndexedGraph(accounts, arcs.select("src", "dst").where("src <> dst"))


def symmetrize_arcs(arcs: DataFrame) -> DataFrame:
    """Return every arc and its reverse."""
    return arcs.selectExpr(
        "inline(array(struct(src, dst), struct(dst as src, src as dst)))"
    )


def resolve_group_keys(
    members: DataFrame, accounts: DataFrame, group_key_col: str
) -> DataFrame:
    """Map ``id`` and ``label`` to the account key, the group's smallest key and the group size."""
    keyed_members = members.join(accounts, "id")
    groups = aggregate(
        keyed_members,
        ["label"],
        f"min(account_key) as {group_key_col}",
        "count(*) as n_accounts",
    )
    return hot_join(keyed_members, groups, ["label"]).select(
        "account_key", group_key_col, "n_accounts"
    )
