"""Tests that the timeline shuffles inflows only for pass-through candidate accounts."""

from __future__ import annotations

from payrisk.operators import rules, scoring
from payrisk.sources.scratch import materialize
from tests.deliveries import timestamp_at, make_edges, make_payment
from tests.networks import N_EDGES, network, run_with_shuffle_count


def test_pruning_non_candidate_inflows_preserves_timeline_and_limits_shuffle(spark):
    payments_df, _, accounts_df = network(spark)
    candidates_df = rules.find_pass_through_candidates(accounts_df)
    result_rows, n_shuffled = run_with_shuffle_count(
        spark,
        lambda: rules.build_shared_timeline(
            payments_df, hubs=["hub"], conduits=candidates_df
        ),
    )

    assert result_rows == sorted(rules.build_shared_timeline(payments_df).collect())
    assert any(row.in_usd_48h for row in result_rows)
    assert n_shuffled < 1.5 * N_EDGES


def test_later_negative_amount_does_not_exclude_pass_through_candidate(spark):
    def make_transfer(sender, receiver, amount, hours=0):
        return make_payment(sender, receiver, when=timestamp_at(hours)) | {
            "amt_paid": amount,
            "amt_recv": amount,
        }

    rows = [make_transfer("A", "undone", "5000"), make_transfer("undone", "B", "5000")]
    rows += [make_transfer("A", "undone", "-5000", hours=200)]
    rows += [make_transfer("C", "edge", "1000"), make_transfer("edge", "D", "900")]
    rows += [make_transfer("C", "small", "990"), make_transfer("small", "D", "990")]
    totals_df = materialize(
        scoring.account_totals(scoring.pair_totals(make_edges(spark, rows))), "totals"
    )
    candidate_keys = {
        row.account_key
        for row in rules.find_pass_through_candidates(totals_df).collect()
    }

    assert candidate_keys == {"1_A", "1_undone", "1_edge"}
