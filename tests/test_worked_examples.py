"""Tests for reports, checked against hand-calculated examples. All accounts are synthetic."""

from __future__ import annotations

from payrisk.cli import main
from payrisk.functions.frames import create_small_dataframe
from payrisk.operators.evaluation import typology_recall
from payrisk.queries import network, staging
from payrisk.queries.reading import resolve_output_dir
from payrisk.signals import FLAG_COLUMNS
from tests.deliveries import account, timestamp_at, make_payment, values, write_tables


def test_cycle_is_confirmed_only_by_chronological_payments_within_window(
    spark, tmp_path
):
    # Payment times, in hours, on the edges 1 -> 2, 2 -> 3 and 3 -> 1.
    cycles = {
        "backwards": ([3], [2], [1]),
        "edge": ([0], [0], [72]),
        "rotated": ([9, 30], [1, 31], [5, 32]),
        "slow": ([0, 200], [50, 130], [73, 120]),
    }
    rows = [
        make_payment(
            f"{name}{leg + 1}", f"{name}{(leg + 1) % 3 + 1}", when=timestamp_at(hour)
        )
        for name, legs in cycles.items()
        for leg, hours in enumerate(legs)
        for hour in hours
    ]
    result_df = network.payment_timed_cycles(spark, write_tables(tmp_path, rows))
    assert values(result_df, "account_a", "is_confirmed", "first_closed_ts") == [
        ("1_backwards1", False, None),
        ("1_edge1", True, timestamp_at(72)),
        ("1_rotated1", True, timestamp_at(9)),
        ("1_slow1", False, None),
    ]


def test_distinct_fan_peaks_count_previously_seen_counterparties_once(spark, tmp_path):
    rows = [
        make_payment("known", f"R{n}", when=timestamp_at(100 * n)) for n in range(6)
    ]
    rows += [
        make_payment("known", f"R{n}", when=timestamp_at(1000 + n)) for n in range(6)
    ]
    rows += [make_payment(f"S{n}", "edge", when=timestamp_at(18 * n)) for n in range(5)]
    rows += [
        make_payment(f"S{n}", "slow", when=timestamp_at(18 * n, n)) for n in range(5)
    ]
    rows += [
        make_payment("loyal", f"R{n % 4}", when=timestamp_at(n)) for n in range(12)
    ]

    result_df = network.distinct_fan_peaks(spark, write_tables(tmp_path, rows))
    assert values(result_df, *result_df.columns) == [
        ("1_edge", "in", 5, timestamp_at(72)),
        ("1_known", "out", 6, timestamp_at(1005)),
    ]


def test_recall_deduplicates_accounts_and_counts_inactive_accounts_as_missed(spark):
    members = {
        (1, "CYCLE"): "AB",
        (2, "CYCLE"): "BC",
        (3, "CYCLE"): "CZ",
        (4, "CYCLE"): "Z",
    }
    members |= {(5, "STACK"): "AZ", (-1, "NOT CLASSIFIED"): "ABCZ"}
    participants = [
        {"attempt_id": attempt_id, "typology": typology, "account_key": key}
        for (attempt_id, typology), keys in members.items()
        for key in keys
    ]
    scores = [
        dict.fromkeys(FLAG_COLUMNS, 0)
        | {"account_key": key, "risk_score": score, flag: 1}
        for key, score, flag in (
            ("A", 6, "f_fan_in"),
            ("B", 1, "f_cycle_2"),
            ("C", 5, "f_cycle_3"),
        )
    ]
    flags_ddl = ", ".join(f"{flag} int" for flag in FLAG_COLUMNS)
    result_df = typology_recall(
        create_small_dataframe(
            spark,
            participants,
            "attempt_id bigint, typology string, account_key string",
        ),
        create_small_dataframe(
            spark, scores, f"account_key string, risk_score int, {flags_ddl}"
        ),
    )
    assert values(result_df, *result_df.columns) == [
        ("CYCLE", 4, 1, 0.25, 4, 1, 0.25, 0.75, 0.5),
        ("NOT CLASSIFIED", None, None, None, 4, 1, 0.25, None, None),
        ("STACK", 1, 1, 1.0, 2, 1, 0.5, None, None),
    ]


def test_key_audit_detects_zero_padded_bank_ids_and_shared_account_numbers(
    spark, tmp_path
):
    senders = [("007", "X"), ("07", "X"), ("07", "X"), ("8", "X"), ("8", "Y")]
    rows = [
        make_payment(number, "R", from_bank=bank, to_bank="01")
        for bank, number in senders
    ]
    accounts = [account("X", "7"), account("Y", "8"), account("R", "2")]

    result_df = staging.key_audit(spark, write_tables(tmp_path, rows, accounts))
    assert values(
        result_df, "side", "key_style", "n_keys", "n_matched", "n_merged"
    ) == [
        ("receiver", "integer", 1, 0, 0),
        ("receiver", "number_only", 1, 1, 0),
        ("receiver", "text", 1, 0, 0),
        ("sender", "integer", 3, 2, 1),
        ("sender", "number_only", 2, 2, 1),
        ("sender", "text", 4, 1, 0),
    ]


def test_job_prints_sorted_report(spark, small_data, tmp_path, capsys):
    assert (
        main(["job", "cutoff_curve", "--input", small_data, "--output", str(tmp_path)])
        == 0
    )
    cells = [
        line.split("|")[1]
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    cutoffs = [int(cell) for cell in cells[1:]]
    assert len(cutoffs) > 5 and cutoffs == sorted(cutoffs, reverse=True)


def test_temporary_output_dir_is_logged(spark, caplog):
    assert f"{resolve_output_dir(spark, None)}, which is removed at exit" in caplog.text
