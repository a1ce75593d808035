"""Test trial runs with overridden settings and diffs between persisted builds."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pytest

from payrisk import StoredTables, try_settings
from payrisk.cli import main
from payrisk.operators.differences import diff_rows
from payrisk.queries.builds import change_impact
from tests.deliveries import make_messy_delivery, values, write_tables


@pytest.fixture(scope="module")
def tried(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("impact")
    data_dir = write_tables(root / "in", **make_messy_delivery(seed=3))
    summary = change_impact(spark, data_dir, output_dir=str(root / "out")).collect()
    return data_dir, StoredTables(spark, str(root / "out")), summary


def values_match(x, y):
    return x == (pytest.approx(y, rel=1e-9, abs=1e-9) if isinstance(y, float) else y)


def reference_diff_counts(before, after, key_cols):
    """Count removed, added, changed and unchanged rows by collecting both sides to the driver."""
    if not key_cols:
        old, new = (
            Counter(df.drop("detail", "amount_usd").collect()) for df in (before, after)
        )
        return (old - new).total(), (new - old).total(), 0, (old & new).total()
    old, new = (
        {tuple(r[k] for k in key_cols): r for r in df.collect()}
        for df in (before, after)
    )
    common = old.keys() & new.keys()
    n_unchanged = sum(
        all(values_match(old[k][c], new[k][c]) for c in before.columns) for k in common
    )
    return (
        len(old) - len(common),
        len(new) - len(common),
        len(common) - n_unchanged,
        n_unchanged,
    )


def test_trial_preserves_base_build_and_identical_settings_produce_no_diff(
    spark, tried, tmp_path
):
    base = tried[1]

    def get_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in Path(base.output_dir).rglob("*")
        }

    mtimes_before = get_mtimes()
    path_args = ["--base", base.output_dir, "--output", str(tmp_path)]
    for size in (100, 5):
        assert main(["trial", *path_args, "--set", f"ranked_list_size={size}"]) == 0
        diff = spark.read.parquet(str(tmp_path / "reports/changed_rows"))
        n_removed = base.ranked_accounts.where(f"risk_rank > {size}").count()
        assert (
            values(diff, "table_name", "change")
            == [("ranked_accounts", "removed")] * n_removed
        )
    assert get_mtimes() == mtimes_before
    with pytest.raises(ValueError, match="another folder"):
        try_settings(base, f"file:{base.output_dir}/", fan_k=2)


def test_diff_by_key_is_null_safe_and_applies_float_tolerance(spark):
    before, after = (
        spark.sql(f"values {rows} as t(id, x, note)")
        for rows in (
            "(null, 1e12, 'a'), (1, 0d, null), (2, 0d, 'b'), (3, null, 'c'), (4, 1d, 'd')",
            "(null, 1e12 + 9, 'a'), (1, 1e-10, ''), (2, 1e-8, 'b'), (3, 0d, 'c'), (5, 1d, 'd')",
        )
    )
    actual = diff_rows(before, after, ["id"]).collect()
    assert sorted(
        (json.loads(r.after or r.before)["id"], r.change, r.columns) for r in actual
    ) == [
        (1, "changed", ["note"]),
        (2, "changed", ["x"]),
        (3, "changed", ["x"]),
        (4, "removed", None),
        (5, "added", None),
    ]


def test_diff_without_key_compares_rows_as_multisets(spark):
    before, after = (
        spark.sql(f"values {x} as t(x)") for x in ("1, 1, 1, null", "1, null, 2")
    )
    assert values(diff_rows(before, after), "change", "n_rows", "before", "after") == [
        ("added", 1, None, '{"x":2}'),
        ("removed", 2, '{"x":1}', None),
    ]
