"""Exact quantiles for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from payrisk.functions.expressions import double, quantile_rank
from payrisk.functions.frames import aggregate, coalesce_for_sketching, hot_join
from payrisk.sources.scratch import materialize_with_metrics

MAX_OPEN_VALUES = 100_000
_MAX_BROADCAST_BYTES = 2**23
_GRID_STEPS = 256
_GRID = "cast(split('{}', ' ') as array<double>)".format(
    " ".join(str(step / _GRID_STEPS) for step in range(_GRID_STEPS + 1))
)


def exact_quantiles(
    df: DataFrame,
    key: str,
    value_expr: str,
    quantiles: Mapping[str, float],
    max_open_values: int = MAX_OPEN_VALUES,
) -> DataFrame:
    """Compute ``n_values`` and each named, linearly interpolated quantile per non-null ``key``.

    Spark's exact ``percentile`` holds all distinct values of a group in one task. Clamping values
    to a bracket around the quantile preserves the result while limiting the distinct values to
    those inside the bracket. Brackets are narrowed by about 50x per pass until each contains at
    most ``max_open_values`` values. Null values are ignored.
    """
    values, metrics = materialize_with_metrics(
        df.selectExpr(key, f"double({value_expr}) as value").where("value is not null"),
        "quantile-values",
        n_open="count(*)",
    )
    null_bounds = (
        f"double(null) as {name}_{end}" for name in quantiles for end in ("low", "high")
    )
    bracketed = values.selectExpr("*", *null_bounds)
    while metrics["n_open"] > max_open_values:
        brackets, metrics = materialize_with_metrics(
            _narrow_brackets(bracketed, key, quantiles),
            "quantile-brackets",
            n_open="max(n_open)",
            n_bytes=f"sum(octet_length(string({key})) + {16 * len(quantiles)})",
        )
        if metrics["n_bytes"] <= _MAX_BROADCAST_BYTES:
            brackets = brackets.hint("broadcast")
        bracketed = hot_join(values, brackets, [key])
    quantile_exprs = (
        f"{_clamped_quantile(name, q)} as {name}" for name, q in quantiles.items()
    )
    return aggregate(bracketed, [key], "count(*) as n_values", *quantile_exprs)


def _narrow_brackets(
    bracketed: DataFrame, key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Split each bracket into equal-frequency bins and keep the few bins around the quantile.

    The sketch error is at most a quarter of a bin; one full bin is kept as a safety margin.
    """
    agg_exprs, bound_exprs = [], []
    for name, q in quantiles.items():
        in_bracket = f"coalesce(value > {name}_low, true) and coalesce(value < {name}_high, true)"
        agg_exprs += [
            f"{_quantile_position(q)} - count_if(value <= {name}_low) as {name}_position",
            f"count_if({in_bracket}) as {name}_inside",
            f"approx_percentile(if({in_bracket}, value, null), {_GRID}, {4 * _GRID_STEPS}) as {name}_grid",
        ]
        bins_per_value = f"{_GRID_STEPS} / greatest({name}_inside, 1)"
        low = f"floor(floor({name}_position) * {bins_per_value}) - 1"
        high = f"ceil((ceil({name}_position) + 1) * {bins_per_value}) + 1"
        bound_exprs += [
            f"coalesce(get({name}_grid, int(greatest(least({low}, {_GRID_STEPS}), -1))), {name}_low)"
            f" as {name}_low",
            f"coalesce(get({name}_grid, int(least(greatest({high}, 0), {_GRID_STEPS + 1}))),"
            f" {name}_high) as {name}_high",
        ]
    max_count = f"array_max(array({', '.join(f'{name}_inside' for name in quantiles)}))"
    grids = aggregate(
        coalesce_for_sketching(bracketed), bracketed.drop("value").columns, *agg_exprs
    )
    return grids.selectExpr(
        key, *bound_exprs, f"{max_count} * 5 div {_GRID_STEPS} as n_open"
    )


def _quantile_position(q: float) -> str:
    return f"({double(q)} * (count(*) - 1))"


def _clamped_quantile(name: str, q: float) -> str:
    in_bracket = (
        f"count_if(value < {name}_low) <= floor({_quantile_position(q)})"
        f" and count(*) - count_if(value > {name}_high) > ceil({_quantile_position(q)})"
    )
    quantile_expr = (
        f"percentile(greatest(least(value, {name}_high), {name}_low), {double(q)})"
    )
    return f"if({in_bracket}, {quantile_expr}, raise_error('a bracket lost the quantile {name}'))"


def histogram_quantile(
    df: DataFrame, group_by: Sequence[str], column: str, q: float, output_col: str
) -> DataFrame:
    """Return the count at rank ``ceil(q * n)`` per group, with ``n``, ``n_above`` and ``largest``.

    Uses a histogram. Counts that sum to N have fewer than ``sqrt(2 N)`` distinct values, so a
    group's histogram fits in one task even for a trillion payments.
    """
    partition_clause = f"partition by {', '.join(group_by)}" if group_by else ""
    histogram = aggregate(df, [*group_by, column], "count(*) as frequency").selectExpr(
        "*",
        f"sum(frequency) over ({partition_clause} order by {column}) as so_far",
        f"sum(frequency) over ({partition_clause}) as total",
    )
    rank_reached = f"so_far >= {quantile_rank(q, 'total')}"
    return aggregate(
        histogram,
        group_by,
        f"min(if({rank_reached}, {column}, null)) as {output_col}",
        "coalesce(max(total), 0) as n",
        f"coalesce(max(if({rank_reached}, total - so_far, null)), 0) as n_above",
        f"max({column}) as largest",
    )
