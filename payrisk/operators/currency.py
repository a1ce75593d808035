"""Derive implied exchange rates from payments and convert amounts to the base currency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payrisk.functions.expressions import double, safe_divide, text
from payrisk.functions.frames import (
    aggregate,
    coalesce_for_sketching,
    create_small_dataframe,
    union,
)
from payrisk.functions.quantiles import exact_quantiles
from payrisk.settings import DEFAULTS, Settings
from payrisk.sources.scratch import materialize

MAX_INLINE_RATES = 250
_RATE_QUANTILES = {
    "usd_per_unit": 0.5,
    "usd_per_unit_p05": 0.05,
    "usd_per_unit_p95": 0.95,
}
_AMOUNT_CURRENCY_COLUMNS = {
    "amount_paid": "payment_currency",
    "amount_received": "receiving_currency",
}


def implied_rates(payments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ``currency`` and ``rate`` per payment with the base currency on exactly one side."""
    base = text(settings.base_currency)
    conversions = payments.where(
        f"is_cross_currency and (payment_currency = {base} or receiving_currency = {base})"
    )
    return conversions.selectExpr(
        f"if(payment_currency = {base}, receiving_currency, payment_currency) as currency",
        f"if(payment_currency = {base}, {safe_divide('amount_paid', 'amount_received')},"
        f" {safe_divide('amount_received', 'amount_paid')}) as rate",
    ).where("rate is not null")


def fx_rates(payments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the exact median implied rate and its 5% and 95% quantiles per currency."""
    rates = exact_quantiles(
        implied_rates(payments, settings), "currency", "rate", _RATE_QUANTILES
    )
    return _with_base_currency(rates, settings)


def approx_fx_rates(
    payments: DataFrame, settings: Settings = DEFAULTS, accuracy: int = 1000
) -> DataFrame:
    """Approximate :func:`fx_rates` in one pass, with relative rank error up to ``1 / accuracy``."""
    quantiles = ", ".join(map(double, _RATE_QUANTILES.values()))
    approx_rates = aggregate(
        coalesce_for_sketching(implied_rates(payments, settings)),
        ["currency"],
        "count(*) as n_values",
        f"approx_percentile(rate, array({quantiles}), {accuracy}) as estimates",
    )
    estimate_exprs = (
        f"estimates[{index}] as {name}" for index, name in enumerate(_RATE_QUANTILES)
    )
    return _with_base_currency(approx_rates.selectExpr("*", *estimate_exprs), settings)


def _with_base_currency(rates: DataFrame, settings: Settings) -> DataFrame:
    base_rate = create_small_dataframe(
        rates.sparkSession,
        [{"currency": settings.base_currency, **dict.fromkeys(_RATE_QUANTILES, 1.0)}],
        ", ".join(["currency string", *(f"{name} double" for name in _RATE_QUANTILES)]),
    )
    return union(
        [
            rates.selectExpr("currency", *_RATE_QUANTILES, "n_values as n_pair_rows"),
            base_rate,
        ]
    )


class Converter:
    """Adds ``amount_paid_usd`` and ``amount_received_usd``; null for a currency without a rate.

    The rates are read once. If there are at most ``max_inline`` of them, as there are real
    currencies, they become part of the expression and conversion needs no join at all. A delivery
    with more different currency names than that is joined to the stored rates instead.
    """

    def __init__(self, rates: DataFrame, max_inline: int = MAX_INLINE_RATES) -> None:
        rates = rates.select("currency", "usd_per_unit")
        self._inline = sorted(rates.take(max_inline + 1))
        self._stored = (
            None if 0 < len(self._inline) <= max_inline else materialize(rates, "rates")
        )

    def __call__(self, payments: DataFrame) -> DataFrame:
        with_rates, amount_exprs = payments, []
        for amount, currency in _AMOUNT_CURRENCY_COLUMNS.items():
            if self._stored is None:
                cases = (
                    f"when {text(name)} then {double(rate)}"
                    for name, rate in self._inline
                )
                rate = f"case {currency} {' '.join(cases)} end"
            else:
                rate = f"{currency}_rate"
                with_rates = with_rates.join(
                    self._stored.toDF(currency, rate), currency, "left"
                )
            amount_exprs.append(f"{amount} * {rate} as {amount}_usd")
        return with_rates.selectExpr(*payments.columns, *amount_exprs)


def payments_usd(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert paid and received amounts so that thresholds apply equally across currencies."""
    return Converter(rates)(payments)


def fx_consistency(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Report each currency's rate spread and relative difference between USD paid and received."""
    relative_diffs = payments.where(
        "is_cross_currency and amount_paid_usd > 0"
    ).selectExpr(
        "payment_currency as currency",
        f"{safe_divide('abs(amount_paid_usd - amount_received_usd)', 'amount_paid_usd')} as gap",
    )
    diff_quantiles = exact_quantiles(
        relative_diffs,
        "currency",
        "if(gap < 1e-9, 0, gap)",
        {"gap_p99": 0.99, "gap_max": 1.0},
    )
    return rates.join(diff_quantiles, "currency", "left").selectExpr(
        "currency",
        f"{safe_divide('usd_per_unit_p95 - usd_per_unit_p05', 'usd_per_unit')} as rate_spread",
        "coalesce(n_values, 0) as n_payments",
        "gap_p99",
        "gap_max",
    )
