"""Render Markdown case files for investigators, processing all alerts in one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payrisk.functions.expressions import text
from payrisk.functions.frames import aggregate
from payrisk.operators.evidence import with_owner
from payrisk.settings import DEFAULTS, Settings

_GUIDANCE = {
    "structuring_band": "Ask what the amounts are for, and why they stop short of a report.",
    "structuring_24h": "Add the day's payments up and look for one invoice or deal of that size.",
    "pass_through": "Match what came in with what went out, and ask what the account added.",
    "high_velocity": "See whether the owner's line of business explains so many payments a day.",
    "round_amount": "Request the documents; goods and services seldom come to a round sum.",
    "cross_currency": "Find out whether the owner has dealings in the other currency.",
    "fan_out": "Establish who the new receivers are and how the owner came to know them.",
    "fan_in": "Establish what the new senders were paying for, and where their money came from.",
    "gather_scatter": "Compare the sum collected with the sum handed on, and who was on each side.",
    "cycle_2": "Look for trade in both directions that would account for money coming back.",
    "cycle_3": "Check the three accounts for a common owner, address or signatory.",
    "scatter_gather": "Review the route as one case, and ask why the source does not pay directly.",
}

_CASE_FILE_TEMPLATE = """# Case %s

- Alert: rank %d of %d
- Risk score: %d out of %d
- Bank: %s
- Entity: %s

## Signals raised

%s

## Activity

%s

## Flagged payments

%s

## Place in the network

%s

## Guidance

%s

## Disposition

- [ ] Escalate
- [ ] Clear
- [ ] Ask for more information

Analyst, date and reasons:
"""

_AMOUNT = "concat(format_number(amount_usd, 2), ' USD')"
_ITEM_LINE = (
    f"concat('- ', concat_ws('; ', string(event_ts), {_AMOUNT},"
    " concat('counterparty ', counterparty), detail))"
)


def render_case_files(
    evidence: DataFrame,
    accounts: DataFrame,
    n_alerts: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per account in ``evidence``, with a sanitized ``file_name`` and ``markdown``.

    The evidence table caps the items per account and type, which bounds every collected list.
    """
    max_items = settings.case_items_shown
    alert_columns = ("account_key", "risk_rank", "risk_score")
    line_expr = f"""case evidence_class
        when 'score' then concat('- ', evidence_type, ': ', detail)
        when 'profile' then concat('- ', detail, '\\n- moved in all: ', {_AMOUNT})
        else {_ITEM_LINE} end"""
    by_type = aggregate(
        evidence.repartition("account_key"),
        [*alert_columns, "evidence_class", "evidence_type"],
        f"array_join(slice(sort_array(collect_list(struct(event_ts, {line_expr} as line))).line,"
        f" 1, {max_items}), '\\n') as lines",
        "count_if(evidence_class in ('transaction', 'network')) as n_items",
    ).selectExpr("*", f"greatest(n_items - {max_items}, 0) as n_more")

    listing_expr = r"format_string('### %s\n\n%s\n\nItems not shown: %d', evidence_type, lines, n_more)"
    guidance_entries = ", ".join(
        f"'{signal}', {text(message)}" for signal, message in _GUIDANCE.items()
    )
    guidance_expr = (
        f"concat('- ', evidence_type, ': ', map({guidance_entries})[evidence_type])"
    )
    cases = aggregate(
        by_type,
        alert_columns,
        "sum(n_items - n_more) as n_items_shown",
        "sum(n_more) as n_items_more",
        f"{_section_expr('score', 'lines')} as signals",
        f"{_section_expr('profile', 'lines')} as activity",
        f"{_section_expr('transaction', listing_expr, gap=2)} as payments",
        f"{_section_expr('network', listing_expr, gap=2)} as network",
        f"{_section_expr('score', guidance_expr)} as guidance",
    )
    return with_owner(cases, accounts).selectExpr(
        "account_key",
        "concat('case_', regexp_replace(account_key, '[^A-Za-z0-9_.-]', '_'), '.md') as file_name",
        "risk_rank",
        f"bigint({n_alerts}) as n_alerts",
        "risk_score",
        "bank_name",
        "entity_name",
        "n_items_shown",
        "n_items_more",
        f"format_string({text(_CASE_FILE_TEMPLATE)}, account_key, risk_rank, {n_alerts}, risk_score,"
        f" {settings.max_score}, bank_name, entity_name, signals, activity, payments, network,"
        " guidance) as markdown",
    )


def _section_expr(evidence_class: str, block_expr: str, gap: int = 1) -> str:
    """Build SQL that concatenates an evidence class's blocks by type, ``gap`` newlines apart."""
    block_struct = f"struct(evidence_type, {block_expr} as block)"
    entry = f"if(evidence_class = '{evidence_class}', {block_struct}, null)"
    joined = (
        f"array_join(sort_array(collect_list({entry})).block, repeat('\\n', {gap}))"
    )
    return f"coalesce(nullif({joined}, ''), 'None.')"
