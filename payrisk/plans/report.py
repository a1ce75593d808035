"""Render a run's evaluation report as Markdown."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from payrisk.functions.expressions import text
from payrisk.functions.frames import union
from payrisk.operators.attempts import UNCLASSIFIED
from payrisk.operators.reports import headline_metrics
from payrisk.plans.run import Run
from payrisk.sources.location import Location
from payrisk.sources.scratch import materialize


class _Section(NamedTuple):
    """A report section's title, sort order, and SQL expressions for row labels and metrics."""

    title: str
    order: str
    item: str
    tp: str = "tp"
    recall: str = "recall"


_SECTIONS = {
    "cutoff_curve": _Section("Cutoff curve", "cutoff desc", "string(cutoff)"),
    "flag_performance": _Section(
        "Flag performance",
        "level, precision desc nulls last, flag_name",
        "concat(level, ':', flag_name)",
    ),
    "typology_recall": _Section(
        "Typology recall",
        f"typology = {text(UNCLASSIFIED)}, typology",
        "typology",
        tp="n_accounts_alerted",
        recall="account_recall",
    ),
    "baseline_comparison": _Section(
        "Baselines", "alert_budget, ranker", "concat(alert_budget, ':', ranker)"
    ),
}


def write_metrics_report(run: Run, path: str) -> DataFrame:
    """Write the headline metrics and four evaluation tables to one Markdown file at ``path``.

    Overwrites any existing report. Returns each table row with its position and rendered line.
    The tables have one row per score, signal, typology or budget, regardless of payment volume.
    """
    tables = dict(zip(_SECTIONS, run.together(*_SECTIONS)))
    rendered_df = materialize(
        union(_render_section_rows(name, df) for name, df in tables.items()), "report"
    )
    headline = headline_metrics(
        *run.together("scores", "typology_participants"), run.settings
    )
    metrics = zip(
        headline.columns, headline.selectExpr(*_markdown_cell_exprs(headline)).first()
    )

    lines = [
        "# Evaluation report",
        *_render_table_header("Headline figures", ["figure", "value"]),
    ]
    lines += [f"| {name} | {value} |" for name, value in metrics]
    ordered_df = rendered_df.orderBy("section_no", "position").drop("section_no")
    rows = ordered_df.collect()
    for name, section in _SECTIONS.items():
        lines += _render_table_header(section.title, tables[name].columns)
        lines += [row.report_line for row in rows if row.section == name]
    Location(run.spark, path).write_text("\n".join(lines) + "\n")
    return ordered_df


def _render_section_rows(name: str, df: DataFrame) -> DataFrame:
    section = _SECTIONS[name]
    return df.selectExpr(
        f"{list(_SECTIONS).index(name)} as section_no",
        f"{text(name)} as section",
        f"row_number() over (order by {section.order}) as position",
        f"{section.item} as item",
        f"double({section.tp}) as tp",
        f"{section.recall} as recall",
        f"concat('| ', concat_ws(' | ', {', '.join(_markdown_cell_exprs(df))}), ' |') as report_line",
    )


def _markdown_cell_exprs(df: DataFrame) -> list[str]:
    """Return SQL expressions that format each column as a non-null Markdown cell."""
    formats = {
        "double": "if({0} is null, null, format_string('%.4f', {0}))",
        "boolean": "if({0}, '**yes**', '')",
    }
    exprs = (
        formats.get(dtype, "string({0})").format(column) for column, dtype in df.dtypes
    )
    return [f"coalesce({expr}, 'n/a')" for expr in exprs]


def _render_table_header(title: str, columns: list[str]) -> list[str]:
    return [
        "",
        f"## {title}",
        "",
        f"| {' | '.join(columns)} |",
        "|---" * len(columns) + "|",
    ]
