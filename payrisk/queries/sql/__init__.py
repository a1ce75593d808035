"""DuckDB SQL reference implementations of the jobs, used to compute expected results in tests.

The queries favour readability over performance and are meant for small datasets. Each file
references raw tables or other queries by name, and settings as ``$name`` placeholders. A variant
prefix selects other settings: ``train__alerts`` is ``alerts`` computed with the ``train`` settings.
"""

from __future__ import annotations

import re
from dataclasses import asdict
from datetime import datetime
from importlib.resources import files
from string import Template

from payrisk.queries.builds import RETUNED_SETTINGS
from payrisk.settings import DEFAULTS, Settings

_SETTINGS_VARIANTS = {
    **DEFAULTS.periods(),
    "monitored": DEFAULTS.changed(window_start=DEFAULTS.test_start),
    "retuned": RETUNED_SETTINGS,
}
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(?:([a-z]+)__)?(\w+)")


def render_sql(name: str, settings: Settings = DEFAULTS) -> str:
    """Render the query ``name`` with all of its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql_file = files(__name__) / f"{cte_name}.sql"
        if cte_name in ctes or not sql_file.is_file():
            return
        body = Template(sql_file.read_text(encoding="utf-8")).substitute(
            _template_params(settings)
        )
        for variant, relation in _RELATION_PATTERN.findall(body):
            if variant:
                ctes[f"{variant}__{relation}"] = render_sql(
                    relation, _SETTINGS_VARIANTS[variant]
                )
            else:
                add_cte(relation)
        ctes[cte_name] = body

    add_cte(name)
    if name not in ctes:
        raise KeyError(f"no statement is called {name}")
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}\n"


def _template_params(settings: Settings) -> dict[str, object]:
    return {
        **asdict(settings),
        "window_start": settings.window_start or datetime.min,
        "window_end": settings.window_end or datetime.max,
        "weights": ", ".join(map(str, settings.weights.items())),
        "flags_by_weight": ", ".join(f"f_{signal}" for signal in settings.weights),
    }
