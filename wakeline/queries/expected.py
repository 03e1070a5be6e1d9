"""Build the DuckDB SQL for a query's expected result from its SQL file and the shared views.

The dataset's tables must be registered as views with the same names.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).with_name("views")
_TYPED_MACRO_PATTERN = re.compile(r"TYPED\((\w+)\)")


def get_sql_path(query: Callable) -> Path:
    """Return the path of ``<query name>.sql`` next to the query's module; it may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def load_expected_sql(query: Callable) -> str:
    return with_views(get_sql_path(query).read_text(encoding="utf-8"))


def with_views(select_sql: str) -> str:
    """Return ``select_sql`` as a self-contained statement, with the shared views it uses as CTEs.

    The ``TYPED(name)`` macro expands to ``typed_rows.sql`` applied to the named relation.
    """
    views = {
        path.stem: path.read_text(encoding="utf-8") for path in _VIEWS_DIR.glob("*.sql")
    }
    typed_rows_sql = views.pop("typed_rows")
    required_views: dict[str, str] = {}

    def expand(sql: str) -> str:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in views and name not in required_views:
                required_views[name] = expand(views[name])
        return _TYPED_MACRO_PATTERN.sub(
            lambda match: f"(WITH raw_rows AS (FROM {match[1]})\n{typed_rows_sql})", sql
        )

    expanded_sql = expand(select_sql)
    ctes = [
        f"{name} AS (\n{sql}\n)"
        for name, sql in {**required_views, "expected_rows": expanded_sql}.items()
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM expected_rows"
