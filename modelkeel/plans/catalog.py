"""Discovery of named queries and their reference SQL."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (\w+)$", re.MULTILINE)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in subpackage order."""
    queries = {}
    for module_path in sorted(_PLANS_DIR.glob("*/queries.py")):
        module = importlib.import_module(
            f"{__package__}.{module_path.parent.name}.queries"
        )
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                queries[name] = member
    return queries


def load_reference_sql(query: Query) -> str | None:
    """Load a query's DuckDB SQL from the adjacent ``<name>.sql`` file, or return None if absent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_shared_sql(path.read_text(encoding="utf-8")) if path.exists() else None


def with_shared_sql(sql: str) -> str:
    """Prepend ``shared_sql/name.sql`` as a CTE for each ``-- uses: name`` directive in ``sql``."""
    ctes = [
        f"{name} AS (\n{(_PLANS_DIR / 'shared_sql' / f'{name}.sql').read_text(encoding='utf-8')})"
        for name in _USES_PATTERN.findall(sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql
