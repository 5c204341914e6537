"""Expected query results, defined in DuckDB SQL over views named after the input tables.

``sql/<query>.sql`` defines the full result of an exact query. ``sql/ground_truth`` defines the
exact values used to evaluate estimates and model predictions.
"""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_SHARED_SQL_NAME = "shared_definitions"


def list_specified_queries() -> list[str]:
    """Return the names of the queries whose full result is specified in SQL."""
    names = (
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )
    return sorted(name for name in names if name != _SHARED_SQL_NAME)


def load_statement(name: str) -> str:
    """Load the named SQL file as one executable statement, prefixed with the shared definitions."""
    return f"{_read_sql_file(_SHARED_SQL_NAME)}SELECT * FROM (\n{_read_sql_file(name)})"


def _read_sql_file(name: str) -> str:
    return _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
