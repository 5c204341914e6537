"""Reference DuckDB SQL for the exact parts of the corpus queries, over views named after the tables."""

from importlib import resources


def read_sql_statement(name: str) -> str:
    """Read the SQL statement in ``sql/<name>.sql``."""
    return (
        resources.files(__package__)
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
    )
