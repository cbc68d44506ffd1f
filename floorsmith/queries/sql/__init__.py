"""Reference SQL for the queries (DuckDB dialect), run against views named after the tables.

The statements operate on row-level data and share no code with the Spark jobs, which makes them
an independent check. Each is appended to the CTEs defined in ``shared_tables.sql``.
"""

from importlib.resources import files

_SHARED_CTES_FILE = "shared_tables"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    file_names = [
        path.name for path in files(__name__).iterdir() if path.name.endswith(".sql")
    ]
    return sorted(
        {file_name.removesuffix(".sql") for file_name in file_names}
        - {_SHARED_CTES_FILE}
    )


def with_shared_ctes(select_sql: str) -> str:
    """Wrap a ``SELECT`` in a complete statement that defines the shared CTEs."""
    return f"{_read_sql_file(_SHARED_CTES_FILE)}SELECT * FROM (\n{select_sql}\n)"


def load_statement(name: str) -> str:
    """Load the SQL statement for a query, including the shared CTEs."""
    return with_shared_ctes(_read_sql_file(name))
