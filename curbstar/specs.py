"""Load the DuckDB reference queries that tests use to verify job output.

Each query is in the ``sql`` directory of its job's package. It reads the input tables by name and may use the
shared CTEs defined in ``sources/sql/csv_relations.sql`` and ``star/sql/ticket_relations.sql``.
"""

from importlib.resources import files


def read_sql_file(package: str, name: str) -> str:
    """Read ``sql/<name>.sql`` from the given package."""
    return (files(f"curbstar.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def with_shared_relations(query: str) -> str:
    """Prepend the shared CTEs to a query to make it self-contained."""
    shared_ctes = f"{read_sql_file('sources', 'csv_relations').strip()},\n{read_sql_file('star', 'ticket_relations')}"
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{query}\n)"


def load_spec_sql(package: str, name: str) -> str:
    """Load a package's reference query ``name`` with the shared CTEs included."""
    return with_shared_relations(read_sql_file(package, name))
