"""What the queries return, stated in DuckDB SQL over views named like the dataset's tables.

The statements in ``sql`` are written for clarity, not speed, and share no code with the queries.
"""

from importlib.resources import files

_SQL_DIR = files("chatmood.plans") / "sql"
_SHARED_RELATIONS_NAME = "shared_relations"


def list_defined_queries() -> list[str]:
    """The names of the queries that have a definition."""
    return sorted(
        {entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir()}
        - {_SHARED_RELATIONS_NAME}
    )


def load_query_sql(query: str) -> str:
    """The complete statement for a query."""
    return with_shared_relations(_read(query))


def with_shared_relations(select: str, lines: str = "chat_lines") -> str:
    """Let a statement use ``messages``, ``scored`` and the other shared relations, derived from ``lines``."""
    return f"WITH lines AS (FROM {lines}),\n{_read(_SHARED_RELATIONS_NAME)}\nSELECT * FROM (\n{select}\n)"


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
