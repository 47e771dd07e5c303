"""Reference implementations of the query plans in DuckDB SQL over the landing tables.

The statements are not designed to scale. They are independent implementations that the tests
compare the Spark jobs against. In a statement, ``$name`` refers to the result of ``name.sql``.
"""

import re
from importlib import resources

_FOLDER = resources.files(__name__)


def list_statement_names() -> list[str]:
    """Return the names of all statements, including those used only as subqueries."""
    filenames = (file.name for file in _FOLDER.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def expand_subqueries(sql: str) -> str:
    """Replace each ``$name`` placeholder in ``sql`` with the named statement as a subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{statement(match[1])})", sql)


def statement(name: str) -> str:
    """Load the named SQL statement with all placeholders expanded."""
    return expand_subqueries(
        _FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
