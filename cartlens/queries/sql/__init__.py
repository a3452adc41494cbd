"""Reference DuckDB SQL that defines the expected query results, over views named after the exports.

The statements share no code with the library and prioritize verifiable correctness over performance.
A ``${name}`` placeholder expands to the statement in ``name.sql`` as a subquery.
"""

from importlib.resources import files
from string import Template


def list_statement_names() -> list[str]:
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def expand_placeholders(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )


def load_statement(name: str) -> str:
    """Load the statement in ``name.sql`` and expand its placeholders."""
    return expand_placeholders(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
