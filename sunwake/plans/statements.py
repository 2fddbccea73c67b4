"""Reference DuckDB SQL statements for the queries, over views named after the dataset's tables.

The statements favour readability over scalability; the tests compare each query's result with its statement's.
A ``${name}`` placeholder expands to the text of the statement with that name.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    return expand_sql_file(_SQL_FILES[name])


def expand_sql_file(path: Path) -> str:
    """Read a SQL file and recursively expand its ``${name}`` placeholders."""
    template = Template(path.read_text(encoding="utf-8"))
    return template.safe_substitute(
        {name: load_statement(name) for name in template.get_identifiers()}
    )
