"""Independent DuckDB SQL reference queries that compute each query's expected result from the input tables.

Each file contains one ``SELECT``, which can reference any other file by name as a table and use the ``SHORTHANDS``.
"""

import re
from pathlib import Path

# SQL macros. Each takes a JSON expression containing no parentheses and returns null if it is invalid for that type.
SHORTHANDS = {
    "as_amount": "CASE WHEN as_number(?) BETWEEN 0 AND 999999999999.99 THEN as_number(?) END",
    "as_count": "CASE WHEN as_whole(?) BETWEEN 0 AND 2147483647 THEN as_whole(?)::INT END",
    "as_rating": "CASE WHEN as_whole(?) BETWEEN 0 AND 32767 THEN as_whole(?)::SMALLINT END",
    "as_number": """CASE WHEN regexp_full_match((?) ->> '$', ' *[+-]{0,1}[0-9]+([.][0-9]+){0,1} *')
        OR json_type(?) = 'DOUBLE' THEN try_cast((?) ->> '$' AS DECIMAL(28, 6)) END""",
    "as_whole": """CASE WHEN regexp_full_match((?) ->> '$', ' *[+-]{0,1}[0-9]+ *')
        THEN try_cast((?) ->> '$' AS HUGEINT) END""",
    "as_time": """CASE WHEN regexp_full_match((?) ->> '$',
        '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6}){0,1}')
        THEN try_cast((?) ->> '$' AS TIMESTAMP) END""",
}

_SQL_DIR = Path(__file__).parent
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> set[str]:
    """Return the names of all SQL statements."""
    return {path.stem for path in _SQL_DIR.glob("*.sql")}


def expected_sql(name: str) -> str:
    """Return executable SQL for the named statement."""
    return with_dependencies(f"SELECT * FROM {name}")


def with_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as common table expressions."""
    known_names, ctes = names(), {}

    def collect_ctes(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in known_names and name not in ctes:
                body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
                collect_ctes(body)
                ctes[name] = f"{name} AS MATERIALIZED (\n{body})"

    collect_ctes(statement)
    return _expand_shorthands(
        f"WITH {',\n'.join(ctes.values())}\n{statement}" if ctes else statement
    )


def _expand_shorthands(statement: str) -> str:
    for name, template in SHORTHANDS.items():
        statement = re.sub(
            rf"\b{name}\(([^()]*)\)",
            "(" + template.replace("?", r"\1") + ")",
            statement,
        )
    return statement
