"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark results.

Each package keeps its statements in ``sql/``. They favor readability over performance and share
no logic with the Python code. A statement may read the source tables, reference any other
statement by its file name, and call ``name_key(column)``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_NAME_KEY_CALL_PATTERN = re.compile(r"\bname_key\(([\w.]+)\)")
_NAME_KEY_SQL = (
    r"upper(trim(replace(replace(replace(translate(lower(strip_accents(coalesce(\1, ''))), "
    r"'øłđı', 'oldi'), 'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), ' '))"
)


def has_reference_sql(name: str) -> bool:
    """Return whether the query has a reference SQL implementation."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the query's reference SQL as a statement that depends only on the source tables."""
    return inline_dependencies(_read_sql(name))


def inline_dependencies(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as CTEs and expand ``name_key`` calls."""
    ctes: dict[str, str] = {}

    def collect_ctes(query_sql: str) -> None:
        for name in _RELATION_PATTERN.findall(query_sql):
            if name in _SQL_FILES and name not in ctes:
                collect_ctes(_read_sql(name))
                ctes[name] = f"{name} AS (\n{_read_sql(name)})"

    collect_ctes(sql)
    if ctes:
        sql = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql})"
    return _NAME_KEY_CALL_PATTERN.sub(_NAME_KEY_SQL, sql)


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
