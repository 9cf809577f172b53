"""Reference DuckDB SQL for validating query results against a second engine.

Each statement is named after its query, is stored in the adjacent ``sql`` folder, and reads the raw tables as
views. The statements favour obvious correctness over performance. A statement can select from another by name,
and can apply the macros below to a bare column name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

# SQL macros, with $ as the argument placeholder. They expand in order, so each can use only those defined after it.
MACROS = {
    "parse_date": r"""
        CASE WHEN $ LIKE '%0000%' THEN NULL
             WHEN regexp_full_match(trim_white($), '\d{4}(-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?)?|/\d\d?/\d\d?)')
             THEN try_strptime(trim_white($), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d'])::DATE
             WHEN regexp_full_match(trim_white($), '(?i)(\d\d?(/\d\d?/|-\d\d?-|-[a-z]{3}-)|[a-z]+ \d\d?, )\d{4}')
             THEN try_strptime(trim_white($), ['%m/%d/%Y', '%d-%b-%Y', '%B %d, %Y', '%b %d, %Y', '%m-%d-%Y'])::DATE
        END""",
    "parse_int": "CASE WHEN parse_double($) = floor(parse_double($)) THEN try_cast(parse_double($) AS INTEGER) END",
    "parse_double": r"""
        CASE WHEN regexp_full_match(trim_white($), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(trim_white($) AS DOUBLE)) THEN try_cast(trim_white($) AS DOUBLE) END""",
    "standard_label": r"""
        nullif(array_to_string(list_transform(
            regexp_extract_all(trim_white($), '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
            lambda run: upper(run[1]) || lower(run[2:])), ''), 'Nan')""",
    "sentinel_to_null": "CASE WHEN lower(trim_white($)) NOT IN ('nan', 'nat', 'none', '') THEN $ END",
    "two_decimals": "round_even(round($ * 100, 6), 0) / 100",
    "month_of": "CAST(date_trunc('month', $) AS DATE)",
    "trim_white": r"regexp_replace($, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z', '', 'g')",
}


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build self-contained SQL for the named query, with dependencies as CTEs and macros expanded."""
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{_load_sql_files()[table]})"
        for table in _resolve_dependencies(name)
    )
    sql = f"WITH {ctes}\nSELECT * FROM {name}"
    for macro, body in MACROS.items():
        sql = re.sub(
            rf"\b{macro}\(([\w.]+)\)",
            lambda match: f"({body.strip().replace('$', match[1])})",
            sql,
        )
    return sql


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by its own name."""
    dependencies = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if has_statement(table)
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    table
                    for dependency in dependencies
                    for table in _resolve_dependencies(dependency)
                ),
                name,
            ]
        )
    )


@cache
def _load_sql_files() -> dict[str, str]:
    folders = [package / "sql" for package in resources.files(__package__).iterdir()]
    sql_files = [
        file for folder in folders if folder.is_dir() for file in folder.iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
