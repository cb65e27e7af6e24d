"""The feed layouts as DuckDB SQL, for reference queries that check the Spark plans.

:func:`with_feeds` renders common table expressions that split, type and
validate line tables exactly as :mod:`feedlens.sources.feeds` does, but with
DuckDB's own list functions, so a reference query and a Spark plan share no
code beyond the layout definitions.  For a layout bound to alias ``a`` there
are three relations: ``a_tagged`` (every line, typed fields and
``is_valid``), ``a`` (valid lines only) and, for dimension layouts,
``a_latest`` (the latest valid line per id).
"""

from __future__ import annotations

from feedlens.sources.layouts import Layout

SQL_INTEGER = "[+-]?[0-9]+"
SQL_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def fields_sql(line: str, sep: str) -> str:
    """DuckDB expression for the field list of ``line`` (trailing empty fields dropped)."""
    quoted = sep.replace("'", "''")
    parts = f"string_split({line}, '{quoted}')"
    last = f"coalesce(list_max(list_transform({parts}, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0)"
    return f"CASE WHEN {line} = '' THEN [''] ELSE list_slice({parts}, 1, {last}) END"


def feed_ctes(alias: str, layout: Layout, latest_key: bool = False) -> str:
    cols = []
    for i, name in enumerate(layout.fields, 1):
        if name in layout.ints:
            cols.append(f"CASE WHEN regexp_full_match(f[{i}], '{SQL_INTEGER}') THEN TRY_CAST(f[{i}] AS INTEGER) END AS {name}")
        elif name in layout.numbers:
            cols.append(f"CASE WHEN regexp_full_match(f[{i}], '{SQL_NUMBER}') THEN TRY_CAST(f[{i}] AS DOUBLE) END AS {name}")
        else:
            cols.append(f"f[{i}] AS {name}")
    count = f"len(f) = {layout.n_fields}" if layout.exact else f"len(f) >= {layout.n_fields}"
    checks = " AND ".join([count, *[f"{n} IS NOT NULL" for n in (*layout.ints, *layout.numbers)]])
    names = ", ".join(layout.fields)
    text = (
        f"{alias}_typed AS (SELECT line_id, line, f, {', '.join(cols)} "
        f"FROM (SELECT line_id, line, {fields_sql('line', layout.sep)} AS f FROM {layout.table})),\n"
        f"{alias}_tagged AS (SELECT *, coalesce({checks}, false) AS is_valid FROM {alias}_typed),\n"
        f"{alias} AS (SELECT line_id, line, {names} FROM {alias}_tagged WHERE is_valid)"
    )
    if latest_key:
        key = layout.fields[0]
        rest = ", ".join(f"arg_max({c}, line_id) AS {c}" for c in (*layout.fields[1:], "line_id"))
        text += f",\n{alias}_latest AS (SELECT {key}, {rest} FROM {alias} GROUP BY {key})"
    return text


def with_feeds(**aliases: Layout) -> str:
    """``WITH`` clause binding each alias to a parsed feed (dimension layouts also get ``alias_latest``)."""
    parts = [feed_ctes(alias, layout, latest_key=True) for alias, layout in aliases.items()]
    return "WITH " + ",\n".join(parts) + "\n"


def tokens_sql(line: str) -> str:
    """DuckDB expression for the space-separated tokens of a prose line."""
    return fields_sql(line, " ")
