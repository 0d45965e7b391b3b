"""Text fragments used to state the jobs' results in plain SQL.

Each such statement gives a job's result in plain SQL (DuckDB dialect)
over the bronze tables registered as views under their table names; the
tests compare the Spark jobs with it.  These helpers spell the value rules
(missing-value tokens, the number rule, year-month-day dates) once.
"""

from __future__ import annotations

from cadastra.functions.values import ISO_DATE_PATTERN, NULL_TOKENS, NUMBER_PATTERN


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


TOKEN_LIST = ", ".join(_quote(t) for t in NULL_TOKENS)


def tok(x: str) -> str:
    """Text with missing-value tokens made null."""
    return f"(CASE WHEN {x} IN ({TOKEN_LIST}) THEN NULL ELSE {x} END)"


def num(x: str) -> str:
    """Numeric value of a text under the number rule, else null."""
    trimmed = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({x}, {_quote(NUMBER_PATTERN)}) THEN TRY_CAST({trimmed} AS DOUBLE) END)"


def integral(x: str, kind: str = "INTEGER") -> str:
    """Integral value of a number expression, else null."""
    return f"(CASE WHEN isfinite({x}) AND {x} = floor({x}) THEN TRY_CAST({x} AS {kind}) END)"


def iso_date(x: str) -> str:
    """Date of a valid year-month-day text, else null."""
    return f"(CASE WHEN regexp_matches({x}, {_quote(ISO_DATE_PATTERN)}) THEN TRY_CAST({x} AS DATE) END)"


def unit_price(price: str, area: str) -> str:
    """Price over area: infinities for a zero area, null for 0/0."""
    return (f"(CASE WHEN {area} = 0 THEN (CASE WHEN {price} > 0 THEN 'inf'::DOUBLE "
            f"WHEN {price} < 0 THEN '-inf'::DOUBLE END) "
            f"WHEN isnan({price} / {area}) THEN NULL ELSE {price} / {area} END)")


def finite(x: str) -> str:
    return f"({x} IS NOT NULL AND isfinite({x}))"


def quantile_from(rows_sql: str, group_cols: list[str], value: str, positions: dict[str, tuple[int, int]]) -> str:
    """One row per group of ``rows_sql``: n and the value at position ceil(a*n/b) for each (a, b).

    Groups compare null-safely (``GROUP BY`` and ``PARTITION BY`` treat nulls as equal).
    """
    part = ", ".join(group_cols)
    pos_cols = ",\n       ".join(
        f"max(CASE WHEN rn = (n * {a} + {b - 1}) // {b} THEN {value} END) AS {name}"
        for name, (a, b) in positions.items()
    )
    return f"""(SELECT {part}, max(n) AS n,
       {pos_cols}
FROM (SELECT {part}, {value},
             row_number() OVER (PARTITION BY {part} ORDER BY {value}) AS rn,
             count(*) OVER (PARTITION BY {part}) AS n
      FROM ({rows_sql}) q WHERE {finite(value)}) r
GROUP BY {part})"""
