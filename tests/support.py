"""Helpers for comparing Spark results with plain SQL and with expected rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["mutations", "logements_finances", "recensement_logement", "source_manifest", "permis_construire"]


def duck(area: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the bronze tables of ``area`` (files or folders of parts) as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(area, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def canon(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}") if math.isfinite(value) else value
    return value


def bag(rows) -> Counter:
    return Counter(repr(tuple(canon(v) for v in row)) for row in rows)


def assert_same_bag(df, expected_rows) -> None:
    got, want = bag(df.collect()), bag(expected_rows)
    assert got == want, f"only in result: {list((got - want).items())[:5]}; only expected: {list((want - got).items())[:5]}"


def assert_matches_sql(df, con, sql: str) -> None:
    assert_same_bag(df, con.sql(sql).fetchall())
