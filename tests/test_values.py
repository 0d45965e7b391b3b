"""Value rules: missing-value tokens, the number rule, dates, district codes and unit prices."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cadastra.functions import (
    NULL_TOKENS,
    NUMBER_PATTERN,
    district_code,
    integral_value,
    is_finite,
    iso_date,
    null_tokens,
    to_integral,
    to_number,
    unit_price,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_every_token_becomes_null_and_nothing_else(spark):
    others = [" N/A", "n.c.", "NaN ", "0", "Vente", "none"]
    out = one_column(spark, list(NULL_TOKENS) + others).select(null_tokens("v").alias("v")).collect()
    assert [r.v for r in out] == [None] * len(NULL_TOKENS) + others


@pytest.mark.parametrize("text, value", [
    ("500000", 500000.0), ("500000.0", 500000.0), (" 1", 1.0), ("1.", 1.0), (".5", 0.5), ("1e3", 1000.0),
    ("-2E-2", -0.02), ("+7 ", 7.0), ("inf", math.inf), ("-Infinity", -math.inf),
    ("12d", None), ("0x1p3", None), ("1_000", None), ("325000,00", None), ("n.c.", None), ("nan", None), ("", None),
])
def test_number_rule(spark, text, value):
    got = one_column(spark, [text]).select(to_number("v").alias("x")).first().x
    assert got == value


def test_integral_values(spark):
    texts = ["5.0", " 7 ", "1.5", "12e", "21", "-8", None, "1e20"]
    got = [r.x for r in one_column(spark, texts).select(to_integral("v").alias("x")).collect()]
    assert got == [5, 7, None, None, 21, -8, None, None]
    big = one_column(spark, ["1e12"]).select(to_integral("v", "bigint").alias("x")).first().x
    assert big == 10 ** 12


def test_iso_dates(spark):
    import datetime as dt
    texts = ["2021-03-04", "2022-02-30", "15/03/2021", "2022-2-3", "inconnue", "2024-02-29", " 2021-03-04", None]
    got = [r.d for r in one_column(spark, texts).select(iso_date("v").alias("d")).collect()]
    assert got == [dt.date(2021, 3, 4), None, None, None, None, dt.date(2024, 2, 29), None, None]


def test_district_code_reads_suffix_without_range_check(spark):
    got = [r.a for r in one_column(spark, ["75101", "75120", "75056"]).select(district_code("v").alias("a")).collect()]
    assert got == [1, 20, 56]


@pytest.mark.parametrize("code", [None, "751XX", "5"])
def test_district_code_fails_on_unreadable_suffix(spark, code):
    with pytest.raises(PySparkException):
        one_column(spark, [code]).select(district_code("v").alias("a")).collect()


def test_unit_price_zero_area(spark):
    rows = [(500000.0, 50.0), (100000.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (math.inf, math.inf), (1.0, 100.0)]
    df = spark.createDataFrame(rows, "p double, a double").select(unit_price("p", "a").alias("q"))
    got = [r.q for r in df.collect()]
    assert got == [10000.0, math.inf, -math.inf, None, None, 0.01]


def test_is_finite_and_integral_value(spark):
    df = spark.createDataFrame([(1.0,), (math.inf,), (None,), (2.5,)], "x double")
    got = df.select(is_finite("x").alias("f"), integral_value(F.col("x")).alias("i")).collect()
    assert [(r.f, r.i) for r in got] == [(True, 1), (False, None), (False, None), (True, None)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eEinfINFtyd x", min_size=0, max_size=8), min_size=20, max_size=60))
def test_number_rule_matches_a_python_reading(spark, texts):
    import re

    def python_number(text):
        if not re.fullmatch(NUMBER_PATTERN.replace("(?i)", ""), text, flags=re.IGNORECASE | re.ASCII):
            return None
        return float(text.strip(" "))

    got = [r.x for r in one_column(spark, texts).select(to_number("v").alias("x")).collect()]
    assert got == [python_number(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1890, 2110), st.integers(0, 13), st.integers(0, 32)), min_size=30, max_size=80))
def test_iso_dates_match_the_calendar(spark, parts):
    import datetime as dt

    def python_date(y, m, d):
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None

    texts = [f"{y:04d}-{m:02d}-{d:02d}" for y, m, d in parts]
    got = [r.d for r in one_column(spark, texts).select(iso_date("v").alias("d")).collect()]
    assert got == [python_date(*p) for p in parts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0.0, -0.0, 1.0, -3.5, 250000.0, math.inf, -math.inf]),
                          st.sampled_from([0.0, 2.0, 45.5, -1.0, math.inf])), min_size=10, max_size=40))
def test_unit_price_matches_python(spark, pairs):
    def python_ratio(p, a):
        if a == 0:
            return math.inf if p > 0 else (-math.inf if p < 0 else None)
        q = p / a
        return None if math.isnan(q) else q

    df = spark.createDataFrame(pairs, "p double, a double").select(unit_price("p", "a").alias("q"))
    assert [r.q for r in df.collect()] == [python_ratio(p, a) for p, a in pairs]
