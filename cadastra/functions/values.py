"""Column expressions that read raw bronze text into typed values.

Every function here maps ``Column -> Column`` and stays inside Spark's
built-in expression set, so it runs in whole-stage generated code and never
leaves the JVM.  Unusable text becomes SQL ``NULL`` (never a floating-point
NaN), except where a rule says the row must fail loudly (``district_code``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value missing-value tokens of the usual CSV readers (the pandas
# defaults): an exact, case-sensitive, untrimmed match turns a field to null.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A number: optional sign, digits with an optional fraction or a bare
# fraction, an optional exponent, or inf/infinity; case-insensitive,
# surrounding white space allowed.
NUMBER_PATTERN = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)\s*$"

# A calendar date written year-month-day with zero-padded fields.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TOKEN_SET_SQL = "(" + ", ".join(_sql_text(t) for t in NULL_TOKENS) + ")"


def null_tokens(c: Column | str) -> Column:
    """Text with the missing-value tokens replaced by null; other text unchanged.

    Given a column name, the rule is built as one SQL expression, which is
    much cheaper to construct than one literal per token.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {name} IN {_TOKEN_SET_SQL} THEN CAST(NULL AS STRING) ELSE {name} END")
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_number(c: Column | str) -> Column:
    """True when the text is a number under ``NUMBER_PATTERN``; null for null."""
    return _col(c).rlike(NUMBER_PATTERN)


def to_number(c: Column | str) -> Column:
    """Lenient numeric value of a text: a double, or null when not a number.

    The pattern guard matters: Spark's own cast also accepts ``12d`` and
    hexadecimal floats, which are not numbers here.  Given a column name,
    the rule is built as one SQL expression.
    """
    if isinstance(c, str):
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(f"CASE WHEN {name} RLIKE {_sql_text(NUMBER_PATTERN)} THEN TRY_CAST({name} AS DOUBLE) END")
    return F.when(is_number(c), c.try_cast("double"))


def integral_value(x: Column, kind: str = "int") -> Column:
    """A number as an integer when it has no fractional part; null for fractions or overflow."""
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.when(finite & (x == F.floor(x)), x.try_cast(kind))


def to_integral(c: Column | str, kind: str = "int") -> Column:
    """Integral numeric value of a text (``5.0`` gives 5), null for fractions, junk or overflow."""
    return integral_value(to_number(c), kind)


def iso_date(c: Column | str) -> Column:
    """Date of a valid ``YYYY-MM-DD`` text; impossible days and other layouts give null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def district_code(c: Column | str) -> Column:
    """Paris district from the last two characters of a commune code (``75101`` gives 1).

    There is no range check (``75056`` gives 56).  A null code or a suffix
    that is not two digits raises, so that a cleaning job over such a row
    fails instead of writing a silently wrong table.
    """
    suffix = F.right(_col(c), F.lit(2))
    return F.when(suffix.rlike(r"^[0-9]{2}$"), suffix.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("commune code without a two-digit district suffix: "),
                               F.coalesce(_col(c), F.lit("NULL"))))
    ).cast("int")


def district_suffix_or_null(c: Column | str) -> Column:
    """Like ``district_code`` but null instead of an error for an unreadable suffix."""
    suffix = F.right(_col(c), F.lit(2))
    return F.when(suffix.rlike(r"^[0-9]{2}$"), suffix.cast("int"))


def unit_price(price: Column | str, area: Column | str) -> Column:
    """Price divided by area.

    A zero area gives plus or minus infinity by the sign of the price, and
    0/0 (like any NaN outcome) gives null.
    """
    p, a = _col(price), _col(area)
    inf = F.lit(float("inf"))
    by_zero = F.when(p > 0, inf).when(p < 0, -inf)
    q = F.when(a == 0, by_zero).otherwise(p / a)
    return F.nanvl(q, F.lit(None).cast("double"))


def is_finite(c: Column | str) -> Column:
    """True for a non-null value other than NaN and plus or minus infinity."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def release_of(source_file: Column | str) -> Column:
    """Release of a landed file path: its second segment (``dvf/2024-04/75.csv.gz``)."""
    return F.try_element_at(F.split(_col(source_file), "/"), F.lit(2))


def department_of(source_file: Column | str) -> Column:
    """Department of a landed file path: its last segment without ``.csv.gz``."""
    last = F.try_element_at(F.split(_col(source_file), "/"), F.lit(-1))
    return F.regexp_replace(last, r"\.csv\.gz$", "")
