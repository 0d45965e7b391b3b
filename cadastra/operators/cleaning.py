"""DataFrame-level cleaning operators shared by the transaction and housing jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadastra.functions import null_tokens, to_number


def quoted(name: str) -> Column:
    """Column by exact name, safe for names holding dots, spaces or accents."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the named columns, in that order, as text.

    Columns are chosen by header name, never by position; a missing name
    fails at analysis time, which is the guarded "load failed" case of a job.
    """
    return df.select(*[quoted(c).cast("string").alias(c) for c in columns])


def normalize_nulls(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace missing-value tokens with null in the given text columns (default: all text columns)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    targets = set(columns)
    return df.select(*[
        null_tokens(f.name).alias(f.name) if f.name in targets else quoted(f.name)
        for f in df.schema.fields
    ])


def numeric_key_columns(column: str) -> tuple[str, str]:
    """Names of the two key parts of a column compared by numeric value."""
    return f"__num_{column}", f"__txt_{column}"


def with_copy_keys(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Add the key parts under which two rows are copies.

    A numeric column compares by its value when it is a number ('500000'
    equals '500000.0', ' 1' equals '1') and as text otherwise; the two parts
    are the value and the left-over text, so a number never meets a text.
    """
    extra = {}
    for c in numeric_columns:
        num, txt = numeric_key_columns(c)
        extra[num] = to_number(c) + F.lit(0.0)  # -0.0 becomes 0.0, which streams would tell apart
        extra[txt] = F.when(to_number(c).isNull(), quoted(c))
    return df.withColumns(extra)


def copy_key_names(columns: Sequence[str], numeric_columns: Sequence[str]) -> list[str]:
    """Key column names for ``with_copy_keys``: plain columns, then two parts per numeric column."""
    numeric = set(numeric_columns)
    keys: list[str] = []
    for c in columns:
        keys.extend(numeric_key_columns(c) if c in numeric else [c])
    return keys


def collapse_copies(
    df: DataFrame,
    columns: Sequence[str],
    numeric_columns: Sequence[str],
    count_column: str | None = "n_copies",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per class of copies over ``columns``, numbers compared by value.

    The result holds the plain key columns, the two key parts of each numeric
    column, the smallest value of every column in ``keep`` (so that the
    text kept for a class is the same on every run) and, when asked, the
    number of copies.  It is a hash aggregate with a map-side partial step,
    so a row repeated a billion times is collapsed before the shuffle.
    """
    keyed = with_copy_keys(df, numeric_columns)
    keys = copy_key_names(columns, numeric_columns)
    aggs = [F.min(quoted(c)).alias(c) for c in keep]
    if count_column:
        aggs.append(F.count(F.lit(1)).alias(count_column))
    if not aggs:
        return keyed.select(*[quoted(k) for k in keys]).distinct()
    return keyed.groupBy(*[quoted(k) for k in keys]).agg(*aggs)


def numeric_value(column: str) -> Column:
    """The numeric key part of a collapsed numeric column."""
    return F.col(numeric_key_columns(column)[0])


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (a null year is a group of its own).

    The join keys of ``right`` are dropped from the result.
    """
    r = right.select(*[quoted(c).alias(f"__r_{c}") if c in keys else quoted(c) for c in right.columns])
    cond = None
    for k in keys:
        term = quoted(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    out = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        out = out.withColumns({k: F.coalesce(quoted(k), F.col(f"__r_{k}")) for k in keys})
    return out.drop(*[f"__r_{k}" for k in keys])
