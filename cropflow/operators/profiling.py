"""Whole-table profiles: size, NULL counts and column means, each in one pass."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropflow.functions import col_of


def table_profile(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, ``column_count`` and ``column_names`` in table order.

    The count is a partial + final aggregate; the column facts come from the
    schema, so only row counts leave the executors.
    """
    names = [F.lit(n) for n in df.columns]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*names).cast("array<string>").alias("column_names"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One row with, per column, the number of rows where it is NULL.

    NaN and empty text are values and are not counted; a column without
    NULLs reports 0.
    """
    return df.agg(*[F.count_if(col_of(c).isNull()).cast("bigint").alias(c) for c in df.columns])


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the columns with a numeric type."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _value(df: DataFrame, name: str):
    """The column without NaN, so that NaN counts as a gap."""
    c = col_of(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def numeric_means(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``mean`` and ``non_null``.

    The mean ignores NULL and NaN and is NULL when the column has no values.
    All columns are aggregated in a single pass, then unpivoted.
    """
    names = list(cols) if cols is not None else numeric_columns(df)
    names = [n for n in names if n in df.columns]
    aggs = []
    for i, n in enumerate(names):
        v = _value(df, n)
        aggs += [F.avg(v).cast("double").alias(f"m{i}"), F.count(v).alias(f"c{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(n).alias("column_name"), F.col(f"m{i}").alias("mean"), F.col(f"c{i}").alias("non_null")) for i, n in enumerate(names)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.column_name", "r.mean", "r.non_null")


def column_means(df: DataFrame, cols: Iterable[str]) -> dict[str, float | None]:
    """Global mean of each column, ignoring NULL and NaN, fetched as one row."""
    names = [n for n in cols if n in df.columns]
    if not names:
        return {}
    row = df.agg(*[F.avg(_value(df, n)).alias(f"m{i}") for i, n in enumerate(names)]).first()
    return {n: row[f"m{i}"] for i, n in enumerate(names)}
