"""Mean imputation of numeric columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropflow.functions import col_of
from cropflow.operators.profiling import column_means, numeric_columns


def impute_mean(
    df: DataFrame, cols: Iterable[str] | None = None, fillable: Callable[[str], Column] | None = None
) -> DataFrame:
    """Fill NULL (and NaN in floating columns) with the column's global mean.

    The means ignore NULL and NaN and come from the unfilled input, all in one
    aggregate whose single row is brought back as literals -- the plan that
    follows is a plain projection. The fill keeps each column's type: an
    integer column gets the mean truncated toward zero (36.83 gives 36,
    -1.9 gives -1); a decimal column gets it rounded to its scale. A column
    without any value is left as it is. Non-numeric columns are never filled.
    ``fillable`` gives, per column name, the condition under which a row's gap
    is filled; other gaps stay.
    """
    names = list(cols) if cols is not None else numeric_columns(df)
    numeric = set(numeric_columns(df))
    names = [n for n in names if n in numeric]
    means = column_means(df, names)
    fills = {}
    for name in names:
        mean = means.get(name)
        if mean is None:
            continue
        dtype = df.schema[name].dataType
        c = col_of(name)
        value = F.lit(float(mean)).cast(dtype)
        gap = c.isNull()
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            gap = gap | F.isnan(c)
        if fillable:
            gap = gap & fillable(name)
        fills[name] = F.when(gap, value).otherwise(c)
    return df.withColumns(fills) if fills else df
