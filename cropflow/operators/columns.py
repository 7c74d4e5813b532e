"""Schema-level operators: required columns, guarded derivations, projections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropflow.functions import col_of


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns a step needs; names every one."""

    def __init__(self, missing: list[str], where: str = "input"):
        self.missing = list(missing)
        super().__init__(f"{where} lacks required columns: {', '.join(self.missing)}")


def missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Names from ``names`` that ``df`` does not have (exact, case-sensitive)."""
    present = set(df.columns)
    return [n for n in names if n not in present]


def require_columns(df: DataFrame, names: Iterable[str], where: str = "input") -> DataFrame:
    """Pass ``df`` through, or fail naming every missing column.

    Only the schema is inspected, so the check costs no Spark job and runs
    before anything is written.
    """
    missing = missing_columns(df, names)
    if missing:
        raise MissingColumnsError(missing, where)
    return df


def derive_if_present(df: DataFrame, requires: Iterable[str], exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns only when every input column exists.

    A skipped step leaves its outputs absent, so steps that need them are
    skipped in turn.
    """
    if missing_columns(df, requires):
        return df
    return df.withColumns(dict(exprs))


def select_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the listed columns that exist, in list order."""
    present = set(df.columns)
    return df.select(*[col_of(n) for n in names if n in present])


def drop_incomplete(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with NULL, or NaN in a floating column, in any listed column."""
    cond = F.lit(True)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for name in cols:
        c = col_of(name)
        keep = c.isNotNull()
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            keep = keep & ~F.isnan(c)
        cond = cond & keep
    return df.where(cond)


def to_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast columns to double; text that does not parse becomes NULL."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: col_of(c).try_cast("double") for c in present})
