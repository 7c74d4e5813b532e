"""Report series: ordered group means, complete pairs, extents, caps and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropflow.functions import col_of, is_present
from cropflow.operators.columns import drop_incomplete, to_numeric
from cropflow.session import materialize

# Bits of a 64-bit hash used as a uniform draw in [0, 2**BITS).
_DRAW_BITS = 52
_DRAW_SPAN = float(2**_DRAW_BITS)


def ordered_series(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sort by ``key`` in its own type (NULL first), then key as text, value as double."""
    return df.orderBy(F.asc_nulls_first(col_of(key))).select(
        col_of(key).cast("string").alias(key), col_of(value).cast("double").alias(value)
    )


def value_extent(df: DataFrame, col: str, empty: tuple[float, float] = (0.0, 1.0)) -> DataFrame:
    """One row ``(<col>_min, <col>_max)`` style extent; ``empty`` when there are no values."""
    v = col_of(col)
    return df.agg(
        F.coalesce(F.min(v), F.lit(empty[0])).cast("double").alias("min"),
        F.coalesce(F.max(v), F.lit(empty[1])).cast("double").alias("max"),
    )


def complete_pairs(df: DataFrame, x: str, y: str, keep: Sequence[str] = ()) -> DataFrame:
    """``(x, y)`` of the rows where both are neither NULL nor NaN, as doubles; text that is no number is NULL.

    ``keep`` names further columns to carry along.
    """
    pairs = to_numeric(df.select(*(col_of(c) for c in (x, y)), *keep), [x, y])
    return drop_incomplete(pairs, [x, y])


def uniform_draw(cols: Sequence[str], seed: int) -> "F.Column":
    """Deterministic pseudo-random number in [0, 1) from the given columns."""
    h = F.xxhash64(F.lit(seed), *[col_of(c) for c in cols])
    return F.shiftrightunsigned(h, 64 - _DRAW_BITS).cast("double") / F.lit(_DRAW_SPAN)


def capped_rows(
    df: DataFrame, n: int, seed: int = 17, slack: float = 0.05, key_cols: Sequence[str] | None = None
) -> DataFrame:
    """At most ``n`` rows, the same multiset on every run however ``df`` is laid out.

    Every row gets a hash-derived draw ``u`` in [0, 1) from ``key_cols`` (all
    columns by default); the result is the ``n`` rows with the smallest
    ``(u, values...)``. Name a row id where values are derived: a mean that was
    filled in can differ in its last bit between runs, an id cannot.

    A single global sort would pull ``n`` rows from every partition into one
    task. Instead the total is counted first; when it exceeds ``n``, rows
    with ``u`` above a threshold that keeps about ``n * (1 + slack)`` of them
    are dropped by a plain filter in every task, and only that thin band is
    sorted. If hash draws ever leave fewer than ``n`` below the threshold,
    the threshold is raised and the band recomputed, so the result stays
    exact.
    """
    cols = list(dict.fromkeys([*(key_cols or ()), *df.columns]))
    total = df.count()
    if total <= n:
        return df
    drawn = df.withColumn("__u", uniform_draw(key_cols or cols, seed))
    threshold = min(1.0, (n * (1.0 + slack) + 64.0 * (n**0.5) + 64.0) / total)
    while True:
        # The band is about n rows: materialised once, it is counted and sorted
        # without recomputing the input.
        band = materialize(drawn.where(F.col("__u") < F.lit(threshold)))
        if threshold >= 1.0 or band.count() >= n:
            break
        threshold = min(1.0, threshold * 2.0)
    order = [F.col("__u")] + [F.asc_nulls_first(col_of(c)) for c in cols]
    return band.orderBy(*order).limit(n).drop("__u")


def hashed_sample(df: DataFrame, fraction: float, seed: int, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The decision is a hash of ``seed`` and the row's identity columns
    (``key_cols``, or all columns), so a rerun with the same seed over the same
    input keeps the same rows whatever the partitioning. It is a filter: no
    shuffle and no driver round trip.
    """
    keys = list(key_cols) if key_cols else list(df.columns)
    return df.where(uniform_draw(keys, seed) < F.lit(float(fraction)))


def present(col: str) -> "F.Column":
    """Shorthand for "neither NULL nor NaN" on a named column."""
    return is_present(col_of(col))
