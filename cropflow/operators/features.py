"""Feature transforms: unit conversion, flags, ratios, indicators, group means."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropflow.functions import col_of, guarded_ratio, interaction, nan_to_null, parse_flag, round2, row_average
from cropflow.session import DEFAULT_BROADCAST_ROW_LIMIT, bounded_broadcast


def convert_unit(df: DataFrame, src: str, out: str, divisor: float, digits: int = 2) -> DataFrame:
    """Round ``src`` in place, then add ``out = round(src / divisor)`` from the rounded value.

    Rounding at every step is deliberate: 300.046 mm gives 300.05 mm and then
    30.01 cm, where rounding once would give 30.00.
    """
    rounded = df.withColumn(src, round2(col_of(src), digits))
    return rounded.withColumn(out, round2(col_of(src) / F.lit(float(divisor)), digits))


def round_rename(df: DataFrame, src: str, out: str, digits: int = 2) -> DataFrame:
    """Replace ``src`` by its rounded value under the name ``out`` (appended last)."""
    return df.withColumn(out, round2(col_of(src), digits)).drop(src)


def flags_to_int(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Turn boolean-like flag columns into 1, 0 or NULL, in place."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_flag(col_of(c)) for c in present})


def row_mean(df: DataFrame, cols: Sequence[str], out: str, digits: int = 2) -> DataFrame:
    """``out = round((c1 + ... + cn) / n)`` in double arithmetic; NULL if any input is."""
    return df.withColumn(out, row_average([col_of(c) for c in cols], digits))


def pairwise_ratios(df: DataFrame, pairs: Iterable[tuple[str, str, str]], digits: int = 2) -> DataFrame:
    """For each ``(a, b, out)``, ``out = round(a / b)``; NULL for a zero divisor."""
    return df.withColumns({out: guarded_ratio(col_of(a), col_of(b), digits) for a, b, out in pairs})


def flag_sum(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """``out`` = sum of 0/1 flags as int; NULL when any flag is NULL."""
    total = col_of(cols[0]).cast("int")
    for c in cols[1:]:
        total = total + col_of(c).cast("int")
    return df.withColumn(out, total)


def one_hot(df: DataFrame, col: str, values: Iterable[str], prefix: str) -> DataFrame:
    """One 0/1 column per vocabulary word: 1 when ``col`` equals it exactly.

    Matching is case-sensitive and untrimmed; NULL and unknown words give 0.
    """
    c = col_of(col)
    return df.withColumns({f"{prefix}{v}": F.when(c == F.lit(v), 1).otherwise(0) for v in values})


def interaction_index(df: DataFrame, a: str, b: str, per: str, out: str, digits: int = 2) -> DataFrame:
    """``out = round((a * b) / per)``, signed; NULL for NULL input or ``per`` = 0."""
    return df.withColumn(out, interaction(col_of(a), col_of(b), col_of(per), digits))


def group_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str,
    digits: int | None = None,
    count_out: str | None = None,
) -> DataFrame:
    """Mean of ``value`` per exact key (NULL keys form one group), optionally rounded.

    NaN counts as a gap. The aggregate is partial + final, so a hot key is
    combined map-side before the shuffle.
    """
    v = nan_to_null(col_of(value))
    mean = F.avg(v)
    if digits is not None:
        mean = round2(mean, digits)
    aggs = [mean.alias(out)]
    if count_out:
        aggs.append(F.count(v).alias(count_out))
    return df.groupBy(*[col_of(k) for k in keys]).agg(*aggs)


def partition_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    out: str,
    digits: int | None = 2,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Put the (rounded) mean of ``value`` over each key group on every row.

    This is ``avg(value) OVER (PARTITION BY keys)`` without the window: a
    window would shuffle and sort every row onto one task per key, and a
    key holding a third of the rows would become one straggler task. Here
    the means are aggregated map-side first, materialised, counted, and
    broadcast when small; only a very large key set falls back to a
    shuffled join. NULL keys match each other.
    """
    means = group_mean(df, keys, value, out, digits)
    renamed = [f"__key{i}" for i in range(len(keys))]
    means = means.toDF(*renamed, out)
    means = bounded_broadcast(means, max_broadcast_rows)
    cond = None
    for k, r in zip(keys, renamed):
        term = col_of(k).eqNullSafe(F.col(r))
        cond = term if cond is None else cond & term
    base = df.drop(out) if out in df.columns else df
    return base.join(means, cond, "left").drop(*renamed)


def partition_deviation(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    mean_out: str,
    out: str,
    digits: int = 2,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Add the group mean (``mean_out``) and ``out = round(value - mean_out)``.

    The deviation is taken from the rounded mean, as the curated layer does.
    """
    with_mean = partition_mean(df, keys, value, mean_out, digits, max_broadcast_rows)
    return with_mean.withColumn(out, round2(col_of(value) - col_of(mean_out), digits))
