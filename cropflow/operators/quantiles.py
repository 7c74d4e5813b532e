"""Exact and approximate quantiles per group.

``exact_quantiles`` never gathers a group's values in one place. Values are
first reduced to distinct ``(group, value, multiplicity)`` rows map-side, then
range-partitioned on ``(group, value)`` so that even a group holding a third
of all rows is spread over many tasks. Ranks come from a running sum inside
each partition plus the totals of the partitions before it, and the values
at the needed ranks are picked out with a filter and a small aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropflow.functions import col_of, is_present
from cropflow.session import bounded_broadcast, materialize


def _null_safe_on(keys: Sequence[str], other: Sequence[str]):
    cond = F.lit(True)
    for a, b in zip(keys, other):
        cond = cond & F.col(a).eqNullSafe(F.col(b))
    return cond


def _ranked_values(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``__lo``/``__hi`` (1-based ranks of a value's copies) and ``__n`` per group."""
    g = list(group_cols)
    # Freeze one range layout: partition ids must agree between the two uses below.
    ranged = materialize(
        counts.repartitionByRange(*[F.asc_nulls_first(c) for c in g], F.asc("__v")).withColumn(
            "__pid", F.spark_partition_id()
        )
    )
    local = Window.partitionBy("__pid", *g).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.withColumn("__cum", F.sum("__c").over(local))

    slices = ranged.groupBy("__pid", *g).agg(F.sum("__c").alias("__tot"))
    before = Window.partitionBy(*g).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col("__pid").alias("__opid"),
        *[F.col(c).alias(f"__og{i}") for i, c in enumerate(g)],
        F.coalesce(F.sum("__tot").over(before), F.lit(0)).alias("__off"),
        F.sum("__tot").over(Window.partitionBy(*g)).alias("__n"),
    )
    offsets = bounded_broadcast(offsets)
    on = (F.col("__pid") == F.col("__opid")) & _null_safe_on(g, [f"__og{i}" for i in range(len(g))])
    joined = ranked.join(offsets, on, "inner")
    hi = F.col("__off") + F.col("__cum")
    return joined.select(*g, "__v", "__c", "__n", hi.alias("__hi"), (hi - F.col("__c") + 1).alias("__lo"))


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    count_out: str = "obs_count",
    keep_empty: bool = False,
) -> DataFrame:
    """Per group: ``count_out`` = number of values, and each named quantile.

    Values that are NULL or NaN are left out; repeats count. The q-quantile
    is the value at 0-based position ``q * (n - 1)`` of the sorted values,
    interpolated linearly between neighbours when the position is fractional.
    With ``keep_empty``, groups without a value have count 0 and NULL quantiles.
    """
    g = list(group_cols)
    v = col_of(value).cast("double")
    all_counts = (
        df.select(*[col_of(c) for c in g], F.when(is_present(v), v).alias("__v"))
        .groupBy(*g, "__v")
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    counts = all_counts.where(F.col("__v").isNotNull())
    ranked = _ranked_values(counts, g)

    targets = {}
    picks = []
    for i, (name, q) in enumerate(quantiles.items()):
        pos = F.lit(float(q)) * (F.col("__n") - 1).cast("double")
        k_lo = F.floor(pos).cast("bigint") + 1
        k_hi = F.ceil(pos).cast("bigint") + 1
        at_lo = (F.col("__lo") <= k_lo) & (k_lo <= F.col("__hi"))
        at_hi = (F.col("__lo") <= k_hi) & (k_hi <= F.col("__hi"))
        picks += [
            F.max(F.when(at_lo, F.col("__v"))).alias(f"__a{i}"),
            F.max(F.when(at_hi, F.col("__v"))).alias(f"__b{i}"),
            F.max(pos - F.floor(pos)).alias(f"__f{i}"),
        ]
        # Only rows that hold a needed rank survive the filter below.
        targets[name] = (i, at_lo | at_hi)

    needed = None
    for _, cond in targets.values():
        needed = cond if needed is None else needed | cond
    agg = ranked.where(needed).groupBy(*g).agg(F.max("__n").alias(count_out), *picks)
    out = [*[F.col(c) for c in g], F.col(count_out)]
    for name, (i, _) in targets.items():
        a, b, frac = F.col(f"__a{i}"), F.col(f"__b{i}"), F.col(f"__f{i}")
        out.append(F.when(frac == 0, a).otherwise(a + frac * (b - a)).alias(name))
    found = agg.select(*out)
    if not keep_empty:
        return found
    empty = all_counts.groupBy(*g).agg(F.count("__v").alias(count_out)).where(F.col(count_out) == 0)
    return found.unionByName(empty, allowMissingColumns=True)


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    count_out: str,
    accuracy: int = 10_000,
    keep_empty: bool = False,
) -> DataFrame:
    """Per group: exact value count and approximate quantiles from a mergeable sketch.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group and
    merges partial summaries after the shuffle, so memory does not grow with
    the group. Its rank error is at most ``n / accuracy``. With ``keep_empty``,
    groups without a value have count 0 and NULL quantiles.
    """
    v = col_of(value).cast("double")
    vals = df.select(*[col_of(c) for c in group_cols], F.when(is_present(v), v).alias("__v"))
    if not keep_empty:
        vals = vals.where(F.col("__v").isNotNull())
    qs = list(quantiles.items())
    agg = vals.groupBy(*group_cols).agg(
        F.count("__v").alias(count_out),
        F.percentile_approx("__v", [q for _, q in qs], accuracy).alias("__q"),
    )
    return agg.select(
        *group_cols, count_out, *[F.col("__q")[i].alias(name) for i, (name, _) in enumerate(qs)]
    )
