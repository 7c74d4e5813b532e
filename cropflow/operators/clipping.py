"""Iterative sigma clipping per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropflow.functions import col_of, is_present
from cropflow.session import DEFAULT_BROADCAST_ROW_LIMIT, materialize


def sigma_clip(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    sigmas: float = 3.0,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Per group, repeatedly drop values more than ``sigmas`` population
    standard deviations from the mean, until a round drops nothing.

    Each round keeps the values with ``|x - m| <= k*s``. Evaluated in double
    arithmetic that test is monotone on either side of ``m``, so the kept
    values always form one contiguous run of the sorted values: the values
    still current are exactly those between the least and greatest value
    kept by the last round. The loop therefore carries only a small
    per-group state (that range, the count, and the last mean and
    deviation); each round is one partial + final aggregate of the values
    against that state, joined in by a broadcast when the number of groups
    allows it. The state is checkpointed every round, so lineage stays
    short, and the driver only learns whether any group is still changing.
    Every round drops at least one value of some group, so the rounds end.

    Output per group with values: ``kept_rows``, ``removed_rows``,
    ``clipped_mean``, ``clipped_std`` (of the last round) and ``rounds``.
    """
    g = list(group_cols)
    keys = [f"__g{i}" for i in range(len(g))]
    values = df.select(*[col_of(c).alias(k) for c, k in zip(g, keys)], col_of(value).cast("double").alias("__x")).where(
        is_present(F.col("__x"))
    )
    values = materialize(values)  # every round reads these narrow rows, not the source
    k = F.lit(float(sigmas))
    x = F.col("__x")

    def summary(prefix: str):
        return [
            F.count(F.lit(1)).alias(f"{prefix}n"),
            F.min(x).alias(f"{prefix}lo"),
            F.max(x).alias(f"{prefix}hi"),
            F.avg(x).alias(f"{prefix}m"),
            F.stddev_pop(x).alias(f"{prefix}s"),
        ]

    first = values.groupBy(*keys).agg(*summary(""))
    state = first.select(
        *keys,
        F.col("n").alias("total"),
        F.col("n").alias("kept"),
        "lo",
        "hi",
        "m",
        "s",
        F.lit(1).alias("rounds"),
        F.lit(False).alias("done"),
    )
    state = materialize(state)
    # The set of groups never changes, so their count decides the join strategy once.
    broadcastable = state.count() <= max_broadcast_rows

    while True:
        small = state.where(~F.col("done")).select(*[F.col(c).alias(f"__s{c}") for c in keys], "lo", "hi", "m", "s")
        small = F.broadcast(small) if broadcastable else small
        on = F.lit(True)
        for c in keys:
            on = on & F.col(c).eqNullSafe(F.col(f"__s{c}"))
        current = (x >= F.col("lo")) & (x <= F.col("hi"))
        # The mean of equal values need not equal them in double arithmetic, so they are kept by their range.
        survives = (F.col("lo") == F.col("hi")) | (F.abs(x - F.col("m")) <= k * F.col("s"))
        fresh = values.join(small, on, "inner").where(current & survives).groupBy(*keys).agg(*summary("new_"))
        fresh = fresh.select(*[F.col(c).alias(f"__f{c}") for c in keys], *[c for c in fresh.columns if c not in keys])
        on_f = F.lit(True)
        for c in keys:
            on_f = on_f & F.col(c).eqNullSafe(F.col(f"__f{c}"))
        merged = state.join(fresh, on_f, "left").withColumn("new_n", F.coalesce(F.col("new_n"), F.lit(0)))
        changed = (~F.col("done")) & (F.col("new_n") < F.col("kept"))

        def pick(name):
            return F.when(changed, F.col(f"new_{name}")).otherwise(F.col(name)).alias(name)

        state = merged.select(
            *keys,
            "total",
            F.when(changed, F.col("new_n")).otherwise(F.col("kept")).alias("kept"),
            pick("lo"),
            pick("hi"),
            pick("m"),
            pick("s"),
            F.when(changed, F.col("rounds") + 1).otherwise(F.col("rounds")).alias("rounds"),
            (F.col("done") | ~changed).alias("done"),
        )
        state = materialize(state)
        if state.where(~F.col("done")).limit(1).count() == 0:
            break

    return state.select(
        *[F.col(k_).alias(c) for k_, c in zip(keys, g)],
        F.col("kept").cast("bigint").alias("kept_rows"),
        (F.col("total") - F.col("kept")).cast("bigint").alias("removed_rows"),
        F.col("m").alias("clipped_mean"),
        F.col("s").alias("clipped_std"),
        F.col("rounds").cast("int").alias("rounds"),
    )
