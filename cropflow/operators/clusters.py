"""Clusters of rows around the means of their members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Centres whose distances differ by less than this share are equally near.
TIE = 1e-12


def _distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    return sum(((F.col(c) - F.lit(x)) ** 2 for c, x in zip(features, centre)), F.lit(0.0))


def _nearest(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """The squared distance ``d`` to the nearest centre, and its place ``i``; ties go to the first."""
    near = [F.struct(_distance(features, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]
    return F.array_min(F.array(*near))


def _starting_centres(rows: DataFrame, features: Sequence[str], k: int, seed: int) -> list[list[float]]:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).select("features")
    return [[float(x) for x in c] for c in KMeans(k=k, seed=seed, maxIter=200, tol=1e-6).fit(vectors).clusterCenters()]


def settled_centres(
    rows: DataFrame, features: Sequence[str], k: int, unsettled: float = 0.001, seed: int = 42
) -> list[list[float]]:
    """Centres of ``k`` clusters for which at most a share ``unsettled`` of the rows lies nearer to another cluster's mean.

    Spark ML's k-means gives the first centres, which are mostly settled. Each further round is one
    aggregate of ``k`` rows: it moves every centre to the mean of its rows and
    counts the rows that the round before left in the wrong cluster. A cluster
    that lost all rows starts again at the row farthest from its centre. With
    at most ``k`` different rows each of them is a centre. ``rows`` are read
    once a round, so they should be stored, and hold no NULL.
    """
    different = [list(r) for r in rows.select(*features).distinct().limit(k + 1).collect()]
    if len(different) <= k:
        return different
    centres, before = _starting_centres(rows, features, k, seed), None
    while True:
        near = rows.select(*features, _nearest(features, centres).alias("near"))
        astray = F.lit(0)
        if before is not None:  # its clusters' means are the present centres
            own = F.element_at(F.array(*[_distance(features, c) for c in centres]), _nearest(features, before)["i"] + 1)
            astray = F.count_if(F.col("near.d") < own * (1 - TIE))
        found = (
            near.groupBy("near.i")
            .agg(
                F.count("*").alias("n"),
                astray.alias("astray"),
                F.array(*[F.avg(c) for c in features]).alias("mean"),
                F.max(F.struct("near.d", *features)).alias("farthest"),
            )
            .orderBy("i")
            .collect()
        )
        if before is not None and sum(r["astray"] for r in found) <= unsettled * sum(r["n"] for r in found):
            return before
        # Without an empty cluster, the places of the means are those of their clusters.
        before = centres if len(found) == k else None
        far = sorted((tuple(r["farthest"]) for r in found if r["farthest"]["d"] > 0), reverse=True)
        centres = [list(r["mean"]) for r in found] + [list(f[1:]) for f in far[: k - len(found)]]


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """The place of the centre nearest to a row, counted from 1; NULL without centres."""
    return _nearest(features, centres)["i"] + 1 if centres else F.lit(None).cast("int")
