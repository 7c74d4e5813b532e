"""Yield models over the curated features."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropflow.functions import col_of
from cropflow.operators import Moments, drop_incomplete, linear_prediction, ols_fit, ols_statistics, uniform_draw
from cropflow.schema import MODEL_FEATURES, TARGET

ROWS_PER_TASK = 500_000  # rows that one task of a tree fit keeps in memory


def spread_rows(df: DataFrame, rows: int, most: int = ROWS_PER_TASK) -> DataFrame:
    """Deal ``df``, which has ``rows`` rows, evenly over tasks of at most about ``most``; one such share stays as it is."""
    if rows <= most:
        return df
    return df.repartition(max(math.ceil(rows / most), df.sparkSession.sparkContext.defaultParallelism))


def yield_linear_model(gold: DataFrame) -> DataFrame:
    """OLS of yield on the climate, soil, support and weather features plus an intercept.

    One row per term with its coefficient and the number of complete rows
    used; no rows when the fit is not unique.
    """
    return ols_fit(gold, MODEL_FEATURES, TARGET)


def yield_linear_model_by_crop(gold: DataFrame) -> DataFrame:
    """The same fit per exact Crop (NULL one group), with each fit's R squared."""
    return ols_fit(gold, MODEL_FEATURES, TARGET, group_cols=["Crop"], with_r_squared=True)


def yield_model_predictions(silver: DataFrame, model: DataFrame) -> DataFrame:
    """Predicted yield and residual for each silver row with complete features.

    ``model`` is a fitted ``(term, coefficient)`` table; its few rows are
    brought to the driver and applied as literals, so scoring is a plain
    projection. An empty model gives an empty result.
    """
    coefficients = {r["term"]: r["coefficient"] for r in model.select("term", "coefficient").collect()}
    complete = drop_incomplete(silver, MODEL_FEATURES)
    if not coefficients:
        return complete.select(
            "obs_id", F.lit(None).cast("double").alias("predicted_yield"), F.lit(None).cast("double").alias("residual")
        ).where(F.lit(False))
    scored = linear_prediction(complete, coefficients, "predicted_yield")
    return scored.select(
        "obs_id", "predicted_yield", (col_of(TARGET).cast("double") - F.col("predicted_yield")).alias("residual")
    )


def yield_model_season_backtest(rows: DataFrame, season: str = "season_year") -> DataFrame:
    """Error of the linear yield model in each season when it is fitted on all earlier ones.

    One aggregate gives the statistics of every season. Adding them up season
    by season gives each fit, and a season's errors follow from its own
    statistics, so no row is read again. ``baseline_rmse`` predicts the mean
    yield of the earlier seasons. Seasons whose earlier rows give no unique fit
    are left out.
    """
    features = list(MODEL_FEATURES)
    statistics = ols_statistics(rows.where(col_of(season).isNotNull()), features, TARGET, [season])
    earlier, out = None, []
    for row in statistics.orderBy("__g0").collect():  # one row per season
        own = Moments.of(row, len(features) + 1)
        slopes = None if earlier is None else earlier.fit()
        if slopes is not None:
            errors = (own.squared_error(s, earlier.means) for s in (slopes, 0 * slopes))
            out.append((row["__g0"], earlier.rows, own.rows, *(math.sqrt(max(e, 0.0) / own.rows) for e in errors)))
        earlier = own if earlier is None else earlier + own
    kind = rows.schema[season].dataType.simpleString()
    schema = f"{season} {kind}, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double"
    return rows.sparkSession.createDataFrame(out, schema)


def yield_boosted_tree_model(
    gold: DataFrame,
    test_fraction: float = 0.2,
    seed: int = 42,
    max_iter: int = 30,
    max_depth: int = 5,
    key_cols=None,
) -> DataFrame:
    """Fit gradient-boosted trees of yield on the curated features; report held-out error.

    Rows with a complete target and features are split into train and test
    by a hash of ``key_cols`` (or of the row), so the split is repeatable
    under any partitioning. Spark ML grows the trees from distributed
    histograms of binned features. Output: one row per metric -- train and
    test row counts, test RMSE, MAE and R squared, the RMSE of the
    train-mean baseline for comparison, and each feature's importance.
    """
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    feats = list(MODEL_FEATURES)
    keys = list(key_cols or [])
    cols = [*[col_of(c).cast("double").alias(c) for c in feats], col_of(TARGET).cast("double").alias("label"), *keys]
    rows = drop_incomplete(gold.select(*cols), feats + ["label"])
    split = uniform_draw(keys or feats + ["label"], seed)
    rows = rows.withColumn("__test", split < F.lit(float(test_fraction)))
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(rows)
    train = assembled.where(~F.col("__test"))
    test = assembled.where(F.col("__test"))
    counts = rows.groupBy("__test").count().collect()
    n_train = next((r["count"] for r in counts if not r["__test"]), 0)
    n_test = next((r["count"] for r in counts if r["__test"]), 0)
    trees = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=seed)
    model = trees.fit(spread_rows(train.select("features", "label"), n_train))
    predicted = model.transform(test)
    metrics = {}
    for name in ("rmse", "mae", "r2"):
        metrics[name] = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName=name).evaluate(
            predicted
        )
    train_mean = train.agg(F.avg("label")).first()[0]
    baseline = test.agg(F.sqrt(F.avg((F.col("label") - F.lit(train_mean)) ** 2))).first()[0] if train_mean is not None else None
    spark = gold.sparkSession
    data = [
        ("train_rows", float(n_train)),
        ("test_rows", float(n_test)),
        ("test_rmse", float(metrics["rmse"])),
        ("test_mae", float(metrics["mae"])),
        ("test_r2", float(metrics["r2"])),
        ("baseline_rmse", None if baseline is None else float(baseline)),
    ]
    data += [(f"importance_{name}", float(w)) for name, w in zip(feats, model.featureImportances.toArray())]
    return spark.createDataFrame(data, "metric string, value double")
