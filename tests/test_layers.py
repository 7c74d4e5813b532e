"""Golden tests of the silver and gold transforms on the edge table."""

from __future__ import annotations

import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from cropflow.operators import MissingColumnsError
from cropflow.plans import layers, reports
from cropflow.plans.layers import gold_curate, silver_transform
from cropflow.schema import GOLD_COLUMNS
from tests.edge import EDGE_ROWS, EDGE_SCHEMA, EXPECTED_CLEANED, EXPECTED_FEATURES, edge_frame

CLEANED = ["Rainfall_mm", "Rainfall_cm", "Temperature_C", "Days_to_Harvest", "N", "P", "K", "Yield_tons_per_hectare"]
FEATURES = [
    "Avg_Rainfall",
    "Rainfall_Deviation",
    "Soil_Fertility_Index",
    "N_to_P",
    "P_to_K",
    "N_to_K",
    "Support_Level",
    "Weather_Sunny",
    "Weather_Rainy",
    "Weather_Cloudy",
    "Climate_Stress_Index",
]


def _by_id(df, cols):
    return {r["obs_id"]: tuple(r[c] for c in cols) for r in df.select("obs_id", *cols).collect()}


def test_silver_cleans_and_derives_edge_rows(spark):
    silver = silver_transform(edge_frame(spark))
    assert _by_id(silver, CLEANED) == EXPECTED_CLEANED
    assert _by_id(silver, FEATURES) == EXPECTED_FEATURES


def test_silver_keeps_types_and_order(spark):
    silver = silver_transform(edge_frame(spark))
    types = dict(silver.dtypes)
    assert types["N"] == "int" and types["Days_to_Harvest"] == "int"
    assert types["Fertilizer_Used"] == "int" and types["Irrigation_Used"] == "int"
    assert "Temperature_Celsius" not in silver.columns
    appended = ["Temperature_C", "Rainfall_cm"] + [c for c in FEATURES if c != "Soil_Fertility_Index"]
    assert silver.columns[-len(appended):] == appended


def test_gold_has_curated_columns_in_order(spark):
    gold = gold_curate(silver_transform(edge_frame(spark)))
    assert gold.columns == list(GOLD_COLUMNS)
    assert gold.count() == len(EDGE_ROWS)


def test_yield_by_support_golden(spark):
    gold = gold_curate(silver_transform(edge_frame(spark)))
    rows = [tuple(r) for r in reports.yield_by_support(gold).collect()]
    assert rows == [(None, 4.25), ("0", 2.0), ("1", 4.0), ("2", 6.5)]


def test_scatter_series_and_extent(spark):
    gold = gold_curate(silver_transform(edge_frame(spark)))
    assert reports.yield_vs_rainfall(gold).count() == 7
    assert reports.yield_vs_climate_stress(gold).count() == 6
    assert tuple(reports.rainfall_series_yield_extent(gold).first()) == (2.0, 7.0)


def test_extent_of_empty_input(spark):
    gold = gold_curate(silver_transform(edge_frame(spark))).where(F.lit(False))
    assert tuple(reports.rainfall_series_yield_extent(gold).first()) == (0.0, 1.0)


def test_missing_soil_or_key_columns_fail_naming_all(spark):
    df = edge_frame(spark).drop("N", "Region")
    with pytest.raises(MissingColumnsError) as err:
        silver_transform(df)
    assert err.value.missing == ["N", "Region"]


def test_missing_rainfall_skips_dependent_features(spark):
    silver = silver_transform(edge_frame(spark).drop("Rainfall_mm"))
    for c in ("Rainfall_cm", "Avg_Rainfall", "Rainfall_Deviation", "Climate_Stress_Index"):
        assert c not in silver.columns
    assert len(gold_curate(silver).columns) == 14


def test_missing_irrigation_drops_support_level(spark):
    gold = gold_curate(silver_transform(edge_frame(spark).drop("Irrigation_Used")))
    assert "Support_Level" not in gold.columns and len(gold.columns) == 16
    report = reports.yield_by_support(gold)
    assert report.columns == ["Support_Level", "avg_yield"] and report.count() == 0


def test_missing_rainfall_leaves_scatter_reports_empty(spark):
    gold = gold_curate(silver_transform(edge_frame(spark).drop("Rainfall_mm")))
    assert reports.yield_vs_rainfall(gold).count() == 0
    assert reports.yield_vs_climate_stress(gold).count() == 0
    assert tuple(reports.rainfall_series_yield_extent(gold).first()) == (0.0, 1.0)


def test_capped_series_is_the_same_under_repartitioning(spark):
    gold = gold_curate(silver_transform(edge_frame(spark)))
    a = sorted(tuple(r) for r in reports.yield_vs_rainfall(gold, cap=3).collect())
    b = sorted(tuple(r) for r in reports.yield_vs_rainfall(gold.repartition(5), cap=3).collect())
    assert len(a) == 3 and a == b


def test_supplied_centimetres_feed_deviation(spark):
    df = edge_frame(spark).withColumn("Rainfall_cm", F.round(F.col("Rainfall_mm") / 10.0, 2)).drop("Rainfall_mm")
    silver = silver_transform(df)
    assert "Rainfall_Deviation" in silver.columns and "Climate_Stress_Index" in silver.columns


def test_double_nitrogen_fills_untruncated(spark):
    df = edge_frame(spark).withColumn("N", F.col("N").cast("double"))
    silver = silver_transform(df)
    n3 = silver.where("obs_id = 3").first()["N"]
    assert math.isclose(n3, 221 / 6, rel_tol=1e-12)


def test_nan_rainfall_behaves_like_null(spark):
    rows = [list(r) for r in EDGE_ROWS]
    rows[2][4] = float("nan")
    silver = silver_transform(spark.createDataFrame([tuple(r) for r in rows], EDGE_SCHEMA))
    assert _by_id(silver, CLEANED) == EXPECTED_CLEANED
    assert _by_id(silver, FEATURES) == EXPECTED_FEATURES


def test_both_temperature_names_give_one_column(spark):
    df = edge_frame(spark).withColumn("Temperature_C", F.lit(99.0))
    silver = silver_transform(df)
    assert silver.columns.count("Temperature_C") == 1
    assert silver.where("obs_id = 1").first()["Temperature_C"] == 20.0


def test_dotted_column_name_passes_through(spark):
    df = edge_frame(spark).withColumn("a.b", F.lit(1.5))
    silver = silver_transform(df)
    assert "a.b" in silver.columns


def test_same_result_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        silver = silver_transform(edge_frame(spark))
        assert _by_id(silver, FEATURES) == EXPECTED_FEATURES
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_text_nitrogen_with_na_is_not_imputed(spark):
    rows = [list(r) for r in EDGE_ROWS]
    rows = [tuple(r[:10] + [None if r[10] is None else str(r[10])] + r[11:]) for r in rows]
    rows[2] = rows[2][:10] + ("NA",) + rows[2][11:]
    schema = EDGE_SCHEMA.replace("N int", "N string")
    silver = silver_transform(spark.createDataFrame(rows, schema))
    r3 = silver.where("obs_id = 3").first()
    assert r3["N"] == "NA"
    assert r3["Soil_Fertility_Index"] is None and r3["N_to_P"] is None and r3["N_to_K"] is None
    assert silver.where("obs_id = 1").first()["Soil_Fertility_Index"] == 36.67


def test_layers_keep_rows_and_indicators_are_exclusive(spark):
    silver = silver_transform(edge_frame(spark))
    gold = gold_curate(silver)
    assert silver.count() == gold.count() == len(EDGE_ROWS)
    total = gold.select((F.col("Weather_Sunny") + F.col("Weather_Rainy") + F.col("Weather_Cloudy")).alias("t"))
    assert {r["t"] for r in total.collect()} <= {0, 1}


def test_imputation_keeps_present_values(spark):
    raw = edge_frame(spark)
    filled = silver_transform(raw)
    before = {r["obs_id"]: r for r in raw.collect()}
    after = {r["obs_id"]: r for r in filled.collect()}
    for i, r in before.items():
        for c in ("Days_to_Harvest", "P", "Yield_tons_per_hectare"):
            if r[c] is not None:
                assert after[i][c] == r[c]


def _layers_of_edge_rows(spark, root):
    paths = layers.LayerPaths(root)
    layers.bronze_layer(spark, edge_frame(spark), paths)
    _, schema = layers.silver_layer(spark, paths)
    layers.gold_layer(spark, paths, silver_schema=schema)
    return paths


def _endings(folder):
    return {os.path.basename(f).split(".", 1)[1] for f in glob.glob(f"{folder}/**/part-*", recursive=True)}


def test_bronze_csv_copy_is_compressed_and_whole(spark, scratch_dir):
    paths = _layers_of_edge_rows(spark, scratch_dir)
    assert _endings(paths.bronze_csv) == {"csv.gz"}
    assert spark.read.csv(paths.bronze_csv, header=True).count() == edge_frame(spark).count()


def test_silver_csv_copy_is_compressed_and_gold_is_plain(spark, scratch_dir):
    paths = _layers_of_edge_rows(spark, scratch_dir)
    assert _endings(paths.silver_csv) == {"csv.gz"} and _endings(paths.gold_csv) == {"csv"}
    assert spark.read.csv(paths.silver_csv, header=True).count() == edge_frame(spark).count()
