"""Per-observation features of the raw table, nothing filled.

These are the silver feature definitions applied to the rows as delivered,
for checking a single step in isolation: each returns ``obs_id`` and the
derived columns, one row per input row, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropflow.functions import col_of, interaction, nan_to_null, round2
from cropflow.operators import (
    flag_sum,
    flags_to_int,
    group_mean,
    one_hot,
    pairwise_ratios,
    partition_deviation,
    row_mean,
)
from cropflow.plans.layers import sql_flag
from cropflow.plans.layers import sql_round2 as _R
from cropflow.schema import FLAG_COLUMNS, WEATHER_VOCABULARY


def rainfall_unit_conversion(raw: DataFrame) -> DataFrame:
    """Rounded rainfall in mm and rainfall in cm from the rounded value; NaN stays NaN."""
    mm = round2(col_of("Rainfall_mm"))
    return raw.select("obs_id", mm.alias("Rainfall_mm"), round2(mm / F.lit(10.0)).alias("Rainfall_cm"))


def temperature_rounding(raw: DataFrame) -> DataFrame:
    """Temperature rounded to two places under its curated name."""
    return raw.select("obs_id", round2(col_of("Temperature_Celsius")).alias("Temperature_C"))


def flag_values(raw: DataFrame) -> DataFrame:
    """Fertiliser and irrigation flags as 1, 0 or NULL."""
    return flags_to_int(raw.select("obs_id", *FLAG_COLUMNS), FLAG_COLUMNS)


def _rainfall_cm(raw: DataFrame) -> DataFrame:
    """Adds ``Rainfall_cm``; NULL where rainfall is NULL or NaN."""
    mm = round2(nan_to_null(col_of("Rainfall_mm")))
    return raw.withColumn("Rainfall_cm", round2(mm / F.lit(10.0)))


def region_rainfall_mean(raw: DataFrame) -> DataFrame:
    """Per exact Region (NULL one group): rows with rainfall and their rounded mean in cm."""
    with_cm = _rainfall_cm(raw.select("Region", "Rainfall_mm"))
    return group_mean(with_cm, ["Region"], "Rainfall_cm", "Avg_Rainfall", 2, count_out="rainfall_rows").select(
        "Region", "rainfall_rows", "Avg_Rainfall"
    )


def region_rainfall_deviation(raw: DataFrame) -> DataFrame:
    """Each row's rainfall in cm, its region's mean and the rounded difference."""
    with_cm = _rainfall_cm(raw.select("obs_id", "Region", "Rainfall_mm"))
    dev = partition_deviation(with_cm, ["Region"], "Rainfall_cm", "Avg_Rainfall", "Rainfall_Deviation")
    return dev.select("obs_id", "Region", "Rainfall_cm", "Avg_Rainfall", "Rainfall_Deviation")


def soil_fertility_index(raw: DataFrame) -> DataFrame:
    """Fertility index recomputed as the rounded mean of N, P and K."""
    return row_mean(raw.select("obs_id", "N", "P", "K"), ["N", "P", "K"], "Soil_Fertility_Index").select(
        "obs_id", "Soil_Fertility_Index"
    )


def nutrient_ratios(raw: DataFrame) -> DataFrame:
    """N/P, P/K and N/K, rounded, NULL for a zero divisor."""
    pairs = [("N", "P", "N_to_P"), ("P", "K", "P_to_K"), ("N", "K", "N_to_K")]
    return pairwise_ratios(raw.select("obs_id", "N", "P", "K"), pairs).select("obs_id", "N_to_P", "P_to_K", "N_to_K")


def support_level(raw: DataFrame) -> DataFrame:
    """How many of fertiliser and irrigation were used: 0, 1, 2 or NULL."""
    flags = flag_values(raw)
    return flag_sum(flags, list(FLAG_COLUMNS), "Support_Level").select("obs_id", "Support_Level")


def weather_one_hot(raw: DataFrame) -> DataFrame:
    """0/1 indicators for the exact words Sunny, Rainy and Cloudy."""
    out = one_hot(raw.select("obs_id", "Weather_Condition"), "Weather_Condition", WEATHER_VOCABULARY, "Weather_")
    return out.select("obs_id", *[f"Weather_{w}" for w in WEATHER_VOCABULARY])


def climate_stress_index(raw: DataFrame) -> DataFrame:
    """Rounded rainfall deviation x rounded temperature / days to harvest, per row."""
    dev = region_rainfall_deviation_with(raw.select("obs_id", "Region", "Rainfall_mm", "Temperature_Celsius", "Days_to_Harvest"))
    temp = round2(nan_to_null(col_of("Temperature_Celsius")))
    stress = interaction(F.col("Rainfall_Deviation"), temp, F.col("Days_to_Harvest"))
    return dev.select("obs_id", stress.alias("Climate_Stress_Index"))


def region_rainfall_deviation_with(raw: DataFrame) -> DataFrame:
    """``raw`` with ``Rainfall_cm``, ``Avg_Rainfall`` and ``Rainfall_Deviation`` added."""
    with_cm = _rainfall_cm(raw)
    return partition_deviation(with_cm, ["Region"], "Rainfall_cm", "Avg_Rainfall", "Rainfall_Deviation")


# ------------------------------------------------- the same results in DuckDB SQL


_CM = f"CASE WHEN Rainfall_mm IS NULL OR isnan(Rainfall_mm) THEN NULL ELSE {_R(_R('Rainfall_mm') + ' / 10.0')} END"

# Rounded rainfall in mm and cm per row; NaN stays NaN.
RAINFALL_UNIT_CONVERSION_SQL = f"""
SELECT obs_id,
  CASE WHEN isnan(Rainfall_mm) THEN Rainfall_mm ELSE {_R('Rainfall_mm')} END AS Rainfall_mm,
  CASE WHEN isnan(Rainfall_mm) THEN Rainfall_mm ELSE {_R(_R('Rainfall_mm') + ' / 10.0')} END AS Rainfall_cm
FROM crop_observations
"""

# Rounded temperature per row.
TEMPERATURE_ROUNDING_SQL = f"""
SELECT obs_id, CASE WHEN isnan(Temperature_Celsius) THEN Temperature_Celsius
  ELSE {_R('Temperature_Celsius')} END AS Temperature_C
FROM crop_observations
"""

# Both flags as 1, 0 or NULL per row.
FLAG_VALUES_SQL = f"""
SELECT obs_id, CAST(Fertilizer_Used AS INTEGER) AS Fertilizer_Used, {sql_flag('Irrigation_Used')} AS Irrigation_Used
FROM crop_observations
"""

# Rounded mean rainfall in cm per exact region.
REGION_RAINFALL_MEAN_SQL = f"""
WITH cm AS (SELECT Region, {_CM} AS Rainfall_cm FROM crop_observations)
SELECT Region, CAST(count(Rainfall_cm) AS BIGINT) AS rainfall_rows, {_R('avg(Rainfall_cm)')} AS Avg_Rainfall
FROM cm GROUP BY Region
"""

_DEVIATION_CTE = f"""
WITH cm AS (SELECT *, {_CM} AS Rainfall_cm FROM crop_observations),
region_mean AS (SELECT Region AS region_key, {_R('avg(Rainfall_cm)')} AS Avg_Rainfall FROM cm GROUP BY Region),
dev AS (
  SELECT cm.*, region_mean.Avg_Rainfall, {_R('Rainfall_cm - region_mean.Avg_Rainfall')} AS Rainfall_Deviation
  FROM cm LEFT JOIN region_mean ON cm.Region IS NOT DISTINCT FROM region_mean.region_key
)
"""

# Each row's rainfall against its region's mean.
REGION_RAINFALL_DEVIATION_SQL = _DEVIATION_CTE + "SELECT obs_id, Region, Rainfall_cm, Avg_Rainfall, Rainfall_Deviation FROM dev"

# Recomputed fertility index per row.
SOIL_FERTILITY_INDEX_SQL = f"""
SELECT obs_id, {_R('(CAST(N AS DOUBLE) + CAST(P AS DOUBLE) + CAST(K AS DOUBLE)) / 3')} AS Soil_Fertility_Index
FROM crop_observations
"""

# Guarded nutrient ratios per row.
NUTRIENT_RATIOS_SQL = f"""
SELECT obs_id,
  {_R('CAST(N AS DOUBLE) / NULLIF(P, 0)')} AS N_to_P,
  {_R('CAST(P AS DOUBLE) / NULLIF(K, 0)')} AS P_to_K,
  {_R('CAST(N AS DOUBLE) / NULLIF(K, 0)')} AS N_to_K
FROM crop_observations
"""

# Support level per row from the raw flags.
SUPPORT_LEVEL_SQL = f"""
SELECT obs_id, CAST(Fertilizer_Used AS INTEGER) + {sql_flag('Irrigation_Used')} AS Support_Level
FROM crop_observations
"""

# Weather indicators per row.
WEATHER_ONE_HOT_SQL = """
SELECT obs_id,
  CASE WHEN Weather_Condition = 'Sunny' THEN 1 ELSE 0 END AS Weather_Sunny,
  CASE WHEN Weather_Condition = 'Rainy' THEN 1 ELSE 0 END AS Weather_Rainy,
  CASE WHEN Weather_Condition = 'Cloudy' THEN 1 ELSE 0 END AS Weather_Cloudy
FROM crop_observations
"""

# Climate stress per row over the unfilled rows.
CLIMATE_STRESS_INDEX_SQL = (
    _DEVIATION_CTE
    + f"""SELECT obs_id, {_R(
        "Rainfall_Deviation * (CASE WHEN isnan(Temperature_Celsius) THEN NULL ELSE "
        + _R('Temperature_Celsius') + " END) / NULLIF(Days_to_Harvest, 0)"
    )} AS Climate_Stress_Index FROM dev"""
)
