"""Yield reports over the curated layers.

Every report is a lazy transform of a gold (or silver) DataFrame. Grouping
keys are exact text -- case and white space matter -- and NULL is a group
of its own. All aggregates are partial + final, so a key holding a large
share of the rows is combined map-side before the shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropflow.functions import col_of, is_present
from cropflow.plans.layers import SILVER_GOLD_ROWS_CTE
from cropflow.operators import (
    approx_quantiles,
    capped_rows,
    complete_pairs,
    exact_quantiles,
    hashed_sample,
    ordered_series,
    top_n_per_group,
    value_extent,
)

log = logging.getLogger(__name__)

YIELD = "Yield_tons_per_hectare"
SCATTER_CAP = 50_000  # points that a scatter view is given


def _mean_yield():
    return F.avg(col_of(YIELD))


def _unavailable(gold: DataFrame, needed: list[str], schema: str, report: str) -> DataFrame | None:
    """An empty, typed table (with a warning) when ``gold`` lacks a needed column."""
    missing = [c for c in needed if c not in gold.columns]
    if not missing:
        return None
    log.warning("%s skipped: gold lacks %s", report, ", ".join(missing))
    return gold.sparkSession.createDataFrame([], schema)


def yield_by_support(gold: DataFrame) -> DataFrame:
    """Mean yield per support level, the level as text, ordered by level (NULL first)."""
    empty = _unavailable(gold, ["Support_Level", YIELD], "Support_Level string, avg_yield double", "yield_by_support")
    if empty is not None:
        return empty
    agg = gold.groupBy("Support_Level").agg(_mean_yield().alias("avg_yield"))
    return ordered_series(agg, "Support_Level", "avg_yield")


def scatter_series(gold: DataFrame, x: str, cap: int | None = None) -> DataFrame:
    """Complete ``(x, yield)`` pairs; with a ``cap`` at most that many, the same ones every run.

    Which rows are kept depends on ``obs_id`` where ``gold`` has it, else on the values.
    """
    empty = _unavailable(gold, [x, YIELD], f"{x} double, {YIELD} double", f"{x} series")
    if empty is not None:
        return empty
    if cap is None:
        return complete_pairs(gold, x, YIELD)
    ids = [c for c in ("obs_id",) if c in gold.columns]
    return capped_rows(complete_pairs(gold, x, YIELD, ids), cap, key_cols=ids or None).select(x, YIELD)


def yield_vs_rainfall(gold: DataFrame, cap: int | None = None) -> DataFrame:
    """Complete (Rainfall_Deviation, yield) pairs for the rainfall scatter view."""
    return scatter_series(gold, "Rainfall_Deviation", cap)


def yield_vs_climate_stress(gold: DataFrame, cap: int | None = None) -> DataFrame:
    """Complete (Climate_Stress_Index, yield) pairs for the stress scatter view."""
    return scatter_series(gold, "Climate_Stress_Index", cap)


def rainfall_series_yield_extent(gold: DataFrame) -> DataFrame:
    """Least and greatest yield over all complete rainfall pairs; (0.0, 1.0) when none."""
    if _unavailable(gold, ["Rainfall_Deviation", YIELD], "yield_min double", "yield extent") is not None:
        return gold.sparkSession.createDataFrame([(0.0, 1.0)], "yield_min double, yield_max double")
    pairs = complete_pairs(gold, "Rainfall_Deviation", YIELD)
    return value_extent(pairs, YIELD).toDF("yield_min", "yield_max")


def sampled_rainfall_scatter(gold: DataFrame, fraction: float = 0.01, seed: int = 7, key_cols=None) -> DataFrame:
    """Independent ``fraction`` sample of the complete rainfall pairs, reproducible by seed.

    ``key_cols`` names columns that tell repeated rows apart (a row key);
    the sample is a filter on a hash of them, so it needs no shuffle.
    """
    keep = list(key_cols or [])
    x = "Rainfall_Deviation"
    pairs = gold.select(col_of(x).cast("double").alias(x), col_of(YIELD).cast("double").alias(YIELD), *keep).where(
        is_present(col_of(x)) & is_present(col_of(YIELD))
    )
    return hashed_sample(pairs, fraction, seed, keep or None).select(x, YIELD)


def support_uplift_by_crop(gold: DataFrame) -> DataFrame:
    """Per crop: mean yield with both supports against neither, and the difference."""
    lvl = F.col("Support_Level")
    y = col_of(YIELD)
    agg = gold.groupBy("Crop").agg(
        F.count_if(lvl == 0).cast("bigint").alias("rows_none"),
        F.count_if(lvl == 2).cast("bigint").alias("rows_both"),
        F.avg(F.when(lvl == 0, y)).alias("yield_none"),
        F.avg(F.when(lvl == 2, y)).alias("yield_both"),
    )
    return agg.withColumn("uplift", F.col("yield_both") - F.col("yield_none"))


def yield_by_crop_support(gold: DataFrame) -> DataFrame:
    """Row count and mean yield per (Crop, Support_Level)."""
    return gold.groupBy("Crop", "Support_Level").agg(
        F.count(F.lit(1)).alias("obs_count"), _mean_yield().alias("avg_yield")
    )


def yield_by_crop_region(gold: DataFrame) -> DataFrame:
    """Row count, mean yield and mean rainfall deviation per (Crop, Region)."""
    return gold.groupBy("Crop", "Region").agg(
        F.count(F.lit(1)).alias("obs_count"),
        _mean_yield().alias("avg_yield"),
        F.avg("Rainfall_Deviation").alias("avg_rainfall_deviation"),
    )


def yield_by_weather_condition(silver: DataFrame) -> DataFrame:
    """Row count and mean yield per raw weather text, outside the vocabulary included."""
    return silver.groupBy("Weather_Condition").agg(
        F.count(F.lit(1)).alias("obs_count"), _mean_yield().alias("avg_yield")
    )


def weather_mix_by_region(silver: DataFrame) -> DataFrame:
    """Per region, the share of rows under each weather indicator and outside them."""
    none = (F.col("Weather_Sunny") == 0) & (F.col("Weather_Rainy") == 0) & (F.col("Weather_Cloudy") == 0)
    return silver.groupBy("Region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("Weather_Sunny").cast("double")).alias("share_sunny"),
        F.avg(F.col("Weather_Rainy").cast("double")).alias("share_rainy"),
        F.avg(F.col("Weather_Cloudy").cast("double")).alias("share_cloudy"),
        F.avg(F.when(none, 1.0).otherwise(0.0)).alias("share_other"),
    )


def support_level_share_by_region(gold: DataFrame) -> DataFrame:
    """Per (Region, Support_Level): rows and their share of the region's rows.

    The region totals come from the same grouped rows (one small window over
    the aggregated pairs), not from a second pass over the data.
    """
    pairs = gold.groupBy("Region", "Support_Level").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("Region"))
    return pairs.withColumn("share", F.col("rows") / total)


def nutrient_ratio_summary_by_crop(gold: DataFrame) -> DataFrame:
    """Per crop: rows, mean fertility index and mean nutrient ratios (NULLs skipped)."""
    return gold.groupBy("Crop").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("Soil_Fertility_Index").alias("avg_fertility"),
        F.avg("N_to_P").alias("avg_n_to_p"),
        F.avg("P_to_K").alias("avg_p_to_k"),
        F.avg("N_to_K").alias("avg_n_to_k"),
    )


def yield_by_harvest_duration_band(gold: DataFrame, width: int = 30) -> DataFrame:
    """Rows, mean yield and stress-index coverage per band of days to harvest."""
    band = (F.floor(F.col("Days_to_Harvest") / F.lit(width)) * width).cast("int")
    return gold.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("obs_count"),
        _mean_yield().alias("avg_yield"),
        F.count("Climate_Stress_Index").alias("stress_rows"),
    )


def yield_by_soil_type(gold: DataFrame) -> DataFrame:
    """Rows, mean yield and mean fertility index per soil type."""
    return gold.groupBy("Soil_Type").agg(
        F.count(F.lit(1)).alias("obs_count"),
        _mean_yield().alias("avg_yield"),
        F.avg("Soil_Fertility_Index").alias("avg_soil_fertility"),
    )


def yield_by_fertility_band(gold: DataFrame, width: float = 10.0) -> DataFrame:
    """Rows and mean yield per band of the fertility index."""
    band = (F.floor(F.col("Soil_Fertility_Index") / F.lit(width)) * F.lit(width)).cast("int")
    return gold.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("obs_count"), _mean_yield().alias("avg_yield")
    )


def yield_by_bin(gold: DataFrame, col: str, width: float) -> DataFrame:
    """Rows and mean yield per ``[b, b + width)`` bin of ``col``; NULL/NaN left out."""
    v = col_of(col)
    binned = gold.where(is_present(v)).withColumn("bin_start", F.floor(v / F.lit(width)) * F.lit(width))
    return binned.groupBy(F.col("bin_start").cast("double").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("obs_count"), _mean_yield().alias("avg_yield")
    )


def yield_by_rainfall_deviation_bin(gold: DataFrame) -> DataFrame:
    """Mean yield in 5 cm bins of rainfall deviation."""
    return yield_by_bin(gold, "Rainfall_Deviation", 5.0)


def yield_by_climate_stress_bin(gold: DataFrame) -> DataFrame:
    """Mean yield in unit bins of the climate stress index."""
    return yield_by_bin(gold, "Climate_Stress_Index", 1.0)


def climate_stress_summary_by_region(gold: DataFrame) -> DataFrame:
    """Per region, over rows with a stress index: count, range, mean, and mean yield."""
    s = F.col("Climate_Stress_Index")
    return (
        gold.where(s.isNotNull())
        .groupBy("Region")
        .agg(
            F.count(F.lit(1)).alias("stress_rows"),
            F.min(s).alias("min_stress"),
            F.max(s).alias("max_stress"),
            F.avg(s).alias("avg_stress"),
            _mean_yield().alias("avg_yield"),
        )
    )


def yield_by_season_year(silver: DataFrame) -> DataFrame:
    """Per (Crop, season_year): rows, mean yield and change from the previous season.

    A missing season gives NULL rather than the season before it.
    """
    by_season = Window.partitionBy("Crop").orderBy("season_year")
    follows = F.lag("season_year").over(by_season) == F.col("season_year") - 1
    seasons = silver.groupBy("Crop", "season_year").agg(
        F.count(F.lit(1)).alias("obs_count"), _mean_yield().alias("avg_yield")
    )
    compared = seasons.withColumn("prev_avg_yield", F.when(follows, F.lag("avg_yield").over(by_season)))
    return compared.withColumn("yield_change", F.col("avg_yield") - F.col("prev_avg_yield"))


def yield_by_field(silver: DataFrame) -> DataFrame:
    """Per field (NULL one group): rows, yield mean/min/max and observation span."""
    y = col_of(YIELD)
    return silver.groupBy("field_id").agg(
        F.count(F.lit(1)).alias("obs_count"),
        F.avg(y).alias("avg_yield"),
        F.min(y).alias("min_yield"),
        F.max(y).alias("max_yield"),
        F.min("observed_on").alias("first_observed"),
        F.max("observed_on").alias("last_observed"),
    )


def yield_by_farm(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Per farm: observed fields, rows, mean yield and registered area of observed fields.

    Observations are first reduced to one row per field (map-side combine, so
    a heavily observed field costs nothing extra), then joined to the
    registry, which holds each field once.
    """
    y = col_of(YIELD)
    per_field = silver.where(F.col("field_id").isNotNull()).groupBy("field_id").agg(
        F.count(F.lit(1)).alias("__rows"), F.sum(y).alias("__ysum"), F.count(y).alias("__yn")
    )
    fields = registry.select(F.col("field_id").alias("__fid"), "farm_code", "area_ha")
    joined = per_field.join(fields, F.col("field_id") == F.col("__fid"), "inner")
    return joined.groupBy("farm_code").agg(
        F.count(F.lit(1)).alias("fields_observed"),
        F.sum("__rows").alias("obs_count"),
        (F.sum("__ysum") / F.sum("__yn")).alias("avg_yield"),
        F.sum(F.coalesce(F.col("area_ha"), F.lit(0.0))).alias("registered_area_ha"),
    )


def top_fields_by_mean_yield(silver: DataFrame, n: int = 10, min_obs: int = 20) -> DataFrame:
    """Per crop, the ``n`` fields with the highest mean yield among fields with
    at least ``min_obs`` observations; ties broken by field id."""
    groups = silver.where(F.col("field_id").isNotNull()).groupBy("Crop", "field_id").agg(
        F.count(F.lit(1)).alias("obs_count"), _mean_yield().alias("avg_yield")
    )
    eligible = groups.where(F.col("obs_count") >= min_obs)
    ranked = top_n_per_group(eligible, ["Crop"], [F.desc_nulls_last("avg_yield"), F.asc("field_id")], n)
    return ranked.select("Crop", F.col("rank").cast("int"), "field_id", "obs_count", "avg_yield")


def median_yield_by_crop(gold: DataFrame) -> DataFrame:
    """Exact quartiles and median of yield per crop, with the value count."""
    return exact_quantiles(gold, ["Crop"], YIELD, {"p25": 0.25, "median": 0.5, "p75": 0.75}, "obs_count", keep_empty=True)


def approx_yield_quantiles_by_crop(gold: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th yield percentiles per crop, from sketches."""
    return approx_quantiles(gold, ["Crop"], YIELD, {"p10": 0.1, "p50": 0.5, "p90": 0.9}, "obs_count", keep_empty=True)


def approx_rainfall_deviation_percentiles(gold: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of rainfall deviation per region."""
    return approx_quantiles(
        gold, ["Region"], "Rainfall_Deviation", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, "value_count"
    )


def pair_correlation_by_crop(gold: DataFrame, x: str) -> DataFrame:
    """Per crop: complete (x, yield) pair count, Pearson correlation and slope of yield on x.

    Built from mergeable moments (``corr``, ``covar_pop``, ``var_pop``); both
    are NULL below two pairs or when x is constant, and the correlation also
    when yield is constant.
    """
    pairs = gold.select("Crop", col_of(x).cast("double").alias("__x"), col_of(YIELD).cast("double").alias("__y")).where(
        is_present(F.col("__x")) & is_present(F.col("__y"))
    )
    agg = pairs.groupBy("Crop").agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.covar_pop("__x", "__y").alias("__cov"),
        F.var_pop("__x").alias("__vx"),
        F.var_pop("__y").alias("__vy"),
    )
    valid = (F.col("pair_count") >= 2) & (F.col("__vx") > 0)
    corr = F.col("__cov") / F.sqrt(F.col("__vx") * F.col("__vy"))
    return agg.select(
        "Crop",
        "pair_count",
        F.when(valid & (F.col("__vy") > 0), corr).alias("correlation"),
        F.when(valid, F.col("__cov") / F.col("__vx")).alias("slope"),
    )


def yield_rainfall_correlation_by_crop(gold: DataFrame) -> DataFrame:
    """How strongly yield moves with rainfall deviation, per crop."""
    return pair_correlation_by_crop(gold, "Rainfall_Deviation")


def yield_stress_correlation_by_crop(gold: DataFrame) -> DataFrame:
    """How strongly yield moves with the climate stress index, per crop."""
    return pair_correlation_by_crop(gold, "Climate_Stress_Index")


# ------------------------------------------------- the same results in DuckDB SQL

_G = SILVER_GOLD_ROWS_CTE
_Y = "Yield_tons_per_hectare"


def _present(c: str) -> str:
    return f"{c} IS NOT NULL AND NOT isnan({c})"


# Mean yield per support level, level as text, NULL first.
MEAN_YIELD_BY_SUPPORT_SQL = _G + f"""
SELECT CAST(Support_Level AS VARCHAR) AS Support_Level, avg({_Y}) AS avg_yield
FROM gold GROUP BY Support_Level ORDER BY gold.Support_Level NULLS FIRST
"""

# Yield extent over complete rainfall pairs.
RAINFALL_SERIES_YIELD_EXTENT_SQL = _G + f"""
SELECT coalesce(min({_Y}), 0.0) AS yield_min, coalesce(max({_Y}), 1.0) AS yield_max
FROM gold WHERE {_present('Rainfall_Deviation')} AND {_present(_Y)}
"""

# Yield with both supports against neither, per crop.
SUPPORT_UPLIFT_BY_CROP_SQL = _G + f"""
SELECT Crop,
  CAST(count(*) FILTER (WHERE Support_Level = 0) AS BIGINT) AS rows_none,
  CAST(count(*) FILTER (WHERE Support_Level = 2) AS BIGINT) AS rows_both,
  avg({_Y}) FILTER (WHERE Support_Level = 0) AS yield_none,
  avg({_Y}) FILTER (WHERE Support_Level = 2) AS yield_both,
  avg({_Y}) FILTER (WHERE Support_Level = 2) - avg({_Y}) FILTER (WHERE Support_Level = 0) AS uplift
FROM gold GROUP BY Crop
"""

# Mean yield per crop and support level.
YIELD_BY_CROP_SUPPORT_SQL = _G + f"""
SELECT Crop, Support_Level, CAST(count(*) AS BIGINT) AS obs_count, avg({_Y}) AS avg_yield
FROM gold GROUP BY Crop, Support_Level
"""

# Mean yield and rainfall deviation per crop and region.
YIELD_BY_CROP_REGION_SQL = _G + f"""
SELECT Crop, Region, CAST(count(*) AS BIGINT) AS obs_count, avg({_Y}) AS avg_yield,
  avg(Rainfall_Deviation) AS avg_rainfall_deviation
FROM gold GROUP BY Crop, Region
"""

# Mean yield per raw weather text.
YIELD_BY_WEATHER_CONDITION_SQL = _G + f"""
SELECT Weather_Condition, CAST(count(*) AS BIGINT) AS obs_count, avg({_Y}) AS avg_yield
FROM silver GROUP BY Weather_Condition
"""

# Weather indicator shares per region.
WEATHER_MIX_BY_REGION_SQL = _G + """
SELECT Region, CAST(count(*) AS BIGINT) AS rows,
  avg(Weather_Sunny) AS share_sunny, avg(Weather_Rainy) AS share_rainy, avg(Weather_Cloudy) AS share_cloudy,
  avg(CASE WHEN Weather_Sunny = 0 AND Weather_Rainy = 0 AND Weather_Cloudy = 0 THEN 1.0 ELSE 0.0 END) AS share_other
FROM silver GROUP BY Region
"""

# Share of each support level within each region.
SUPPORT_LEVEL_SHARE_BY_REGION_SQL = _G + """
SELECT Region, Support_Level, CAST(count(*) AS BIGINT) AS rows,
  count(*) / sum(count(*)) OVER (PARTITION BY Region) AS share
FROM gold GROUP BY Region, Support_Level
"""

# Mean fertility index and nutrient ratios per crop.
NUTRIENT_RATIO_SUMMARY_BY_CROP_SQL = _G + """
SELECT Crop, CAST(count(*) AS BIGINT) AS rows, avg(Soil_Fertility_Index) AS avg_fertility,
  avg(N_to_P) AS avg_n_to_p, avg(P_to_K) AS avg_p_to_k, avg(N_to_K) AS avg_n_to_k
FROM gold GROUP BY Crop
"""

# Mean yield per 30-day band of days to harvest.
YIELD_BY_HARVEST_DURATION_BAND_SQL = _G + f"""
SELECT CAST(floor(Days_to_Harvest / 30) * 30 AS INTEGER) AS band_start, CAST(count(*) AS BIGINT) AS obs_count,
  avg({_Y}) AS avg_yield, CAST(count(Climate_Stress_Index) AS BIGINT) AS stress_rows
FROM gold GROUP BY 1
"""

# Mean yield and fertility index per soil type.
YIELD_BY_SOIL_TYPE_SQL = _G + f"""
SELECT Soil_Type, CAST(count(*) AS BIGINT) AS obs_count, avg({_Y}) AS avg_yield,
  avg(Soil_Fertility_Index) AS avg_soil_fertility
FROM gold GROUP BY Soil_Type
"""

# Mean yield per ten-point band of the fertility index.
YIELD_BY_FERTILITY_BAND_SQL = _G + f"""
SELECT CAST(floor(Soil_Fertility_Index / 10.0) * 10 AS INTEGER) AS band_start,
  CAST(count(*) AS BIGINT) AS obs_count, avg({_Y}) AS avg_yield
FROM gold GROUP BY 1
"""

# Mean yield per 5 cm bin of rainfall deviation.
YIELD_BY_RAINFALL_DEVIATION_BIN_SQL = _G + f"""
SELECT floor(Rainfall_Deviation / 5.0) * 5.0 AS bin_start, CAST(count(*) AS BIGINT) AS obs_count, avg({_Y}) AS avg_yield
FROM gold WHERE {_present('Rainfall_Deviation')} GROUP BY 1
"""

# Mean yield per unit bin of the climate stress index.
YIELD_BY_CLIMATE_STRESS_BIN_SQL = _G + f"""
SELECT floor(Climate_Stress_Index / 1.0) * 1.0 AS bin_start, CAST(count(*) AS BIGINT) AS obs_count, avg({_Y}) AS avg_yield
FROM gold WHERE {_present('Climate_Stress_Index')} GROUP BY 1
"""

# Stress index range and mean per region, with mean yield.
CLIMATE_STRESS_SUMMARY_BY_REGION_SQL = _G + f"""
SELECT Region, CAST(count(*) AS BIGINT) AS stress_rows, min(Climate_Stress_Index) AS min_stress,
  max(Climate_Stress_Index) AS max_stress, avg(Climate_Stress_Index) AS avg_stress, avg({_Y}) AS avg_yield
FROM gold WHERE Climate_Stress_Index IS NOT NULL GROUP BY Region
"""

# Mean yield per crop and season with the change from the season before.
YIELD_BY_SEASON_YEAR_SQL = _G + f""",
per_season AS (
  SELECT Crop, season_year, CAST(count(*) AS BIGINT) AS obs_count, avg({_Y}) AS avg_yield
  FROM silver GROUP BY Crop, season_year
)
SELECT a.Crop, a.season_year, a.obs_count, a.avg_yield, b.avg_yield AS prev_avg_yield,
  a.avg_yield - b.avg_yield AS yield_change
FROM per_season a LEFT JOIN per_season b
  ON a.Crop IS NOT DISTINCT FROM b.Crop AND b.season_year = a.season_year - 1
"""

# Count and yield statistics per field.
YIELD_BY_FIELD_SQL = _G + f"""
SELECT field_id, CAST(count(*) AS BIGINT) AS obs_count, avg({_Y}) AS avg_yield, min({_Y}) AS min_yield,
  max({_Y}) AS max_yield, min(observed_on) AS first_observed, max(observed_on) AS last_observed
FROM silver GROUP BY field_id
"""

# Mean yield per farm through the registry.
YIELD_BY_FARM_SQL = _G + f""",
per_field AS (
  SELECT field_id, count(*) AS n, sum({_Y}) AS ysum, count({_Y}) AS yn
  FROM silver WHERE field_id IS NOT NULL GROUP BY field_id
)
SELECT r.farm_code, CAST(count(*) AS BIGINT) AS fields_observed, CAST(sum(p.n) AS BIGINT) AS obs_count,
  sum(p.ysum) / sum(p.yn) AS avg_yield, sum(coalesce(r.area_ha, 0.0)) AS registered_area_ha
FROM per_field p JOIN field_registry r ON p.field_id = r.field_id
GROUP BY r.farm_code
"""

# Ten best fields by mean yield per crop among fields with at least 20 rows.
TOP_FIELDS_BY_MEAN_YIELD_SQL = _G + f""",
per_field AS (
  SELECT Crop, field_id, CAST(count(*) AS BIGINT) AS obs_count, avg({_Y}) AS avg_yield
  FROM silver WHERE field_id IS NOT NULL GROUP BY Crop, field_id HAVING count(*) >= 20
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Crop ORDER BY avg_yield DESC NULLS LAST, field_id) AS INTEGER) AS rank
  FROM per_field
)
SELECT Crop, rank, field_id, obs_count, avg_yield FROM ranked WHERE rank <= 10
"""

# Exact yield quartiles per crop.
MEDIAN_YIELD_BY_CROP_SQL = _G + f"""
SELECT Crop, CAST(count(*) AS BIGINT) AS obs_count, quantile_cont({_Y}, 0.25) AS p25,
  quantile_cont({_Y}, 0.5) AS median, quantile_cont({_Y}, 0.75) AS p75
FROM gold WHERE {_present(_Y)} GROUP BY Crop
"""


def _correlation_sql(x: str) -> str:
    return _G + f""",
pairs AS (SELECT Crop, {x} AS x, {_Y} AS y FROM gold WHERE {_present(x)} AND {_present(_Y)}),
moments AS (
  SELECT Crop, CAST(count(*) AS BIGINT) AS pair_count, covar_pop(y, x) AS cov, var_pop(x) AS vx, var_pop(y) AS vy
  FROM pairs GROUP BY Crop
)
SELECT Crop, pair_count,
  CASE WHEN pair_count >= 2 AND vx > 0 AND vy > 0 THEN cov / sqrt(vx * vy) END AS correlation,
  CASE WHEN pair_count >= 2 AND vx > 0 THEN cov / vx END AS slope
FROM moments
"""


# Correlation and slope of yield on rainfall deviation per crop.
YIELD_RAINFALL_CORRELATION_BY_CROP_SQL = _correlation_sql("Rainfall_Deviation")

# Correlation and slope of yield on the stress index per crop.
YIELD_STRESS_CORRELATION_BY_CROP_SQL = _correlation_sql("Climate_Stress_Index")
