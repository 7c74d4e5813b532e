"""Runnable jobs over a folder of observation tables.

Each job takes a Spark session and the folder holding ``crop_observations``,
``field_registry`` and ``upload_lines`` (one Parquet file or folder each) and
returns a DataFrame. Jobs that write keep their outputs under
``cropflow.workspace`` (or ``spark.checkpoint.dir``) and return what they
wrote, read back.

Reports over "gold rows" run the silver and gold transforms in-plan from the
raw table rather than reading a stored layer, so they always reflect the
current input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropflow import operators
from cropflow.functions import is_present
from cropflow.plans import audits, fields, layers, models, observations, pipeline, reports, running_means, uploads
from cropflow.plans.versions import PublishedLayers
from cropflow.schema import MEASUREMENT_COLUMNS, MODEL_FEATURES, OBSERVATION_SCHEMA_DDL, TARGET
from cropflow.session import job_root
from cropflow.sources import parquet_scan, parquet_sink_compact, parse_upload_lines, upload_headers

log = logging.getLogger(__name__)

# Hidden row key: source file and row position, which tell re-sent copies apart.
ROW_KEY = ("__file", "__row")


# ------------------------------------------------------------------- inputs


def observations_table(spark: SparkSession, data_dir: str, with_row_key: bool = False) -> DataFrame:
    """The raw crop observation table."""
    df = spark.read.parquet(f"{data_dir}/crop_observations.parquet")
    if with_row_key:
        df = df.select("*", F.col("_metadata.file_path").alias(ROW_KEY[0]), F.col("_metadata.row_index").alias(ROW_KEY[1]))
    return df


def field_registry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The field registry."""
    return spark.read.parquet(f"{data_dir}/field_registry.parquet")


def upload_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded observation files, one row per text line."""
    return spark.read.parquet(f"{data_dir}/upload_lines.parquet")


def silver_rows(spark: SparkSession, data_dir: str, with_row_key: bool = False, columns=None) -> DataFrame:
    """Silver rows (or just the named columns) computed from the raw table."""
    return layers.silver_transform(observations_table(spark, data_dir, with_row_key), columns)


def gold_rows(spark: SparkSession, data_dir: str, with_row_key: bool = False, columns=None) -> DataFrame:
    """Gold rows (or just the named columns) computed from the raw table."""
    keep = ROW_KEY if with_row_key else ()
    return layers.gold_curate(silver_rows(spark, data_dir, with_row_key, columns), keep)


# ------------------------------------------------------------ profiles, fills


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of the raw table."""
    return operators.table_profile(observations_table(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every raw column, before any filling."""
    return operators.null_counts(observations_table(spark, data_dir))


def numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean and value count of each measurement column: the fill values."""
    return operators.numeric_means(observations_table(spark, data_dir), MEASUREMENT_COLUMNS)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table with measurement gaps filled by column means, types kept."""
    return operators.impute_mean(observations_table(spark, data_dir), MEASUREMENT_COLUMNS)


# ---------------------------------------------------------- single features


def rainfall_unit_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded rainfall in mm and the derived rainfall in cm, per row."""
    return observations.rainfall_unit_conversion(observations_table(spark, data_dir))


def temperature_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded temperature as Temperature_C, per row."""
    return observations.temperature_rounding(observations_table(spark, data_dir))


def flags_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fertiliser and irrigation flags as 1, 0 or NULL, per row."""
    return observations.flag_values(observations_table(spark, data_dir))


def region_rainfall_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rainfall in cm per exact region, over the unfilled rows."""
    return observations.region_rainfall_mean(observations_table(spark, data_dir))


def region_rainfall_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's rainfall against its region's mean, in cm."""
    return observations.region_rainfall_deviation(observations_table(spark, data_dir))


def soil_fertility_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed fertility index per row."""
    return observations.soil_fertility_index(observations_table(spark, data_dir))


def nutrient_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded nutrient ratios per row."""
    return observations.nutrient_ratios(observations_table(spark, data_dir))


def support_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support level per row from the raw flags."""
    return observations.support_level(observations_table(spark, data_dir))


def weather_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather indicators per row."""
    return observations.weather_one_hot(observations_table(spark, data_dir))


def climate_stress_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate stress per row over the unfilled rows."""
    return observations.climate_stress_index(observations_table(spark, data_dir))


# ------------------------------------------------------------------ layers


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw NULLs, store silver as Parquet and CSV, and return the silver rows.

    The returned rows are not the stored ones: a partitioned store turns an
    empty Crop or Region into NULL.
    """
    paths = layers.LayerPaths(job_root(spark, "silver_transform", data_dir))
    raw = observations_table(spark, data_dir)
    silver = layers.silver_transform(raw)
    log.info("NULL counts before filling: %s", operators.null_counts(raw).first().asDict())
    layers.store_silver(spark, silver, paths)
    return silver


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw table as bronze Parquet and CSV; return the landed Parquet rows."""
    paths = layers.LayerPaths(job_root(spark, "bronze_ingest", data_dir))
    layers.bronze_layer(spark, observations_table(spark, data_dir), paths)
    return parquet_scan(spark, paths.bronze_parquet)


def silver_partitioned_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store silver partitioned by Crop then Region and return it read back."""
    paths = layers.LayerPaths(job_root(spark, "silver_partitioned_store", data_dir))
    return layers.store_silver(spark, silver_rows(spark, data_dir), paths)


def gold_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver stored partitioned, then gold projected from the store and written."""
    paths = layers.LayerPaths(job_root(spark, "gold_curate", data_dir))
    silver = silver_rows(spark, data_dir)
    layers.store_silver(spark, silver, paths)
    return layers.gold_layer(spark, paths, silver_schema=silver.schema)


def gold_csv_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold written as CSV part files, then read back and cast to gold types."""
    paths = layers.LayerPaths(job_root(spark, "gold_csv_read_back", data_dir))
    silver = silver_rows(spark, data_dir)
    layers.store_silver(spark, silver, paths)
    layers.gold_layer(spark, paths, silver_schema=silver.schema)
    return layers.read_gold_csv(spark, paths.gold_csv)


def full_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver, gold and the three stored reports, in order; returns gold.

    No database target is configured for table jobs, so the export stage is
    skipped here; call :func:`cropflow.plans.pipeline.full_layer_refresh`
    with a :class:`~cropflow.plans.pipeline.JdbcTarget` to include it.
    """
    paths = layers.LayerPaths(job_root(spark, "full_layer_refresh", data_dir))
    return pipeline.full_layer_refresh(spark, observations_table(spark, data_dir), paths)


# ----------------------------------------------------------------- reports


def yield_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield per support level, stored as a report table and read back."""
    out = job_root(spark, "yield_by_support", data_dir)
    # At most four rows; one file keeps the level order on disk.
    reports.yield_by_support(gold_rows(spark, data_dir, columns=["Support_Level", "Yield_tons_per_hectare"])).coalesce(1).write.mode("overwrite").parquet(out)
    return parquet_scan(spark, out).orderBy(F.asc_nulls_first(F.col("Support_Level").cast("int")))


def yield_vs_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped rainfall-deviation scatter series, stored and read back."""
    out = job_root(spark, "yield_vs_rainfall", data_dir)
    parquet_sink_compact(reports.yield_vs_rainfall(silver_rows(spark, data_dir), reports.SCATTER_CAP), out)
    return parquet_scan(spark, out)


def yield_vs_climate_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped climate-stress scatter series, stored and read back."""
    out = job_root(spark, "yield_vs_climate_stress", data_dir)
    parquet_sink_compact(reports.yield_vs_climate_stress(silver_rows(spark, data_dir), reports.SCATTER_CAP), out)
    return parquet_scan(spark, out)


def rainfall_series_yield_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yield extent of all complete rainfall pairs."""
    return reports.rainfall_series_yield_extent(gold_rows(spark, data_dir))


def sampled_rainfall_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-percent reproducible sample of the complete rainfall pairs."""
    return reports.sampled_rainfall_scatter(gold_rows(spark, data_dir, with_row_key=True), key_cols=ROW_KEY)


def support_uplift_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crop, yield with both supports against neither."""
    return reports.support_uplift_by_crop(gold_rows(spark, data_dir, columns=["Crop", "Support_Level", "Yield_tons_per_hectare"]))


def yield_by_crop_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield per crop and support level."""
    return reports.yield_by_crop_support(gold_rows(spark, data_dir, columns=["Crop", "Support_Level", "Yield_tons_per_hectare"]))


def yield_by_crop_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield and rainfall deviation per crop and region."""
    return reports.yield_by_crop_region(gold_rows(spark, data_dir))


def yield_by_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield per raw weather text."""
    return reports.yield_by_weather_condition(silver_rows(spark, data_dir, columns=["Weather_Condition", "Yield_tons_per_hectare"]))


def weather_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather indicator shares per region."""
    return reports.weather_mix_by_region(silver_rows(spark, data_dir, columns=["Region", "Weather_Sunny", "Weather_Rainy", "Weather_Cloudy"]))


def support_level_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each support level within each region."""
    return reports.support_level_share_by_region(gold_rows(spark, data_dir, columns=["Region", "Support_Level"]))


def nutrient_ratio_summary_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fertility index and nutrient ratios per crop."""
    return reports.nutrient_ratio_summary_by_crop(gold_rows(spark, data_dir, columns=["Crop", "Soil_Fertility_Index", "N_to_P", "P_to_K", "N_to_K"]))


def yield_by_harvest_duration_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield per 30-day band of days to harvest."""
    return reports.yield_by_harvest_duration_band(gold_rows(spark, data_dir))


def yield_by_soil_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield and fertility index per soil type."""
    return reports.yield_by_soil_type(gold_rows(spark, data_dir, columns=["Soil_Type", "Soil_Fertility_Index", "Yield_tons_per_hectare"]))


def yield_by_fertility_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield per ten-point band of the fertility index."""
    return reports.yield_by_fertility_band(gold_rows(spark, data_dir, columns=["Soil_Fertility_Index", "Yield_tons_per_hectare"]))


def yield_by_rainfall_deviation_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield per 5 cm bin of rainfall deviation."""
    return reports.yield_by_rainfall_deviation_bin(gold_rows(spark, data_dir))


def yield_by_climate_stress_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield per unit bin of the climate stress index."""
    return reports.yield_by_climate_stress_bin(gold_rows(spark, data_dir))


def climate_stress_summary_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and mean of the stress index per region, with mean yield."""
    return reports.climate_stress_summary_by_region(gold_rows(spark, data_dir))


def yield_by_season_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield per crop and season, with the change from the season before."""
    return reports.yield_by_season_year(silver_rows(spark, data_dir, columns=["Crop", "season_year", "Yield_tons_per_hectare"]))


def yield_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation count and yield statistics per field."""
    return reports.yield_by_field(silver_rows(spark, data_dir, columns=["field_id", "observed_on", "Yield_tons_per_hectare"]))


def yield_by_farm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield per farm through the field registry."""
    return reports.yield_by_farm(silver_rows(spark, data_dir, columns=["field_id", "Yield_tons_per_hectare"]), field_registry_table(spark, data_dir))


def top_fields_by_mean_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best fields by mean yield per crop, among well-observed fields."""
    return reports.top_fields_by_mean_yield(silver_rows(spark, data_dir, columns=["Crop", "field_id", "Yield_tons_per_hectare"]))


def median_yield_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact yield quartiles per crop."""
    return reports.median_yield_by_crop(gold_rows(spark, data_dir, columns=["Crop", "Yield_tons_per_hectare"]))


def approx_yield_quantiles_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based yield percentiles per crop."""
    return reports.approx_yield_quantiles_by_crop(gold_rows(spark, data_dir, columns=["Crop", "Yield_tons_per_hectare"]))


def approx_rainfall_deviation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based rainfall deviation percentiles per region."""
    return reports.approx_rainfall_deviation_percentiles(gold_rows(spark, data_dir))


def yield_rainfall_correlation_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and slope of yield on rainfall deviation per crop."""
    return reports.yield_rainfall_correlation_by_crop(gold_rows(spark, data_dir))


def yield_stress_correlation_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and slope of yield on the climate stress index per crop."""
    return reports.yield_stress_correlation_by_crop(gold_rows(spark, data_dir))


# ------------------------------------------------------------------ audits


def region_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing readings per region, as delivered."""
    return audits.region_null_audit(observations_table(spark, data_dir))


def irrigation_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct irrigation texts, their counts and parsed values."""
    return audits.irrigation_flag_audit(observations_table(spark, data_dir))


def resent_observation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation ids delivered more than once, and whether the copies agree."""
    return audits.resent_observation_audit(observations_table(spark, data_dir))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals per observed month."""
    return audits.late_arrival_audit(observations_table(spark, data_dir))


def unregistered_field_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field ids cited by observations but missing from the registry."""
    return audits.unregistered_field_observations(observations_table(spark, data_dir), field_registry_table(spark, data_dir))


def observations_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct observations and arrival window per landing batch."""
    return audits.observations_per_source_file(observations_table(spark, data_dir))


def field_registry_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations disagreeing with their field's registered region or soil class."""
    return audits.field_registry_consistency(observations_table(spark, data_dir), field_registry_table(spark, data_dir))


def observations_after_retirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of fields after they left the registry, per farm."""
    return audits.observations_after_retirement(observations_table(spark, data_dir), field_registry_table(spark, data_dir))


def silver_repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values that silver fills, cannot read or cannot divide by."""
    return audits.silver_repair_log(observations_table(spark, data_dir))


def approx_distinct_fields_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct fields per region."""
    return audits.approx_distinct_fields_by_region(observations_table(spark, data_dir))


def sigma_clipped_region_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rainfall mean and spread per region after iterative 3-sigma clipping."""
    return operators.sigma_clip(observations_table(spark, data_dir), ["Region"], "Rainfall_mm", 3.0)


# ------------------------------------------------------------------ models


def yield_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares yield model over all gold rows."""
    return models.yield_linear_model(gold_rows(spark, data_dir))


def yield_linear_model_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares yield model per crop, with R squared."""
    return models.yield_linear_model_by_crop(gold_rows(spark, data_dir))


def yield_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions and residuals of the overall model for each silver row."""
    silver = silver_rows(spark, data_dir)
    model = models.yield_linear_model(layers.gold_curate(silver))
    return models.yield_model_predictions(silver, model)


def yield_boosted_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of a gradient-boosted tree yield model, over rows with a measured yield.

    Copies of an observation share its id, which keeps them on one side of the split.
    """
    measured = observations_table(spark, data_dir).withColumn("__measured", is_present(F.col("Yield_tons_per_hectare")))
    gold = layers.gold_curate(layers.silver_transform(measured), keep=("obs_id", "__measured"))
    return models.yield_boosted_tree_model(gold.where("__measured"), key_cols=["obs_id"])


def yield_model_season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the linear yield model per season, fitted on earlier seasons, over rows with a measured yield."""
    measured = observations_table(spark, data_dir).withColumn("__measured", is_present(F.col(TARGET)))
    silver = layers.silver_transform(measured, ["season_year", "__measured", TARGET, *MODEL_FEATURES])
    return models.yield_model_season_backtest(silver.where("__measured"))


# ----------------------------------------------------------------- uploads


def upload_header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header, missing soil columns and acceptance per uploaded CSV file."""
    return upload_headers(upload_lines_table(spark, data_dir))


def csv_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted uploaded CSV files into typed rows, land them and return them.

    Rejected files and their missing columns are stored beside the rows.
    """
    root = job_root(spark, "csv_upload_ingest", data_dir)
    lines = upload_lines_table(spark, data_dir)
    headers = upload_headers(lines)
    parquet_sink_compact(headers.where(~F.col("accepted")).select("file_id", "file_name", "missing_columns"), f"{root}/rejected")
    parquet_sink_compact(parse_upload_lines(lines, headers), f"{root}/bronze")
    return parquet_scan(spark, f"{root}/bronze")


def merged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed and uploaded observations in one stored table, each observation once.

    Uploaded rows without an observation id are stored apart.
    """
    root = job_root(spark, "merged_observations", data_dir)
    lines = upload_lines_table(spark, data_dir)
    uploaded = parse_upload_lines(lines, keep=["file_name"])
    parquet_sink_compact(uploaded.where("obs_id IS NULL"), f"{root}/without_id")
    parquet_sink_compact(fields.merge_feeds(observations_table(spark, data_dir), uploaded), f"{root}/merged")
    return parquet_scan(spark, f"{root}/merged")


def upload_silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of accepted uploads, also stored partitioned by Crop and Region under their own root."""
    paths = layers.LayerPaths(job_root(spark, "upload_silver_transform", data_dir))
    silver = uploads.upload_silver(upload_lines_table(spark, data_dir))
    layers.store_silver(spark, silver, paths)
    return silver


def rejected_upload_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of rejected uploads with the silver features that their columns allow."""
    return uploads.recover_rejected(upload_lines_table(spark, data_dir))


def reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded files that repeat an earlier one line for line."""
    return audits.reuploaded_files(upload_lines_table(spark, data_dir))


def both_feeds_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All layers of both feeds together, published as one version; returns gold."""
    uploaded = parse_upload_lines(upload_lines_table(spark, data_dir), keep=["file_name"])
    store = PublishedLayers(job_root(spark, "both_feeds_gold_refresh", data_dir))
    return pipeline.refresh_both_feeds(spark, observations_table(spark, data_dir), uploaded, store)


def incremental_silver_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill means and regional rainfall after each month of arrivals, from stored sums."""
    state = f"{job_root(spark, 'incremental_silver_means', data_dir)}/sums"
    month = running_means.received_month(F.col("received_at"))
    running_means.absorb_arrivals(observations_table(spark, data_dir), state, month)
    return running_means.means_by_month(spark, state)


# ------------------------------------------------------------------ fields


def crop_rotation_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield per crop and the crop grown there the season before."""
    return fields.crop_rotation_yield(observations_table(spark, data_dir))


def crop_production_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated harvest per region, season and crop."""
    return fields.crop_production_by_region(observations_table(spark, data_dir), field_registry_table(spark, data_dir))


def yield_gap_by_farm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tons per farm and season that its fields fall short of the best comparable ones."""
    return fields.yield_gap_by_farm(observations_table(spark, data_dir), field_registry_table(spark, data_dir))


def management_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields grouped into eight zones of similar climate and soil."""
    return fields.management_zones(silver_rows(spark, data_dir, columns=["field_id", *fields.ZONE_MEANS]))


def yield_anomaly_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field seasons whose yield is far from that of their crop and region."""
    return fields.yield_anomaly_by_field(observations_table(spark, data_dir))


def observation_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which each field was observed without a long break."""
    return fields.observation_campaigns(observations_table(spark, data_dir))


def yield_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of steady monthly yield per crop and region."""
    return fields.yield_change_points(observations_table(spark, data_dir))


# ------------------------------------------------- the same results in DuckDB SQL

_RAW_COLUMNS = [part.strip().split(" ", 1)[0] for part in OBSERVATION_SCHEMA_DDL.split(",")]
_RAW_TYPES = dict(part.strip().split(" ", 1) for part in OBSERVATION_SCHEMA_DDL.split(","))


def _sql_value(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END" if _RAW_TYPES[c] == "double" else c


# Row count, column count and names of the raw table.
TABLE_PROFILE_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST({len(_RAW_COLUMNS)} AS INTEGER) AS column_count, "
    "[" + ", ".join(f"'{c}'" for c in _RAW_COLUMNS) + "] AS column_names FROM crop_observations"
)

# NULL count per raw column.
NULL_COUNTS_SQL = (
    "SELECT "
    + ", ".join(f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}" for c in _RAW_COLUMNS)
    + " FROM crop_observations"
)

# Mean and value count of each measurement column.
NUMERIC_MEANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(avg({_sql_value(c)}) AS DOUBLE) AS mean, "
    f"CAST(count({_sql_value(c)}) AS BIGINT) AS non_null FROM crop_observations"
    for c in MEASUREMENT_COLUMNS
)

# The raw table with measurement gaps filled by column means.
IMPUTE_MEAN_SQL = (
    "WITH fill AS (SELECT "
    + ", ".join(
        (f"avg({_sql_value(c)}) AS {c}" if _RAW_TYPES[c] == "double" else f"CAST(trunc(avg({c})) AS INTEGER) AS {c}")
        for c in MEASUREMENT_COLUMNS
    )
    + " FROM crop_observations) SELECT o.* REPLACE ("
    + ", ".join(
        (
            f"CASE WHEN o.{c} IS NULL OR isnan(o.{c}) THEN fill.{c} ELSE o.{c} END AS {c}"
            if _RAW_TYPES[c] == "double"
            else f"coalesce(o.{c}, fill.{c}) AS {c}"
        )
        for c in MEASUREMENT_COLUMNS
    )
    + ") FROM crop_observations o CROSS JOIN fill"
)
