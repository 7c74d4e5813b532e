"""Bronze, silver and gold: the curated layers of crop observations.

``silver_transform`` and ``gold_curate`` are pure transforms, so every report
can run them in-plan; the ``*_layer`` jobs add the writes. A layer job
validates its input from the schema alone before it writes anything, and
each write replaces its target whole, so rerunning a stopped run leaves one
complete set of outputs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cropflow.functions import col_of
from cropflow.operators import (
    convert_unit,
    derive_if_present,
    flags_to_int,
    impute_mean,
    interaction_index,
    missing_columns,
    null_counts,
    one_hot,
    pairwise_ratios,
    partition_deviation,
    require_columns,
    round_rename,
    row_mean,
    select_present,
    table_profile,
)
from cropflow.schema import (
    FLAG_COLUMNS,
    GOLD_COLUMNS,
    GOLD_SCHEMA_DDL,
    OBSERVATION_SCHEMA_DDL,
    REQUIRED_SOIL_COLUMNS,
    SILVER_FILL_COLUMNS,
    SILVER_PARTITION_COLUMNS,
    SILVER_REQUIRED_COLUMNS,
    WEATHER_VOCABULARY,
)
from cropflow.sources import (
    csv_scan,
    csv_dir_scan,
    csv_sink,
    csv_sink_compact,
    parquet_partitioned_scan,
    parquet_scan,
    parquet_sink_compact,
    parquet_sink_partitioned,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayerPaths:
    """Where the layers of one pipeline live, under a caller-chosen root."""

    root: str

    @property
    def bronze_parquet(self) -> str:
        return f"{self.root}/bronze/parquet"

    @property
    def bronze_csv(self) -> str:
        return f"{self.root}/bronze/csv"

    @property
    def silver_parquet(self) -> str:
        return f"{self.root}/silver/parquet"

    @property
    def silver_csv(self) -> str:
        return f"{self.root}/silver/csv"

    @property
    def gold_parquet(self) -> str:
        return f"{self.root}/gold/parquet"

    @property
    def gold_csv(self) -> str:
        return f"{self.root}/gold/csv"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"


# ---------------------------------------------------------------- transforms


# Raw measurements behind each derived column.
MEASURED_FROM = {
    "Rainfall_cm": ("Rainfall_mm",),
    "Avg_Rainfall": ("Rainfall_mm",),
    "Rainfall_Deviation": ("Rainfall_mm",),
    "Temperature_C": ("Temperature_Celsius",),
    "Soil_Fertility_Index": ("N", "P", "K"),
    "N_to_P": ("N", "P"),
    "P_to_K": ("P", "K"),
    "N_to_K": ("N", "K"),
    "Climate_Stress_Index": ("Rainfall_mm", "Temperature_Celsius", "Days_to_Harvest"),
}
REGIONAL_COLUMNS = ("Avg_Rainfall", "Rainfall_Deviation", "Climate_Stress_Index")


def silver_transform(
    bronze: DataFrame, columns: Sequence[str] | None = None, fillable: Callable[[str], Column] | None = None
) -> DataFrame:
    """Clean and enrich bronze observations; one row per input row.

    1. Fill NULL/NaN in the measurement columns with global means (integer
       columns truncated).
    2. ``Temperature_C`` = rounded ``Temperature_Celsius``, which it replaces.
    3. ``Rainfall_mm`` rounded; ``Rainfall_cm`` from the rounded value.
    4. Fertiliser and irrigation flags as 1/0/NULL.
    5. ``Avg_Rainfall`` per exact ``Region`` (NULL one group) and the signed
       ``Rainfall_Deviation`` from it.
    6. ``Soil_Fertility_Index`` recomputed from N, P, K; nutrient ratios
       guarded against zero divisors.
    7. ``Support_Level`` = sum of the flags; weather indicators; and
       ``Climate_Stress_Index`` = deviation x temperature / days to harvest.

    Every value is rounded to two places at each step, later steps using the
    rounded values. A step whose inputs are absent is skipped, and so are the
    steps that depend on it. N, P, K, Crop and Region are required up front.

    With ``columns`` only those silver columns are returned, and only what
    they need is computed: fill means cover their measurements, and the
    regional rainfall pass runs only for columns that depend on it.

    ``fillable`` limits step 1: it gives, per column, the rows whose gaps are
    filled. Where a gap stays, all features that need the value are NULL.
    """
    require_columns(bronze, SILVER_REQUIRED_COLUMNS, "silver input")
    measured = None if columns is None else {m for c in columns for m in (c, *MEASURED_FROM.get(c, ()))}
    df = impute_mean(bronze, [c for c in SILVER_FILL_COLUMNS if c in bronze.columns and (measured is None or c in measured)], fillable)
    if "Temperature_Celsius" in df.columns:
        if "Temperature_C" in df.columns:
            df = df.drop("Temperature_C")
        df = round_rename(df, "Temperature_Celsius", "Temperature_C")
    if "Rainfall_mm" in df.columns:
        df = convert_unit(df, "Rainfall_mm", "Rainfall_cm", 10.0)
    df = flags_to_int(df, FLAG_COLUMNS)
    regional = columns is None or any(c in REGIONAL_COLUMNS for c in columns)
    if regional and not missing_columns(df, ["Rainfall_cm", "Region"]):
        df = partition_deviation(df, ["Region"], "Rainfall_cm", "Avg_Rainfall", "Rainfall_Deviation")
    df = row_mean(df, ["N", "P", "K"], "Soil_Fertility_Index")
    df = pairwise_ratios(df, [("N", "P", "N_to_P"), ("P", "K", "P_to_K"), ("N", "K", "N_to_K")])
    df = derive_if_present(df, FLAG_COLUMNS, {"Support_Level": sum((col_of(c) for c in FLAG_COLUMNS), F.lit(0))})
    if "Weather_Condition" in df.columns:
        df = one_hot(df, "Weather_Condition", WEATHER_VOCABULARY, "Weather_")
    if not missing_columns(df, ["Rainfall_Deviation", "Temperature_C", "Days_to_Harvest"]):
        df = interaction_index(df, "Rainfall_Deviation", "Temperature_C", "Days_to_Harvest", "Climate_Stress_Index")
    return df if columns is None else select_present(df, list(columns))


def gold_curate(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The curated gold projection: up to 17 columns, in gold order.

    A listed column missing from silver is left out. An empty-string ``Crop``
    or ``Region`` becomes NULL, as it does after the partitioned silver store.
    ``keep`` carries extra columns (such as a row key) after the gold ones.
    """
    present = select_present(silver, list(GOLD_COLUMNS) + [c for c in keep if c not in GOLD_COLUMNS])
    keys = {c: F.nullif(col_of(c), F.lit("")) for c in ("Region", "Crop") if c in present.columns}
    return present.withColumns(keys) if keys else present


# ---------------------------------------------------------------- layer jobs


def bronze_layer(spark: SparkSession, raw: DataFrame, paths: LayerPaths, num_files: int | None = None) -> dict:
    """Validate and land raw rows unchanged as bronze Parquet and CSV.

    Fails naming every missing soil column before writing. Returns the
    profile (row and column counts) of what was landed.
    """
    require_columns(raw, REQUIRED_SOIL_COLUMNS, "raw observations")
    parquet_sink_compact(raw, paths.bronze_parquet, num_files)
    bronze = parquet_scan(spark, paths.bronze_parquet)
    # The CSV copy is made from the landed Parquet, not by re-running the input plan.
    csv_sink_compact(bronze, paths.bronze_csv, num_files, compression="gzip")
    profile = table_profile(bronze).first()
    log.info("bronze: %s rows, %s columns", profile["row_count"], profile["column_count"])
    return {"row_count": profile["row_count"], "column_count": profile["column_count"]}


def csv_bronze_layer(spark: SparkSession, feed_path: str, paths: LayerPaths) -> DataFrame:
    """Land a feed of headered CSV files as the bronze layer and return the landed rows."""
    bronze_layer(spark, csv_scan(spark, feed_path, OBSERVATION_SCHEMA_DDL), paths)
    return parquet_scan(spark, paths.bronze_parquet)


def silver_layer(spark: SparkSession, paths: LayerPaths) -> tuple[dict, StructType]:
    """Transform bronze into silver and store it partitioned by Crop, then Region.

    Returns the NULL audit of bronze (taken before any filling) and the silver
    schema; the CSV copy of silver is written from the stored Parquet, in the
    silver column order.
    """
    bronze = parquet_scan(spark, paths.bronze_parquet)
    require_columns(bronze, SILVER_REQUIRED_COLUMNS, "bronze")
    audit = null_counts(bronze).first().asDict()
    log.info("bronze NULL counts: %s", audit)
    silver = silver_transform(bronze)
    store_silver(spark, silver, paths)
    return audit, silver.schema


def store_silver(spark: SparkSession, silver: DataFrame, paths: LayerPaths) -> DataFrame:
    """Write silver partitioned by Crop then Region (replacing the whole dataset)
    plus its CSV copy, and return the stored rows read back in silver order."""
    require_columns(silver, SILVER_PARTITION_COLUMNS, "silver")
    parquet_sink_partitioned(silver, paths.silver_parquet, SILVER_PARTITION_COLUMNS)
    stored = read_silver(spark, paths, silver.schema)
    csv_sink(stored, paths.silver_csv, compression="gzip")
    return stored


def read_silver(spark: SparkSession, paths: LayerPaths, schema: StructType | None = None) -> DataFrame:
    """The stored silver rows, partition keys restored with their text intact.

    With the silver schema the columns come back in silver order and ``01``
    stays text; an empty-string key comes back NULL.
    """
    stored = parquet_partitioned_scan(spark, paths.silver_parquet, schema)
    return stored.select(*[col_of(f.name) for f in schema.fields]) if schema is not None else stored


def gold_layer(
    spark: SparkSession, paths: LayerPaths, num_files: int | None = None, silver_schema: StructType | None = None
) -> DataFrame:
    """Project gold from the partitioned silver store and write Parquet and CSV."""
    silver = parquet_partitioned_scan(spark, paths.silver_parquet, silver_schema)
    gold = gold_curate(silver)
    parquet_sink_compact(gold, paths.gold_parquet, num_files)
    stored = parquet_scan(spark, paths.gold_parquet)
    csv_sink_compact(stored, paths.gold_csv, num_files)
    return stored


def read_gold_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows from headered CSV part files, cast to the gold types.

    Every ``.csv`` file of the folder is read (any suffix case, markers
    ignored). Text is trimmed and an empty string becomes NULL; text that does
    not cast becomes NULL.
    """
    raw = csv_dir_scan(spark, folder)
    types = dict(part.strip().split(" ", 1) for part in GOLD_SCHEMA_DDL.split(","))
    out = []
    for name in GOLD_COLUMNS:
        if name not in raw.columns:
            continue
        text = F.nullif(F.trim(col_of(name)), F.lit(""))
        out.append((text if types[name] == "string" else text.try_cast(types[name])).alias(name))
    return raw.select(*out)


# ------------------------------------------------- the same results in DuckDB SQL
#
# The same layers stated in DuckDB SQL over a ``crop_observations`` view, used
# to check the Spark jobs. Rounding goes through the shortest decimal text of
# the double, which is what Spark's ``round`` rounds.


def sql_round2(expr: str) -> str:
    """DuckDB text rounding ``expr`` half away from zero on its shortest decimal form."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)"


def sql_flag(expr: str) -> str:
    """DuckDB text parsing a boolean-like flag to 1, 0 or NULL."""
    word = f"lower(trim(CAST({expr} AS VARCHAR)))"
    return (
        f"CASE WHEN {word} IN ('t', 'true', 'y', 'yes', '1') THEN 1 "
        f"WHEN {word} IN ('f', 'false', 'n', 'no', '0') THEN 0 END"
    )


def _sql_fill(col: str, floating: bool) -> str:
    gap = f"o.{col} IS NULL OR isnan(o.{col})" if floating else f"o.{col} IS NULL"
    return f"CASE WHEN {gap} THEN fill.{col} ELSE o.{col} END AS {col}"


def _sql_mean(col: str, floating: bool) -> str:
    if floating:
        return f"avg(CASE WHEN NOT isnan({col}) THEN {col} END) AS {col}"
    return f"CAST(trunc(avg({col})) AS INTEGER) AS {col}"


_FLOATING = {"Rainfall_mm": True, "Temperature_Celsius": True, "Yield_tons_per_hectare": True}
_R = sql_round2

SILVER_GOLD_ROWS_CTE = f"""
WITH fill AS (
  SELECT {", ".join(_sql_mean(c, _FLOATING.get(c, False)) for c in SILVER_FILL_COLUMNS)}
  FROM crop_observations
),
filled AS (
  SELECT o.* REPLACE ({", ".join(_sql_fill(c, _FLOATING.get(c, False)) for c in SILVER_FILL_COLUMNS)})
  FROM crop_observations o CROSS JOIN fill
),
s1 AS (
  SELECT *,
    {_R("Rainfall_mm")} AS rain_mm,
    {_R("Temperature_Celsius")} AS Temperature_C,
    CAST(Fertilizer_Used AS INTEGER) AS fert,
    {sql_flag("Irrigation_Used")} AS irr
  FROM filled
),
s2 AS (SELECT *, {_R("rain_mm / 10.0")} AS Rainfall_cm FROM s1),
region_mean AS (SELECT Region AS region_key, {_R("avg(Rainfall_cm)")} AS Avg_Rainfall FROM s2 GROUP BY Region),
s3 AS (
  SELECT s2.*, region_mean.Avg_Rainfall, {_R("Rainfall_cm - region_mean.Avg_Rainfall")} AS Rainfall_Deviation
  FROM s2 LEFT JOIN region_mean ON s2.Region IS NOT DISTINCT FROM region_mean.region_key
),
silver AS (
  SELECT obs_id, field_id, season_year, observed_on, received_at, source_file, Region, Crop, Soil_Type,
    rain_mm AS Rainfall_mm, fert AS Fertilizer_Used, irr AS Irrigation_Used, Weather_Condition,
    Days_to_Harvest, N, P, K,
    {_R("(CAST(N AS DOUBLE) + CAST(P AS DOUBLE) + CAST(K AS DOUBLE)) / 3")} AS Soil_Fertility_Index,
    Yield_tons_per_hectare, notes, Temperature_C, Rainfall_cm, Avg_Rainfall, Rainfall_Deviation,
    {_R("CAST(N AS DOUBLE) / NULLIF(P, 0)")} AS N_to_P,
    {_R("CAST(P AS DOUBLE) / NULLIF(K, 0)")} AS P_to_K,
    {_R("CAST(N AS DOUBLE) / NULLIF(K, 0)")} AS N_to_K,
    fert + irr AS Support_Level,
    CASE WHEN Weather_Condition = 'Sunny' THEN 1 ELSE 0 END AS Weather_Sunny,
    CASE WHEN Weather_Condition = 'Rainy' THEN 1 ELSE 0 END AS Weather_Rainy,
    CASE WHEN Weather_Condition = 'Cloudy' THEN 1 ELSE 0 END AS Weather_Cloudy,
    {_R("Rainfall_Deviation * Temperature_C / NULLIF(Days_to_Harvest, 0)")} AS Climate_Stress_Index
  FROM s3
),
gold AS (
  SELECT NULLIF(Region, '') AS Region, NULLIF(Crop, '') AS Crop, Soil_Type, Days_to_Harvest, Rainfall_cm,
    Temperature_C, Yield_tons_per_hectare, Rainfall_Deviation, Soil_Fertility_Index, N_to_P, P_to_K, N_to_K,
    Support_Level, Weather_Sunny, Weather_Rainy, Weather_Cloudy, Climate_Stress_Index
  FROM silver
)
"""

# Raw rows as landed in bronze.
BRONZE_ROWS_SQL = "SELECT * FROM crop_observations"

# The same rows read from a CSV feed, where empty text and NULL look alike.
CSV_BRONZE_ROWS_SQL = """
SELECT * REPLACE (nullif(source_file, '') AS source_file, nullif(Region, '') AS Region, nullif(Crop, '') AS Crop,
  nullif(Soil_Type, '') AS Soil_Type, nullif(Irrigation_Used, '') AS Irrigation_Used,
  nullif(Weather_Condition, '') AS Weather_Condition, nullif(notes, '') AS notes)
FROM crop_observations
"""

# Silver rows: filled, normalised and enriched.
SILVER_ROWS_SQL = SILVER_GOLD_ROWS_CTE + "SELECT * FROM silver"

# Silver rows after the partitioned store: empty-string keys come back NULL.
STORED_SILVER_ROWS_SQL = (
    SILVER_GOLD_ROWS_CTE + "SELECT * REPLACE (NULLIF(Region, '') AS Region, NULLIF(Crop, '') AS Crop) FROM silver"
)

# Gold rows: the 17 curated columns.
GOLD_ROWS_SQL = SILVER_GOLD_ROWS_CTE + "SELECT * FROM gold"

# Gold rows after a CSV round trip: text trimmed, empty text NULL.
GOLD_CSV_ROWS_SQL = (
    SILVER_GOLD_ROWS_CTE
    + "SELECT * REPLACE (NULLIF(trim(Region), '') AS Region, NULLIF(trim(Crop), '') AS Crop, "
    "NULLIF(trim(Soil_Type), '') AS Soil_Type) FROM gold"
)
