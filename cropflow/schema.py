"""Column names and fixed vocabularies of the crop-observation domain."""

from __future__ import annotations

# Soil columns that every landed observation file must carry.
REQUIRED_SOIL_COLUMNS = ("N", "P", "K", "Soil_Fertility_Index")

# Columns silver needs before it writes anything: the nutrient inputs and the
# two partition keys of the silver store.
SILVER_REQUIRED_COLUMNS = ("N", "P", "K", "Crop", "Region")

# Numeric measurement columns whose gaps are filled with the global mean.
MEASUREMENT_COLUMNS = (
    "Rainfall_mm",
    "Temperature_Celsius",
    "Days_to_Harvest",
    "N",
    "P",
    "K",
    "Soil_Fertility_Index",
    "Yield_tons_per_hectare",
)

# Silver fills the same columns except the fertility index, which it recomputes.
SILVER_FILL_COLUMNS = tuple(c for c in MEASUREMENT_COLUMNS if c != "Soil_Fertility_Index")

# Boolean-like support flags.
FLAG_COLUMNS = ("Fertilizer_Used", "Irrigation_Used")

# Weather words that get an indicator column, matched exactly and case-sensitively.
WEATHER_VOCABULARY = ("Sunny", "Rainy", "Cloudy")

# Silver partition layout: Crop first, then Region.
SILVER_PARTITION_COLUMNS = ("Crop", "Region")

# The curated gold table, in this order.
GOLD_COLUMNS = (
    "Region",
    "Crop",
    "Soil_Type",
    "Days_to_Harvest",
    "Rainfall_cm",
    "Temperature_C",
    "Yield_tons_per_hectare",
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
)

GOLD_SCHEMA_DDL = (
    "Region string, Crop string, Soil_Type string, Days_to_Harvest int, "
    "Rainfall_cm double, Temperature_C double, Yield_tons_per_hectare double, "
    "Rainfall_Deviation double, Soil_Fertility_Index double, N_to_P double, "
    "P_to_K double, N_to_K double, Support_Level int, Weather_Sunny int, "
    "Weather_Rainy int, Weather_Cloudy int, Climate_Stress_Index double"
)

# Raw observation table as delivered by the landing process.
OBSERVATION_SCHEMA_DDL = (
    "obs_id bigint, field_id bigint, season_year int, observed_on date, "
    "received_at timestamp, source_file string, Region string, Crop string, "
    "Soil_Type string, Rainfall_mm double, Temperature_Celsius double, "
    "Fertilizer_Used boolean, Irrigation_Used string, Weather_Condition string, "
    "Days_to_Harvest int, N int, P int, K int, Soil_Fertility_Index double, "
    "Yield_tons_per_hectare double, notes string"
)

# Features of the yield regression models.
MODEL_FEATURES = (
    "Rainfall_Deviation",
    "Climate_Stress_Index",
    "Temperature_C",
    "Days_to_Harvest",
    "Soil_Fertility_Index",
    "Support_Level",
    "Weather_Sunny",
    "Weather_Rainy",
    "Weather_Cloudy",
)

TARGET = "Yield_tons_per_hectare"

# Typed columns an uploaded observation CSV may carry, in output order.
UPLOAD_VALUE_COLUMNS = (
    ("obs_id", "bigint"),
    ("Region", "string"),
    ("Crop", "string"),
    ("Soil_Type", "string"),
    ("Rainfall_mm", "double"),
    ("Temperature_Celsius", "double"),
    ("Fertilizer_Used", "boolean"),
    ("Irrigation_Used", "string"),
    ("Weather_Condition", "string"),
    ("Days_to_Harvest", "int"),
    ("N", "int"),
    ("P", "int"),
    ("K", "int"),
    ("Soil_Fertility_Index", "double"),
    ("Yield_tons_per_hectare", "double"),
)

UPLOAD_LINES_SCHEMA_DDL = "file_id bigint, file_name string, line_no int, line string"
