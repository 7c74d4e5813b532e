"""A seven-row observation table covering the cleaning edge cases.

All rows are made up for the tests. Rows 2-4 have zero divisors, row 3 a
rounding tie and gaps, row 4 double rounding and lower-case weather, rows 5-6
NULL and invalid flags, rows 6-7 a NULL region.
"""

EDGE_SCHEMA = (
    "obs_id bigint, Region string, Crop string, Soil_Type string, Rainfall_mm double, "
    "Temperature_Celsius double, Fertilizer_Used boolean, Irrigation_Used string, "
    "Weather_Condition string, Days_to_Harvest int, N int, P int, K int, "
    "Soil_Fertility_Index double, Yield_tons_per_hectare double"
)

EDGE_ROWS = [
    (1, "North", "Wheat", "Loam", 500.0, 20.0, True, "yes", "Sunny", 100, 60, 30, 20, -1.0, 6.0),
    (2, "North", "Rice", "Clay", 700.0, 30.0, True, "no", "Rainy", 120, 90, 0, 45, -1.0, 5.0),
    (3, "North", "Wheat", "Silt", None, 25.005, False, "no", "Cloudy", 80, None, 20, 0, -1.0, 2.0),
    (4, "South", "Maize", "Sandy", 300.046, 35.0, False, "yes", "sunny", 0, 10, 10, 10, -1.0, 3.0),
    (5, "South", "Rice", "Clay", 400.1, None, None, "yes", None, 90, 41, 25, None, -1.0, None),
    (6, None, "Maize", "Loam", 200.0, 15.0, True, "unknown", "Foggy", None, 0, 5, 5, -1.0, 4.0),
    (7, None, "Wheat", None, 260.0, -5.0, True, "yes", "Sunny", 60, 20, 40, 30, -1.0, 7.0),
]

# obs_id -> Rainfall_mm, Rainfall_cm, Temperature_C, Days_to_Harvest, N, P, K, yield
EXPECTED_CLEANED = {
    1: (500.0, 50.0, 20.0, 100, 60, 30, 20, 6.0),
    2: (700.0, 70.0, 30.0, 120, 90, 0, 45, 5.0),
    3: (393.36, 39.34, 25.01, 80, 36, 20, 0, 2.0),
    4: (300.05, 30.01, 35.0, 0, 10, 10, 10, 3.0),
    5: (400.1, 40.01, 20.0, 90, 41, 25, 18, 4.5),
    6: (200.0, 20.0, 15.0, 75, 0, 5, 5, 4.0),
    7: (260.0, 26.0, -5.0, 60, 20, 40, 30, 7.0),
}

# obs_id -> Avg_Rainfall, Rainfall_Deviation, Soil_Fertility_Index, N_to_P, P_to_K, N_to_K,
#           Support_Level, Weather_Sunny, Weather_Rainy, Weather_Cloudy, Climate_Stress_Index
EXPECTED_FEATURES = {
    1: (53.11, -3.11, 36.67, 2.0, 1.5, 3.0, 2, 1, 0, 0, -0.62),
    2: (53.11, 16.89, 45.0, None, 0.0, 2.0, 1, 0, 1, 0, 4.22),
    3: (53.11, -13.77, 18.67, 1.8, None, None, 0, 0, 0, 1, -4.3),
    4: (35.01, -5.0, 10.0, 1.0, 1.0, 1.0, 1, 0, 0, 0, None),
    5: (35.01, 5.0, 28.0, 1.64, 1.39, 2.28, None, 0, 0, 0, 1.11),
    6: (23.0, -3.0, 3.33, 0.0, 1.0, 0.0, None, 0, 0, 0, -0.6),
    7: (23.0, 3.0, 30.0, 0.5, 1.33, 0.67, 2, 1, 0, 0, -0.25),
}


def edge_frame(spark, rows=None, schema=EDGE_SCHEMA):
    return spark.createDataFrame(rows if rows is not None else EDGE_ROWS, schema)
