"""Sinks and scans: overwrite, partition round trips, CSV read-back, uploads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cropflow.operators import MissingColumnsError
from cropflow.plans.layers import (
    LayerPaths,
    csv_bronze_layer,
    gold_curate,
    read_gold_csv,
    read_silver,
    silver_transform,
    store_silver,
)
from tests.edge import EDGE_ROWS, EDGE_SCHEMA, edge_frame


def test_partitioned_silver_round_trip_keeps_key_text(spark, scratch_dir):
    rows = [list(r) for r in EDGE_ROWS]
    rows[0][1], rows[1][1], rows[2][1], rows[3][1] = "01", "a/b", "", " North "
    rows[4][2] = "  Rice"
    silver = silver_transform(spark.createDataFrame([tuple(r) for r in rows], EDGE_SCHEMA))
    paths = LayerPaths(scratch_dir)
    stored = store_silver(spark, silver, paths)
    assert stored.columns == silver.columns
    assert stored.dtypes == silver.dtypes
    regions = {r["obs_id"]: r["Region"] for r in stored.collect()}
    assert regions[1] == "01" and regions[2] == "a/b" and regions[3] is None and regions[4] == " North "
    assert stored.where("obs_id = 5").first()["Crop"] == "  Rice"
    # A read restricted to one Crop prunes the other partitions.
    wheat = read_silver(spark, paths, silver.schema).where(F.col("Crop") == "Wheat")
    assert sorted(r["obs_id"] for r in wheat.collect()) == [1, 3, 7]
    plan = wheat._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Crop" in plan


def test_partitioned_store_replaces_whole_dataset(spark, scratch_dir):
    paths = LayerPaths(scratch_dir)
    silver = silver_transform(edge_frame(spark))
    store_silver(spark, silver, paths)
    again = store_silver(spark, silver.where("Crop = 'Maize'"), paths)
    assert sorted(r["obs_id"] for r in again.collect()) == [4, 6]


def test_gold_csv_read_back_reads_all_parts_and_trims(spark, scratch_dir):
    gold = gold_curate(silver_transform(edge_frame(spark))).withColumn("Soil_Type", F.concat(F.lit(" "), "Soil_Type"))
    folder = os.path.join(scratch_dir, "gold_csv")
    gold.repartition(3).write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False).csv(folder)
    back = read_gold_csv(spark, folder)
    assert back.count() == 7
    assert dict(back.dtypes)["Days_to_Harvest"] == "int"
    assert {r["Soil_Type"] for r in back.collect()} == {"Loam", "Clay", "Silt", "Sandy", None}


# Made-up feed: columns out of order, one of them unknown, and text with quotes, commas, spaces and a line break.
CSV_FEED = """K,P,N,Soil_Fertility_Index,obs_id,received_at,Region,notes,extra
3,2,1,NaN,7,2021-03-01T08:00:00.000001Z," 01, ""a\\b""
c ",,01
,,,-1.0,8,,"",x,
"""


def _feed(scratch_dir, text):
    folder = os.path.join(scratch_dir, "feed")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_csv_feed_lands_exact_values(spark, scratch_dir):
    paths = LayerPaths(os.path.join(scratch_dir, "layers"))
    rows = {r["obs_id"]: r for r in csv_bronze_layer(spark, _feed(scratch_dir, CSV_FEED), paths).collect()}
    assert rows[7]["Region"] == ' 01, "a\\b"\nc ' and rows[7]["extra"] == "01" and rows[7]["K"] == 3
    assert rows[7]["received_at"].microsecond == 1 and str(rows[7]["Soil_Fertility_Index"]) == "nan"
    assert (rows[8]["K"], rows[8]["Region"], rows[8]["notes"], rows[8]["extra"]) == (None, None, "x", None)


def test_csv_feed_errors_come_before_any_write(spark, scratch_dir):
    paths = LayerPaths(os.path.join(scratch_dir, "layers"))
    with pytest.raises(FileNotFoundError, match="no-such-feed"):
        csv_bronze_layer(spark, os.path.join(scratch_dir, "no-such-feed"), paths)
    with pytest.raises(MissingColumnsError) as err:
        csv_bronze_layer(spark, _feed(scratch_dir, "obs_id,n,P\n1,2,3\n"), paths)
    assert err.value.missing == ["N", "K", "Soil_Fertility_Index"]
    assert not os.path.exists(os.path.join(scratch_dir, "layers"))


# Made-up uploaded files for the parser: a CRLF file with a quoted comma,
# a reordered header lacking K, a text note and a re-upload.
UPLOAD_LINES = [
    (1, "up/a.csv", 1, "obs_id,Region,Crop,N,P,K,Soil_Fertility_Index,Fertilizer_Used,Yield_tons_per_hectare\r"),
    (1, "up/a.csv", 2, '11,"North, upper",Wheat, 12 ,NA,3,-1.0, True ,5.5\r'),
    (1, "up/a.csv", 3, "12,,Rice,x,4,5,,maybe\r"),
    (1, "up/a.csv", 4, "\r"),
    (2, "up/b.CSV", 1, "Crop,obs_id,N,P,Soil_Fertility_Index"),
    (2, "up/b.CSV", 2, "Maize,21,1,2,-1.0"),
    (3, "up/notes.txt", 1, "free text, not data"),
    (4, "up/a (1).csv", 1, "obs_id,Region,Crop,N,P,K,Soil_Fertility_Index,Fertilizer_Used,Yield_tons_per_hectare"),
    (4, "up/a (1).csv", 2, '11,"North, upper",Wheat, 12 ,NA,3,-1.0, True ,5.5'),
]
UPLOAD_SCHEMA = "file_id bigint, file_name string, line_no int, line string"
