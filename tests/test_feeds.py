"""Uploads that were rejected or repeated, both feeds in one refresh, and means kept up to date."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from cropflow.plans import audits, layers, running_means
from tests.edge import edge_frame

LINES = "file_id bigint, file_name string, line_no int, line string"


def upload(file_id, name, *lines):
    return [(file_id, name, i + 1, line) for i, line in enumerate(lines)]


REPEATED = [
    *upload(5, "x.csv", "a", "b", ""),
    *upload(9, "x (1).csv", "a", "b", ""),
    *upload(7, "y.txt", "a", "b", ""),
    *upload(2, "z.csv", "b", "a", ""),
    *upload(3, "z.csv", "b", "a", " "),
    *upload(4, "z.csv", "b", "a"),
    *upload(8, "z.csv", "b", "a", " "),
]


@pytest.mark.parametrize("collide", [False, True])
def test_reuploads_are_found_line_for_line(spark, monkeypatch, collide):
    if collide:  # all files with equally many lines look alike at first
        monkeypatch.setattr(audits.F, "xxhash64", lambda *_: F.lit(7).cast("bigint"))
    found = audits.reuploaded_files(spark.createDataFrame(REPEATED[::-1], LINES).repartition(3))
    assert found.columns == ["file_id", "original_file_id", "lines"]
    assert sorted(map(tuple, found.collect())) == [(7, 5, 3), (8, 3, 3), (9, 5, 3)]
    assert audits.reuploaded_files(spark.createDataFrame(REPEATED[:3], LINES)).count() == 0


def test_means_follow_each_arrival(spark, scratch_dir):
    at = F.when(F.col("obs_id") < 4, F.lit(dt.datetime(2021, 1, 31, 23))).when(F.col("obs_id") < 6, F.lit(dt.datetime(2021, 2, 1)))
    rows = edge_frame(spark).withColumn("received_at", F.coalesce(at, F.lit(dt.datetime(2021, 4, 2))))
    state = f"{scratch_dir}/state"
    # One month comes in two deliveries, and one delivery comes twice.
    for arrival, part in (("a", "obs_id <= 2"), ("b", "obs_id in (3, 4)"), ("b", "obs_id in (3, 4)"), ("c", "obs_id >= 5")):
        running_means.absorb_arrivals(rows.where(part), state, F.lit(arrival))
    found = {(r["received_month"].month, r["measure"], r["Region"]): r["mean"] for r in running_means.means_by_month(spark, state).collect()}
    for month, last in ((1, 3), (2, 5), (4, 7)):
        so_far = rows.where(F.col("obs_id") <= last)
        silver = layers.silver_transform(so_far).groupBy("Region").agg(F.avg("Rainfall_cm")).collect()
        assert {k[2]: v for k, v in found.items() if k[:2] == (month, "Avg_Rainfall")} == pytest.approx(dict(map(tuple, silver)))
        for name in ("Rainfall_mm", "N", "Yield_tons_per_hectare"):
            assert found[month, name, None] == pytest.approx(so_far.agg(F.avg(name)).first()[0])
    assert len(found) == 3 * 7 + 1 + 2 + 3


def test_repairs_of_the_edge_rows(spark):
    edge = edge_frame(spark)
    found = audits.silver_repair_log(edge.unionByName(edge.where("obs_id = 3"))).collect()
    # The third row came twice, so it counts twice in the means: N (60+90+10+41+0+20)/6 and K (20+0+10+5+30+0+45)/7.
    assert sorted(map(tuple, found)) == [
        (2, "P", "zero_divisor", 0.0),
        (3, "K", "zero_divisor", 0.0),
        (3, "N", "missing", 36.0),
        (3, "Rainfall_mm", "missing", 393.36),
        (4, "Days_to_Harvest", "zero_divisor", 0.0),
        (5, "Fertilizer_Used", "missing", None),
        (5, "K", "missing", 15.0),
        (5, "Temperature_Celsius", "missing", 20.72),
        (5, "Yield_tons_per_hectare", "missing", pytest.approx(29 / 7)),
        (6, "Days_to_Harvest", "missing", 75.0),
        (6, "Irrigation_Used", "unreadable", None),
    ]
