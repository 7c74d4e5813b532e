"""Field reports and the merge of both feeds on small invented rows, with results worked out by hand."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropflow.operators import clusters, level_segments, nearest_centre, settled_centres, sigma_clip
from cropflow.plans import audits, fields, layers, models, reports
from cropflow.schema import MODEL_FEATURES, TARGET
from cropflow.session import job_root

SCHEMA = "obs_id bigint, field_id bigint, season_year int, Region string, Crop string, Yield_tons_per_hectare double"


@pytest.fixture(scope="module")
def seasons(spark):
    rows = [
        (1, 7, 2020, "North", "Wheat", 4.0),
        (1, 7, 2020, "North", "Wheat", 4.0),  # sent twice
        (2, 7, 2020, "North", " wheat ", 6.0),
        (3, 7, 2020, "North", "Barley", 9.0),
        (4, 7, 2021, "North", "Rice", 2.0),
        (5, 7, 2021, "North", "Barley", None),  # as frequent as rice, and first in order
        (6, 7, 2023, "North", "Rice", 3.0),
        (7, None, 2021, "North", "Rice", 3.0),
        (8, 8, 2021, "North", "  ", 3.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_rotation_follows_the_main_crop_of_the_season_before(seasons):
    assert [tuple(r) for r in fields.crop_rotation_yield(seasons).collect()] == [("wheat", "barley", 1, None)]


def test_production_weighs_yields_by_area(spark, seasons):
    registry = spark.createDataFrame([(7, "South", 10.0), (8, "South", 0.0)], "field_id bigint, Region string, area_ha double")
    found = sorted(tuple(r) for r in fields.crop_production_by_region(seasons, registry).collect())
    assert found == [("South", 2020, "wheat", 1, 10.0, 50.0), ("South", 2023, "rice", 1, 10.0, 30.0)]


def test_yield_gaps_compare_fields_of_a_region_season_and_crop(spark):
    yields = {1: 2.0, 2: 4.0, 3: 8.0, 4: 5.0, 5: 7.0}
    rows = [(i, i, 2020, "ignored", "Rice " if i % 2 else "rice", y) for i, y in yields.items()]
    rows += [rows[0], (9, 4, 2021, None, "Maize", 3.0)]  # sent twice; a season of its own
    registry = [(1, "East", "A", 10.0), (2, "East", "A", 1.0), (3, "East", "B", 2.0), (4, "West", "B", 3.0), (5, "East", "B", None)]
    known = spark.createDataFrame(registry, "field_id bigint, Region string, farm_code string, area_ha double")
    found = sorted(map(tuple, fields.yield_gap_by_farm(spark.createDataFrame(rows, SCHEMA), known).collect()))
    # The best tenth of 2, 4 and 8 begins at 7.2; the field in the west has no peer.
    assert [r[:3] for r in found] == [("A", 2020, 2), ("B", 2020, 2), ("B", 2021, 1)]
    assert [r[3:] for r in found] == [pytest.approx(v) for v in [(24.0, 55.2), (31.0, 0.0), (9.0, 0.0)]]


ZONE_SCHEMA = "field_id bigint, " + ", ".join(f"{c} double" for c in fields.ZONE_MEANS)


def test_fields_lie_in_the_zone_of_the_nearest_mean(spark):
    random = np.random.default_rng(4)
    points = random.normal(size=(600, 5)) * [9, 2, 30, 1, 0] + random.integers(0, 3, (600, 1)) * [20, 1, 0, 5, 0]
    rows = [(i, *map(float, p + d)) for i, p in enumerate(points) for d in (-1, 1)]
    rows += [(900, *rows[0][1:]), (900, *rows[1][1:]), (901, None, 1.0, 1.0, 1.0, 1.0), (None, *[1.0] * 5)]
    found = fields.management_zones(spark.createDataFrame(rows, ZONE_SCHEMA)).toPandas().set_index("field_id")
    assert len(found) == 601 and found["zone"][900] == found["zone"][0] and set(found["zone"]) == set(range(1, 9))
    means = found[list(fields.ZONE_MEANS)].to_numpy()[:, :4]
    scaled = means / means.std(axis=0)
    centres = np.stack([scaled[found["zone"] == z].mean(axis=0) for z in range(1, 9)])
    distance = np.linalg.norm(scaled[:, None] - centres, axis=2)
    own = distance[np.arange(len(found)), found["zone"] - 1]
    assert (own > distance.min(axis=1) + 1e-9).mean() <= 0.001


@pytest.mark.parametrize("different", [0, 1, 3, 8, 9])
def test_few_different_fields_give_a_zone_each(spark, different):
    rows = [(i, float(i % different), 1.0, 1.0, 1.0, 1.0) for i in range(40 if different else 0)]
    found = fields.management_zones(spark.createDataFrame(rows, ZONE_SCHEMA)).collect()
    pairs = {(r["Rainfall_cm"], r["zone"]) for r in found}
    assert len(found) == len(rows) and len(pairs) == different and len({z for _, z in pairs}) == min(different, 8)


def test_an_empty_cluster_starts_again_at_the_farthest_row(spark, monkeypatch):
    monkeypatch.setattr(clusters, "_starting_centres", lambda *_: [[0.0], [500.0], [900.0]])
    rows = spark.createDataFrame([(float(x),) for x in (0, 1, 2, 50, 51, 90)], "x double")
    place = nearest_centre(["x"], settled_centres(rows, ["x"], 3)).alias("place")
    members = rows.groupBy(place).agg(F.sort_array(F.collect_list("x")).alias("members")).collect()
    assert sorted(r["members"] for r in members) == [[0.0, 1.0, 2.0], [50.0, 51.0], [90.0]]


def test_anomalies_lie_beyond_three_deviations(spark):
    rows = [(i, i, 2020, " north", "Rice", 5.0 + i % 2) for i in range(40)] + [(99, 99, 2020, "North", "rice", 50.0)]
    rows += [(200 + i, i, 2020, "south", "Rice", 0.1) for i in range(3)]
    found = fields.yield_anomaly_by_field(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["field_id"], r["Crop"], r["Region"], r["obs_count"]) for r in found] == [(99, "rice", "north", 1)]


def test_merge_prefers_landed_rows_and_the_latest_upload(spark):
    landed = spark.createDataFrame([(1, "a.csv", "Rice", "x"), (1, "a.csv", "Rice", "x")], "obs_id bigint, source_file string, Crop string, notes string")
    uploaded = spark.createDataFrame(
        [(1, 9, 2, "u9", "Maize"), (2, 3, 5, "u3", "Maize"), (2, 4, 2, "u4", None), (None, 4, 3, "u4", "Rice")],
        "obs_id bigint, file_id bigint, line_no int, file_name string, Crop string",
    )
    merged = fields.merge_feeds(landed, uploaded)
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a.csv", "Rice", "x"), (2, "u4", None, None)]
    assert merged.columns == landed.columns


def test_clipping_keeps_equal_values(spark):
    row = sigma_clip(spark.createDataFrame([("a", 0.1)] * 3, "g string, v double"), ["g"], "v").first()
    assert (row["kept_rows"], row["removed_rows"], row["rounds"]) == (3, 0, 1)


def test_half_a_second_after_the_limit_is_late(spark):
    limit = dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc)
    rows = [(dt.date(2020, 1, 1), limit), (dt.date(2020, 1, 1), limit + dt.timedelta(milliseconds=500))]
    row = audits.late_arrival_audit(spark.createDataFrame(rows, "observed_on date, received_at timestamp")).first()
    assert (row["rows"], row["late_rows"]) == (2, 1)


def test_few_distinct_fields_are_counted_exactly(spark):
    df = spark.range(300).select(F.lit("a").alias("Region"), (F.col("id") % 9).alias("field_id"))
    df = df.unionByName(spark.createDataFrame([("b", None)], "Region string, field_id bigint"))
    assert sorted(tuple(r) for r in audits.approx_distinct_fields_by_region(df).collect()) == [("a", 300, 9), ("b", 1, 0)]


def test_crops_without_yields_are_reported(spark):
    df = spark.createDataFrame([("Rice", None), ("Maize", None)], "Crop string, Yield_tons_per_hectare double")
    for report in (reports.median_yield_by_crop, reports.approx_yield_quantiles_by_crop):
        assert sorted(tuple(r) for r in report(df).collect()) == [("Maize", 0, None, None, None), ("Rice", 0, None, None, None)]


def test_output_folders_differ_for_similar_paths(spark):
    paths = ["/d/a-b", "/d/a/b", "/x/" + "y" * 90, "/z/" + "y" * 90]
    assert len({job_root(spark, "job", p) for p in paths}) == 4


def test_capped_series_does_not_depend_on_the_layout_of_raw_rows(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/crop_observations.parquet").dropDuplicates(["obs_id"])
    kept = []
    for parts in (1, 7):
        series = reports.yield_vs_rainfall(layers.silver_transform(raw.repartition(parts)), cap=200)
        kept.append(sorted((round(a, 6), round(b, 6)) for a, b in series.collect()))
    assert len(kept[0]) == 200 and kept[0] == kept[1]


def test_reports_without_rainfall_skip_the_regional_pass(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/crop_observations.parquet")
    silver = layers.silver_transform(raw, ["Crop", "Yield_tons_per_hectare"])
    plan = silver._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Rainfall_mm" not in plan.split("Relation")[0]


def test_campaigns_end_after_thirty_one_days_without_observation(spark):
    start = dt.date(2020, 1, 1)
    days = [(1, 7, 0), (1, 7, 0), (2, 7, 0), (3, 7, 30), (4, 7, 61), (5, 7, 60), (6, 7, 92), (7, None, 3), (8, 9, 5)]
    rows = [(i, f, start + dt.timedelta(days=d)) for i, f, d in days]
    found = fields.observation_campaigns(spark.createDataFrame(rows, "obs_id bigint, field_id bigint, observed_on date"))
    day = lambda n: start + dt.timedelta(days=n)
    assert sorted(map(tuple, found.collect())) == [(7, day(0), day(61), 4, 5, None), (7, day(92), day(92), 1, 1, 31), (9, day(5), day(5), 1, 1, None)]


def split_cost(values, cuts):
    parts = [values[a:b] for a, b in zip([0, *cuts], [*cuts, len(values)])]
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + len(parts) * 2 * values.var() * np.log(len(values))


def test_segments_cost_least_over_all_splits():
    random = np.random.default_rng(3)
    series = [random.normal(size=n) + np.repeat([0, 4, 1], [3, 3, 6])[:n] for n in range(1, 11) for _ in range(4)]
    several = 0
    for values in [*series, np.array([0.1] * 8), np.array([1.0, 2.0]), np.array([5.0, 5.0, 9.0, 9.0])]:
        found = level_segments(values)
        assert [a for a, _ in found] == [0, *(b for _, b in found[:-1])] and found[-1][1] == len(values)
        every = [split_cost(values, c) for k in range(len(values)) for c in combinations(range(1, len(values)), k)]
        assert split_cost(values, [a for a, _ in found[1:]]) == pytest.approx(min(every), abs=1e-9)
        several += len(found) > 1
    assert several > 5 and level_segments(np.array([0.1] * 8)) == [(0, 8)] and level_segments(np.array([])) == []


def test_change_points_count_observations_once(spark):
    levels = [2.0] * 6 + [8.0] * 6
    rows = [(m, dt.date(2020, m + 1, 5), " north" if m % 2 else "North", "Rice", v) for m, v in enumerate(levels)]
    rows += [rows[0]] * 3 + [(50, dt.date(2020, 1, 9), "north", "RICE ", 4.0), (51, dt.date(2020, 3, 1), " ", "Rice", 90.0)]
    df = spark.createDataFrame(rows, "obs_id bigint, observed_on date, Region string, Crop string, Yield_tons_per_hectare double")
    found = sorted(map(tuple, fields.yield_change_points(df).collect()))
    assert [r[2:5] for r in found] == [(dt.date(2020, 1, 1), dt.date(2020, 6, 1), 6), (dt.date(2020, 7, 1), dt.date(2020, 12, 1), 6)]
    assert [r[5] for r in found] == pytest.approx([13 / 6, 8.0])


def test_backtest_equals_separate_fits(spark):
    random = np.random.default_rng(9)
    x = random.normal(50, 3, (400, len(MODEL_FEATURES)))
    y = x @ random.normal(size=len(MODEL_FEATURES)) + random.normal(size=400)
    years = np.repeat([2018, 2019, 2021, 2022], [5, 95, 200, 100])
    rows = [(int(s), float(t), *map(float, v)) for s, t, v in zip(years, y, x)] + [(2023, None, *[1.0] * len(MODEL_FEATURES))]
    schema = ", ".join(["season_year int", f"{TARGET} double", *(f"{c} double" for c in MODEL_FEATURES)])
    found = models.yield_model_season_backtest(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r)[:3] for r in found] == [(2021, 100, 200), (2022, 300, 100)]  # five rows give no unique fit for 2019
    design = np.column_stack([np.ones(400), x])
    for row in found:
        known, own = years < row["season_year"], years == row["season_year"]
        fit = np.linalg.lstsq(design[known], y[known], rcond=None)[0]
        assert row["rmse"] == pytest.approx(np.sqrt(np.mean((design[own] @ fit - y[own]) ** 2)))
        assert row["baseline_rmse"] == pytest.approx(np.sqrt(np.mean((y[known].mean() - y[own]) ** 2)))


def test_one_per_observation_shuffles_only_repeated_ids_whole(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c"), (3, "d")]
    once = fields.one_per_observation(spark.createDataFrame(rows, "obs_id bigint, notes string"))
    assert sorted(map(tuple, once.collect()), key=str) == [(1, "a"), (2, "b"), (3, "d"), (None, "c")]
    assert "LeftAnti, BuildRight" in once._jdf.queryExecution().executedPlan().toString()
