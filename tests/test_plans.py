"""Physical plans: pruning, broadcast joins, partial aggregation, no Python UDFs."""

from __future__ import annotations

from cropflow import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_only_needed_columns_and_broadcasts_region_means(spark, sf0001):
    plan = _plan(jobs.yield_by_crop_region(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "crop_observations" in line]
    assert scan, plan
    assert "ReadSchema: struct<Region:string,Crop:string,Rainfall_mm:double,Yield_tons_per_hectare:double>" in scan[0]
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan
    assert "partial_avg" in plan


def test_silver_runs_without_python(spark, sf0001):
    plan = _plan(jobs.silver_transform(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_top_fields_limits_each_group_before_the_shuffle(spark, sf0001):
    df = jobs.top_fields_by_mean_yield(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_field_reports_combine_map_side(spark, sf0001):
    plan = _plan(jobs.yield_by_farm(spark, sf0001))
    assert "partial_count" in plan and "partial_sum" in plan


def test_resent_audit_does_not_shuffle_whole_rows_for_unique_ids(spark, sf0001):
    plan = _plan(jobs.resent_observation_audit(spark, sf0001))
    assert "LeftSemi" in plan
    # The per-id pass over all rows reads and shuffles only the id.
    assert "ReadSchema: struct<obs_id:bigint>" in plan


def test_field_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.unregistered_field_observations(spark, sf0001))
    assert "PushedFilters: [IsNotNull(field_id)]" in plan
    assert "ReadSchema: struct<field_id:bigint,observed_on:date>" in plan
