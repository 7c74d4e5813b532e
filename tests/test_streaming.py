"""Streaming jobs over files landed in steps, restarted between arrivals."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cropflow import streaming
from cropflow.operators import MissingColumnsError
from cropflow.schema import OBSERVATION_SCHEMA_DDL
from cropflow.streaming import jobs as streaming_jobs
from tests.compare import assert_same_rows


def _obs(i, observed, received, region="North", fert=True, irr="yes", yld=5.0):
    # Made-up observation row; only the columns the streams read carry values.
    return (
        i, 100 + i % 3, observed.year, observed, received, "batch-1", region, "Wheat", "Loam",
        500.0, 20.0, fert, irr, "Sunny", 100, 10, 10, 10, -1.0, yld, None,
    )


D = dt.date(2021, 3, 1)
T = dt.datetime(2021, 3, 1, 8, 0, 0)
ARRIVALS = [
    [_obs(1, D, T), _obs(1, D, T), _obs(2, D, T + dt.timedelta(hours=2), region=None, yld=None)],
    [_obs(3, D + dt.timedelta(days=1), T + dt.timedelta(days=2), irr="junk")],
    [
        _obs(4, D, T + dt.timedelta(days=40)),  # late: more than 31 days after the observed day
        _obs(5, D + dt.timedelta(days=45), T + dt.timedelta(days=46), fert=False, irr="no"),
    ],
]


def _land(spark, landing, k, rows):
    spark.createDataFrame(rows, OBSERVATION_SCHEMA_DDL).write.mode("overwrite").parquet(f"{landing}/slice={k}")


def test_bronze_stream_lands_each_row_once_across_restarts(spark, scratch_dir):
    landing, bronze, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "bronze", "ckpt"))
    schema = spark.createDataFrame([], OBSERVATION_SCHEMA_DDL).schema
    for k, rows in enumerate(ARRIVALS):
        _land(spark, landing, k, rows)
        streaming.bronze_stream(spark, landing, bronze, ckpt, schema=schema).awaitTermination()
    # A restart with nothing new adds nothing.
    streaming.bronze_stream(spark, landing, bronze, ckpt, schema=schema).awaitTermination()
    got = spark.read.schema(schema).parquet(bronze)
    expected = [r for rows in ARRIVALS for r in rows]
    assert got.count() == len(expected)
    assert sorted(r["obs_id"] for r in got.collect()) == sorted(r[0] for r in expected)


def test_bronze_stream_fails_before_first_batch_without_soil_columns(spark, scratch_dir):
    landing, bronze, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "bronze", "ckpt"))
    _land(spark, landing, 0, ARRIVALS[0])
    schema = spark.createDataFrame([], OBSERVATION_SCHEMA_DDL).drop("K", "N").schema
    with pytest.raises(MissingColumnsError) as err:
        streaming.bronze_stream(spark, landing, bronze, ckpt, schema=schema)
    assert err.value.missing == ["N", "K"]
    assert not os.path.exists(bronze)


def test_running_support_report_counts_each_row_once(spark, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ckpt"))
    for k, rows in enumerate(ARRIVALS):
        _land(spark, landing, k, rows)
        streaming.running_yield_by_support(spark, landing, out, ckpt).awaitTermination()
    got = [tuple(r) for r in streaming.read_latest_batch(spark, out).collect()]
    # levels: ids 1,1,2,4 -> 2 (id 2 has no yield); id 3 -> NULL; id 5 -> 0
    assert_same_rows(got, [(2, 4, 3, 5.0), (None, 1, 1, 5.0), (0, 1, 1, 5.0)])


def _daily(spark, scratch_dir, arrivals):
    """Run the daily report after each arrival; returns its output folder and what each run closed."""
    landing, out, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ckpt"))
    closed = []
    for k, rows in enumerate(arrivals):
        _land(spark, landing, k, rows)
        streaming.daily_observations_by_region(spark, landing, out, ckpt).awaitTermination()
        final = [tuple(r) for r in streaming.read_final_daily_observations(spark, out).collect()]
        closed.append(sorted(r[0] for r in final))
    return out, closed


def test_daily_report_drops_late_rows_and_keeps_final_state(spark, scratch_dir):
    out, closed = _daily(spark, scratch_dir, ARRIVALS)
    got = [tuple(r) for r in streaming.read_daily_observations(spark, out).collect()]
    expected = [
        (D, "North", 2, 2, 5.0),
        (D, None, 1, 0, None),
        (D + dt.timedelta(days=1), "North", 1, 1, 5.0),
        (D + dt.timedelta(days=45), "North", 1, 1, 5.0),
    ]
    assert_same_rows(got, expected)
    assert [tuple(r) for r in streaming.read_late_counts(spark, out).collect()] == [("North", 1)]
    # The last arrival is 46 days after the first day: both early days are closed, each group once.
    assert closed == [[], [], [D, D, D + dt.timedelta(days=1)]]


def test_merged_parts_change_nothing(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(streaming_jobs, "MERGED_AT_ONCE", 2)
    arrivals = [[_obs(k, D + dt.timedelta(days=20 * (k % 3)), T + dt.timedelta(days=9 * k))] for k in range(7)]
    out, closed = _daily(spark, scratch_dir, arrivals)
    total = sum(r["rows"] for r in streaming.read_daily_observations(spark, out).collect())
    late = sum(r["late_rows"] for r in streaming.read_late_counts(spark, out).collect())
    assert total + late == 7 and total == sum(received <= dt.datetime.combine(observed, dt.time()) + dt.timedelta(days=31) for ((_, _, _, observed, received, *_),) in arrivals)
    assert closed[-1] == sorted(set(closed[-1])) and closed[-1]
    read = streaming_jobs._daily_parts(spark, out)
    assert {(r["level"], r["batch_id"]) for r in read.collect()} == {(2, 3), (1, 5), (0, 6)}


def test_few_parts_cover_many_batches():
    assert streaming_jobs.covering_parts(0) == []
    assert streaming_jobs.covering_parts(100) == [*((1, 16 * i - 1) for i in range(1, 7)), *((0, i) for i in range(96, 100))]
    assert len(streaming_jobs.covering_parts(100_000)) < 40


def test_future_dated_row_closes_no_day(spark, scratch_dir):
    far = dt.date(2099, 1, 1)
    last_instant = dt.datetime(2021, 4, 1)
    arrivals = [
        [_obs(1, D, T), _obs(2, far, T)],
        [_obs(3, D, last_instant)],
        [_obs(4, D, last_instant + dt.timedelta(microseconds=1))],
    ]
    out, closed = _daily(spark, scratch_dir, arrivals)
    got = [tuple(r) for r in streaming.read_daily_observations(spark, out).collect()]
    assert_same_rows(got, [(D, "North", 2, 2, 5.0), (far, "North", 1, 1, 5.0)])
    assert [tuple(r) for r in streaming.read_late_counts(spark, out).collect()] == [("North", 1)]
    assert closed == [[], [], [D]]


def _forget_last_commit(ckpt):
    """Drop the newest batch commit, as if the query stopped after writing but before committing."""
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
