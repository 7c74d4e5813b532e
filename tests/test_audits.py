"""Audits on small tables built here, including rows that defeat a row hash."""

from __future__ import annotations

import datetime as dt

from cropflow.plans import audits


def test_resent_audit_checks_hash_alike_copies_exactly(spark):
    rows = [
        (1, None, 1.0),
        (1, 1.0, None),  # same hash as the row above: NULLs are skipped by the hash
        (2, 5.0, float("nan")),
        (2, 5.0, float("nan")),
        (3, 1.0, 2.0),
        (4, 1.0, 2.0),
        (4, 1.0, 2.5),
    ]
    df = spark.createDataFrame(rows, "obs_id long, a double, b double")
    got = {r["obs_id"]: (r["copies"], r["identical_copies"]) for r in audits.resent_observation_audit(df).collect()}
    assert got == {1: (2, False), 2: (2, True), 4: (2, False)}


def test_late_arrival_boundary_is_31_days_after_midnight(spark):
    day = dt.date(2020, 1, 1)
    rows = [
        (1, day, dt.datetime(2020, 2, 1, 0, 0, 0)),  # exactly 31 days: on time
        (2, day, dt.datetime(2020, 2, 1, 0, 0, 1)),  # one second later: late
        (3, dt.date(2020, 1, 31), dt.datetime(2020, 1, 31, 12, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "obs_id long, observed_on date, received_at timestamp")
    got = audits.late_arrival_audit(df).collect()
    assert [(r["observed_month"], r["rows"], r["late_rows"], r["max_delay_days"]) for r in got] == [
        (dt.date(2020, 1, 1), 3, 1, 31)
    ]


def test_unregistered_fields_ignore_null_ids(spark):
    obs = spark.createDataFrame(
        [(1, 10, dt.date(2020, 1, 2)), (2, 11, dt.date(2020, 1, 3)), (3, 11, dt.date(2020, 1, 1)), (4, None, dt.date(2020, 1, 1))],
        "obs_id long, field_id long, observed_on date",
    )
    registry = spark.createDataFrame([(10,)], "field_id long")
    got = [tuple(r) for r in audits.unregistered_field_observations(obs, registry).collect()]
    assert got == [(11, 2, dt.date(2020, 1, 1), dt.date(2020, 1, 3))]


def test_approx_distinct_fields_exact_for_small_regions(spark):
    rows = [("North", i % 7) for i in range(100)] + [("South", None), (None, 3), (None, 3)]
    df = spark.createDataFrame(rows, "Region string, field_id long")
    got = {r["Region"]: (r["rows"], r["approx_fields"]) for r in audits.approx_distinct_fields_by_region(df).collect()}
    assert got == {"North": (100, 7), "South": (1, 0), None: (2, 1)}


def test_irrigation_audit_parses_padded_and_junk_text(spark):
    rows = [(" Yes ",), ("n/a",), ("2",), ("",), (None,), ("FALSE",)]
    df = spark.createDataFrame(rows, "Irrigation_Used string")
    got = {r["Irrigation_Used"]: r["parsed"] for r in audits.irrigation_flag_audit(df).collect()}
    assert got == {" Yes ": 1, "n/a": None, "2": None, "": None, None: None, "FALSE": 0}
