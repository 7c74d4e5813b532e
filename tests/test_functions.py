"""Column expressions and schema operators on small made-up rows."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cropflow.functions import guarded_ratio, parse_flag, round2, text_flag_true_false
from cropflow.operators import derive_if_present, drop_incomplete, select_present, to_numeric


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-10_000_000, max_value=10_000_000), min_size=1, max_size=50))
def test_round2_is_half_away_from_zero_on_decimal_text(spark, thousandths):
    values = [k / 1000 for k in thousandths]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r["i"]: r["r"] for r in df.select("i", round2(F.col("v")).alias("r")).collect()}
    for i, v in enumerate(values):
        expected = float(Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert got[i] == expected, v


def test_parse_flag_accepts_the_boolean_words_only(spark):
    words = ["t", "TRUE", " yes ", "Y", "1", "f", "False", "no ", "N", "0", "2", "n/a", "", "unknown", None]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(parse_flag(F.col("w"))).collect()]
    assert got == [1, 1, 1, 1, 1, 0, 0, 0, 0, 0, None, None, None, None, None]
    strict = [r[0] for r in df.select(text_flag_true_false(F.col("w"))).collect()]
    assert strict == [None, True, None, None, None, None, False, None, None, None, None, None, None, None, None]


def test_guarded_ratio(spark):
    df = spark.createDataFrame([(41, 25), (1, 0), (0, 7), (None, 3), (2, 3)], "a int, b int")
    got = [r[0] for r in df.select(guarded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [1.64, None, 0.0, None, 0.67]


def test_schema_operators(spark):
    df = spark.createDataFrame([(1, "1.5", float("nan")), (2, "x", 2.0), (3, None, None)], "id long, t string, d double")
    assert select_present(df, ["d", "missing", "id"]).columns == ["d", "id"]
    assert [r[0] for r in to_numeric(df, ["t"]).select("t").collect()] == [1.5, None, None]
    assert [r["id"] for r in drop_incomplete(df, ["d"]).collect()] == [2]
    assert derive_if_present(df, ["nope"], {"z": F.lit(1)}).columns == df.columns
    assert derive_if_present(df, ["d"], {"z": F.lit(1)}).columns == df.columns + ["z"]


def test_command_line_runs_a_job(spark, sf0001, scratch_dir):
    from cropflow.__main__ import job_names, main

    assert "yield_by_support" in job_names() and "observations_table" not in job_names()
    out = f"{scratch_dir}/report"
    assert main(["run", "yield_by_crop_support", "--data", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["Crop", "Support_Level", "obs_count", "avg_yield"]


def test_command_line_refresh_writes_every_layer(spark, sf0001, scratch_dir):
    import os

    from cropflow.__main__ import main

    root = f"{scratch_dir}/layers"
    assert main(["refresh", "--data", sf0001, "--root", root]) == 0
    for sub in ("bronze/parquet", "bronze/csv", "silver/parquet", "silver/csv", "gold/parquet", "gold/csv",
                "reports/yield_by_support", "reports/yield_vs_rainfall", "reports/yield_vs_climate_stress"):
        assert os.path.isdir(os.path.join(root, sub)), sub
    assert spark.read.parquet(f"{root}/gold/parquet").count() == spark.read.parquet(f"{sf0001}/crop_observations.parquet").count()
    assert main(["refresh", "--csv", f"{root}/bronze/csv", "--root", f"{scratch_dir}/again"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/again/gold/parquet").count() == spark.read.parquet(f"{root}/gold/parquet").count()
