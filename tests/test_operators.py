"""Operators against brute-force versions on small tables built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cropflow import operators


def test_impute_mean_truncates_integers_and_fills_nan(spark):
    df = spark.createDataFrame(
        [(1, 2, 1.0), (2, None, float("nan")), (3, -4, None), (4, None, 4.0)], "id long, i int, d double"
    )
    out = {r["id"]: (r["i"], r["d"]) for r in operators.impute_mean(df, ["i", "d"]).collect()}
    # mean of i is -1.0 -> -1; mean of d ignores NaN -> 2.5
    assert out == {1: (2, 1.0), 2: (-1, 2.5), 3: (-4, 2.5), 4: (-1, 4.0)}
    assert dict(operators.impute_mean(df, ["i", "d"]).dtypes)["i"] == "int"


def test_impute_mean_leaves_empty_column_and_fills_decimal(spark):
    from decimal import Decimal

    df = spark.createDataFrame(
        [(1, None, Decimal("1.25")), (2, None, None), (3, None, Decimal("2.00"))], "id long, e double, m decimal(10,2)"
    )
    rows = {r["id"]: (r["e"], r["m"]) for r in operators.impute_mean(df, ["e", "m"]).collect()}
    assert rows[2][0] is None
    assert float(rows[2][1]) == pytest.approx(1.63)


def test_null_counts_reports_zero_and_ignores_nan_and_empty(spark):
    df = spark.createDataFrame([(1, float("nan"), ""), (2, None, None)], "a long, b double, c string")
    assert tuple(operators.null_counts(df).first()) == (0, 1, 1)


def test_numeric_means_unpivots(spark):
    df = spark.createDataFrame([(1.0, 2), (float("nan"), None), (3.0, 4)], "x double, y int")
    got = {r["column_name"]: (r["mean"], r["non_null"]) for r in operators.numeric_means(df).collect()}
    assert got == {"x": (2.0, 2), "y": (3.0, 2)}


def test_partition_mean_matches_window(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b", None, "a "]), rnd.choice([None, rnd.uniform(0, 100)])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k string, v double")
    joined = operators.partition_mean(df, ["k"], "v", "m", digits=None)
    windowed = df.withColumn("m", F.avg("v").over(Window.partitionBy("k")))
    a = {r["id"]: r["m"] for r in joined.collect()}
    b = {r["id"]: r["m"] for r in windowed.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert (a[key] is None and b[key] is None) or math.isclose(a[key], b[key], rel_tol=1e-12)


def _brute_quantile(values, q):
    s = sorted(values)
    pos = q * (len(s) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return s[lo] + (pos - lo) * (s[hi] - s[lo])


def test_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(2000):
        g = "hot" if i % 3 else rnd.choice(["x", "y", None])
        v = rnd.choice([float("nan"), None, round(rnd.gauss(5, 2), 1)])
        rows.append((g, v))
    rows.append(("single", 4.0))
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {
        r["g"]: (r["n"], r["p25"], r["median"], r["p75"])
        for r in operators.exact_quantiles(df, ["g"], "v", {"p25": 0.25, "median": 0.5, "p75": 0.75}, "n").collect()
    }
    groups = {}
    for g, v in rows:
        if v is not None and not math.isnan(v):
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        n, p25, med, p75 = got[g]
        assert n == len(vals)
        for q, x in ((0.25, p25), (0.5, med), (0.75, p75)):
            assert x == pytest.approx(_brute_quantile(vals, q), abs=1e-9)


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b"]), rnd.uniform(0, 1000)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = operators.approx_quantiles(df, ["g"], "v", {"p10": 0.1, "p90": 0.9}, "n").collect()
    for r in got:
        vals = sorted(v for g, v in rows if g == r["g"])
        n = len(vals)
        assert r["n"] == n
        for q, x in ((0.1, r["p10"]), (0.9, r["p90"])):
            rank = vals.index(x) + 1
            assert abs(rank - math.ceil(q * n)) <= 0.01 * n


def test_capped_rows_is_a_fixed_submultiset(spark):
    rows = [(float(i % 50), float(i % 7)) for i in range(1000)]
    df = spark.createDataFrame(rows, "x double, y double")
    first = sorted(tuple(r) for r in operators.capped_rows(df.repartition(5), 120).collect())
    second = sorted(tuple(r) for r in operators.capped_rows(df.repartition(3).orderBy(F.rand(1)), 120).collect())
    assert len(first) == 120 and first == second
    pool = {}
    for r in rows:
        pool[r] = pool.get(r, 0) + 1
    for r in set(first):
        assert first.count(r) <= pool[r]
    assert len(operators.capped_rows(df, 5000).collect()) == 1000


def test_hashed_sample_size_and_repeatability(spark):
    n = 20000
    df = spark.createDataFrame([(i, float(i)) for i in range(n)], "k long, v double")
    a = sorted(r["k"] for r in operators.hashed_sample(df.repartition(4), 0.01, 9, ["k"]).collect())
    b = sorted(r["k"] for r in operators.hashed_sample(df.repartition(9), 0.01, 9, ["k"]).collect())
    assert a == b
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def _brute_sigma_clip(values, k=3.0):
    cur = list(values)
    rounds = 0
    while True:
        rounds += 1
        m = sum(cur) / len(cur)
        s = math.sqrt(sum((x - m) ** 2 for x in cur) / len(cur))
        kept = [x for x in cur if abs(x - m) <= k * s]
        if len(kept) == len(cur):
            return len(cur), len(values) - len(cur), m, s, rounds
        cur = kept


def test_sigma_clip_matches_brute_force(spark):
    rnd = random.Random(2)
    rows = []
    for g in ("a", "b", None):
        rows += [(g, rnd.gauss(100, 10)) for _ in range(400)]
        rows += [(g, 1000.0 + i) for i in range(3)]
        rows += [(g, 160.0), (g, float("nan")), (g, None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in operators.sigma_clip(df, ["g"], "v").collect()}
    for g in ("a", "b", None):
        vals = [v for gg, v in rows if gg == g and v is not None and not math.isnan(v)]
        kept, removed, m, s, rounds = _brute_sigma_clip(vals)
        r = got[g]
        assert (r["kept_rows"], r["removed_rows"], r["rounds"]) == (kept, removed, rounds)
        assert r["clipped_mean"] == pytest.approx(m, rel=1e-9)
        assert r["clipped_std"] == pytest.approx(s, rel=1e-9)


def test_ols_matches_numpy(spark):
    rnd = np.random.default_rng(4)
    n = 500
    x = rnd.normal(size=(n, 3)) * [1.0, 50.0, 0.1] + [0.0, 100.0, 3.0]
    y = 1.5 + x @ [0.3, -0.02, 4.0] + rnd.normal(scale=0.1, size=n)
    rows = [(("a" if i % 2 else "b"), *map(float, x[i]), float(y[i])) for i in range(n)]
    rows.append(("a", None, 1.0, 1.0, 1.0))
    df = spark.createDataFrame(rows, "g string, x0 double, x1 double, x2 double, y double")
    fit = {r["term"]: r["coefficient"] for r in operators.ols_fit(df, ["x0", "x1", "x2"], "y").collect()}
    design = np.column_stack([np.ones(n), x])
    ref = np.linalg.lstsq(design, y, rcond=None)[0]
    assert [fit[t] for t in ("intercept", "x0", "x1", "x2")] == pytest.approx(list(ref), rel=1e-8, abs=1e-10)
    per_group = operators.ols_fit(df, ["x0", "x1", "x2"], "y", ["g"], with_r_squared=True).collect()
    assert {r["g"] for r in per_group} == {"a", "b"}
    assert all(0.9 < r["r_squared"] <= 1.0 for r in per_group)
    assert {r["rows_used"] for r in per_group} == {250}


def test_ols_singular_fit_gives_no_rows(spark):
    rows = [(float(i), 2.0 * i, float(i % 3)) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    assert operators.ols_fit(df, ["a", "b"], "y").count() == 0


def test_top_n_per_group_breaks_ties_by_key(spark):
    rows = [("c", i, float(i % 4)) for i in range(30)]
    df = spark.createDataFrame(rows, "g string, id long, v double")
    got = operators.top_n_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 5).orderBy("rank").collect()
    assert [r["id"] for r in got] == [3, 7, 11, 15, 19]
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]


def test_approx_quantiles_exact_rank_on_small_groups(spark):
    rows = [("seven", float(v)) for v in (5, 1, 7, 3, 2, 6, 4)] + [("one", 9.0)]
    rows += [("ten", float(v)) for v in range(10, 0, -1)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["p10"], r["p50"], r["p90"]) for r in
           operators.approx_quantiles(df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p90": 0.9}, "n").collect()}
    for g, qs in got.items():
        vals = sorted(v for gg, v in rows if gg == g)
        expected = tuple(vals[math.ceil(q * len(vals)) - 1] for q in (0.1, 0.5, 0.9))
        assert qs == expected, g


def test_partition_mean_falls_back_to_shuffle_join_above_limit(spark):
    rows = [(i, ["a", "b", "c", None][i % 4], float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, k string, v double")
    small = operators.partition_mean(df, ["k"], "v", "m", digits=None)
    large = operators.partition_mean(df, ["k"], "v", "m", digits=None, max_broadcast_rows=1)
    assert "BroadcastHashJoin" not in large._jdf.queryExecution().sparkPlan().toString()
    assert sorted(tuple(r) for r in small.collect()) == sorted(tuple(r) for r in large.collect())
