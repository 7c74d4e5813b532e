"""Jobs whose result SQL cannot state, checked on the sf0.01 tables against
brute-force versions, exact round trips or held-out accuracy."""

from __future__ import annotations

import csv
import io
import math
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from cropflow import jobs
from cropflow.plans.layers import GOLD_ROWS_SQL
from cropflow.schema import MODEL_FEATURES, UPLOAD_VALUE_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_root):
    """The folder under test: the sf0.01 tables, then their odd copy."""
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def gold_pairs(sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW crop_observations AS SELECT * FROM read_parquet('{sf001}/crop_observations.parquet')")
    return con.execute(GOLD_ROWS_SQL).df()


def _present(series):
    return series.notna() & ~np.isnan(series.astype(float))


def _rank_ok(values, x, q, tol):
    vals = sorted(values)
    target = math.ceil(q * len(vals))
    lo = vals.index(x) + 1
    hi = len(vals) - vals[::-1].index(x)
    return lo - tol <= target <= hi + tol


def test_approx_quantiles_within_rank_error(spark, sf001, gold_pairs):
    got = jobs.approx_yield_quantiles_by_crop(spark, sf001).collect()
    y = gold_pairs[_present(gold_pairs["Yield_tons_per_hectare"])]
    groups = {k: g["Yield_tons_per_hectare"].tolist() for k, g in y.groupby("Crop", dropna=False)}
    groups = {(None if isinstance(k, float) and math.isnan(k) else k): v for k, v in groups.items()}
    assert {r["Crop"] for r in got} == set(groups)
    for r in got:
        vals = groups[r["Crop"]]
        assert r["obs_count"] == len(vals)
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert _rank_ok(vals, r[name], q, 0.01 * len(vals)), (r["Crop"], name)


def test_approx_rainfall_percentiles_within_rank_error(spark, sf001, gold_pairs):
    got = jobs.approx_rainfall_deviation_percentiles(spark, sf001).collect()
    d = gold_pairs[_present(gold_pairs["Rainfall_Deviation"])]
    groups = defaultdict(list)
    for region, v in zip(d["Region"], d["Rainfall_Deviation"]):
        groups[None if region is None or (isinstance(region, float) and math.isnan(region)) else region].append(v)
    assert {r["Region"] for r in got} == set(groups)
    for r in got:
        vals = groups[r["Region"]]
        assert r["value_count"] == len(vals)
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert _rank_ok(vals, r[name], q, 0.01 * len(vals)), (r["Region"], name)


def test_approx_distinct_fields_close_to_exact(spark, sf001):
    exact = duckdb.sql(
        f"SELECT Region, count(*) AS n, count(DISTINCT field_id) AS f FROM read_parquet('{sf001}/crop_observations.parquet') GROUP BY Region"
    ).fetchall()
    got = {r["Region"]: (r["rows"], r["approx_fields"]) for r in jobs.approx_distinct_fields_by_region(spark, sf001).collect()}
    for region, n, f in exact:
        rows, approx = got[region]
        assert rows == n
        assert approx == f if f < 10 else abs(approx - f) <= 0.1 * f


def test_capped_and_sampled_series_are_submultisets(spark, sf001, gold_pairs):
    ok = _present(gold_pairs["Rainfall_Deviation"]) & _present(gold_pairs["Yield_tons_per_hectare"])
    cand = Counter(zip(gold_pairs["Rainfall_Deviation"][ok], gold_pairs["Yield_tons_per_hectare"][ok]))
    n = sum(cand.values())
    capped = Counter(tuple(r) for r in jobs.yield_vs_rainfall(spark, sf001).collect())
    assert capped == cand  # fewer candidates than the cap: all of them
    first = Counter(tuple(r) for r in jobs.sampled_rainfall_scatter(spark, sf001).collect())
    again = Counter(tuple(r) for r in jobs.sampled_rainfall_scatter(spark, sf001).collect())
    assert first == again
    assert all(cand[k] >= v for k, v in first.items())
    assert abs(sum(first.values()) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_capped_series_above_the_cap(spark, data_root):
    folder = f"{data_root}/sf0.1"
    a = Counter(tuple(r) for r in jobs.yield_vs_climate_stress(spark, folder).collect())
    b = Counter(tuple(r) for r in jobs.yield_vs_climate_stress(spark, folder).collect())
    assert sum(a.values()) == 50_000 and a == b


def test_sigma_clipping_matches_brute_force(spark, sf001):
    df = duckdb.sql(f"SELECT Region, Rainfall_mm FROM read_parquet('{sf001}/crop_observations.parquet')").df()
    got = {r["Region"]: r for r in jobs.sigma_clipped_region_rainfall(spark, sf001).collect()}
    for region, g in df.groupby("Region", dropna=False):
        key = None if isinstance(region, float) and math.isnan(region) else region
        cur = g["Rainfall_mm"][_present(g["Rainfall_mm"])].to_numpy(dtype=float)
        total, rounds = len(cur), 0
        while True:
            rounds += 1
            m, s = cur.mean(), cur.std()
            kept = cur[np.abs(cur - m) <= 3 * s]
            if len(kept) == len(cur):
                break
            cur = kept
        r = got[key]
        assert (r["kept_rows"], r["removed_rows"], r["rounds"]) == (len(cur), total - len(cur), rounds)
        assert r["clipped_mean"] == pytest.approx(m, rel=1e-9)
        assert r["clipped_std"] == pytest.approx(s, rel=1e-9)


def test_linear_models_match_numpy(spark, sf001, gold_pairs):
    cols = list(MODEL_FEATURES) + ["Yield_tons_per_hectare"]
    data = gold_pairs[cols + ["Crop"]].copy()
    for c in cols:
        data = data[_present(data[c])]
    x = np.column_stack([np.ones(len(data))] + [data[c].to_numpy(dtype=float) for c in MODEL_FEATURES])
    y = data["Yield_tons_per_hectare"].to_numpy(dtype=float)
    ref = np.linalg.lstsq(x, y, rcond=None)[0]
    fit = {r["term"]: (r["coefficient"], r["rows_used"]) for r in jobs.yield_linear_model(spark, sf001).collect()}
    assert [fit["intercept"][0]] + [fit[f][0] for f in MODEL_FEATURES] == pytest.approx(list(ref), rel=1e-6, abs=1e-9)
    assert {v[1] for v in fit.values()} == {len(y)}

    per_crop = defaultdict(dict)
    for r in jobs.yield_linear_model_by_crop(spark, sf001).collect():
        per_crop[r["Crop"]][r["term"]] = (r["coefficient"], r["r_squared"])
    rice = data[data["Crop"] == "Rice"]
    xr = np.column_stack([np.ones(len(rice))] + [rice[c].to_numpy(dtype=float) for c in MODEL_FEATURES])
    yr = rice["Yield_tons_per_hectare"].to_numpy(dtype=float)
    ref_r = np.linalg.lstsq(xr, yr, rcond=None)[0]
    assert per_crop["Rice"]["intercept"][0] == pytest.approx(ref_r[0], rel=1e-6)
    resid = yr - xr @ ref_r
    assert per_crop["Rice"]["intercept"][1] == pytest.approx(1 - resid @ resid / ((yr - yr.mean()) @ (yr - yr.mean())), rel=1e-9)

    preds = jobs.yield_model_predictions(spark, sf001).collect()
    assert len(preds) == len(y)
    assert np.mean([r["residual"] for r in preds]) == pytest.approx(0.0, abs=1e-9)


def test_boosted_trees_beat_the_mean(spark, sf001):
    metrics = {r["metric"]: r["value"] for r in jobs.yield_boosted_tree_model(spark, sf001).collect()}
    assert metrics["test_rmse"] < metrics["baseline_rmse"]
    assert metrics["test_r2"] > 0.3


def _parse_file(lines):
    """Independent parser of one uploaded file, with Python's csv module."""
    text = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
    header = text[0].split(",")
    out = {}
    for no, ln in enumerate(text[1:], start=2):
        if ln == "":
            continue
        values = next(csv.reader(io.StringIO(ln)))
        row = {}
        for name, typ in UPLOAD_VALUE_COLUMNS:
            v = values[header.index(name)] if name in header and header.index(name) < len(values) else None
            if v is None or v in ("", "NA"):
                row[name] = None
            elif typ == "string":
                row[name] = v
            elif typ == "boolean":
                row[name] = {"true": True, "false": False}.get(v.strip().lower())
            else:
                try:
                    row[name] = float(v.strip()) if typ == "double" else int(v.strip())
                except ValueError:
                    row[name] = None
        out[no] = row
    return header, out


def test_csv_upload_ingest_matches_independent_parser(spark, sf001):
    lines = duckdb.sql(
        f"SELECT file_id, file_name, line_no, line FROM read_parquet('{sf001}/upload_lines.parquet') ORDER BY file_id, line_no"
    ).fetchall()
    files = defaultdict(list)
    names = {}
    for fid, fname, _, line in lines:
        files[fid].append(line)
        names[fid] = fname
    expected = {}
    for fid, fl in files.items():
        if not names[fid].lower().endswith(".csv"):
            continue
        header, rows = _parse_file(fl)
        if any(c not in header for c in ("N", "P", "K", "Soil_Fertility_Index")):
            continue
        for no, row in rows.items():
            expected[(fid, no)] = row
    got = {(r["file_id"], r["line_no"]): r.asDict() for r in jobs.csv_upload_ingest(spark, sf001).collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        for name, value in row.items():
            g = got[key][name]
            assert (g == value) or (isinstance(g, float) and value is not None and math.isclose(g, value)), (key, name)
