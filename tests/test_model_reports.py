"""Reports on registered models against plain NumPy over all pairs and separate passes."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.functions import preset
from riskloom.operators.scoring import ModelNotFoundError
from riskloom.plans import model_reports as reports


def table(d: str, name: str):
    return pq.read_table(os.path.join(d, f"{name}.parquet"), partitioning=None).to_pylist()


def registered(d: str, run_id: str):
    state = {r["feature"]: r for r in table(d, "model_state") if r["run_id"] == run_id}
    layers = {}
    for r in table(d, "model_weights"):
        if r["run_id"] == run_id:
            layers.setdefault(r["layer"], {})[len(r["shape"])] = np.array(r["values"], float).reshape(r["shape"])
    return state, [(layers[k][2], layers[k][1]) for k in sorted(layers)]


def inputs(rows: list[dict], order: list[str], state: dict) -> np.ndarray:
    out = np.zeros((len(rows), len(order)))
    for i, row in enumerate(rows):
        for j, f in enumerate(order):
            s, x = state[f], row.get(f, 0.0)
            x = None if x is None or math.isnan(x) else float(x)
            if x is not None and f in preset.CAPS and f in row:
                side, limit = preset.CAPS[f]
                x = min(x, limit) if side == "upper" else max(x, limit)
            x = s["median"] if x is None else x
            if x is None:
                continue
            if f in row:
                x = min(max(x, s["lo"]), s["hi"]) if s["lo"] is not None and s["hi"] is not None else x
                x = math.log1p(max(x, 0)) if s["log1p"] else x
            out[i, j] = (x - s["mean"]) / (s["scale"] or 1)
    return out


def logits(x: np.ndarray, layers) -> np.ndarray:
    for k, (w, b) in enumerate(layers):
        x = x @ w.T + b
        x = np.maximum(x, 0) if k < len(layers) - 1 else x
    return x[:, 0]


def auc(y: np.ndarray, p: np.ndarray) -> float:
    p = np.round(p, 12)
    pos, neg = p[y == 1][:, None], p[y == 0][None, :]
    return float(((pos > neg) + (pos == neg) / 2).mean())


def prod(d: str) -> dict:
    return max((r for r in table(d, "model_registry") if r["stage"] == "prod"), key=lambda r: r["version"])


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_reasons_equal_separate_passes(spark, request, which):
    d = request.getfixturevalue(which)
    reg, rows = prod(d), table(d, "test_applicants")
    order = reg["feature_order"]
    state, layers = registered(d, reg["run_id"])
    x = inputs(rows, order, state)
    z, want = logits(x, layers), []
    for i in np.flatnonzero(1 / (1 + np.exp(-z)) >= reg["threshold"]):
        effects = []
        for j, f in enumerate(order):
            without = x[i:i + 1].copy()
            without[0, j] = 0
            effect = z[i] - logits(without, layers)[0]
            if f in rows[i] and effect > 1e-12:
                effects.append((-effect, j, f))
        want += [(rows[i]["id"], rank, f, rows[i][f], -e) for rank, (e, _, f) in enumerate(sorted(effects), 1)]
    got = [(r.id, r.rank, r.feature, r.value, r.effect) for r in reports.decline_reasons(spark, d).collect() if r.effect > 1e-12]
    assert len(got) == len(want) > 0
    for g, w in zip(sorted(got, key=lambda r: (r[0], r[1], r[4])), sorted(want, key=lambda r: (r[0], r[1], r[4]))):
        assert g[:3] == w[:3] and (g[3] == w[3] or g[3] is None and (w[3] is None or math.isnan(w[3]))) and math.isclose(g[4], w[4], rel_tol=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_influence_equals_all_pairs(spark, request, which):
    d = request.getfixturevalue(which)
    reg, rows = prod(d), [r for r in table(d, "test_applicants") if r["label"] is not None]
    order = reg["feature_order"]
    state, layers = registered(d, reg["run_id"])
    x, y = inputs(rows, order, state), np.array([r["label"] for r in rows])
    p = 1 / (1 + np.exp(-logits(x, layers)))
    got = {r.feature: r for r in reports.feature_influence(spark, d).collect()}
    assert set(got) == set(order) and sorted(r.rank for r in got.values()) == list(range(1, len(order) + 1))
    for j, f in enumerate(order):
        without = x.copy()
        without[:, j] = 0
        q = 1 / (1 + np.exp(-logits(without, layers)))
        assert math.isclose(got[f].auc, auc(y, p), abs_tol=1e-6) and math.isclose(got[f].auc_without, auc(y, q), abs_tol=1e-6)
        assert math.isclose(got[f].mean_change, np.abs(p - q).mean(), rel_tol=1e-9, abs_tol=1e-12)
    ranked = sorted(got.values(), key=lambda r: r.rank)
    assert [(r.auc_without, r.feature) for r in ranked] == sorted((r.auc_without, r.feature) for r in ranked)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_model_comparison(spark, request, which):
    d = request.getfixturevalue(which)
    rows = table(d, "test_applicants")
    y = np.array([-1 if r["label"] is None else r["label"] for r in rows])
    scored = {}
    for reg in table(d, "model_registry"):
        state, layers = registered(d, reg["run_id"])
        scored[reg["run_id"]] = 1 / (1 + np.exp(-logits(inputs(rows, reg["feature_order"], state), layers))), reg
    now = scored[prod(d)["run_id"]][0] >= prod(d)["threshold"]
    got = {r.run_id: r for r in reports.compare_registered_models(spark, d).collect()}
    assert set(got) == set(scored) and got[prod(d)["run_id"]].changed == 0
    for run_id, (p, reg) in scored.items():
        r, hit = got[run_id], p >= reg["threshold"]
        tp, fp, fn = ((y == 1) & hit).sum(), ((y == 0) & hit).sum(), ((y == 1) & ~hit).sum()
        assert (r.labelled, r.risky, r.changed) == ((y >= 0).sum(), hit.sum(), (hit != now).sum())
        assert math.isclose(r.accuracy, (hit == (y == 1))[y >= 0].mean()) and math.isclose(r.recall, tp / max(tp + fn, 1))
        assert math.isclose(r.precision, tp / max(tp + fp, 1)) and math.isclose(r.f1, 2 * tp / max(2 * tp + fp + fn, 1))
        assert math.isclose(r.roc_auc, auc(y, p), abs_tol=1e-6)


def test_registered_model_without_weights_is_an_error(spark, sf0001, tmp_path):
    for name in ("model_registry", "model_state", "model_weights", "test_applicants"):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows = rows.where(rows.run_id != prod(sf0001)["run_id"]) if name == "model_weights" else rows
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ModelNotFoundError):
        reports.compare_registered_models(spark, str(tmp_path))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_drift_equals_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    zero = lambda v: 0.0 if v is None or math.isnan(v) else float(v)
    trained, log = table(d, "applicants"), table(d, "inference_log")
    got = {(str(r.month), r.feature): r for r in reports.feature_drift(spark, d).collect()}
    months = {r["timestamp"][:7] for r in log}
    assert set(got) == {(f"{m}-01", f) for m in months for f in preset.FEATURES}
    for f in preset.FEATURES:
        values = sorted(zero(r[f]) for r in trained)
        cuts = sorted({values[-(-k * len(values) // 10) - 1] for k in range(1, 10)})
        spread = lambda vs: np.maximum(np.bincount(np.searchsorted(cuts, vs, side="left"), minlength=len(cuts) + 1) / len(vs), 0.0001)
        e = spread(values)
        for m in months:
            mine = [zero(r[f]) for r in log if r["timestamp"][:7] == m]
            a = spread(mine)
            r = got[f"{m}-01", f]
            assert r.rows == len(mine) and math.isclose(r.psi, ((a - e) * np.log(a / e)).sum(), rel_tol=1e-9, abs_tol=1e-12)
