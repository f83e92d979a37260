"""Whole jobs, streams and training: round trips and agreement with batch results."""

from __future__ import annotations

import math
import os
import threading

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.functions import preset
from riskloom.operators import mlp, scoring
from riskloom.plans import jobs
from riskloom.plans import queries as q
from riskloom.streaming import jobs as streams

DIRS = ["sf0001", "odd"]


def _clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def rows_of(df, cols=None) -> list[tuple]:
    """Rows as tuples with NaN read as None, in one total order."""
    pdf = df.toPandas()
    cols = cols or list(pdf.columns)
    rows = [tuple(_clean(v) for v in r) for r in pdf[cols].itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


# ------------------------------------------------------------------ serving


@pytest.mark.parametrize("which", DIRS)
def test_score_upload_stream_equals_batch_and_survives_restart(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    batch = rows_of(jobs.score_upload_batch(spark, d, str(tmp_path / "batch")))
    out = str(tmp_path / "stream")
    first = rows_of(streams.score_upload_stream(spark, d, out, once=True))
    assert first == batch
    again = rows_of(streams.score_upload_stream(spark, d, out))
    assert again == batch
    log = spark.read.parquet(f"{out}/inference_log")
    assert log.count() == len(batch)


@pytest.mark.parametrize("which", DIRS)
def test_append_inference_log_appends_and_keeps_old_rows(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    n = spark.read.parquet(os.path.join(d, "score_uploads.parquet")).count()
    log = str(tmp_path / "log")
    one = jobs.append_inference_log(spark, d, log).toPandas()
    assert len(one) == n and one["timestamp"].nunique() == 1
    assert one["timestamp"].iloc[0][4] == "-" and len(one["timestamp"].iloc[0]) == 19
    model = q.prod_model(spark, d)
    uploads = spark.read.parquet(os.path.join(d, "score_uploads.parquet"))
    jobs.append_log(scoring.serve_scores(uploads, model, keep_inputs=True), model.feature_order, log,
                    pd.Timestamp("2030-01-02 03:04:05").to_pydatetime())
    back = spark.read.parquet(log)
    assert back.count() == 2 * n
    assert back.where(F.col("date") == "2030-01-02").count() == n


def test_save_fitted_state_round_trip(spark, sf0001, tmp_path):
    got = jobs.save_fitted_state(spark, sf0001, str(tmp_path / "state")).toPandas()
    reg = pd.read_parquet(os.path.join(sf0001, "model_registry.parquet"))
    prod = reg[reg["stage"] == "prod"].sort_values("version").iloc[-1]
    st = pd.read_parquet(os.path.join(sf0001, "model_state.parquet"))
    st = st[st["run_id"] == prod["run_id"]].drop_duplicates("feature").sort_values("feature")
    got = got.sort_values("feature")
    assert list(got["feature"]) == list(st["feature"])
    assert set(st["feature"]) >= set(prod["feature_order"])
    for c in ("median", "lo", "hi", "mean", "scale"):
        a, b = got[c].to_numpy(dtype=float), st[c].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b)) and np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=0)
    assert (got["threshold"] == prod["threshold"]).all()


def test_save_fitted_state_missing_model_is_an_error(spark, sf0001, tmp_path):
    with pytest.raises(LookupError):
        jobs.save_fitted_state(spark, sf0001, str(tmp_path / "state"), run_id="no-such-run").collect()


# ------------------------------------------------------------------ log and metric streams


@pytest.mark.parametrize("which", DIRS)
def test_inference_log_bucket_stream_counts_every_row(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    log = pd.read_parquet(os.path.join(d, "inference_log.parquet"))
    log["day"] = pd.to_datetime(log["timestamp"].str[:10]).dt.date
    edges = preset.SCORE_BUCKET_EDGES
    want = []
    for day, g in log.groupby("day"):
        zero = int((g["prob_default"] == 0).sum())
        for b in range(1, 6):
            inside = (g["prob_default"] > edges[b - 1]) & (g["prob_default"] <= edges[b])
            want.append((day, b, int(inside.sum()), zero))
    out = str(tmp_path / "buckets")
    got = streams.inference_log_buckets_stream(spark, d, out, once=True)
    assert rows_of(got) == sorted(want)
    assert rows_of(streams.inference_log_buckets_stream(spark, d, out)) == sorted(want)


# ------------------------------------------------------------------ network


@pytest.mark.parametrize("cfg", [
    mlp.MLPConfig(hidden=(5, 4), dropout=0.0),
    mlp.MLPConfig(hidden=(6,), dropout=0.0, activation="leaky_relu"),
    mlp.MLPConfig(hidden=(5, 3), dropout=0.0, batch_norm=True, activation="gelu"),
], ids=["relu", "leaky", "batchnorm_gelu"])
def test_network_gradients_match_finite_differences(cfg):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(16, 4))
    y = (rng.random(16) < 0.3).astype(float)
    p = mlp.init_params(4, cfg)
    stats = mlp.init_stats(4, cfg)

    def loss(params):
        z, _, _ = mlp.forward(params, stats, x, cfg, train=True, rng=np.random.default_rng(1))
        return mlp.weighted_bce(z, y, 2.5)

    z, cache, _ = mlp.forward(p, stats, x, cfg, train=True, rng=np.random.default_rng(1))
    g = mlp.backward(p, z, y, 2.5, cache, cfg)
    eps = 1e-6
    for name, arr in p.items():
        for idx in list(np.ndindex(arr.shape))[:6]:
            up = {k: v.copy() for k, v in p.items()}
            dn = {k: v.copy() for k, v in p.items()}
            up[name][idx] += eps
            dn[name][idx] -= eps
            num = (loss(up) - loss(dn)) / (2 * eps)
            assert math.isclose(g[name][idx], num, rel_tol=1e-4, abs_tol=1e-7), (name, idx, g[name][idx], num)


@pytest.mark.parametrize("kind", ["adam", "adamw", "sgd"])
def test_updates_of_all_parameters_at_once_follow_the_optimizer(kind):
    rng = np.random.default_rng(2)
    cfg = mlp.MLPConfig(optimizer=kind, weight_decay=0.01)
    p = rng.normal(size=50)
    m, v, want, lr = np.zeros(50), np.zeros(50), p.copy(), 0.01
    flat_p, flat_m, flat_v, spare = p.astype(np.float32), np.zeros(50, np.float32), np.zeros(50, np.float32), np.empty(50, np.float32)
    for t in range(1, 6):
        g = rng.normal(size=50) * (1 if t % 2 else 0.01)
        mlp.optimizer_step(flat_p, g.astype(np.float32), flat_m, flat_v, spare, t, lr, cfg)
        g = g * min(1.0, 1.0 / (np.linalg.norm(g) + 1e-6))
        if kind == "adamw":
            want *= 1 - lr * 0.01
        else:
            g = g + 0.01 * want
        if kind == "sgd":
            m = 0.9 * m + g
            want -= lr * m
        else:
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            want -= lr * m / (1 - 0.9 ** t) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    assert np.abs(flat_p - want).max() < 1e-5


def test_weight_averaging_tree_equals_direct_average(spark):
    rng = np.random.default_rng(3)
    shards, chunks, width = 150, 3, 5
    n = rng.integers(1, 50, size=shards).astype(float)
    vals = rng.normal(size=(shards, chunks, width))
    steps = rng.integers(1, 9, size=shards).astype(float)
    rows = [(c, k, float(n[k]), float(steps[k] * n[k]), (vals[k, c] * n[k]).tolist())
            for k in range(shards) for c in range(chunks)]
    parts = spark.createDataFrame(rows, mlp._UPDATE_SCHEMA).repartition(7)
    got = {r["chunk"]: r for r in mlp.average_updates(parts, shards, fan_in=4).collect()}
    assert sorted(got) == list(range(chunks))
    for c in range(chunks):
        want = (vals[:, c, :] * n[:, None]).sum(0) / n.sum()
        assert np.allclose(got[c]["vals"], want, rtol=1e-12)
        assert got[c]["n"] == n.sum()
        assert math.isclose(got[c]["steps"], (steps * n).sum() / n.sum(), rel_tol=1e-12)


def test_few_models_are_averaged_by_their_rows():
    cfg = mlp.MLPConfig(hidden=(3,))
    state = mlp.new_state(2, cfg, 1.0)
    size = 3 * len(state["params"])
    models, n, steps = np.random.default_rng(4).normal(size=(3, size)), np.array([5.0, 1.0, 2.0]), np.array([4.0, 1.0, 2.0])
    parts = [(c, n[k], steps[k], models[k, c * 20:(c + 1) * 20]) for k in range(3) for c in range(-(-size // 20))]
    merged = mlp.merge_update(state, pa.table(dict(zip(("chunk", "n", "steps", "vals"), map(list, zip(*parts))))), 2, cfg)
    assert np.allclose(np.concatenate([merged[k] for k in ("params", "m", "v")]), n @ models / n.sum(), rtol=1e-12)
    assert merged["t"] == 3


def test_weights_of_unused_units_do_not_become_subnormal():
    cfg = mlp.MLPConfig(hidden=(16, 8), dropout=0.0, weight_decay=0.0)
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(480, 3)), rng.integers(0, 2, 480).astype(float)
    state = mlp.new_state(3, cfg, 1.0)
    params = mlp.param_layout(3, cfg).split(state["params"])
    # A unit that no row switches on, whose weights and their moments have decayed.
    params["b0"][0], params["W0"][0], params["W1"][:, 0] = -1e3, 1e-39, 1e-39
    state["m"] = np.where(state["params"] == 1e-39, 1e-40, 0.0)
    flat = np.abs(mlp.train_rows(x, y, state, cfg, 3, rng)[0])
    assert not ((flat > 0) & (flat < np.finfo(np.float32).tiny)).any()
