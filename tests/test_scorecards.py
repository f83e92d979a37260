"""Scorecards, calibrated scores, re-scored decisions, differences by sex and held-out scores, against plain NumPy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.operators import calibration, prepare
from riskloom.operators.scoring import ModelNotFoundError
from riskloom.plans import jobs
from riskloom.plans import model_reports as reports
from tests.test_model_reports import inputs, logits, prod, registered, table


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def missing(v) -> bool:
    return v is None or math.isnan(v)


def max_min_rates(p: np.ndarray, y: np.ndarray) -> dict:
    """The definition: at each score the highest, over lower starts, of the lowest mean label up to any higher end."""
    levels = np.unique(p)
    means = {(a, b): y[(p >= a) & (p <= b)].mean() for a in levels for b in levels if a <= b}
    return {s: max(min(means[a, b] for b in levels if b >= s) for a in levels if a <= s) for s in levels}


def test_default_rates_follow_their_definition(spark):
    rng = np.random.default_rng(3)
    p = np.where(np.arange(120) % 2, np.round(rng.random(120) ** 2, 1), np.round(rng.random(120) ** 2, 2))
    y = (rng.random(120) < p).astype(int)
    fit = calibration.fit_default_rates(spark.createDataFrame([*zip(p.tolist(), y.tolist()), (0.5, None)], "prob double, label int"))
    want = max_min_rates(p, y)
    asked = [*map(float, want), 0.123456, 1.0, -1.0]
    got = spark.createDataFrame([(s,) for s in asked], "s double").select("s", calibration.default_rate(fit, F.col("s")).alias("pd")).collect()
    for r in got:
        assert r.pd == pytest.approx(want[max((s for s in want if s <= r.s), default=min(want))], abs=1e-12)


def test_calibrated_scores_of_the_scoring_file(spark, sf0001, tmp_path):
    got = jobs.calibrate_scores(spark, sf0001, str(tmp_path)).toPandas()
    rows, reg = table(sf0001, "test_applicants"), prod(sf0001)
    state, layers = registered(sf0001, reg["run_id"])
    want = sigmoid(logits(inputs(rows, reg["feature_order"], state), layers))
    assert list(got.columns) == ["id", "prob", "pd"] and np.allclose(np.sort(got["prob"]), np.sort(want), atol=6e-7)
    ordered = got.sort_values("prob")
    assert (np.diff(ordered["pd"]) >= 0).all() and (got.groupby("prob")["pd"].nunique() == 1).all()
    labels = {r["id"]: r["label"] for r in rows}
    labelled = got[[labels[i] is not None for i in got["id"]]]
    assert labelled["pd"].mean() == pytest.approx(np.mean([labels[i] for i in labelled["id"]]), abs=1e-9)


def test_no_rate_without_labels(spark):
    scored = spark.createDataFrame([(0.5, None)], "prob double, label int")
    assert scored.select(calibration.default_rate(calibration.fit_default_rates(scored), F.col("prob"))).first()[0] is None


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_corrected_decisions(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    rows, reg = table(d, "inference_log"), prod(d)
    got = jobs.correct_logged_decisions(spark, d, str(tmp_path))
    assert got.columns == [*rows[0], "new_prob", "new_prediction"]
    state, layers = registered(d, reg["run_id"])
    key = lambda r: repr([None if isinstance(v, float) and math.isnan(v) else v for v in r])
    want = defaultdict(list)
    for r, p in zip(rows, sigmoid(logits(inputs(rows, reg["feature_order"], state), layers))):
        want[key(r.values())].append(p)
    found = got.collect()
    assert Counter(key(r[:-2]) for r in found) == {k: len(v) for k, v in want.items()}
    for r in found:
        assert r.new_prob == pytest.approx(want[key(r[:-2])][0], abs=1e-9) and r.new_prediction == int(r.new_prob >= reg["threshold"])


def test_corrected_decisions_need_a_model(spark, sf0001, tmp_path):
    for name in ("inference_log", "model_registry", "model_state"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/model_weights.parquet").limit(0).write.parquet(f"{tmp_path}/model_weights.parquet")
    with pytest.raises(ModelNotFoundError):
        jobs.correct_logged_decisions(spark, str(tmp_path))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_differences_by_sex(spark, request, which, tmp_path):
    for name in ("score_uploads", "model_registry", "model_state", "model_weights"):
        stored = spark.read.parquet(f"{request.getfixturevalue(which)}/{name}.parquet")
        if name == "model_weights":
            # Made-up weights: the stored model gives both sexes the same score.
            stored = stored.withColumn("values", F.transform("values", lambda v, i: (F.sin(i * i + 1) / 4).cast("float")))
        stored.write.parquet(f"{tmp_path}/{name}.parquet")
    d = str(tmp_path)
    rows, reg = table(d, "score_uploads"), prod(d)
    state, layers = registered(d, reg["run_id"])

    def probs(sex_num=None):
        x = np.zeros((len(rows), len(reg["feature_order"])))
        for i, r in enumerate(rows):
            has = r["present"] or []
            for j, f in enumerate(reg["feature_order"]):
                v = r[f] if f in has else 0
                if f == "sex_num":
                    v = sex_num if sex_num is not None else v if f in has else int("sex" in has and r["sex"] == "male")
                v = 0 if v is None or not math.isfinite(v) else v
                x[i, j] = (v - state[f]["mean"]) / (state[f]["scale"] or 1)
        return sigmoid(logits(x, layers))

    def sex(r):
        has = r["present"] or []
        if "sex_num" in has:
            return {1: "male", 0: "female"}.get(r["sex_num"], "unknown")
        return r["sex"] if "sex" in has and r["sex"] in ("male", "female") else "unknown"

    own, effect, groups, label = probs(), probs(1) - probs(0), np.array([sex(r) for r in rows]), np.array([-1 if r["label"] is None else r["label"] for r in rows])
    risky = own >= reg["threshold"]
    mean = lambda v, at: float(v[at].mean()) if at.any() else None
    got = {r.sex: tuple(r)[1:] for r in reports.sex_disparity_report(spark, d).collect()}
    assert set(got) == set(groups) and np.abs(effect).max() > 1e-4
    for s, values in got.items():
        at = groups == s
        want = (int(at.sum()), mean(risky, at), mean(own, at), mean(risky, at & (label == 0)), mean(~risky, at & (label == 1)), mean(effect, at))
        assert values == pytest.approx(want, abs=1e-9)


def test_folds_share_ids_evenly_however_rows_lie(spark):
    # Made-up ids: one holds a third of all rows, one is missing, some have both labels.
    rows = [(i, int(i % 7 == 0)) for i in range(203)] + [(5, 0)] * 100 + [(None, 1), (None, 0), (11, 1), (-3, 0)]
    df = spark.createDataFrame(rows, "id long, label int")
    one, other = (sorted(map(repr, prepare.deal_folds(df.repartition(n), 5).collect())) for n in (1, 6))
    assert one == other and len(one) == len(rows)
    folds = defaultdict(set)
    for r in prepare.deal_folds(df, 5).collect():
        folds[r.id].add(r.fold)
    assert all(len(f) == 1 for f in folds.values())
    positive = {i for i, y in rows if y == 1}
    for ids in (positive, set(folds) - positive):
        sizes = Counter(next(iter(folds[i])) for i in ids)
        assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1
