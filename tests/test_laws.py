"""Queries whose result is stated by laws rather than one exact table.

Each test checks the laws against a brute-force computation in pandas/NumPy
over the same parquet files, on the regular tables and on the small tables
with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.functions import preset
from riskloom.operators import prepare
from riskloom.plans import queries as q

DIRS = ["sf001", "odd"]


def table(d: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def capped(d: str) -> pd.DataFrame:
    a = table(d, "applicants")
    for c, (side, limit) in preset.CAPS.items():
        a[c] = a[c].astype("float64").clip(**{side: limit})
    return a


def rank_window(values: np.ndarray, v: float) -> tuple[int, int]:
    """0-based ranks that value ``v`` occupies in sorted ``values``."""
    s = np.sort(values)
    return int(np.searchsorted(s, v, "left")), int(np.searchsorted(s, v, "right")) - 1


# ------------------------------------------------------------------ split and sampling


def quotas(counts: dict[int, int], share: float = 0.2) -> dict[int, int]:
    n = sum(counts.values())
    total = math.ceil(share * n)
    raw = {k: total * c / n for k, c in counts.items()}
    base = {k: math.floor(v) for k, v in raw.items()}
    left = total - sum(base.values())
    for k in sorted(raw, key=lambda k: (-(raw[k] - base[k]), k))[:left]:
        base[k] += 1
    return base


@pytest.mark.parametrize("which", DIRS)
def test_stratified_split_quotas_and_coverage(spark, request, which):
    d = request.getfixturevalue(which)
    a = table(d, "applicants")
    a = a[a["label"].notna()]
    got = q.stratified_split(spark, d).toPandas()
    assert len(got) == len(a)
    assert sorted(got["id"]) == sorted(a["id"])
    want = quotas(a["label"].astype(int).value_counts().to_dict())
    val = got[got["split"] == "validation"]["label"].value_counts().to_dict()
    assert {k: val.get(k, 0) for k in want} == want
    assert set(got["split"]) <= {"train", "validation"}


def test_stratified_split_same_whatever_partitioning(spark, sf001):
    a = q.scan_applicants(spark, sf001).where(F.col("label").isNotNull())
    one = prepare.stratified_split(a.coalesce(1)).select("id", "label", "split").toPandas()
    many = prepare.stratified_split(a.repartition(13)).select("id", "label", "split").toPandas()
    key = ["id", "label", "split"]
    pd.testing.assert_frame_equal(one.sort_values(key).reset_index(drop=True),
                                  many.sort_values(key).reset_index(drop=True))


def test_random_category_balance_seed_and_independence(spark, sf001):
    a = table(sf001, "applicants")
    got = q.random_category(spark, sf001, 42).toPandas()
    n = len(a)
    assert len(got) == n and set(got["sex"]) <= {"male", "female"}
    males = int((got["sex"] == "male").sum())
    assert abs(males - n / 2) <= 4 * math.sqrt(n) / 2
    again = prepare.random_category(q.scan_applicants(spark, sf001).select("id").repartition(7), 42).toPandas()
    assert sorted(map(tuple, got.values)) == sorted(map(tuple, again.values))
    other = q.random_category(spark, sf001, 43).toPandas()
    assert sorted(map(tuple, got.values)) != sorted(map(tuple, other.values))
    # No association with the label: the male share differs by class by noise only.
    joined = pd.DataFrame({"id": a["id"], "label": a["label"]}).drop_duplicates("id").merge(
        got.drop_duplicates("id"), on="id")
    shares = joined.dropna().groupby("label")["sex"].apply(lambda s: (s == "male").mean())
    assert abs(shares.max() - shares.min()) < 0.1


# ------------------------------------------------------------------ sketches with stated error


@pytest.mark.parametrize("which", DIRS)
def test_approx_fit_medians_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    a = capped(d)
    got = {r["feature"]: r for r in q.approx_fit_medians(spark, d).collect()}
    assert set(got) == set(preset.IMPUTE_COLUMNS)
    for c in preset.IMPUTE_COLUMNS:
        v = a[c].dropna().to_numpy(dtype=float)
        v = v[~np.isnan(v)]
        assert got[c]["n"] == len(v)
        lo, hi = rank_window(v, got[c]["median"])
        middle = (len(v) - 1) / 2
        slack = 0.001 * len(v) + 1
        assert lo - slack <= middle <= hi + slack, (c, lo, hi, middle)


@pytest.mark.parametrize("which", DIRS)
def test_approx_tail_quantiles_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    a = table(d, "applicants")
    got = {r["column"]: r for r in q.approx_tail_quantiles(spark, d).collect()}
    assert set(got) == set(preset.OUTLIER_COLUMNS)
    for c in preset.OUTLIER_COLUMNS:
        v = a[c].astype(float).to_numpy()
        v = v[~np.isnan(v)]
        for qq, name in ((0.01, "p1"), (0.99, "p99")):
            x = got[c][name]
            assert x in set(v.tolist()), (c, name, x)
            lo, hi = rank_window(v, x)
            target = (len(v) - 1) * qq
            slack = 0.001 * len(v) + 1
            assert lo - slack <= target <= hi + slack, (c, name, lo, hi, target)


@pytest.mark.parametrize("which", DIRS)
def test_approx_roc_auc_close_to_exact(spark, request, which):
    d = request.getfixturevalue(which)
    exact = q.roc_auc(spark, d).first()
    approx = q.approx_roc_auc(spark, d).first()
    assert approx["positives"] == exact["positives"] and approx["negatives"] == exact["negatives"]
    assert abs(approx["auc"] - exact["auc"]) <= 0.002


# ------------------------------------------------------------------ scoring with the stored model


def prod_layers(d: str) -> tuple[list[tuple[np.ndarray, np.ndarray]], list[str], float]:
    reg = table(d, "model_registry")
    row = reg[reg["stage"] == "prod"].sort_values("version").iloc[-1]
    w = table(d, "model_weights")
    w = w[w["run_id"] == row["run_id"]].drop_duplicates("name")
    layers: dict[int, dict[str, np.ndarray]] = {}
    for _, r in w.iterrows():
        shape = list(r["shape"])
        layers.setdefault(int(r["layer"]), {})["W" if len(shape) == 2 else "b"] = np.asarray(
            r["values"], dtype=float).reshape(shape)
    out = [(layers[k]["W"], layers[k]["b"]) for k in sorted(layers)]
    return out, list(row["feature_order"]), float(row["threshold"])


def forward(layers, x: np.ndarray) -> np.ndarray:
    h = np.nan_to_num(x, nan=0.0)
    for k, (w, b) in enumerate(layers):
        h = h @ w.T + b
        if k < len(layers) - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


@pytest.mark.parametrize("which", DIRS)
def test_score_rows_and_decide_match_dense_forward_pass(spark, request, which):
    d = request.getfixturevalue(which)
    layers, order, thr = prod_layers(d)
    x = q.apply_fitted_state(spark, d).toPandas()
    z = forward(layers, x[order].to_numpy(dtype=float))
    want = sorted(zip(x["id"], 1 / (1 + np.exp(-z))))
    got = q.decide(spark, d).toPandas()
    assert len(got) == len(table(d, "test_applicants"))
    got_pairs = sorted(zip(got["id"], got["prob"]))
    for (i1, p1), (i2, p2) in zip(got_pairs, want):
        assert i1 == i2 and abs(p1 - p2) <= 1e-6
    assert (got["threshold"] == thr).all()
    far = (got["prob"] - thr).abs() > 1e-6
    assert ((got["prediction"] == (got["prob"] >= thr).astype(int)) | ~far).all()


@pytest.mark.parametrize("which", DIRS)
def test_weighted_log_loss_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    from riskloom.operators import scoring
    model = q.prod_model(spark, d)
    t = q.scan_applicants(spark, d).sparkSession.read.parquet(os.path.join(d, "test_applicants.parquet"))
    x = scoring.model_inputs(t.where(F.col("label").isNotNull()), model, keep=["label"]).toPandas()
    layers, order, _ = prod_layers(d)
    z = forward(layers, x[order].to_numpy(dtype=float))
    y = x["label"].to_numpy(dtype=float)
    a = table(d, "applicants")["label"].dropna()
    w = (a == 0).sum() / (a == 1).sum()
    loss = float(np.mean(w * y * np.logaddexp(0.0, -z) + (1 - y) * np.logaddexp(0.0, z))) if len(y) else None
    got = q.weighted_log_loss(spark, d).first()
    assert got["n"] == len(y)
    assert math.isclose(got["pos_weight"], w, rel_tol=1e-9)
    assert math.isclose(got["loss"], loss, rel_tol=1e-6)


@pytest.mark.parametrize("which", DIRS)
def test_batch_summary_and_buckets_agree_with_predictions(spark, request, which):
    d = request.getfixturevalue(which)
    served = q._served(spark, d).select("upload_id", "prob_default", "prediction").toPandas()
    summary = q.batch_summary(spark, d).toPandas().set_index("upload_id")
    uploads = table(d, "score_uploads")
    assert summary["total"].to_dict() == uploads.groupby("upload_id").size().to_dict()
    risky = served.groupby("upload_id")["prediction"].sum()
    assert (summary["risky"] == risky.reindex(summary.index)).all()
    assert (summary["not_risky"] == summary["total"] - summary["risky"]).all()
    buckets = q.score_buckets(spark, d).toPandas()
    assert len(buckets) == 5 * uploads["upload_id"].nunique()
    edges = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
    for (u, b), rows in buckets.set_index(["upload_id", "bucket"])["rows"].items():
        p = served.loc[served["upload_id"] == u, "prob_default"]
        assert rows == int(((p > edges[b - 1]) & (p <= edges[b])).sum())


@pytest.mark.parametrize("which", DIRS)
def test_validate_uploads_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    _, order, _ = prod_layers(d)
    u = table(d, "score_uploads")
    raw = pq.read_table(os.path.join(d, "score_uploads.parquet"))
    got = q.validate_uploads(spark, d).toPandas().set_index("upload_id")
    assert sorted(got.index) == sorted(u["upload_id"].unique())
    for uid, g in u.groupby("upload_id"):
        lists = [set(p) | ({"sex_num"} if "sex" in p else set()) for p in g["present"]]
        mine = raw.filter(pc.equal(raw["upload_id"], uid))
        row_present = [set(p) for p in mine["present"].to_pylist()]
        nulls = np.zeros(len(g), dtype=bool)
        bad = np.zeros(len(g), dtype=bool)
        for f in order:
            listed = np.array([f in p for p in row_present])
            isnull = mine[f].is_null().to_numpy(zero_copy_only=False)
            vals = mine[f].fill_null(0.0).to_numpy()
            nulls |= listed & isnull
            if f != "sex_num":
                bad |= listed & ~isnull & ~np.isfinite(vals)
        row = got.loc[uid]
        assert row["rows"] == len(g)
        assert list(row["missing_features"]) == [f for f in order if any(f not in p for p in lists)]
        assert list(row["extra_columns"]) == sorted(set().union(*lists) - set(order) - {"id", "label", "sex", None})
        assert row["nonfinite_rows"] == int(bad.sum())
        assert row["null_rows"] == int(nulls.sum())
        sex_file = np.array([("sex" in p) and ("sex_num" not in p) for p in row_present])
        sex = np.array(mine["sex"].to_pylist(), dtype=object)
        assert row["unknown_sex"] == int((sex_file & ~np.isin(sex, ["male", "female"])).sum())


@pytest.mark.parametrize("which", DIRS)
def test_preview_rows_are_the_smallest_ids(spark, request, which):
    d = request.getfixturevalue(which)
    a = table(d, "applicants")
    got = q.preview_rows(spark, d).toPandas()
    assert list(got["rank"]) == [1, 2, 3, 4, 5]
    assert list(got["id"]) == sorted(a["id"])[:5]


# ------------------------------------------------------------------ run history walks


def latest_values(m: pd.DataFrame, key: str) -> pd.DataFrame:
    m = m[(m["key"] == key)].copy()
    m["nan"] = m["value"].isna()
    m = m.sort_values(["run_id", "step", "timestamp", "nan", "value"])
    return m.groupby(["run_id", "step"]).tail(1)


def run_param(runs: pd.DataFrame, name: str) -> dict[str, str | None]:
    return {r["run_id"]: dict(r["params"]).get(name) for _, r in runs.iterrows()}


def _is_float(s: str) -> bool:
    try:
        float(s)
        return True
    except ValueError:
        return False


# ------------------------------------------------------------------ CSV files


@pytest.mark.parametrize("which", DIRS)
def test_applicant_csv_round_trip(spark, request, which, tmp_path):
    from riskloom.sources.csv_files import read_applicant_csv, write_applicant_csv

    d = request.getfixturevalue(which)
    typed = q.scan_applicants(spark, d)
    path = str(tmp_path / "applicants_csv")
    write_applicant_csv(typed, path)
    back = read_applicant_csv(spark, path)
    assert back.schema == typed.schema
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0


def test_applicant_csv_binds_by_name_and_maps_null_tokens(spark, tmp_path):
    from riskloom.sources.csv_files import read_applicant_csv
    from riskloom.sources.tables import MissingColumnError

    # Made-up rows for the test: columns out of order, an NA token, a count written as 2.0.
    text = (",MonthlyIncome,SeriousDlqin2yrs,age,RevolvingUtilizationOfUnsecuredLines,DebtRatio,"
            "NumberOfTime30-59DaysPastDueNotWorse,NumberOfOpenCreditLinesAndLoans,NumberOfTimes90DaysLate,"
            "NumberRealEstateLoansOrLines,NumberOfTime60-89DaysPastDueNotWorse,NumberOfDependents\n"
            "7,NA,1,45,0.5,0.25,0,6,0,1,0,2.0\n"
            "8,4200,,30,1.5,3,1,2,0,0,0,NA\n")
    f = tmp_path / "one.csv"
    f.write_text(text)
    rows = {r["id"]: r for r in read_applicant_csv(spark, str(f)).collect()}
    assert rows[7]["income"] is None and rows[7]["label"] == 1 and rows[7]["dependents"] == 2
    assert rows[8]["label"] is None and rows[8]["income"] == 4200.0 and rows[8]["dependents"] is None
    assert rows[8]["utilization"] == 1.5 and rows[8]["age"] == 30
    bad = tmp_path / "bad.csv"
    bad.write_text("age,DebtRatio\n40,0.1\n")
    with pytest.raises(MissingColumnError):
        read_applicant_csv(spark, str(bad))


def test_grid_index_exact_at_threshold_boundaries(spark):
    from riskloom.operators import evaluate

    # Made-up scores on and around grid points, where floor(p * 100) is off by one for some.
    values = [0.29, 0.57, 0.58, 0.07, 1.0, 0.0, -0.1, 1.2, 0.999999, 0.3 - 1e-17, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = [r["k"] for r in df.select(evaluate.grid_index(F.col("p"), 100).alias("k")).collect()]
    want = []
    for v in values:
        if v is None or v != v:
            want.append(None)
        else:
            ks = [k for k in range(101) if k / 100 <= v]
            want.append(max(ks) if ks else -1)
    assert got == want


def test_stratified_split_settles_a_hot_group_of_copies(spark):
    from riskloom.operators import prepare as prep

    # Made-up table: one row copied 1,000 times (one hash group holding most rows) and 250 distinct rows.
    rows = [(1, 0, 0.5)] * 1000 + [(100 + i, 1, float(i)) for i in range(250)] + [(7, 0, None)] * 3
    df = spark.createDataFrame(rows, "id long, label int, utilization double").repartition(5)
    got = prep.stratified_split(df).toPandas()
    assert len(got) == len(rows)
    want = quotas({0: 1003, 1: 250})
    val = got[got["split"] == "validation"]["label"].value_counts().to_dict()
    assert {k: val.get(k, 0) for k in want} == want
    # The same multiset of (id, label, split) whatever the partitioning.
    again = prep.stratified_split(df.coalesce(1)).toPandas()
    key = ["id", "label", "split"]
    assert sorted(map(tuple, got[key].values.tolist())) == sorted(map(tuple, again[key].values.tolist()))


def test_upload_csv_scores_like_the_upload_table(spark, sf001, tmp_path):
    from riskloom.operators import scoring
    from riskloom.sources.csv_files import UPLOAD_NAMES, read_upload_csv

    uploads = table(sf001, "score_uploads")
    model = q.prod_model(spark, sf001)
    back = {v: k for k, v in UPLOAD_NAMES.items()}
    by_columns = uploads.groupby(uploads["present"].map(tuple))["upload_id"].min()
    for uid in list(by_columns.values)[:3]:
        g = uploads[uploads["upload_id"] == uid].sort_values("row_no")
        present = list(g["present"].iloc[0])
        out = g[present].rename(columns={c: ("" if c == "id" else back.get(c, c)) for c in present})
        folder = tmp_path / f"upload_{uid}"
        folder.mkdir()
        out.to_csv(folder / "upload.csv", index=False)
        rows = read_upload_csv(spark, str(folder), upload_id=int(uid))
        got = scoring.serve_scores(rows, model).select("row_no", "id", "prob_default").toPandas()
        original = spark.read.parquet(os.path.join(sf001, "score_uploads.parquet")).where(F.col("upload_id") == int(uid))
        want = scoring.serve_scores(original, model).select("row_no", "id", "prob_default").toPandas()
        # The file's lines are the table rows in row_no order; a repeated row is a further line.
        got = got.sort_values("row_no").reset_index(drop=True)
        want = want.sort_values("row_no", kind="stable").reset_index(drop=True)
        assert list(got["row_no"]) == list(range(len(want)))
        assert np.allclose(got["prob_default"], want["prob_default"], rtol=1e-12, atol=1e-15)


def test_upload_csv_row_numbers_across_many_splits(spark, sf0001, tmp_path):
    from riskloom.sources.csv_files import read_upload_csv

    a = table(sf0001, "applicants")
    # The id column is replaced by the line number so each row can be checked against its line.
    a["id"] = range(len(a))
    a.rename(columns={"id": "", "utilization": "RevolvingUtilizationOfUnsecuredLines"}).to_csv(
        tmp_path / "big.csv", index=False)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = read_upload_csv(spark, str(tmp_path / "big.csv"))
        assert rows.rdd.getNumPartitions() > 5
        got = rows.select("row_no", "id", "utilization").toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got["row_no"]) == list(range(len(a)))
    assert (got["row_no"] == got["id"]).all()
    assert got["utilization"].notna().sum() == a["utilization"].notna().sum()


def test_threshold_sweep_ignores_missing_scores(spark):
    from riskloom.operators import evaluate

    # Made-up scores with ties on grid points, NULL and NaN scores, and values outside [0, 1].
    rows = [(0.29, 1), (0.29, 0), (0.5, 1), (0.73, 0), (None, 1), (float("nan"), 0), (-0.2, 0), (1.3, 1), (0.0, 1)]
    df = spark.createDataFrame(rows, "p double, label int")
    got = {round(r["threshold"], 2): r for r in evaluate.threshold_sweep(df, 10).collect()}
    assert sorted(got) == [k / 10 for k in range(11)]
    scored = [(p, y) for p, y in rows if p is not None and p == p]
    for k in range(11):
        t = k / 10
        tp = sum(1 for p, y in scored if p >= t and y == 1)
        fp = sum(1 for p, y in scored if p >= t and y == 0)
        fn = sum(1 for p, y in scored if p < t and y == 1)
        tn = sum(1 for p, y in scored if p < t and y == 0)
        r = got[round(t, 2)]
        assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (tp, fp, fn, tn), t
