"""Results that must not depend on how rows are stored, and reports on files that differ from the declared schema."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.ordered import running_totals
from riskloom.operators import prepare, profile
from riskloom.plans import jobs
from riskloom.plans import queries as q


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_category_is_balanced_when_one_id_holds_half_of_the_rows(spark):
    n = 10_000
    df = spark.range(n).select(F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("id"))
    one, other = (rows_of(prepare.random_category(df.repartition(k), 42)) for k in (1, 7))
    assert one == other and len(one) == n
    assert abs(sum(r[1] == "male" for r in one) - n / 2) <= 4 * math.sqrt(n) / 2


def test_split_is_the_same_for_one_file_and_for_many(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/applicants.parquet")
    found = []
    for files in (1, 3):
        rows.repartition(files).write.parquet(f"{tmp_path}/{files}/applicants.parquet")
        found.append(rows_of(q.stratified_split(spark, f"{tmp_path}/{files}")))
    assert found[0] == found[1]


def test_comparison_reports_missing_extra_and_retyped_columns(spark, tmp_path):
    spark.sql("SELECT 1L AS id, 0 AS label, 30L AS age").write.parquet(f"{tmp_path}/applicants.parquet")
    spark.sql("SELECT 1L AS id, double('nan') AS age, 'x' AS `a-1`").write.parquet(f"{tmp_path}/test_applicants.parquet")
    got = {r["column"]: tuple(r)[1:] for r in q.compare_tables(spark, str(tmp_path)).collect()}
    assert got == {
        "id": ("bigint", "bigint", 0, 0, False), "label": ("int", None, 0, None, True),
        "age": ("bigint", "double", 0, 1, False), "a-1": (None, "string", None, 0, False)}
    tables = [spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("applicants", "test_applicants")]
    found = {(r["dataset"], r["column"]): r["in_other"] for r in profile.explore_columns(*tables).collect()}
    assert found == {("train", "label"): False, ("train", "age"): True, ("test", "age"): True, ("test", "a-1"): False}


def test_each_call_returns_only_its_own_log_rows(spark, sf0001, tmp_path):
    n = spark.read.parquet(f"{sf0001}/score_uploads.parquet").count()
    calls = [jobs.append_inference_log(spark, sf0001, str(tmp_path / "log")).count() for _ in range(2)]
    assert calls == [n, n] and spark.read.parquet(str(tmp_path / "log")).count() == 2 * n


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_of_values_of_any_size(spark, descending):
    rng = np.random.default_rng(1)
    values = np.unique(np.concatenate([rng.normal(size=300), 1 + rng.random(300) * 1e-12, -(10.0 ** rng.uniform(-300, 300, 200)), [0.0, math.inf, -math.inf, 5e-324]]))
    rows = [(k, float(v), int(w)) for k in (0, 1, None) for v, w in zip(values, rng.integers(0, 9, len(values)))]
    got = running_totals(spark.createDataFrame(rows, "k int, v double, w long"), ["k"], "v", ["w"], descending).collect()
    want = {}
    for k in (0, 1, None):
        total = 0
        for _, v, w in sorted((r for r in rows if r[0] == k), key=lambda r: r[1], reverse=descending):
            want[k, v] = total
            total += w
        want[k] = total
    assert len(got) == len(rows) and all(r.w_before == want[r.k, r.v] and r.w_total == want[r.k] for r in got)


def test_every_job_draws_the_same_split(spark, sf0001, tmp_path):
    validation = lambda df: sorted(r.id for r in df.where("split = 'validation'").collect())
    drawn = validation(q.stratified_split(spark, sf0001))
    assert validation(jobs.prepare_scaled_v1(spark, sf0001, str(tmp_path / "v1"))) == drawn
    assert validation(jobs.prepare_features_v2(spark, sf0001, str(tmp_path / "v2"))) == drawn
    jobs.predict_and_export(spark, sf0001, str(tmp_path / "export"))
    exported = spark.read.parquet(str(tmp_path / "export/predictions_validation"))
    assert sorted(r.id for r in exported.collect()) == drawn


def test_prepared_features_hold_every_labelled_row(spark, sf0001, tmp_path):
    labelled = spark.read.parquet(f"{sf0001}/applicants.parquet").where("label is not null").count()
    for job in (jobs.prepare_scaled_v1, jobs.prepare_features_v2):
        got = job(spark, sf0001, str(tmp_path / job.__name__)).toPandas()
        assert len(got) == labelled and (got["split"] == "validation").sum() == math.ceil(labelled / 5)
        assert abs(got.loc[got["split"] == "train", "age"].mean()) < 1e-6
