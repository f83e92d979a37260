"""Physical plans: scoring stays narrow, scans read only the columns a query needs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.plans import queries as q
from riskloom.operators import correlation, scoring


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_has_no_shuffle(spark, sf0001):
    model = q.prod_model(spark, sf0001)
    uploads = spark.read.parquet(f"{sf0001}/score_uploads.parquet")
    served = scoring.serve_scores(uploads, model)
    assert "Exchange" not in plan_text(served)
    assert "Exchange" not in plan_text(q.score_rows(spark, sf0001))


@pytest.mark.parametrize("name,fn,needed", [
    ("class_counts", q.class_counts, {"label"}),
    ("log_transform", q.log_transform, {"id", "utilization", "debt_ratio", "income"}),
])
def test_scan_reads_only_needed_columns(spark, sf0001, name, fn, needed):
    text = plan_text(fn(spark, sf0001))
    schema = text[text.index("ReadSchema: struct<") + len("ReadSchema: struct<"):]
    schema = schema[:schema.index(">")]
    read = {f.split(":")[0] for f in schema.split(",")}
    assert read <= needed, (name, read)


def test_filters_reach_the_scan(spark, sf0001):
    df = q.scan_applicants(spark, sf0001).where(F.col("age") > 60).select("id")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,60)]" in text


def test_spearman_moves_only_columns_with_many_values(spark, monkeypatch):
    # Made-up rows: equal results whichever way a column is ranked, and no shuffled rows where all have few values.
    table = spark.createDataFrame([(i % 7, i * 37 % 101 if i % 5 else None, i % 3) for i in range(300)], "a int, b int, c int")
    dealt, seen = type(table).repartition, []
    monkeypatch.setattr(type(table), "repartition", lambda df, *by: (seen.append(by), dealt(df, *by))[1])
    few = correlation.corr_spearman(table, ["a", "b", "c"]).collect()
    assert not seen
    monkeypatch.setattr(correlation, "FEW_VALUES", 10)
    mixed = correlation.corr_spearman(table, ["a", "b", "c"]).collect()
    assert seen == [("line",)]
    x = table.toPandas().astype(float)
    both = x.dropna(subset=["a", "b"]).rank()
    assert [r.corr for r in few if (r.col_a, r.col_b) == ("a", "b")] == pytest.approx([np.corrcoef(both["a"], both["b"])[0, 1]])
    assert [(r.col_a, r.col_b, r.n) for r in few] == [(r.col_a, r.col_b, r.n) for r in mixed]
    assert [r.corr for r in few] == pytest.approx([r.corr for r in mixed], abs=1e-12)
