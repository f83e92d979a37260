"""A saved network scores like the network that was trained, whatever its activation; the split ignores file layout."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import mlp, scoring
from riskloom.plans import queries


@pytest.mark.parametrize("activation", ["relu", "leaky_relu", "gelu"])
def test_stored_activation_is_used(spark, activation):
    rng = np.random.default_rng(1)
    layers = [(rng.normal(size=(4, 3)), rng.normal(size=4)), (rng.normal(size=(1, 4)), rng.normal(size=1))]
    model = scoring.Model("m", 0.5, ["a", "b", "c"], [], layers, {"activation": activation})
    x = rng.normal(size=(50, 3))
    rows = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "i int, a double, b double, c double")
    got = [r.z for r in rows.select("i", scoring.logit_column(spark, model, [F.col(c) for c in "abc"]).alias("z")).orderBy("i").collect()]
    want = mlp._act(x @ layers[0][0].T + layers[0][1], activation) @ layers[1][0].T + layers[1][1]
    assert np.allclose(got, want[:, 0])


def test_split_is_the_same_for_other_files(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/applicants.parquet").repartition(3, "age").write.parquet(str(tmp_path / "applicants.parquet"))
    first, second = ({(r.id, r.split) for r in queries.stratified_split(spark, d).select("id", "split").collect()} for d in (sf0001, str(tmp_path)))
    assert first == second
