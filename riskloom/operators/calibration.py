"""Default rates for model scores: the non-decreasing step function nearest to the labels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riskloom.functions import preset

# Scores are rounded to this many decimals, so a file of any size has at most a million and one of them.
SCORE_DECIMALS = 6


def fit_default_rates(scored: DataFrame, score: str = "prob", label: str = preset.LABEL) -> DataFrame:
    """``from_prob, pd``: the default rate from each score on, up to the next row's; empty without labelled rows.

    ``score`` must be rounded to ``SCORE_DECIMALS``.  Rows are first reduced to one per distinct score.
    """
    spark = scored.sparkSession
    schema = f"from_{score} double, pd double"
    rates = scored.where(F.col(label).isNotNull()).groupBy(score).agg(F.avg(F.col(label).cast("double")).alias("rate"), F.count("*").cast("double").alias("rows"))
    if rates.isEmpty():
        return spark.createDataFrame([], schema)
    fit = IsotonicRegression(featuresCol=score, labelCol="rate", weightCol="rows").fit(rates)
    starts, pds = fit.boundaries.toArray(), fit.predictions.toArray()
    # The fit names both ends of a level; the function needs where each begins.
    begins = np.r_[True, pds[1:] != pds[:-1]]
    return spark.createDataFrame(pd.DataFrame({"start": starts[begins], "pd": pds[begins]}), schema)


def default_rate(rates: DataFrame, score: Column) -> Column:
    """The fitted default rate at a score; that of the lowest fitted score below it, NULL if nothing was fitted."""
    # At most one row per distinct rounded score.
    table = rates.orderBy(rates.columns[0]).toPandas().to_numpy(dtype=float)
    if not len(table):
        return F.lit(None).cast("double")
    starts, levels = table[:, 0], table[:, 1]

    @pandas_udf("double")
    def look_up(s: pd.Series) -> pd.Series:
        return pd.Series(levels[np.maximum(np.searchsorted(starts, s.to_numpy(), side="right") - 1, 0)])

    return look_up(score)
