"""Scorecards: features cut into bins, bins weighed by default risk, and an additive model of the weights.

A table of any size is reduced to the counts of its distinct values and, for
the fit, of its distinct bin patterns.  Each Newton step is one pass over the
patterns; only its gradient and curvature reach the Spark driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import preset
from riskloom.functions.columns import clean_col

MOST_STEPS = 100


class MissingClassError(ValueError):
    """The labelled rows hold one class only."""


def value_counts_by_label(rows: DataFrame, features: Sequence[str], label: str = preset.LABEL) -> DataFrame:
    """``feature, v, lines, positives``: one row per distinct value of each feature; NaN counts as NULL."""
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), clean_col(rows, f).cast("double").alias("v")) for f in features])
    return rows.select(label, F.explode(cells).alias("c")).groupBy("c.feature", "c.v").agg(
        F.count("*").alias("lines"), F.count_if(F.col(label) == 1).alias("positives"))


def bin_of(value: Column, cuts: Sequence[float]) -> Column:
    """0 for a missing value, else 1 plus the number of cut points below it."""
    above = F.lit(1)
    for cut in cuts:
        above = above + (value > F.lit(float(cut))).cast("int")
    return F.when(value.isNull(), F.lit(0)).otherwise(above)


def weigh_bins(counts: DataFrame, cuts: Mapping[str, Sequence[float]]) -> list[dict]:
    """One entry per feature and non-empty bin with its weight of evidence, from the counts of distinct values.

    The weight is the log of the bin's share of positives over its share of
    negatives, with half a row added to each count.
    """
    place = F.lit(None).cast("int")
    for feature, points in cuts.items():
        place = F.when(F.col("feature") == feature, bin_of(F.col("v"), points)).otherwise(place)
    bins = [r.asDict() for r in counts.groupBy("feature", place.alias("bin")).agg(
        F.min("v").alias("low"), F.max("v").alias("high"), F.sum("lines").alias("lines"), F.sum("positives").alias("positives")).collect()]
    one = [b for b in bins if b["feature"] == next(iter(cuts))]
    positives = sum(b["positives"] for b in one)
    negatives = sum(b["lines"] for b in one) - positives
    if not positives or not negatives:
        raise MissingClassError(f"a scorecard needs both classes, not {positives} positive and {negatives} negative rows")
    for b in bins:
        p, n = b["positives"], b["lines"] - b["positives"]
        b["woe"] = math.log((p + 0.5) / (positives + 0.5)) - math.log((n + 0.5) / (negatives + 0.5))
    order = list(cuts)
    return sorted(bins, key=lambda b: (order.index(b["feature"]), b["bin"]))


def bin_patterns(rows: DataFrame, cuts: Mapping[str, Sequence[float]], label: str = preset.LABEL) -> DataFrame:
    """``bins, pos, neg``: the rows of each class that share all their bins."""
    bins = F.array(*[bin_of(clean_col(rows, f).cast("double"), points) for f, points in cuts.items()])
    return rows.select(bins.alias("bins"), label).groupBy("bins").agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def _objective(patterns: DataFrame, woe: np.ndarray, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Penalized log loss at ``beta`` (intercept first) with its gradient and second derivatives."""
    width = len(beta)

    def sums(batches):
        total = np.zeros(1 + width + width * width)
        for batch in batches:
            if len(batch) == 0:
                continue
            bins = np.stack(batch["bins"].to_numpy())
            x = np.column_stack([np.ones(len(bins)), woe[np.arange(width - 1), bins]])
            pos, neg = batch["pos"].to_numpy(float), batch["neg"].to_numpy(float)
            z = x @ beta
            p = 1 / (1 + np.exp(-z))
            total[0] += pos @ np.logaddexp(0, -z) + neg @ np.logaddexp(0, z)
            total[1:width + 1] += x.T @ ((pos + neg) * p - pos)
            total[width + 1:] += (x.T @ (x * ((pos + neg) * p * (1 - p))[:, None])).ravel()
        yield pd.DataFrame({"place": np.arange(len(total)), "part": total})

    found = np.zeros(1 + width + width * width)
    for r in patterns.mapInPandas(sums, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).collect():
        found[r.place] = r.part
    penalty = np.array([0.0] + [1.0] * (width - 1))
    return (found[0] + (penalty * beta**2).sum() / 2, found[1:width + 1] + penalty * beta, found[width + 1:].reshape(width, width) + np.diag(penalty))


def fit_additive(patterns: DataFrame, woe: np.ndarray) -> np.ndarray:
    """Intercept and one coefficient per feature that minimize the summed log loss plus half the squared coefficients.

    ``woe[i, b]`` is the weight of bin ``b`` of feature ``i``.  Newton's method; a
    step that would raise the loss is halved.
    """
    beta = np.zeros(len(woe) + 1)
    loss, gradient, curvature = _objective(patterns, woe, beta)
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(curvature, gradient)
        if np.abs(step).max() <= 1e-9 * (1 + np.abs(beta).max()):
            return beta - step
        tried = _objective(patterns, woe, beta - step)
        while tried[0] > loss * (1 + 1e-12):
            step = step / 2
            tried = _objective(patterns, woe, beta - step)
        beta, (loss, gradient, curvature) = beta - step, tried
    raise ArithmeticError(f"the scorecard did not settle in {MOST_STEPS} steps")
