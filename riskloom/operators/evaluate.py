"""Binary-classifier evaluation: threshold metrics, exact ROC/PR analysis, log loss.

AUC and both curves share one base table: scored rows are reduced to one row
per distinct score with its positive and negative counts (a partial
aggregate, so a heavily tied score costs one row), and distributed running
totals add the cumulative counts in score order.  Equal scores always move
together.  No step sorts all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import preset
from riskloom.functions.columns import nan_to_null, safe_ratio
from riskloom.functions.ordered import running_totals

# Quantiles per class of the sketch AUC; its error is at most about 2 / buckets.
APPROX_AUC_BUCKETS = 2000


def rule_score(late_30_59: str = "late_30_59", late_60_89: str = "late_60_89", late_90: str = "late_90") -> Column:
    """A model-free risk score from the past-due counts, each capped at 10.

    ``s = 80*min(late_30_59, 10) + 150*min(late_60_89, 10) + 250*min(late_90, 10)``
    and ``p = s / (s + 200)``: many ties, and exactly 0 for clean records.
    """
    def c10(c):
        return F.when(F.col(c) > 10, F.lit(10)).otherwise(F.col(c))

    s = (F.lit(80) * c10(late_30_59) + F.lit(150) * c10(late_60_89) + F.lit(250) * c10(late_90)).cast("double")
    return s / (s + F.lit(200.0))


def decide(prob: Column, threshold: float | Column) -> Column:
    """Inclusive cut: 1 when ``prob >= threshold``; NULL or NaN gives NULL."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    p = nan_to_null(prob)
    return F.when(p.isNull(), F.lit(None).cast("int")).when(p >= t, F.lit(1)).otherwise(F.lit(0))


def confusion(df: DataFrame, threshold: float, score: str = "p", label: str = preset.LABEL) -> DataFrame:
    """``tp, fp, fn, tn`` at an inclusive threshold in one aggregate."""
    y = F.col(label)
    hit = F.col(score) >= F.lit(float(threshold))
    return df.agg(
        F.count_if(hit & (y == 1)).alias("tp"), F.count_if(hit & (y == 0)).alias("fp"),
        F.count_if(~hit & (y == 1)).alias("fn"), F.count_if(~hit & (y == 0)).alias("tn"),
    )


def metrics_from_counts(c: DataFrame, threshold_col: Column) -> DataFrame:
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return c.select(
        threshold_col.alias("threshold"), "tp", "fp", "fn", "tn",
        safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        safe_ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def threshold_metrics(df: DataFrame, threshold: float = 0.5, score: str = "p", label: str = preset.LABEL) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1; zero denominators give 0."""
    return metrics_from_counts(confusion(df, threshold, score, label), F.lit(float(threshold)))


def grid_index(score: Column, steps: int) -> Column:
    """The largest ``k`` in ``0..steps`` with ``k / steps <= score``; -1 below 0, NULL for NULL.

    ``floor(score * steps)`` can be off by one in floating point, so the
    candidate is checked against the same ``k / steps`` doubles the
    thresholds use.
    """
    n = F.lit(float(steps))
    p = nan_to_null(score)
    b = F.floor(p * n).cast("long")
    k = (F.when((b + 1).cast("double") / n <= p, b + 1)
         .when(b.cast("double") / n > p, b - 1)
         .otherwise(b))
    return F.when(k > steps, F.lit(steps).cast("long")).when(k < -1, F.lit(-1).cast("long")).otherwise(k)


def threshold_sweep(df: DataFrame, steps: int = 100, score: str = "p", label: str = preset.LABEL) -> DataFrame:
    """Threshold metrics at every threshold ``k / steps``, ``k = 0..steps``, from one aggregate.

    Rows are reduced to positive and negative counts per grid cell (a
    partial aggregate: at most ``steps + 2`` groups), and running sums over
    that small table give the counts at or above each threshold, so the
    rows are read once whatever the grid size and never paired with the
    grid.  A NULL or NaN score counts in no cell.
    """
    spark = df.sparkSession
    y = F.col(label)
    # NULL and NaN scores fall in a NULL cell, kept out of every count below.  It is not filtered
    # away here: a filter on the cell would be pushed below its projection and repeat the index
    # expression in the scan's predicate.
    cells = df.select(grid_index(F.col(score), steps).alias("k"), y.alias("_y"))
    counts = cells.groupBy("k").agg(F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") == 0).alias("neg"))
    empty = spark.range(0, steps + 1).select(F.col("id").alias("k"), F.lit(0).cast("long").alias("pos"),
                                             F.lit(0).cast("long").alias("neg"))
    cell = counts.unionByName(empty).groupBy("k").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    # At most steps + 2 rows: an unpartitioned window over this table is bounded by the grid.
    down = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy()
    # The NULL cell sorts last, so the running sums of real cells never include it.
    known = F.col("k").isNotNull()
    c = cell.select(
        "k", F.sum("pos").over(down).alias("tp"), F.sum("neg").over(down).alias("fp"),
        F.sum(F.when(known, F.col("pos"))).over(every).alias("_P"),
        F.sum(F.when(known, F.col("neg"))).over(every).alias("_N"),
    ).where(F.col("k") >= 0).select(
        "k", F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        (F.col("_P") - F.col("tp")).cast("long").alias("fn"), (F.col("_N") - F.col("fp")).cast("long").alias("tn"))
    out = metrics_from_counts(c, F.col("k").cast("double") / F.lit(float(steps)))
    return out.orderBy("threshold")


def score_counts(df: DataFrame, score: str = "p", label: str = preset.LABEL) -> DataFrame:
    """One row per distinct score with its positives and negatives."""
    y = F.col(label)
    return df.where(F.col(score).isNotNull()).groupBy(score).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"), F.lit(1).alias("one")
    )


def roc_auc(df: DataFrame, score: str = "p", label: str = preset.LABEL) -> DataFrame:
    """Exact AUC with ties counting one half: ``(positives, negatives, auc)``.

    ``auc = sum(pos * (neg_below + neg / 2)) / (P * N)``; NULL when a class
    is absent.
    """
    base = running_totals(score_counts(df, score, label), [], score, ["neg"])
    agg = base.agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("_u"),
    )
    return _auc_row(agg)


def _auc_row(agg: DataFrame) -> DataFrame:
    p, n = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    auc = F.when((p == 0) | (n == 0), F.lit(None)).otherwise(F.col("_u") / (p.cast("double") * n.cast("double")))
    return agg.select(p.cast("long").alias("positives"), n.cast("long").alias("negatives"), auc.alias("auc"))


def approx_roc_auc(df: DataFrame, score: str = "p", label: str = preset.LABEL,
                   buckets: int = APPROX_AUC_BUCKETS) -> DataFrame:
    """AUC from quantile sketches of the two classes' scores, in one pass.

    With ``B`` equally spaced quantiles of the positives' and negatives'
    scores, ``auc ~ mean_i Fmid_neg(q_pos[i])`` where ``Fmid`` counts
    negative quantiles below a point plus half of those equal to it, so
    ties still count one half.  Each distribution is discretized to ``1/B``
    of its mass, so the absolute error is at most about ``2 / B`` plus the
    sketches' rank error.  Rows only feed two sketches and two counters;
    class counts are exact.
    """
    s = F.col(score)
    y = F.col(label)
    probs = [(i + 0.5) / buckets for i in range(buckets)]
    acc = 50 * buckets
    agg = df.where(s.isNotNull()).agg(
        F.count_if(y == 1).alias("positives"), F.count_if(y == 0).alias("negatives"),
        F.percentile_approx(F.when(y == 1, s), probs, acc).alias("qp"),
        F.percentile_approx(F.when(y == 0, s), probs, acc).alias("qn"),
    )
    mid = F.expr(
        "aggregate(transform(qp, x -> size(filter(qn, v -> v < x)) + size(filter(qn, v -> v <= x))), "
        "CAST(0 AS BIGINT), (a, c) -> a + c)"
    )
    agg = agg.select("positives", "negatives",
                     (mid.cast("double") / F.lit(2.0 * buckets) * F.col("positives").cast("double")
                      * F.col("negatives").cast("double") / F.lit(float(buckets))).alias("_u"))
    return _auc_row(agg)


def _descending_base(df: DataFrame, score: str, label: str) -> DataFrame:
    """Distinct scores high to low with inclusive cumulative ``tp``/``fp`` and index."""
    base = running_totals(score_counts(df, score, label), [], score, ["pos", "neg", "one"], descending=True)
    return base.select(
        F.col(score).alias("threshold"), "pos", "neg",
        (F.col("pos_before") + F.col("pos")).alias("tp"), (F.col("neg_before") + F.col("neg")).alias("fp"),
        (F.col("one_before") + 1).alias("i"), F.col("one_total").alias("m"),
        F.col("pos_total").alias("P"), F.col("neg_total").alias("N"),
    )


def roc_curve(df: DataFrame, score: str = "p", label: str = preset.LABEL) -> DataFrame:
    """ROC points: distinct scores high to low, collinear interior points dropped.

    Point 0 is the origin with threshold +inf.  An interior point is kept
    when its step ``(pos, neg)`` differs from the next one; the next row is
    found by an equi-join on the index, not a global window.  No rows when a
    class is absent.
    """
    base = _descending_base(df, score, label).where((F.col("P") > 0) & (F.col("N") > 0))
    nxt = base.select((F.col("i") - 1).alias("i"), F.col("pos").alias("pos_next"), F.col("neg").alias("neg_next"))
    joined = base.join(nxt, "i", "left")
    keep = (F.col("i") == 1) | (F.col("i") == F.col("m")) | (F.col("pos") != F.col("pos_next")) | (F.col("neg") != F.col("neg_next"))
    kept = joined.where(keep).select("threshold", "tp", "fp", "P", "N", "i", F.lit(1).alias("one"))
    numbered = running_totals(kept, [], "i", ["one"])
    points = numbered.select(
        (F.col("one_before") + 1).cast("int").alias("point"), F.col("threshold").cast("double").alias("threshold"),
        (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr"),
    )
    origin = base.where(F.col("i") == 1).select(
        F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(points)


def pr_points(df: DataFrame, score: str = "p", label: str = preset.LABEL) -> DataFrame:
    """One precision-recall point per distinct score, ascending, ``point`` from 0."""
    base = _descending_base(df, score, label)
    return base.select(
        (F.col("m") - F.col("i")).cast("int").alias("point"), F.col("threshold").cast("double").alias("threshold"),
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.when(F.col("P") == 0, F.lit(1.0)).otherwise(F.col("tp") / F.col("P")).alias("recall"),
        F.col("m"),
    )


def pr_curve(df: DataFrame, score: str = "p", label: str = preset.LABEL) -> DataFrame:
    """Precision-recall points plus the end point (NULL threshold, recall 0, precision 1)."""
    pts = pr_points(df, score, label)
    end = pts.where(F.col("point") == 0).select(
        F.col("m").cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
    )
    return pts.drop("m").unionByName(end)


def best_f1_threshold(df: DataFrame, score: str = "p", label: str = preset.LABEL) -> DataFrame:
    """The PR point maximising ``2PR / (P + R + 1e-9)``; ties go to the lowest threshold."""
    pts = pr_points(df, score, label)
    f1 = F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(1e-9))
    return pts.select("threshold", "precision", "recall", f1.alias("f1")).orderBy(
        F.col("f1").desc(), F.col("threshold").asc()
    ).limit(1)


def softplus(z: Column) -> Column:
    """``ln(1 + e^z)`` without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def weighted_log_loss(df: DataFrame, pos_weight: float, logit: str = "z", label: str = preset.LABEL) -> DataFrame:
    """Mean of ``w*y*softplus(-z) + (1-y)*softplus(z)`` over rows (not weights)."""
    y = F.col(label).cast("double")
    z = F.col(logit)
    term = F.lit(float(pos_weight)) * y * softplus(-z) + (F.lit(1.0) - y) * softplus(z)
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(term).alias("loss")).select(
        "n", F.lit(float(pos_weight)).alias("pos_weight"), "loss"
    )


def risk_band(prob: Column) -> Column:
    """'low' below 0.33, 'medium' below 0.66, else 'high'; the threshold plays no part."""
    out = F.lit(preset.RISK_BAND_TOP)
    for limit, name in reversed(preset.RISK_BANDS):
        out = F.when(prob < F.lit(limit), F.lit(name)).otherwise(out)
    return F.when(prob.isNull(), F.lit(None).cast("string")).otherwise(out)


def score_bucket(prob: Column, edges=preset.SCORE_BUCKET_EDGES) -> Column:
    """Right-closed bucket number 1..k of ``(edges[b-1], edges[b]]``; 0 and outside give NULL."""
    out = F.lit(None).cast("int")
    for b in range(len(edges) - 1, 0, -1):
        out = F.when((prob > F.lit(edges[b - 1])) & (prob <= F.lit(edges[b])), F.lit(b)).otherwise(out)
    return out
