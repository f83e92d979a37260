"""Table profiling: shape, missing values, summaries, histograms and tails.

Each profile is one or two aggregates over the table; per-column results
are produced in long form by exploding an array of structs, so the number of
Spark jobs does not grow with the number of columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.functions import preset
from riskloom.functions.columns import clean_col, missing
from riskloom.functions.ordered import exact_quantiles, unpivot_values


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (repeats counted) and column count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).alias("columns"))


def null_counts(df: DataFrame) -> DataFrame:
    """``(position, column, nulls)`` for every column; NaN counts as missing."""
    row = df.agg(*[F.count_if(missing(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls"))
        for i, c in enumerate(df.columns)
    ])).alias("r")).select("r.position", "r.column", "r.nulls")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = (preset.ID,)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column."""
    columns = list(columns or numeric_columns(df))
    aggs = []
    for i, c in enumerate(columns):
        v = clean_col(df, c).cast("double")
        aggs += [F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    moments = df.agg(*aggs).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i).alias("_pos"), F.col(f"c{i}").alias("count"),
                 F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(columns)
    ])).alias("r")).select("r.*")
    long = unpivot_values(df.select(*[clean_col(df, c).alias(c) for c in columns]), columns)
    q = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75])
    quart = q.groupBy("column").agg(*[
        F.max(F.when(F.col("q_index") == i, F.col("quantile"))).alias(name)
        for i, name in enumerate(("p25", "p50", "p75"))
    ])
    return moments.join(quart, "column", "left").select(
        "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max", "_pos"
    ).orderBy("_pos").drop("_pos")


def class_counts(df: DataFrame, label: str = preset.LABEL) -> DataFrame:
    """Rows per non-null label value."""
    return df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def value_range(df: DataFrame, column: str) -> tuple[float | None, float | None, int]:
    r = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(column).alias("n")).first()
    return (None if r["lo"] is None else float(r["lo"])), (None if r["hi"] is None else float(r["hi"])), r["n"]


def histogram_edges(lo: float, hi: float, bins: int) -> tuple[float, float, float]:
    """Range and width of equal bins; a constant column is widened by 0.5 each way."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def histogram(df: DataFrame, column: str = "age", bins: int = 30) -> DataFrame:
    """Equal-width bins over ``[min, max]``, left-closed, the last bin closed.

    Empty bins are kept with count 0.  Two aggregates: the range, then the
    bin counts, joined to the generated bin list.
    """
    spark = df.sparkSession
    v = clean_col(df, column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    lo_v, hi_v, n = value_range(vals, "v")
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if n == 0:
        return grid.select("bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
                           F.lit(0).cast("long").alias("count"))
    lo0, hi0, w = histogram_edges(lo_v, hi_v, bins)
    edge_lo = F.lit(lo0) + (F.col("bin") - 1).cast("double") * F.lit(w)
    edge_hi = F.lit(lo0) + F.col("bin").cast("double") * F.lit(w)
    b = F.floor((F.col("v") - F.lit(lo0)) / F.lit(w)).cast("int") + 1
    b = F.when(b > bins, F.lit(bins)).when(b < 1, F.lit(1)).otherwise(b)
    # Settle values on an edge the way the edges themselves are computed.
    below = F.col("v") < F.lit(lo0) + (F.col("b0") - 1).cast("double") * F.lit(w)
    above = (F.col("v") >= F.lit(lo0) + F.col("b0").cast("double") * F.lit(w)) & (F.col("b0") < bins)
    counted = (
        vals.withColumn("b0", b)
        .withColumn("bin", F.when(below, F.col("b0") - 1).when(above, F.col("b0") + 1).otherwise(F.col("b0")))
        .groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    )
    return grid.join(F.broadcast(counted), "bin", "left").select(
        "bin", edge_lo.alias("lo"), edge_hi.alias("hi"), F.coalesce("count", F.lit(0)).cast("long").alias("count")
    ).orderBy("bin")


def density(df: DataFrame, column: str = "age", points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points, scaled to a ``bins`` histogram.

    Bandwidth ``h = s * n^(-1/5)`` with the sample std ``s``.  The input is
    first reduced to value counts, then each distinct value adds its
    weighted kernel to the fixed grid; no row-level data is replicated.
    """
    v = clean_col(df, column).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    r = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n"),
                 F.stddev_samp("v").alias("s")).first()
    spark = df.sparkSession
    empty = spark.createDataFrame([], "k int, x double, density double")
    n = r["n"]
    if n is None or n < 2 or r["s"] is None:
        return empty
    h = r["s"] * n ** (-1.0 / 5.0)
    if h == 0 or not math.isfinite(h):
        return empty
    lo, hi = float(r["lo"]), float(r["hi"])
    step = (hi - lo) / (points - 1)
    width = (hi - lo) / bins
    scale = width * n / (n * h) / math.sqrt(2 * math.pi)
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("cnt"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = counts.select(
        F.posexplode(F.transform(grid, lambda k: F.col("cnt") * F.exp(
            -0.5 * F.pow((F.lit(lo) + k.cast("double") * F.lit(step) - F.col("v")) / F.lit(h), 2)))).alias("k", "c")
    )
    return contrib.groupBy("k").agg(F.sum("c").alias("s")).select(
        F.col("k").cast("int").alias("k"),
        (F.lit(lo) + F.col("k").cast("double") * F.lit(step)).alias("x"),
        (F.col("s") * F.lit(scale)).alias("density"),
    ).orderBy("k")


def tail_quantiles(df: DataFrame, columns: Sequence[str] = preset.OUTLIER_COLUMNS,
                   low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Exact p1 and p99 per column (linear interpolation); NULL when empty."""
    long = unpivot_values(df.select(*[clean_col(df, c).alias(c) for c in columns]), columns)
    q = exact_quantiles(long, ["column"], "value", [low, high])
    wide = q.groupBy("column").agg(
        F.max(F.when(F.col("q_index") == 0, F.col("quantile"))).alias("p1"),
        F.max(F.when(F.col("q_index") == 1, F.col("quantile"))).alias("p99"),
    )
    spark = df.sparkSession
    order = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column string, _pos int")
    return order.join(wide, "column", "left").orderBy("_pos").select("column", "p1", "p99")


def approx_tail_quantiles(df: DataFrame, columns: Sequence[str] = preset.OUTLIER_COLUMNS,
                          low: float = 0.01, high: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Sketch p1 and p99: actual values within ``n / accuracy`` ranks of the target."""
    aggs = [F.percentile_approx(clean_col(df, c).cast("double"), [low, high], accuracy).alias(f"q{i}")
            for i, c in enumerate(columns)]
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"q{i}")[0].alias("p1"), F.col(f"q{i}")[1].alias("p99"))
        for i, c in enumerate(columns)
    ])).alias("r")).select("r.column", "r.p1", "r.p99")


def severe_outliers(df: DataFrame, columns: Sequence[str] = preset.OUTLIER_COLUMNS, factor: float = 5.0,
                    tails: DataFrame | None = None) -> DataFrame:
    """Flag columns whose maximum is strictly above ``factor`` times their p99."""
    tails = tails if tails is not None else tail_quantiles(df, columns)
    maxes = df.agg(*[F.max(clean_col(df, c).cast("double")).alias(f"x{i}") for i, c in enumerate(columns)])
    maxes = maxes.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"x{i}").alias("max")) for i, c in enumerate(columns)
    ])).alias("r")).select("r.*")
    return tails.join(maxes, "column").select(
        "column", "p99", "max",
        F.coalesce(F.col("max") > F.lit(factor) * F.col("p99"), F.lit(False)).alias("severe"),
    )


def compare_tables(train: DataFrame, test: DataFrame) -> DataFrame:
    """Columns of two tables side by side: types, missing counts, and absence in test."""
    spark = train.sparkSession

    def profile(df: DataFrame, side: str) -> DataFrame:
        nulls = null_counts(df).select("column", F.col("nulls").alias(f"{side}_nulls"))
        types = spark.createDataFrame(
            [(f.name, f.dataType.simpleString()) for f in df.schema.fields], f"column string, {side}_type string"
        )
        return types.join(nulls, "column")

    a, b = profile(train, "train"), profile(test, "test")
    return a.join(b, "column", "full_outer").select(
        "column", "train_type", "test_type", "train_nulls", "test_nulls",
        (F.col("train_type").isNotNull() & F.col("test_type").isNull()).alias("missing_in_test"),
    )


def preview_rows(df: DataFrame, n: int = 5, order: str = preset.ID) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank`` (a top-n, not a sample)."""
    top = df.orderBy(F.col(order).asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col(order).asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def explore_columns(train: DataFrame, test: DataFrame, id_col: str = preset.ID) -> DataFrame:
    """``(dataset, column, rows, nulls, in_other)`` for both files, id excluded."""
    def side(df: DataFrame, other: DataFrame, name: str) -> DataFrame:
        cols = [c for c in df.columns if c != id_col]
        others = set(other.columns)
        row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)])
        return row.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("dataset"), F.lit(c).alias("column"), F.col("_rows").alias("rows"),
                     F.col(f"n{i}").alias("nulls"), F.lit(c in others).alias("in_other"))
            for i, c in enumerate(cols)
        ])).alias("r")).select("r.*")

    return side(train, test, "train").unionByName(side(test, train, "test"))
