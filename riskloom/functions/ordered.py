"""Exact order statistics without sending a column to one task.

``Window.orderBy`` with no partition key moves every row into a single task,
and partitioning by a label only splits the work in two.  The helpers here
follow one pattern instead:

1. reduce the input to one row per distinct ordered value (a partial,
   map-side-combined aggregate, so a hot value costs one row);
2. cut the values into order-preserving buckets by a rule that needs only the
   value itself, so nothing is counted or sketched first;
3. total each bucket and take running offsets over that small table;
4. add a window sum inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values are cut into about this many buckets for every factor of e between them.
BUCKETS_PER_FACTOR = 4096


def value_bucket(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises: its sign and scaled logarithm.

    Values less than one part in some thousands apart share a bucket, and so do
    all within a millionth of a thousandth around 0.  NaN comes last, as in Spark's order.
    """
    v = value.cast("double")
    return F.when(F.isnan(v), F.lit(2**63 - 1)).otherwise(F.floor(F.signum(v) * F.log1p(F.abs(v) * 2.0**20) * BUCKETS_PER_FACTOR))


def running_totals(df: DataFrame, keys: Sequence[str], order: str, weights: Sequence[str], descending: bool = False) -> DataFrame:
    """Add ``<w>_before`` and ``<w>_total`` for every weight column ``w``.

    ``df`` holds one row per ``(keys..., order)``.  ``<w>_before`` sums ``w``
    over the rows of the same group that come strictly earlier in the order
    (ascending, or descending when asked); ``<w>_total`` sums the group.
    """
    keys = list(keys)
    way = F.desc if descending else F.asc
    t = df.withColumn("_b", value_bucket(F.col(order)))
    earlier = Window.partitionBy(*keys).orderBy(way("_b")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = t.groupBy(*keys, "_b").agg(*[F.sum(w).alias(w) for w in weights]).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_b").alias("_kb"),
        *[F.coalesce(F.sum(w).over(earlier), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(w).over(whole).alias(f"{w}_total") for w in weights])
    inside = Window.partitionBy(*keys, "_b").orderBy(way(order)).rowsBetween(Window.unboundedPreceding, -1)
    t = t.select("*", *[F.coalesce(F.sum(w).over(inside), F.lit(0)).alias(f"_in_{w}") for w in weights])
    same = F.col("_b") == F.col("_kb")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    added = [c for w in weights for c in ((F.col(f"_off_{w}") + F.col(f"_in_{w}")).alias(f"{w}_before"), F.col(f"{w}_total"))]
    return t.join(offsets, same).select(*df.columns, *added)


def value_counts(long_df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per ``(keys..., value)`` with its multiplicity ``_cnt``; NULL values dropped."""
    return (
        long_df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )


def exact_quantiles(
    long_df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
) -> DataFrame:
    """Linearly interpolated quantiles per group, as NumPy's default method.

    For ``n`` non-null values and probability ``q`` the result interpolates
    between the values of zero-based ranks ``floor((n-1)q)`` and
    ``ceil((n-1)q)``.  Returns ``(keys..., q_index, quantile, n)``; groups
    without values produce no rows.
    """
    keys = list(keys)
    vc = value_counts(long_df, keys, value)
    rt = running_totals(vc, keys, value, ["_cnt"])
    n = F.col("_cnt_total")
    start = F.col("_cnt_before")
    end = start + F.col("_cnt")
    hits = []
    for i, q in enumerate(probs):
        pos = (n - 1).cast("double") * F.lit(float(q))
        lo = F.floor(pos)
        hi = F.ceil(pos)
        for side, rank in ((0, lo), (1, hi)):
            hits.append(
                F.when(
                    (rank >= start) & (rank < end),
                    F.struct(F.lit(i).alias("qi"), F.lit(side).alias("side"), pos.alias("pos")),
                )
            )
    found = rt.select(*keys, F.col(value).cast("double").alias("_v"), n.alias("n"), F.explode(F.array(*hits)).alias("h"))
    found = found.where(F.col("h").isNotNull()).select(*keys, "_v", "n", "h.qi", "h.side", "h.pos")
    agg = found.groupBy(*keys, "qi").agg(
        F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("v_lo"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("v_hi"),
        F.first("pos").alias("pos"),
        F.first("n").alias("n"),
    )
    frac = F.col("pos") - F.floor(F.col("pos"))
    return agg.select(
        *keys,
        F.col("qi").alias("q_index"),
        (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac).alias("quantile"),
        F.col("n"),
    )


def cut_points(counts: DataFrame, group: str, value: str, weight: str, parts: int) -> dict[str, list[float]]:
    """Per group, the distinct values at which the running weight reaches ``k / parts`` of the total, ``k = 1..parts - 1``.

    ``counts`` holds one row per group and value; the comparison is in whole numbers.
    """
    ranked = running_totals(counts.where(F.col(value).isNotNull()), [group], value, [weight])
    before, total = F.col(f"{weight}_before"), F.col(f"{weight}_total")
    reached = F.exists(F.sequence(F.lit(1), F.lit(parts - 1)), lambda k: (before * parts < k * total) & ((before + F.col(weight)) * parts >= k * total))
    cuts: dict[str, list[float]] = {}
    for r in ranked.where(reached).select(group, value).collect():
        cuts.setdefault(r[0], []).append(r[1])
    return {g: sorted(values) for g, values in cuts.items()}


def unpivot_values(df: DataFrame, columns: Sequence[str], name: str = "column", value: str = "value", cast: str = "double") -> DataFrame:
    """Long form ``(name, value)`` of the given columns, one row per cell."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(cast).alias(value)) for c in columns])
        ).alias("_cell")
    ).select(f"_cell.{name}", f"_cell.{value}")


def number_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                         name: str = "seq", partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its group in the given order.

    A ``Window.partitionBy(groups)`` would put a hot group, such as one run
    holding a tenth of a metric table, into a single task.  Instead rows are
    range-partitioned on ``groups + order`` (a hot group spans several
    partitions), sorted within partitions and given increasing ids; the
    table is checkpointed to the shared checkpoint folder so the ids are
    fixed, and a small table of per-partition counts gives each group's
    offset in every partition.  Identical rows take consecutive positions.
    """
    from riskloom.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, *order]
    s = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    s = s.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    s = s.checkpoint(eager=True)
    stats = s.groupBy(*groups, "_pid").agg(F.min("_mono").alias("_m0"), F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    out = s.join(stats, [*groups, "_pid"])
    out = out.withColumn(name, (F.col("_off") + F.col("_mono") - F.col("_m0") + 1).cast("long"))
    return out.drop("_pid", "_mono", "_m0", "_c", "_off")


def rank_descending(df: DataFrame, value: str, tiebreak: str, name: str = "rank") -> DataFrame:
    """Row number by ``value`` descending (NULLs last), ties by ``tiebreak`` ascending.

    Distinct values get their offsets from distributed running totals; only
    rows sharing one value meet in a window.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_k"))
    valued = counts.where(F.col(value).isNotNull())
    rt = running_totals(valued, [], value, ["_k"], descending=True)
    offs = rt.select(value, F.col("_k_before").alias("_off"))
    joined = df.join(offs, value, "left")
    w = Window.partitionBy(value).orderBy(F.col(tiebreak).asc())
    ranked = joined.withColumn("_rn", F.row_number().over(w))
    valued_rows = ranked.where(F.col(value).isNotNull()).withColumn(name, (F.col("_off") + F.col("_rn")).cast("int"))
    null_rows = ranked.where(F.col(value).isNull())
    if null_rows.isEmpty():
        return valued_rows.drop("_off", "_rn")
    total = valued.agg(F.sum("_k")).first()[0] or 0
    null_rows = null_rows.withColumn(name, (F.lit(total) + F.col("_rn")).cast("int"))
    return valued_rows.unionByName(null_rows).drop("_off", "_rn")
