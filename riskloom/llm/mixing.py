"""Mix documents from several sources so that each source supplies a target number of words.

Entropy balancing picks the document rates closest to "take everything once"
(in relative entropy) that meet each source's word target.  Their dual has one
multiplier per source and the rates are ``exp(multiplier * size / mean size)``,
held at the largest number of copies allowed.  The multipliers come from Newton
steps whose sums Spark computes over a table of distinct sizes.  Rates then
become whole copies, with a hash of the document as the source of chance.

Defined results: a null text has size 0; a document of size 0 is taken once and
adds no words; null is a source of its own, last in order; repeated rows are
separate documents; an empty table gives an empty mix.  One small row per
source is kept on the Spark driver, nothing per document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import driver_table, materialize, uniform

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BINS = 256
PASSES = 4


def word_count(text: F.Column) -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def share_targets(sizes: Mapping[str | None, int], weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                  most: int = 2) -> dict[str | None, float]:
    """Word targets by source.

    Sources in code-point order (null last) take the repeating ``weights`` and
    share ``share`` times all words.  No target exceeds ``most`` times its
    source's size; what is cut off is shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, targets = share * sum(sizes.values()), set(order), {}
    while free:
        unit = left / sum(weight[s] for s in order if s in free)
        full = [s for s in order if s in free and unit * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            free.discard(s)
    return targets


def solve_multipliers(histogram: DataFrame, sizes: Mapping, targets: Mapping, means: Mapping, most: int,
                      tolerance: float = 1e-6) -> dict:
    """The multiplier of each source, by Newton steps held inside a shrinking bracket.

    ``histogram`` has ``source, size, n``.  Where the target is all that the
    source can give, the multiplier is infinite.
    """
    spark = histogram.sparkSession
    value = {s: math.inf if targets[s] >= most * sizes[s] * (1 - 1e-12) else 0.0 for s in sizes}
    low, high = dict.fromkeys(sizes, -math.inf), dict.fromkeys(sizes, math.inf)
    open_ = [s for s in sizes if value[s] != math.inf]
    while open_:
        now = driver_table(spark, [(s, value[s], means[s]) for s in open_], "_source string, _value double, _mean double")
        rate = F.exp(F.least(F.col("_value") * F.col("size") / F.col("_mean"), F.lit(math.log(most))))
        words = F.col("n") * F.col("size") * rate
        slope = F.when(rate < most, words * F.col("size") / F.col("_mean")).otherwise(0.0)
        sums = (histogram.join(now, F.col("source").eqNullSafe(F.col("_source")))
                .groupBy("_source").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")).collect())
        still = []
        for row in sums:
            s, gap = row["_source"], row["words"] - targets[row["_source"]]
            if abs(gap) <= max(tolerance * targets[s], 0.5) or high[s] - low[s] < 1e-12:
                continue
            (high if gap > 0 else low)[s] = value[s]
            step = value[s] - gap / row["slope"] if row["slope"] > 0 else math.nan
            if not low[s] < step < high[s]:
                if math.isinf(low[s]):
                    step = 2 * high[s] - 1 if high[s] <= 0 else high[s] - 1
                elif math.isinf(high[s]):
                    step = 2 * low[s] + 1 if low[s] >= 0 else low[s] + 1
                else:
                    step = (low[s] + high[s]) / 2
            value[s] = step
            still.append(s)
        open_ = still
    return value


def _moments(chance: F.Column, rate: F.Column, most: int) -> list[F.Column]:
    """When a rising offset reaches each value, the document gains one more copy."""
    return [F.log((F.lit(float(k)) - chance) / rate) for k in range(1, most + 1)]


def solve_offsets(rated: DataFrame, targets: Mapping, most: int) -> dict:
    """Per source, the offset at which whole copies come closest to the target.

    ``rated`` has ``source, size, chance, rate``.  Each pass sums words in
    equal bins of the offset and keeps the bin in which the target lies.
    """
    spark = rated.sparkSession
    events = rated.where("size > 0").select(
        "source", "size", F.explode(F.array(*_moments(F.col("chance"), F.col("rate"), most))).alias("at"))
    ends = events.groupBy("source").agg(F.min("at").alias("low"), F.max("at").alias("high")).collect()
    state = {r["source"]: (r["low"] - 1e-9, r["high"] + 1e-9, 0.0) for r in ends if targets[r["source"]] > 0}
    for last in [i == PASSES - 1 for i in range(PASSES if state else 0)]:
        now = driver_table(spark, [(s, a, b) for s, (a, b, _) in state.items()], "_source string, _low double, _high double")
        place = F.floor((F.col("at") - F.col("_low")) / (F.col("_high") - F.col("_low")) * BINS).cast("int")
        sums = (events.join(now, F.col("source").eqNullSafe(F.col("_source")))
                .where("at >= _low and at < _high").groupBy("_source", place.alias("bin"))
                .agg(F.sum("size").alias("words")).collect())
        bins: dict = {}
        for r in sums:
            bins.setdefault(r["_source"], {})[r["bin"]] = r["words"]
        for s, words in bins.items():
            low, high, below = state[s]
            width = (high - low) / BINS
            for b in sorted(words):
                if below + words[b] > targets[s]:
                    nearer_above = last and below + words[b] - targets[s] < targets[s] - below
                    state[s] = (low + (b + nearer_above) * width, low + (b + 1) * width, below)
                    break
                below += words[b]
            else:
                state[s] = (high, high + width, below)
    return {s: low for s, (low, _, _) in state.items()}


def mix_documents(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                  most: int = 2, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with ``size, source_size, target`` and ``copies``, how often the mix takes it.

    ``docs`` needs ``doc_id, text, source``.  Columns of ``docs`` named like
    an added one are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    chance = uniform("doc_id", "size", F.lit(seed))
    sized = materialize(docs.select("source", "doc_id", word_count(F.col("text")).alias("size"))
                        .select("source", "size", chance.alias("chance")), "mix-sizes")
    histogram = materialize(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-histogram")
    totals = histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words"), F.sum("n").alias("n")).collect()
    sizes = {r["source"]: r["words"] for r in totals}
    means = {r["source"]: max(r["words"] / r["n"], 1.0) for r in totals}
    targets = share_targets(sizes, weights, share, most)
    multiplier = solve_multipliers(histogram, sizes, targets, means, most)

    def rated(rows: DataFrame, offsets: Mapping) -> DataFrame:
        per_source = driver_table(spark, [(s, float(min(multiplier[s], 1e300)), means[s], sizes[s], targets[s], float(offsets.get(s, 0.0)))
                                          for s in sizes],
                                  "_source string, _value double, _mean double, source_size long, target double, _offset double")
        capped = F.least(F.col("_value") * F.col("size") / F.col("_mean"), F.lit(math.log(most)))
        return rows.join(per_source, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("rate", F.exp(capped))

    offsets = solve_offsets(rated(sized, {}), targets, most)
    kept = [c for c in docs.columns if c.lower() not in added]
    out = docs.select(F.struct(*kept).alias("_doc"), "source", "doc_id", word_count(F.col("text")).alias("size"))
    out = rated(out.withColumn("chance", chance), offsets)
    copies = sum((m < F.col("_offset")).cast("int") for m in _moments(F.col("chance"), F.col("rate"), most))
    copies = (F.when(F.col("size") == 0, 1).when(F.col("target") >= most * F.col("source_size"), most)
              .when(F.col("target") <= 0, 0).otherwise(copies))
    return out.select("_doc.*", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix takes from each document of the ``documents`` table."""
    mixed = mix_documents(spark, spark.read.parquet(f"{tables}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")
