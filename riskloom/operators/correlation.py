"""Pairwise Pearson and Spearman correlation, each pair over its complete rows.

Moments of all pairs come from matrix products over Arrow batches: every task
returns a few numbers per pair, centred on its own means, and a constant column
gives a zero variance and a NULL result.

Spearman must rank again for every pair after dropping that pair's missing
rows.  A pair's row set depends only on which of its columns can be missing,
its *mask*.  Each row carries a validity signature (a bit per nullable
column), so one count of the values gives their counts under every mask, and
running totals turn them into mid-ranks.  Columns with few values look their ranks
up in small broadcast tables.  Only the cells of the others leave their rows, meet
the ranks of their values in one join for all columns, and return to their rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import preset
from riskloom.functions.columns import clean_col, quoted
from riskloom.functions.ordered import running_totals

#: A value held by more than this share of a column's rows is ranked by a broadcast table, which
#: has at most as many rows as fit into 1, so that no task gets all rows of a common value.
COMMON_SHARE = 0.001
#: A column with about this many values or fewer is ranked by a broadcast table as a whole.
FEW_VALUES = 10_000


def all_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    return list(combinations_with_replacement(columns, 2))


class _Masks:
    """Masks of the pairs: the set of a pair's columns that can be missing."""

    def __init__(self, vals: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]]):
        found = vals.selectExpr(*[f"count_if({quoted(c)} IS NULL)" for c in columns], *[f"approx_count_distinct({quoted(c)})" for c in columns]).first()
        self.nullable = [c for c, missing in zip(columns, found) if missing > 0]
        self.few = [c for c, values in zip(columns, found[len(columns):]) if values <= FEW_VALUES]
        self.bit = {c: 1 << i for i, c in enumerate(self.nullable)}
        self.pairs = list(pairs)
        self.masks_for: dict[str, list[int]] = {}
        for a, b in self.pairs:
            m = self.of(a, b)
            for c in (a, b):
                self.masks_for.setdefault(c, [])
                if m not in self.masks_for[c]:
                    self.masks_for[c].append(m)

    def of(self, a: str, b: str) -> int:
        return self.bit.get(a, 0) | self.bit.get(b, 0)

    def signature(self) -> str:
        terms = [f"IF({quoted(c)} IS NULL, 0, {self.bit[c]})" for c in self.nullable]
        return " + ".join(terms) if terms else "0"


def _pair_moments(groups: list[tuple[list[str], list[tuple[int, int, int]]]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Moments of pairs over their complete rows, for one task.

    Each group has the columns of a matrix and ``(pair, i, j)`` for pairs of them.
    """
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres, sums = [None] * len(groups), [0.0] * len(groups)
        for batch in batches:
            for g, (names, _) in enumerate(groups):
                x = batch[names].to_numpy(dtype=np.float64)
                there = ~np.isnan(x)
                if centres[g] is None:
                    centres[g] = np.where(there, x, 0).sum(axis=0) / np.maximum(there.sum(axis=0), 1)
                x, there = np.where(there, x - centres[g], 0), there.astype(np.float64)
                sums[g] = sums[g] + np.stack([there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x])
        rows = []
        for (_, pairs), centre, total in zip(groups, centres, sums):
            for k, i, j in pairs if centre is not None else []:
                n = total[0][i, j]
                if n:
                    mx, my = total[1][i, j] / n, total[1][j, i] / n
                    rows.append((k, int(n), centre[i] + mx, centre[j] + my, total[2][i, j] - n * mx * mx, total[2][j, i] - n * my * my, total[3][i, j] - n * mx * my))
        if rows:
            yield pd.DataFrame(rows, columns=["pair", "n", "mx", "my", "sxx", "syy", "sxy"])

    return moments


def _correlate(rows: DataFrame, pairs: Sequence[tuple[str, str]], columns: Sequence[str], groups: dict[int, dict[str, str]], group_of) -> DataFrame:
    """Correlation of every ordered pair; ``groups[group_of(a, b)]`` names the columns that hold the pair's values."""
    layout = []
    for g, names in groups.items():
        order = list(names)
        layout.append(([names[c] for c in order], [(k, order.index(a), order.index(b)) for k, (a, b) in enumerate(pairs) if group_of(a, b) == g]))
    used = [name for names, _ in layout for name in names]
    parts = rows.select(*[F.col(quoted(n)) for n in used]).mapInPandas(_pair_moments(layout), "pair int, n long, mx double, my double, sxx double, syy double, sxy double")
    n = F.col("n")
    # A few numbers per pair and task; means are combined around the overall mean.
    whole = Window.partitionBy("pair")
    parts = parts.withColumns({m: F.col(m) - F.sum(n * F.col(m)).over(whole) / F.sum(n).over(whole) for m in ("mx", "my")})
    moments = parts.groupBy("pair").agg(F.sum(n).alias("n"), F.sum(F.col("sxx") + n * F.col("mx") ** 2).alias("vx"), F.sum(F.col("syy") + n * F.col("my") ** 2).alias("vy"),
                                        F.sum(F.col("sxy") + n * F.col("mx") * F.col("my")).alias("cxy"))
    found = {r.pair: r for r in moments.collect()}

    def corr(k: int, diagonal: bool) -> float | None:
        r = found.get(k)
        # Rounding leaves a constant column a variance of about 0, not always exactly.
        if r is None or r.n < 2 or min(r.vx, r.vy) <= 0:
            return None
        return 1.0 if diagonal else max(-1.0, min(1.0, r.cxy / (r.vx * r.vy) ** 0.5))

    at = {c: i for i, c in enumerate(columns)}
    out = [(at[x], at[y], x, y, corr(k, a == b), found[k].n if k in found else 0) for k, (a, b) in enumerate(pairs) for x, y in dict.fromkeys([(a, b), (b, a)])]
    return rows.sparkSession.createDataFrame([r[2:] for r in sorted(out)], "col_a string, col_b string, corr double, n long")


def corr_pearson(df: DataFrame, columns: Sequence[str] = preset.PROFILE_COLUMNS,
                 pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """``(col_a, col_b, corr, n)`` for every ordered pair, diagonal included.

    Each pair uses the rows where both values are present; ``n`` counts
    them.  ``pairs`` limits the work to the given unordered pairs.
    """
    pairs = list(pairs) if pairs is not None else all_pairs(columns)
    vals = df.select(*[clean_col(df, c).cast("double").alias(c) for c in columns])
    return _correlate(vals, pairs, columns, {0: {c: c for c in columns}}, lambda a, b: 0)


def _cells(rows: DataFrame, columns: dict[str, int], *keep: str) -> DataFrame:
    cell = F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.col(quoted(c)).alias("v")) for c, i in columns.items()])).alias("cell")
    return rows.select(*keep, cell).select(*keep, "cell.*")


def _ranks(rows: DataFrame, columns: dict[str, int], masks: Sequence[int]) -> DataFrame:
    """``_c, _v, r<mask>..., common``: mid-ranks of every value of numbered columns under every mask."""
    weights = [f"n{m}" for m in masks]
    counts = _cells(rows, columns, "_sig").where("v is not null").groupBy("c", "v").agg(
        *[F.count_if(F.col("_sig").bitwiseAND(F.lit(m)) == m).alias(n) for m, n in zip(masks, weights)])
    ranked = running_totals(counts, ["c"], "v", weights)
    common = reduce(Column.__or__, [F.col(n) > F.col(f"{n}_total") * COMMON_SHARE for n in weights])
    return ranked.select(F.col("c").alias("_c"), F.col("v").alias("_v"), *[(F.col(f"{n}_before") + (F.col(n) + 1) / F.lit(2.0)).alias(f"r{m}") for m, n in zip(masks, weights)],
                         common.alias("common"))


def _with_joined_ranks(rows: DataFrame, few: Sequence[str], many: dict[str, int], masks: Sequence[int]) -> DataFrame:
    """``_sig``, the columns ``few`` and a column ``ranks<number>`` of ranks under every mask for each of ``many``."""
    names = [f"r{m}" for m in masks]
    ranks = _ranks(rows, many, masks)
    common = ranks.where("common").select(F.col("_c").alias("c"), F.col("_v").alias("v"), F.struct(*names).alias("of_common"))
    # The rest of a row travels with its first cell.
    first = min(many.values())
    rest = F.struct("_sig", *[F.col(quoted(c)) for c in few]).alias("rest")
    cells = _cells(rows.select(F.monotonically_increasing_id().alias("line"), rest, *[F.col(quoted(c)) for c in many]), many, "line", "rest")
    cells = cells.where((F.col("c") == first) | F.col("v").isNotNull()).withColumn("rest", F.when(F.col("c") == first, F.col("rest")))
    cells = cells.join(F.broadcast(common), ["c", "v"], "left")
    # Cells without a value or with a common one need no other ranks and are spread over all tasks.
    done = F.col("of_common").isNotNull() | F.col("v").isNull()
    cells = cells.withColumns({"at_c": F.when(done, -1 - F.col("line")).otherwise(F.col("c")), "at_v": F.when(done, 0.0).otherwise(F.col("v"))})
    cells = cells.join(ranks.where("not common"), (F.col("at_c") == F.col("_c")) & (F.col("at_v") == F.col("_v")), "left")
    # Dealt out by line before grouping, since a partial group is a whole row wide for every cell.
    cells = cells.select("line", "c", "rest", *[F.coalesce(F.col(f"of_common.{r}"), F.col(r)).alias(r) for r in names]).repartition("line")
    lines = cells.groupBy("line").agg(F.first("rest", ignorenulls=True).alias("rest"), *[F.first(F.when(F.col("c") == i, F.struct(*names)), ignorenulls=True).alias(f"ranks{i}") for i in many.values()])
    return lines.select("rest.*", *[f"ranks{i}" for i in many.values()])


def corr_spearman(df: DataFrame, columns: Sequence[str] = preset.PROFILE_COLUMNS,
                  pairs: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Spearman correlation per ordered pair, ranks recomputed per pair's rows."""
    pairs = list(pairs) if pairs is not None else all_pairs(columns)
    vals = df.select(*[clean_col(df, c).cast("double").alias(c) for c in columns])
    masks = _Masks(vals, columns, pairs)
    used = {c: i for i, c in enumerate(c for c in columns if c in masks.masks_for)}
    all_masks = sorted({m for ms in masks.masks_for.values() for m in ms})
    rows = vals.selectExpr("*", f"{masks.signature()} AS _sig")
    few, many = ({c: i for c, i in used.items() if (c in masks.few) == small} for small in (True, False))
    wide = _with_joined_ranks(rows, list(few), many, all_masks) if many else rows
    if few:
        ranks = _ranks(rows, few, all_masks).drop("common").toPandas()
        for c, i in few.items():
            own = ranks[ranks["_c"] == i].drop(columns="_c")
            table = df.sparkSession.createDataFrame(own if len(own) else [], ", ".join(f"{n} double" for n in own.columns))
            table = table.select(F.col("_v").alias(f"v{i}"), F.struct(*[f"r{m}" for m in all_masks]).alias(f"ranks{i}"))
            wide = wide.join(F.broadcast(table), F.col(quoted(c)) == F.col(f"v{i}"), "left")
    groups = {m: {c: f"{i}_{m}" for c, i in used.items() if m in masks.masks_for[c]} for m in all_masks}
    inside = {m: F.col("_sig").bitwiseAND(F.lit(m)) == m for m in all_masks}
    wide = wide.select(*[F.when(inside[m], F.col(f"ranks{used[c]}.r{m}")).alias(name) for m, by in groups.items() for c, name in by.items()])
    return _correlate(wide, pairs, columns, groups, masks.of)


def target_pairs(columns: Sequence[str], target: str) -> list[tuple[str, str]]:
    return [(target, c) for c in columns if c != target]


def target_correlation(df: DataFrame, columns: Sequence[str] = preset.PROFILE_COLUMNS,
                       target: str = preset.LABEL, methods: Sequence[str] = ("pearson", "spearman"),
                       rank_among: Sequence[str] | None = None) -> DataFrame:
    """``(method, feature, corr, rank)``: features by descending absolute correlation.

    Only the target's pairs are computed.  Ties go to the feature name; a
    NULL correlation ranks last.  ``rank_among`` ranks within a wider set
    and returns only ``columns`` other than the target.
    """
    among = list(rank_among or columns)
    pairs = target_pairs(among, target)
    parts = []
    for method in methods:
        fn = corr_pearson if method == "pearson" else corr_spearman
        t = fn(df, [target] + [c for c in among if c != target], pairs=pairs)
        t = t.where((F.col("col_a") == target) & (F.col("col_b") != target))
        parts.append(t.select(F.lit(method).alias("method"), F.col("col_b").alias("feature"), "corr"))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    w = Window.partitionBy("method").orderBy(F.abs("corr").desc_nulls_last(), F.col("feature").asc())
    res = res.withColumn("rank", F.row_number().over(w).cast("int"))
    keep = [c for c in columns if c != target]
    return res.where(F.col("feature").isin(keep)).select("method", "feature", "corr", "rank")
