"""Whiten embeddings: project them on the leading principal components, scaled to unit variance.

Vectors are first rounded to whole numbers of grid steps, so that their counts,
sums and products are exact and the result does not depend on how Spark splits
the table.  The covariance comes from one pass over the distinct vectors.  Its
eigenvectors are found in single precision and then corrected by the iteration
of Ogita and Aishima, which needs matrix products only, in double and finally
in extended precision.  Where eigenvalues lie too close to be told apart by it,
the small problem within their subspace is solved by itself.

Defined results: vectors that are null, empty or hold null or non-finite
entries are left out, and so are those of another length than the most frequent
one (the longer on a tie); repeated rows are returned each time and count once in
the fit; components without variance are not returned, so equal vectors and an
empty table give no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tables import materialize

STEPS_PER_UNIT = 256
COMPONENTS = 4
#: Corrections of the eigenvectors in each precision; two or three are enough unless eigenvalues are clustered.
MOST_CORRECTIONS = 12
#: An entry of more grid steps than this does not fit the exact sums.
MOST_STEPS = 2**61


def on_grid(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole grid steps, for every usable vector."""
    steps = F.transform("embedding", lambda c: c.cast("double") * STEPS_PER_UNIT)
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double") * STEPS_PER_UNIT) < MOST_STEPS, F.lit(False)))
    return embeddings.where("embedding is not null").where(usable).select("vec_id", F.transform(steps, lambda c: F.floor(c).cast("long")).alias("x"))


def _add_up(parts: DataFrame) -> DataFrame:
    """Sum the arrays ``sums`` of equal ``row``; each task holds only the totals of its own rows."""
    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch["row"], batch["sums"]):
                totals[row] = totals[row] + sums if row in totals else np.array(sums)
        if totals:
            yield pd.DataFrame({"row": list(totals), "sums": list(totals.values())})

    return parts.repartition("row").mapInPandas(total, "row int, sums array<double>")


def _sums(vectors: DataFrame) -> np.ndarray:
    """Exact sum of every entry.  High and low halves are added apart, so that no partial sum overflows."""
    def halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        high, low = 0, 0
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_numpy())
                high, low = high + (x >> 31).sum(axis=0), low + (x & (2**31 - 1)).sum(axis=0)
        if np.ndim(high):
            yield pd.DataFrame({"entry": range(len(high)), "high": high, "low": low})

    whole = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    parts = vectors.select("x").mapInPandas(halves, "entry int, high long, low long")
    rows = parts.groupBy("entry").agg(whole("high").alias("high"), whole("low").alias("low")).orderBy("entry").collect()
    return np.array([int(r.high) * 2**31 + int(r.low) for r in rows], dtype=object)


def _products(vectors: DataFrame, read) -> np.ndarray:
    """The sum of ``read(x).T @ read(x)`` over all vectors; ``read`` centres a batch."""
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            if len(batch):
                x = read(np.stack(batch["x"].to_numpy()))
                total = total + x.T @ x
        if np.ndim(total):
            yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    rows = _add_up(vectors.select("x").mapInPandas(multiply, "row int, sums array<double>")).collect()
    return np.array([r.sums for r in sorted(rows, key=lambda r: r.row)])


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, refined from single precision to better than double."""
    scale = np.trace(matrix) or 1
    a = matrix / scale
    x = np.linalg.eigh(a.astype(np.float32))[1]
    for precision in (np.float64, np.longdouble):
        x, a_p, enough = x.astype(precision), a.astype(precision), len(x) * np.finfo(precision).eps
        for _ in range(MOST_CORRECTIONS):
            r, s = np.eye(len(x), dtype=precision) - x.T @ x, x.T @ a_p @ x
            values = np.diag(s) / (1 - np.diag(r))
            if max(np.abs(r).max(), np.abs(s - np.diag(np.diag(s))).max()) < enough:
                break
            x = _corrected(a_p, x, r, s, values)
    # The last correction may have turned vectors within a cluster.
    values = np.diag(x.T @ a_p @ x) / np.diag(x.T @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def _corrected(a: np.ndarray, x: np.ndarray, r: np.ndarray, s: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``x`` one step nearer to eigenvectors of ``a``: the error is squared, also within clusters once they are solved.

    ``r`` is what ``x.T @ x`` lacks to the identity and ``s`` is ``x.T @ a @ x``.
    """
    norm = lambda m: float(np.sqrt((m.astype(np.float64) ** 2).sum()))
    unclear = 2 * (norm(s - np.diag(values)) + norm(a) * norm(r))
    gaps = values[None, :] - values[:, None]
    clear = np.abs(gaps) > unclear
    x = x + x @ np.where(clear, (s + values[None, :] * r) / np.where(clear, gaps, 1), r / 2)
    order = np.argsort(-values, kind="stable")
    for cluster in np.split(order, np.flatnonzero(-np.diff(values[order]) > unclear) + 1):
        if len(cluster) > 1:
            x[:, cluster] = x[:, cluster] @ _within(a, x[:, cluster], values[cluster].mean())
    return x


def _within(a: np.ndarray, x: np.ndarray, middle: float) -> np.ndarray:
    """Rotation of the columns of ``x`` to the eigenvectors of ``a`` in the space they span.

    The middle of the clustered eigenvalues is taken away before multiplying and
    the rest scaled up, so that double precision resolves their differences.
    """
    small = x.T @ (a @ x - middle * x)
    size = np.abs(small).max() or 1
    rotation = np.linalg.eigh((small / size).astype(np.float64))[1].astype(a.dtype)
    return rotation @ (3 * np.eye(len(small), dtype=a.dtype) - rotation.T @ rotation) / 2


def _squares(x: np.ndarray) -> np.ndarray:
    """Sum of squares of each row of whole numbers, exact; null where it exceeds 64 bits."""
    rough = (x.astype(np.float64) ** 2).sum(axis=1)
    exact = np.array([None] * len(x), dtype=object)
    fits = rough < 2.0**62
    exact[fits] = (x[fits].astype(np.int64) ** 2).sum(axis=1)
    for i in np.flatnonzero(~fits & (rough < 2.0**64)):
        total = sum(int(v) ** 2 for v in x[i])
        exact[i] = total if total < 2**63 else None
    return exact


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``embeddings`` needs ``vec_id`` and ``embedding``.  The fit uses each
    distinct vector once, ``n`` in all.  ``whitened`` is the vector's distance
    from their mean along the component, in standard deviations; ``deviation``
    the squared distance from the mean times ``n``, null if it exceeds 64 bits;
    ``explained`` the component's share of the variance.  ``identity_error`` is
    measured on the fitted vectors: the largest entry by which the covariance of
    their whitened values differs from the identity.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    spark, gridded = embeddings.sparkSession, on_grid(embeddings)
    distinct = materialize(gridded.select("x").distinct(), "vectors")
    width = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return spark.createDataFrame([], schema)
    n, fitted = width["count"], distinct.where(F.size("x") == width["width"])
    sums = _sums(fitted)
    centre = (2 * sums + n) // (2 * n)
    rest = (sums - n * centre).astype(np.longdouble) / n
    centre = centre.astype(np.int64)
    # Products of whole numbers are exact; what the rounded centre leaves over is at most half a step.
    covariance = _products(fitted, lambda x: (x - centre).astype(np.float64)).astype(np.longdouble) / n - np.outer(rest, rest)
    values, vectors = eigenvectors(covariance)
    total = float(np.trace(covariance))
    kept = [i for i in range(min(components, len(values))) if values[i] > total * 1e-15]
    if not kept:
        return spark.createDataFrame([], schema)
    along = (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float64)
    offset = rest.astype(np.float64)
    whitened = lambda x: ((x - centre) - offset) @ along
    error = float(np.abs(_products(fitted, whitened) / n - np.eye(len(kept))).max())
    explained = [float(values[i]) / total for i in kept]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"].to_numpy())
            fits = float(np.abs(x).max()) * n < 2.0**60 and max(map(abs, sums)) < 2**60
            deviation = _squares(x * n - sums.astype(np.int64) if fits else x.astype(object) * n - sums)
            k = len(kept)
            yield pd.DataFrame({
                "vec_id": np.repeat(batch["vec_id"].to_numpy(), k), "component": np.tile(np.arange(1, k + 1), len(x)), "n": n,
                "deviation": pd.array(np.repeat(deviation, k), dtype="Int64"), "whitened": whitened(x).ravel(),
                "explained": np.tile(explained, len(x)), "identity_error": error})

    return gridded.where(F.size("x") == width["width"]).mapInPandas(project, schema)


def whitened_embeddings(spark, sf_dir: str) -> DataFrame:
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
