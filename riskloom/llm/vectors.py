"""Near-duplicate embeddings by product quantisation with exact verification.

Unit vectors are filed in coarse inverted lists (k-means) and their residuals
are coded per subspace.  Lists are cut into tiles of bounded size.  A tile meets
every tile whose list can hold a vector within the search radius of one of its
own: the distance to the plane between the two centroids must not exceed the
radius.  There the distance from each vector to each coded one is compared with the
radius; as each code's own error is stored, the triangle inequality rules a vector
out only if it is certainly too far.  What is left is compared by exact cosine.  So
the index is approximate where it saves work, and the links are exact.

Centroids and codewords are fitted on at most about ``sample_rows`` vectors; all
vectors are indexed.  Equal vectors are compared once and counted as often as
they occur.  Two tiles meet once and report link counts and a spanning forest, never
all their pairs.  A vector travels once per tile that its own tile meets, so tiles are
as large as a task can hold: what is shuffled is the input times the number of tiles
of one label.

Defined results: vectors link only within one non-null label; a vector that is
null, empty, zero or holds a null or non-finite number links with nothing, and
so do vectors of different lengths; a repeated row is another vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components, spanning_forest
from riskloom.llm.tables import materialize, uniform
from riskloom.session import ship_package

SUBSPACES = 8
CODEWORDS = 64
#: Size of the vectors in a tile; a list has about as many vectors of a label as a tile.
TILE_BYTES = 1 << 22
MOST_LISTS = 1024
#: Pairs of vectors whose distances a task holds at once.
BLOCK_PAIRS = 1 << 22


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres * centres).sum(1) - 2 * points @ centres.T).argmin(1)


def k_means(points: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    centres = np.unique(points, axis=0)
    centres = centres[np.random.default_rng(3).permutation(len(centres))[:k]].copy()
    for _ in range(steps):
        own = nearest(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


@dataclass
class VectorIndex:
    lists: np.ndarray
    parts: list[slice]
    words: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> VectorIndex:
        centres = k_means(sample, lists)
        rest, width = sample - centres[nearest(sample, centres)], sample.shape[1]
        cuts = np.linspace(0, width, min(SUBSPACES, width) + 1).astype(int)
        parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        return cls(centres, parts, [k_means(rest[:, p], CODEWORDS) for p in parts])

    def encode(self, units: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals and how far each decoded vector is from the true one."""
        rest = units - self.lists[own]
        codes = np.stack([nearest(rest[:, p], w) for p, w in zip(self.parts, self.words)], 1)
        decoded = np.concatenate([w[codes[:, i]] for i, w in enumerate(self.words)], 1)
        return codes, np.sqrt(((rest - decoded) ** 2).sum(1))

    def visits(self, units: np.ndarray, own: int, radius: float) -> np.ndarray:
        """Lists that can hold a vector within the radius of one of ``units``, which are all in the list ``own``."""
        away = (self.lists ** 2).sum(1) - 2 * units @ self.lists.T
        apart = np.sqrt(((self.lists - self.lists[own]) ** 2).sum(1))
        return np.flatnonzero((away - away[:, [own]]).min(0) <= 2 * apart * radius + 1e-9)

    def decode(self, at: int, codes: np.ndarray) -> np.ndarray:
        return self.lists[at] + np.concatenate([w[codes[:, i]] for i, w in enumerate(self.words)], 1)


@dataclass
class Tile:
    """Vectors of one list with their codes, keys and numbers of copies."""

    units: np.ndarray
    keys: np.ndarray
    copies: np.ndarray

    @classmethod
    def read(cls, vectors: bytes, keys: bytes, copies: bytes, width: int) -> Tile:
        return cls(unit_rows(np.frombuffer(vectors, np.float32).reshape(-1, width)), np.frombuffer(keys, np.int64), np.frombuffer(copies, np.int64))


def tile_links(q: Tile, p: Tile, decoded: np.ndarray, errors: np.ndarray, radius: float, cosine: float, same: bool) -> pd.DataFrame:
    """Link counts of the vectors of two tiles (or of one with itself) and a spanning forest of their links.

    ``decoded`` and ``errors`` are the coded vectors of ``p`` and how far each is from the true one.
    """
    # |q - d| <= radius + error, written as a bound on the product q d; single precision is off by far less than the margin.
    least = ((1 + (decoded ** 2).sum(1) - (radius + errors + 1e-4) ** 2) / 2 - 1e-5).astype(np.float32)
    coded, asking = np.ascontiguousarray(decoded.T, np.float32), q.units.astype(np.float32)
    q_counts, p_counts = np.zeros(len(q.keys), np.int64), np.zeros(len(p.keys), np.int64)
    shift = 0 if same else len(q.keys)
    nodes, forest = shift + len(p.keys), [(np.zeros(0, np.int64),) * 2]
    step = max(1, BLOCK_PAIRS // len(p.keys))
    for low in range(0, len(q.keys), step):
        near = asking[low:low + step] @ coded >= least
        rows, columns = low + np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        if not len(rows):
            continue
        i, j = np.nonzero((q.units[rows] @ p.units[columns].T >= cosine) & near[rows - low][:, columns])
        i, j = rows[i], columns[j]
        if same:
            i, j = i[i != j], j[i != j]
        q_counts += np.bincount(i, p.copies[j], len(q.keys)).astype(np.int64)
        if not same:
            p_counts += np.bincount(j, q.copies[i], len(p.keys)).astype(np.int64)
        forest.append(_forest(i, j + shift, nodes))
    a, b = _forest(*(np.concatenate(side) for side in zip(*forest)), nodes)
    keys = q.keys if same else np.append(q.keys, p.keys)
    counts = q_counts if same else np.append(q_counts, p_counts)
    linked = np.flatnonzero(counts)
    return pd.DataFrame({"a": np.append(keys[linked], keys[a]), "b": np.append(keys[linked], keys[b]), "n": np.append(counts[linked], np.zeros(len(a), np.int64))})


def _forest(a: np.ndarray, b: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    return spanning_forest(a, b, nodes) if len(a) else (a, b)


def unit_rows(vectors) -> np.ndarray:
    rows = np.stack(list(vectors)).astype(np.float64)
    return rows / np.sqrt((rows * rows).sum(1))[:, None]


def _links_of_width(spark: SparkSession, distinct: DataFrame, width: int, rows: int, cosine: float, sample_rows: int) -> DataFrame:
    """Links among ``distinct`` (``key, label, embedding, copies``) vectors of one length, as counts and forest links."""
    radius = float(np.sqrt(max(2 - 2 * cosine, 0)))
    picked = distinct.where(uniform("key", F.lit(7)) < sample_rows / max(rows, 1)).select("key", "embedding").toPandas().sort_values("key")
    if picked.empty:
        picked = distinct.select("key", "embedding").limit(1).toPandas()
    tile_rows = max(1, TILE_BYTES // (4 * width))
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    index = VectorIndex.fit(unit_rows(picked["embedding"]), min(MOST_LISTS, 1 + largest // tile_rows))
    sent = spark.sparkContext.broadcast(index)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                yield b.assign(list=nearest(unit_rows(b["embedding"]), sent.value.lists))

    filed = materialize(distinct.mapInPandas(file, "key long, label int, embedding array<float>, copies long, list int"), "vector-lists")
    sizes = filed.groupBy("label", "list").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    tiled = (filed.join(F.broadcast(sizes), ["label", "list"])
             .withColumn("tile", F.pmod(F.xxhash64("key", F.lit(1)), F.col("tiles")).cast("int")))

    def pack(b: pd.DataFrame) -> pd.DataFrame:
        vectors, at = np.stack(list(b["embedding"])).astype(np.float32), int(b["list"].iloc[0])
        units = unit_rows(vectors)
        codes, errors = sent.value.encode(units, np.full(len(b), at))
        return pd.DataFrame([(b["label"].iloc[0], at, b["tile"].iloc[0], sent.value.visits(units, at, radius), vectors.tobytes(), b["key"].to_numpy(np.int64).tobytes(),
                              b["copies"].to_numpy(np.int64).tobytes(), codes.astype(np.uint8).tobytes(), errors.tobytes())],
                            columns=["label", "list", "tile", "visits", "vectors", "keys", "copies", "codes", "errors"])

    tiles = materialize(tiled.groupBy("label", "list", "tile").applyInPandas(
        pack, "label int, list int, tile int, visits array<int>, vectors binary, keys binary, copies binary, codes binary, errors binary"), "vector-tiles")
    places = tiles.select("label", "list", "tile")
    asked = tiles.select("label", F.col("list").alias("q_list"), F.col("tile").alias("q_tile"), F.explode("visits").alias("list")).join(F.broadcast(places), ["label", "list"])
    # Of two tiles one asks the other, each about as often as it is asked.
    own, other = F.struct("q_list", "q_tile"), F.struct(F.col("list").alias("q_list"), F.col("tile").alias("q_tile"))
    even = (F.col("q_list") + F.col("q_tile") + F.col("list") + F.col("tile")) % 2 == 0
    asked = asked.where((own == other) | ((own < other) == even))
    asking = tiles.select("label", F.col("list").alias("q_list"), F.col("tile").alias("q_tile"), *[F.col(c).alias(f"q_{c}") for c in ("vectors", "keys", "copies")])
    asking = asking.join(F.broadcast(asked), ["label", "q_list", "q_tile"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                q, p = Tile.read(r.q_vectors, r.q_keys, r.q_copies, width), Tile.read(r.vectors, r.keys, r.copies, width)
                decoded = sent.value.decode(r.list, np.frombuffer(r.codes, np.uint8).reshape(len(p.keys), -1))
                yield tile_links(q, p, decoded, np.frombuffer(r.errors), radius, cosine, (r.q_list, r.q_tile) == (r.list, r.tile))

    return asking.join(tiles.drop("visits"), ["label", "list", "tile"]).mapInPandas(compare, "a long, b long, n long")


def link_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = 0.98, sample_rows: int = 8192) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors`` (``vec_id, embedding, label``)."""
    ship_package(spark)
    sound = (F.col("label").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", F.when(sound, F.xxhash64("label", "embedding")).alias("key"), "label", F.col("embedding").cast("array<float>").alias("embedding"))
    distinct = materialize(rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").cast("int").alias("label"), F.first("embedding").alias("embedding")), "distinct-vectors")
    widths = distinct.groupBy(F.size("embedding").alias("width")).count().collect()
    found = None
    for width, count in widths:
        own = distinct.where(F.size("embedding") == width).select("key", "label", "embedding", "copies")
        part = _links_of_width(spark, own, width, count, cosine, sample_rows)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = materialize(found, "vector-links")
    counts = found.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "key")
    grouped = distinct.select("key", "vec_id", "copies").join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    first = grouped.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    classes = (grouped.join(first, "component").join(counts, "key", "left")
               .select("key", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return rows.select("vec_id", "key").join(classes, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of the ``embeddings`` table; the first vector of each group is kept."""
    linked = link_vectors(spark, spark.read.parquet(f"{tables}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
