"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A document is a weighted set of shingles of five words.  A shingle weighs its
count times the mean inverse document frequency of its words; frequencies come
from all documents, in a hashed table of fixed size.  Improved consistent weighted
sampling draws shingles so that two documents agree in a draw with probability
equal to their weighted Jaccard similarity.  Draws are joined to bands, and
documents that agree in a band are candidates.  The draws also estimate each
candidate pair's similarity: pairs that disagree in far more draws than chance
allows are dropped, and the similarity of all others is computed exactly.

In a bucket of more than ``SMALL_BUCKET`` texts each is first compared with the
one that shares the fullest buckets, which is most like the others.  This joins most
copies of one text in time that grows with the bucket only.  After that every text
is compared with all of its bucket that are not yet in its group, in blocks that
tasks share; a block's similarities are one matrix product.

Documents with the same words in the same order are one text and are compared
once.  Defined results: case and punctuation are ignored; null and wordless texts
are duplicates of nothing; a text under five words is a single shingle; repeated
rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components, spanning_forest
from riskloom.llm.tables import WordHashes, materialize, mix64, shingle_hashes
from riskloom.session import ship_package

SHINGLE = 5
BANDS = 14
ROWS = 4
DF_BITS = 16
DRAW_BITS = 16
GROUP = 64
#: Bits kept of every draw for the estimate.
PLANES = 4
SMALL_BUCKET = 8
#: Texts and words in a block of a larger bucket, and shingles in one matrix product.
BLOCK_TEXTS = 256
BLOCK_WORDS = 1 << 20
BLOCK_SHINGLES = 4096


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes, total, n = WordHashes(), np.zeros(1 << DF_BITS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            total[np.unique((hashes.of(text) >> np.uint64(64 - DF_BITS)).astype(np.int64))] += 1
        n += len(batch)
    found = np.flatnonzero(total)
    yield pd.DataFrame({"bucket": np.append(found, -1), "n": np.append(total[found], n)})


def word_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by word bucket."""
    rows = docs.select("text").mapInPandas(_count_words, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(rows["bucket"], rows["n"]))
    total, seen = counts.pop(-1, 0), np.zeros(1 << DF_BITS)
    seen[list(counts)] = list(counts.values())
    return np.log((1 + total) / (1 + seen)) + 1


def weighted_shingles(words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, in order of their hashes, and their TF-IDF weights."""
    shingles = shingle_hashes(words, SHINGLE)
    width = min(SHINGLE, len(words))
    sums = np.concatenate([[0.0], np.cumsum(idf[(words >> np.uint64(64 - DF_BITS)).astype(np.int64)])])
    weights = (sums[width:] - sums[:len(sums) - width]) / max(width, 1)
    distinct, first, counts = np.unique(shingles, return_index=True, return_counts=True)
    return distinct, counts * np.round(weights[first], 6)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def shared_weights(sets: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """What each of the sets numbered ``x`` shares with each of those numbered ``y``: the sum of the smaller weights.

    A shingle has a column for each weight it occurs with, worth the step from the next smaller one.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s, _ in sets])
    shingles, weights = np.concatenate([s for s, _ in sets]), np.concatenate([w for _, w in sets])
    order = np.lexsort((weights, shingles))
    owner, shingles, weights = owner[order], shingles[order], weights[order]
    new = np.append(True, shingles[1:] != shingles[:-1])
    higher = new | np.append(True, weights[1:] != weights[:-1])
    column = np.cumsum(higher) - 1
    worth = weights[higher] - np.where(new[higher], 0, np.append(0, weights[higher][:-1]))
    first = column[new][np.cumsum(new) - 1]
    n = column - first + 1
    column = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    owner = np.repeat(owner, n)
    sides = []
    for chosen in (x, y):
        place = np.full(len(sets), -1)
        place[chosen] = np.arange(len(chosen))
        sides.append((place[owner][place[owner] >= 0], column[place[owner] >= 0]))
    both = np.intersect1d(sides[0][1], sides[1][1])
    total = np.zeros((len(x), len(y)))
    for low in range(0, len(both), BLOCK_SHINGLES):
        part = both[low:low + BLOCK_SHINGLES]
        held = []
        for (row, col), chosen in zip(sides, (x, y)):
            at = np.minimum(np.searchsorted(part, col), len(part) - 1)
            same = part[at] == col
            held.append(np.zeros((len(chosen), len(part))))
            held[-1][row[same], at[same]] = 1
        total += (held[0] * worth[part]) @ held[1].T
    return total


class Sampler:
    """Consistent weighted samples; chance is looked up in tables by a hash of shingle and draw."""

    def __init__(self) -> None:
        rng, size = np.random.default_rng(29), 1 << DRAW_BITS
        self.rate = rng.gamma(2, 1, size).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, size)).astype(np.float32)
        self.shift = rng.random(size).astype(np.float32)
        self.keys = rng.integers(1, 1 << 62, BANDS * ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def bands(self, sets: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Per non-empty weighted set a row of band hashes, and a row of numbers whose bit ``d`` holds one bit of draw ``d``."""
        lengths = np.array([len(s) for s, _ in sets])
        begins = np.cumsum(lengths) - lengths
        shingles, logs = np.concatenate([s for s, _ in sets]), np.log(np.concatenate([w for _, w in sets])).astype(np.float32)
        out, planes = np.zeros((len(sets), BANDS), np.uint64), np.zeros((len(sets), PLANES), np.uint64)
        for draw, key in enumerate(self.keys):
            at = ((shingles * key) >> np.uint64(64 - DRAW_BITS)).astype(np.int64)
            rate, shift = self.rate[at], self.shift[at]
            step = np.floor(logs / rate + shift)
            value = self.log_c[at] - rate * (step - shift + 1)
            least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, begins), lengths))
            least = least[np.searchsorted(least, begins)]
            drawn = mix64(shingles[least] + step[least].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            out[:, draw // ROWS] = mix64(out[:, draw // ROWS] * np.uint64(31) + drawn + np.uint64(draw))
            planes |= (drawn[:, None] >> np.arange(PLANES, dtype=np.uint64) & np.uint64(1)) << np.uint64(draw)
        return out.view(np.int64), planes.view(np.int64)


def most_apart(similarity: float) -> float:
    """Five standard deviations more draws than texts of that similarity disagree in."""
    draws, differ = BANDS * ROWS, (1 - similarity) * (1 - 0.5 ** PLANES)
    return draws * differ + 5 * (draws * differ * (1 - differ)) ** 0.5


def may_reach(a: F.Column, b: F.Column, similarity: float) -> F.Column:
    """Whether the draws of two texts leave it open that they reach the similarity."""
    different = reduce(lambda x, y: x.bitwiseOR(y), [a[i].bitwiseXOR(b[i]) for i in range(PLANES)])
    return F.bit_count(different) <= most_apart(similarity)


def _row_id(docs: DataFrame) -> F.Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def group_documents(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``row, doc_id, class_id, kept`` for every row of ``docs`` (``doc_id, text``).

    ``row`` is the hash of id and text, ``class_id`` the smallest document id
    in the group and ``kept`` marks one row id per group.
    """
    ship_package(spark)
    idf = spark.sparkContext.broadcast(word_weights(docs))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, sampler = WordHashes(), Sampler()
        for batch in batches:
            for low in range(0, len(batch), GROUP):
                part = batch.iloc[low:low + GROUP]
                words = [hashes.of(t) for t in part["text"]]
                full = [i for i, w in enumerate(words) if len(w)]
                bands, planes = [None] * len(part), [None] * len(part)
                if full:
                    for i, b, p in zip(full, *sampler.bands([weighted_shingles(words[i], idf.value) for i in full])):
                        bands[i], planes[i] = b, p
                key = [xxhash.xxh3_64_intdigest(w.tobytes()) - (1 << 63) if len(w) else None for w in words]
                yield pd.DataFrame({"row": part["row"], "doc_id": part["doc_id"], "key": pd.array(key, "Int64"), "bands": bands, "planes": planes, "size": [len(w) for w in words]})

    rows = materialize(docs.select(_row_id(docs).alias("row"), "doc_id", "text")
                       .mapInPandas(sketch, "row long, doc_id long, key long, bands array<long>, planes array<long>, size long"), "sketches")
    texts = rows.where("key is not null").groupBy("key").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.min("bands").alias("bands"), F.min("planes").alias("planes"), F.min("size").alias("size"))
    texts = materialize(texts.select("key", "first.*", "bands", "planes", "size"), "distinct-texts")
    members = texts.select("key", "planes", "size", F.posexplode("bands").alias("band", "value")).select("key", "planes", "size", F.xxhash64("band", "value").alias("bucket"))
    members = materialize(members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"), "buckets")
    few, crowded = members.where(F.col("n") <= SMALL_BUCKET), members.where(F.col("n") > SMALL_BUCKET)
    text = F.struct("key", "planes")
    pairs = few.select("bucket", text.alias("x")).join(few.select("bucket", text.alias("y")), "bucket").where("x.key < y.key").select("x", "y")
    fullest = crowded.join(crowded.groupBy("key").agg(F.sum("n").alias("near")), "key").groupBy("bucket").agg(F.max(F.struct("near", "key", "planes")).alias("y"))
    pairs = pairs.union(crowded.join(fullest, "bucket").select(text, F.struct("y.key", "y.planes")).where("key != y.key"))
    pairs = pairs.where(may_reach(F.col("x.planes"), F.col("y.planes"), similarity))
    pairs = materialize(pairs.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct(), "candidates")
    links = materialize(_similar(docs, texts, pairs, idf, similarity), "similar")
    groups = connected_components(links)
    more = materialize(_similar_in_blocks(docs, texts, crowded, groups, idf, similarity), "similar-in-blocks")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    named = texts.select("key", "doc_id", "row")
    named = named.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    first = named.groupBy("component").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    classes = named.join(first, "component").select("key", F.col("first.doc_id").alias("class_id"), F.col("first.row").alias("kept_row"))
    return (rows.select("row", "doc_id", "key").join(classes, "key", "left")
            .select("row", "doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    (F.col("key").isNull() | (F.col("row") == F.col("kept_row"))).alias("kept")))


def _bodies(docs: DataFrame, texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``key, text`` for every key."""
    needed = keys.distinct().join(texts.select("key", "row"), "key")
    return materialize(docs.select(_row_id(docs).alias("row"), "text").join(needed, "row").select("key", "text").dropDuplicates(["key"]), "candidate-texts")


def _similar(docs: DataFrame, texts: DataFrame, pairs: DataFrame, idf, similarity: float) -> DataFrame:
    """The candidate pairs whose texts reach the similarity."""
    bodies = _bodies(docs, texts, pairs.select(F.col("a").alias("key")).union(pairs.select("b")))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, held = WordHashes(), {}

        def of(key: int, text: str):
            if key not in held:
                if len(held) >= GROUP:
                    held.clear()
                held[key] = weighted_shingles(hashes.of(text), idf.value)
            return held[key]

        for batch in batches:
            same = [weighted_jaccard(of(a, x), of(b, y)) >= similarity for a, b, x, y in zip(batch["a"], batch["b"], batch["x"], batch["y"])]
            yield batch.loc[same, ["a", "b"]]

    return (pairs.join(bodies.select(F.col("key").alias("b"), F.col("text").alias("y")), "b").join(
        bodies.select(F.col("key").alias("a"), F.col("text").alias("x")), "a").select("a", "b", "x", "y").mapInPandas(verify, "a long, b long"))


def _similar_in_blocks(docs: DataFrame, texts: DataFrame, members: DataFrame, groups: DataFrame, idf, similarity: float) -> DataFrame:
    """Links between texts that share a bucket but no group and reach the similarity; as few as connect the same texts.

    The largest group of a bucket is only compared with the rest of it, the rest also with itself.
    """
    members = members.select("bucket", "key", "planes", "size").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("group", F.coalesce("component", "key"))
    sizes = members.groupBy("bucket", "group").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sizes = sizes.groupBy("bucket").agg(F.max(F.struct("n", "words", "group")).alias("main"), F.sum("n").alias("n"), F.sum("words").alias("words")).where("n > main.n")
    blocks = lambda n, words: F.ceil(F.greatest(n / BLOCK_TEXTS, words / BLOCK_WORDS))
    sizes = sizes.select("bucket", "main.group", blocks(F.col("n") - F.col("main.n"), F.col("words") - F.col("main.words")).alias("rest"),
                         blocks(F.col("main.n"), F.col("main.words")).alias("others")).withColumnRenamed("group", "main")
    in_rest = F.col("group") != F.col("main")
    dealt = members.join(sizes, "bucket").withColumn("block", F.when(in_rest, F.pmod("key", "rest")).otherwise(F.col("rest") + F.pmod("key", "others")))
    dealt = materialize(dealt.select("bucket", "key", "planes", "group", "block", F.when(in_rest, F.col("rest") + F.col("others")).otherwise(F.col("rest")).alias("partners")), "blocks")
    most = most_apart(similarity)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        key, group, block, hashes = rows["key"].to_numpy(), rows["group"].to_numpy(), rows["block"].to_numpy(), WordHashes()
        x, y = np.flatnonzero(block == rows["low"].iloc[0]), np.flatnonzero(block == rows["high"].iloc[0])
        planes = np.stack(rows["planes"].to_list()).view(np.uint64)
        different = np.zeros((len(x), len(y)), np.uint64)
        for plane in planes.T:
            different |= plane[x][:, None] ^ plane[y]
        may = (np.bitwise_count(different) <= most) & (group[x][:, None] != group[y])
        a = b = np.zeros(0, np.int64)
        if may.any():
            x, y, may = x[may.any(1)], y[may.any(0)], may[may.any(1)][:, may.any(0)]
            used = np.union1d(x, y)
            sets = [weighted_shingles(hashes.of(t), idf.value) for t in rows["text"].iloc[used]]
            sets = [(s, np.rint(w * 1e6)) for s, w in sets]  # whole numbers have the same sum in every order
            total = np.array([w.sum() for _, w in sets])
            x, y = np.searchsorted(used, x), np.searchsorted(used, y)
            shared = shared_weights(sets, x, y)
            i, j = np.nonzero(may & (shared / (total[x][:, None] + total[y] - shared) >= similarity))
            a, b = spanning_forest(used[x[i]], used[y[j]], len(rows))
        return pd.DataFrame({"a": key[a], "b": key[b]})

    cells = dealt.join(_bodies(docs, texts, dealt.select("key")), "key").withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("partners") - 1)))
    cells = cells.select("bucket", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), "block", "key", "group", "planes", "text")
    return cells.groupBy("bucket", "low", "high").applyInPandas(compare, "a long, b long")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row id of every group of near-duplicates; columns stay as they are."""
    gone = group_documents(spark, docs, similarity).where("not kept").select(F.col("row").alias("_gone")).distinct()
    return docs.join(gone, _row_id(docs) == gone["_gone"], "left_anti").dropDuplicates(["doc_id", "text"])


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``."""
    return group_documents(spark, spark.read.parquet(f"{tables}/documents.parquet")).select("doc_id", "class_id", "kept")
