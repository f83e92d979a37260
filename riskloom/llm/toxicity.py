"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its lower-case words and their first four, five and six
letters (inflected insults share a stem), hashed to buckets.  Besides a weight
per term the model has a short vector per term; the product of two vectors is
the weight of the pair, so an insult next to the mention of a group can count
for more than both alone.  Linear weights follow the regularised leader, whose
L1 penalty leaves words without evidence at exactly zero; vectors are trained by
AdaGrad with weight decay.

The model learns from a bounded sample: at most about ``rows_per_class`` texts
of each label.  Defined results: null, empty and wordless texts get the score
that the bias alone gives; with no labels at all every score is 0; texts are
read whole; rows with a null label teach nothing; repeated labels teach as often
as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.language import held_out
from riskloom.llm.tables import WORD, WordHashes, uniform
from riskloom.session import ship_package

BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
FACTORS = 4
STEMS = (4, 5, 6)


def terms(hashes: WordHashes, text: str | None) -> np.ndarray:
    """The distinct buckets of a text's words and word beginnings, in order."""
    found = set(WORD.findall(text.lower())) if text else set()
    found |= {f"{word[:n]}-" for word in found for n in STEMS if len(word) > n}
    return np.unique(np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """Weights and vectors of the terms that have evidence; all others count nothing."""
    bias: float
    buckets: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        at = np.searchsorted(self.buckets, found)
        at = at[(at < len(self.buckets)) & (self.buckets[np.minimum(at, len(self.buckets) - 1)] == found)] if len(self.buckets) else at[:0]
        v = self.vectors[at]
        total = v.sum(axis=0)
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + (total @ total - (v * v).sum()) / 2, -50, 50))))


def train_machine(rows: list[tuple[int, np.ndarray]], least_rows: int = 5, least_bias: float = 2.5, epochs: int = 5, alpha: float = 0.5,
                  l1: float = 6.0, rate: float = 0.05, decay: float = 2e-3) -> ToxicityModel:
    """Fit rows ``(label, terms)``.

    A term takes part if at least ``least_rows`` rows hold it and its share of
    label 1 differs from the overall share by ``least_bias`` standard errors.
    """
    every, at, counts = np.unique(np.concatenate([t for _, t in rows]), return_inverse=True, return_counts=True)
    ones = np.bincount(at, np.repeat([float(y) for y, _ in rows], [len(t) for _, t in rows]), len(every))
    share = np.mean([y for y, _ in rows])
    known = every[(counts >= least_rows) & (np.abs(ones - counts * share) >= least_bias * np.sqrt(counts * share * (1 - share)))]
    rows = [(y, np.searchsorted(known, t[np.isin(t, known, assume_unique=True)])) for y, t in rows]
    z, n = np.zeros(len(known)), np.zeros(len(known))
    v = np.random.default_rng(5).normal(0, 0.01, (len(known), FACTORS))
    vn, bias, bn = np.full((len(known), FACTORS), 1e-2), 0.0, 1.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / alpha)

    for _ in range(epochs):
        for y, at in rows:
            za, na, va = z[at], n[at], v[at]
            w, total = weights(za, na), va.sum(axis=0)
            p = 1 / (1 + np.exp(-np.clip(bias + w.sum() + (total @ total - (va * va).sum()) / 2, -50, 50)))
            g = p - y
            root = np.sqrt(na)
            z[at], n[at] = za + g - (np.sqrt(na + g * g) - root) / alpha * w, na + g * g
            gv = g * (total - va) + decay * va
            vn[at] += gv * gv
            v[at] = va - rate * gv / np.sqrt(vn[at])
            bn += g * g
            bias -= 0.5 * g / np.sqrt(bn)
    return ToxicityModel(bias, known, weights(z, n), v)


def fit_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, rows_per_class: int = 8000, seed: int = 23) -> ToxicityModel | None:
    """Learn from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``) in one task, whose size the bound keeps constant.

    The sample is drawn from the labels alone, so texts outside it are never moved.
    """
    ship_package(spark)
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    quota = F.create_map(*[F.lit(x) for k in sizes for x in (k, rows_per_class / sizes[k])])

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for b in batches:
            yield pd.DataFrame({"chance": b["chance"], "toxic": b["toxic"], "terms": [terms(hashes, t) for t in b["text"]]})

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [r for b in batches for r in zip(b["chance"], b["toxic"], b["terms"])]
        if not rows:
            return
        m = train_machine([(int(y), np.asarray(t)) for _, y, t in sorted(rows, key=lambda r: r[:2])])
        yield pd.DataFrame({"bucket": np.append(m.buckets, -1), "weight": np.append(m.weights, m.bias),
                            "vector": [*m.vectors, np.zeros(FACTORS)]})

    # At most about ``rows_per_class`` ids of each label.
    drawn = F.broadcast(labels.withColumn("chance", uniform("doc_id", F.lit(seed))).where(F.col("chance") < F.element_at(quota, F.col("toxic"))))
    sample = docs.join(drawn, "doc_id").select("chance", "toxic", "text").mapInPandas(found, "chance double, toxic int, terms array<int>")
    model = sample.repartition(1).mapInPandas(train, "bucket int, weight double, vector array<double>").toPandas().sort_values("bucket")
    if model.empty:
        return None
    return ToxicityModel(model["weight"].iloc[0], model["bucket"].to_numpy()[1:], model["weight"].to_numpy()[1:],
                         np.stack(model["vector"])[1:].reshape(-1, FACTORS))


def toxicity_score(spark: SparkSession, docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> Column:
    """The probability that a text is toxic."""
    ship_package(spark)
    if model is None:
        return F.lit(0.0)
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return pd.Series([sent.value.score(terms(hashes, t)) for t in texts], dtype=float)

    return score(docs[text])


def document_toxicity(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = fit_toxicity(spark, docs, labels.where(~held_out(3, 1)))
    scored = docs.select("doc_id", held_out(3, 1).alias("held_out"), toxicity_score(spark, docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
