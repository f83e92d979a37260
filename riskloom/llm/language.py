"""Language identification from character n-grams.

Features are hashed runs of one to four characters, weighted by TF-IDF; the
document frequencies cover every text that may be learned from.  A sparse
multinomial logistic regression is trained by follow-the-regularised-leader
with elastic-net penalties on a bounded sample: at most about
``rows_per_language`` texts of each language.  One part of the sample is held
back to fit a temperature that calibrates the probabilities.

Defined results: a text that is null or has no letter gets ``und`` and score 0,
and so does every text when nothing is labelled; digits and punctuation are
ignored; texts are read whole; repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import uniform
from riskloom.session import ship_package

UNKNOWN = "und"
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
ORDERS = 4
LETTERS = re.compile(r"[^\W\d_]+")
PIECE = 100_000


def ngram_counts(text: str | None) -> np.ndarray:
    """How often each n-gram bucket occurs in the whole text."""
    letters = " ".join(LETTERS.findall(text.lower())) if text else ""
    if not any(map(str.isalpha, letters)):  # signs such as ½ or Ⅷ alone are no words
        return np.zeros(BUCKETS, np.int64)
    counts = 0
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), "<u4")
    for start in range(0, len(codes), PIECE):  # pieces overlap by what a run needs, so none is lost or counted twice
        piece = codes[start:start + PIECE + ORDERS - 1].astype(np.uint64)
        hashed, found = np.zeros(len(piece), np.uint64), []
        for order in range(1, ORDERS + 1):
            hashed = hashed[:len(piece) - order + 1] * np.uint64(0x9E3779B97F4A7C15) + piece[order - 1:] + np.uint64(order)
            found.append((hashed[:PIECE] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKET_BITS))
        counts = counts + np.bincount(np.concatenate(found).astype(np.int64), minlength=BUCKETS)
    return counts


def _count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, n = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            total += ngram_counts(text) > 0
        n += len(batch)
    found = np.flatnonzero(total)
    yield pd.DataFrame({"bucket": np.append(found, -1), "n": np.append(total[found], n)})


def features(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = ngram_counts(text)
    buckets = np.flatnonzero(counts > 0)
    values = np.log1p(counts[buckets]) * idf[buckets]
    norm = np.sqrt(values @ values)
    return buckets, values / norm if norm else values


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        buckets, values = features(text, self.idf)
        if not len(buckets) or not self.languages:
            return UNKNOWN, 0.0
        p = softmax(self.weights[:, buckets] @ values / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, epochs: int = 3, alpha: float = 1.0, beta: float = 1.0,
               l1: float = 0.05, l2: float = 1e-3) -> np.ndarray:
    """Weights (classes x buckets) of rows ``(class, buckets, values)``."""
    z, n = np.zeros((classes, BUCKETS)), np.zeros((classes, BUCKETS))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for label, at, x in rows:
            za, na = z[:, at], n[:, at]
            w = weights(za, na)
            error = softmax(w @ x)
            error[label] -= 1
            g = error[:, None] * x
            z[:, at] = za + g - (np.sqrt(na + g * g) - np.sqrt(na)) / alpha * w
            n[:, at] = na + g * g
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on held-back rows."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.02, 20, 121)
    return float(min(grid, key=lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()))


def fit_languages(spark: SparkSession, labelled: DataFrame, rows_per_language: int = 1000, seed: int = 11) -> LanguageModel:
    """Learn from ``labelled`` (``text, lang``, and ``doc_id`` to draw the sample by); rows without a language are ignored.

    The sample is trained in one task, whose size the bound keeps constant.
    """
    ship_package(spark)
    labelled = labelled.where("lang is not null")
    counted = labelled.select("text").mapInPandas(_count_documents, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    seen, total = np.zeros(BUCKETS), 1
    if len(counted):
        by_bucket = counted.set_index("bucket")["n"]
        total = by_bucket.pop(-1)
        seen[by_bucket.index] = by_bucket
    idf = np.log((1 + total) / (1 + seen)) + 0.1
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], idf, np.zeros((0, BUCKETS)), 1.0)

    chance, quota = uniform("doc_id", F.lit(seed)), F.create_map(*[F.lit(x) for k in languages for x in (k, rows_per_language / sizes[k])])
    idf_sent = spark.sparkContext.broadcast(idf)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(c, languages.index(lang), *features(text, idf_sent.value))
                for batch in batches for c, lang, text in zip(batch["chance"], batch["lang"], batch["text"])]
        rows = [r[1:] for r in sorted(rows, key=lambda r: r[:2])]
        held = rows[::5] if len(rows) >= 50 else []
        w = train_ftrl([r for i, r in enumerate(rows) if i % 5 or not held], len(languages))
        scores = np.array([w[:, at] @ x for _, at, x in held]).reshape(len(held), len(languages))
        t = fit_temperature(scores, np.array([r[0] for r in held], int))
        yield pd.DataFrame({"language": range(len(languages)), "weights": list(w.astype(np.float32)), "temperature": t})

    sample = labelled.select("lang", "text", chance.alias("chance")).where(F.col("chance") < F.element_at(quota, F.col("lang")))
    model = sample.repartition(1).mapInPandas(train, "language int, weights array<float>, temperature double").toPandas()
    model = model.sort_values("language")
    return LanguageModel(languages, idf, np.stack(model["weights"]), float(model["temperature"].iloc[0]))


def predict_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column ``struct<lang_pred, score>`` for the text column of ``docs``."""
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predicted(docs[text])


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept for evaluation, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_languages(spark, docs.where(~held_out(4, 2)).select("doc_id", "text", "lang"))
    return docs.select("doc_id", held_out(4, 2).alias("held_out"), predict_languages(spark, docs, model).alias("p")).select("doc_id", "held_out", "p.*")
