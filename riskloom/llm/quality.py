"""Text quality by the perplexity of a character n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model of runs of up to five
characters.  Spark counts the runs of all trusted texts, derives continuation
counts, discounts and back-off weights by grouping, and joins each order to the
next shorter one.  The finished table is cut into shards by the two characters before
the predicted one, which a run, its shorter forms and its contexts have in
common; runs too short to have them are few and part of every shard.  One shard
after the other scores all documents, and the shares are summed, so neither a
task holds more than one shard, and the Spark driver less.

Per language, a document is kept if its perplexity is at most a high quantile of
trusted texts that the model did not learn from.  Defined results: empty and null
texts have null perplexity and are not kept; a language without trusted texts
uses the quantile of all of them; without any trusted text everything readable is
kept; repeated rows are scored alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import materialize, mix64
from riskloom.session import ship_package

ORDER = 5
#: Runs that a task holds at once, and runs that pass through the Spark driver at once.
SHARD_GRAMS = 4_000_000
PART_GRAMS = 400_000
#: Up to this many trusted ids are sent to all tasks, so that texts stay where they are read; more are joined by shuffling the texts.
SENT_IDS = 10_000_000
#: Characters that are counted or scored at once.
PIECE = 1 << 17
START = "\x02"


def _prepared(text: str) -> str:
    return START * (ORDER - 1) + " ".join(text.split())


def gram_hashes(characters: Sequence[np.ndarray]) -> np.ndarray:
    """Hashes of runs of characters, given as one array for each position in a run."""
    total = np.full(len(characters[0]), len(characters), np.uint64)
    for codes in characters:
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes
    return mix64(total)


class Characters:
    """The characters of several texts in one row, of which ``pieces`` gives the places that have a full run before them."""

    def __init__(self, texts: list[str]):
        texts = [_prepared(t) for t in texts]
        lengths = np.array([len(t) for t in texts])
        self.joined, self.text = "".join(texts), np.repeat(np.arange(len(texts)), lengths)
        self.codes, self.begins = _codes(self.joined), np.cumsum(lengths) - lengths

    def pieces(self) -> Iterator[np.ndarray]:
        for low in range(0, len(self.codes), PIECE):
            last = np.arange(low, min(low + PIECE, len(self.codes)))
            yield last[last - self.begins[self.text[last]] >= ORDER - 1]

    def runs(self, last: np.ndarray, order: int) -> list[np.ndarray]:
        return [self.codes[last - i] for i in range(order - 1, -1, -1)]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for group in _groups(batch["text"]):
            characters = Characters([batch["text"].iloc[i] for i in group])
            for last in characters.pieces():
                number, distinct = pd.factorize(gram_hashes(characters.runs(last, ORDER)))  # numbered as they appear
                first = last[np.flatnonzero(np.diff(np.maximum.accumulate(number), prepend=-1))]
                for end, n in zip((first + 1).tolist(), np.bincount(number, minlength=len(distinct)).tolist()):
                    counts[characters.joined[end - ORDER:end]] += n
        yield pd.DataFrame({"gram": list(counts), "n": list(counts.values())})


def _hash_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        grams = batch["gram"].to_numpy(object)
        lengths, keys = np.fromiter(map(len, grams), int, len(grams)), np.zeros(len(grams), np.uint64)
        for length in np.unique(lengths):
            at = lengths == length
            keys[at] = gram_hashes(_codes("".join(grams[at])).reshape(-1, length).T)
        yield pd.DataFrame({"key": keys.view(np.int64), "value": batch["value"]})


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def train_model(trusted: DataFrame) -> DataFrame:
    """``gram, log_p, log_backoff``: the probability of a run's last character, and what is left for characters unseen after the run."""
    grams = materialize(trusted.where("length(text) > 0").select("text").mapInPandas(_count, "gram string, n long")
                        .groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    counts = {ORDER: grams}
    for order in range(ORDER - 1, 0, -1):  # in how many different characters' company a shorter run occurs
        longer = counts[order + 1]
        counts[order] = materialize(longer.groupBy(F.substr("gram", F.lit(2)).alias("gram")).agg(F.count("*").alias("n")), "grams")
    letters = counts[1].count()
    lower, out = None, None
    for order in range(1, ORDER + 1):
        own = counts[order]
        seen = {r["n"]: r["count"] for r in own.where("n <= 4").groupBy("n").count().collect()}
        n1, n2, n3, n4 = (seen.get(i, 0) or 1 for i in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        d = [min(max(x, 0.05), i - 0.05) for i, x in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]
        discount = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        context = F.substr("gram", F.lit(1), F.lit(order - 1)).alias("context")
        contexts = own.groupBy(context).agg(F.sum("n").alias("total"), F.sum(discount).alias("free")).select("context", "total", (F.col("free") / F.col("total")).alias("backoff"))
        rated = own.select("gram", "n", context, F.substr("gram", F.lit(2)).alias("rest")).join(contexts, "context")
        shorter = F.lit(1.0 / (letters + 1))
        if lower is not None:
            rated, shorter = rated.join(lower.select(F.col("gram").alias("rest"), F.col("p").alias("shorter")), "rest"), F.col("shorter")
        lower = materialize(rated.select("gram", ((F.col("n") - discount) / F.col("total") + F.col("backoff") * shorter).alias("p")), "gram-rates")
        part = lower.select("gram", F.log("p").alias("log_p"), F.lit(None).cast("double").alias("log_backoff")).union(
            contexts.select("context", F.lit(None).cast("double"), F.log("backoff")))
        out = part if out is None else out.union(part)
    return materialize(out.groupBy("gram").agg(F.max("log_p").alias("log_p"), F.max("log_backoff").alias("log_backoff")), "language-model")


def _shard_of(first, second, shards: int):
    """The shard of two character codes, alike for Spark columns and NumPy arrays."""
    return (first * 31 + second) * 40503 % 65521 % shards


class HashTable:
    """Values by 64-bit hash: rising keys, and where the keys of each range of hashes begin."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = len(keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        self.values = np.append(values, 0).astype(np.float32)
        self.first = np.append(0, np.cumsum(np.bincount((keys >> self.shift).astype(np.int64), minlength=1 << bits))[:-1]).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.first[keys >> self.shift]
        behind = np.flatnonzero(self.keys[at] < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < keys[behind]]
        return self.keys[at] == keys, self.values[at]


class Shard:
    """The runs whose predicted character follows one of the shard's pairs of characters."""

    def __init__(self, number: int, shards: int, grams: HashTable, contexts: HashTable):
        self.number, self.shards, self.grams, self.contexts = number, shards, grams, contexts

    def score(self, texts: list[str], unseen: float) -> np.ndarray:
        """For each text the summed log probability of the characters that belong to this shard."""
        characters, total = Characters(texts), np.zeros(len(texts))
        codes, text = characters.codes, characters.text
        for last in characters.pieces():
            if self.shards > 1:
                last = last[_shard_of(codes[last - 2].astype(np.int64), codes[last - 1].astype(np.int64), self.shards) == self.number]
            for order in range(ORDER, 0, -1):
                run = characters.runs(last, order)
                found, value = self.grams.find(gram_hashes(run))
                total += np.bincount(text[last[found]], value[found], len(texts))
                last = last[~found]
                if order > 1 and len(last):
                    known, backoff = self.contexts.find(gram_hashes([c[~found] for c in run[:-1]]))
                    total += np.bincount(text[last[known]], backoff[known], len(texts))
            total += np.bincount(text[last], minlength=len(texts)) * unseen
        return total


def _groups(texts: pd.Series) -> Iterator[list[int]]:
    """Places of readable texts, in groups of about ``PIECE`` characters."""
    group, size = [], 0
    for i, text in enumerate(texts):
        if text and text.strip():
            group.append(i)
            size += len(text)
        if size >= PIECE:
            yield group
            group, size = [], 0
    if group:
        yield group


def _sent_in_parts(grams: DataFrame, size: int) -> list[Broadcast]:
    """``gram, value`` as broadcast arrays of hashes and values, in rising order of the hashes.

    The parts pass through the Spark driver one after the other.
    """
    hashed = materialize(grams.mapInPandas(_hash_grams, "key long, value float"), "hashed-runs")
    parts = -(-size // PART_GRAMS)
    number = F.floor(F.shiftrightunsigned("key", 33) * parts / 2.0**31)
    sent = []
    for part in range(parts):
        rows = hashed.where(number == part).toPandas()
        keys = rows["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        sent.append(grams.sparkSession.sparkContext.broadcast((keys[order], rows["value"].to_numpy(np.float32)[order])))
    return sent


def _received(sent: list[Broadcast]) -> HashTable:
    return HashTable(*(np.concatenate(column) for column in zip(*(part.value for part in sent))))


def _scores(docs: DataFrame, shard: int, shards: int, grams: list[Broadcast], contexts: list[Broadcast], unseen: float) -> DataFrame:
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = None
        for texts in batches:
            model = model or Shard(shard, shards, _received(grams), _received(contexts))
            out = np.full(len(texts), np.nan)
            for group in _groups(texts):
                out[group] = model.score([texts.iloc[i] for i in group], unseen)
            yield pd.Series(out)

    own = docs.select("row", "doc_id", "lang", "trusted", F.length(F.trim(F.regexp_replace("text", r"\s+", " "))).alias("chars"), score("text").alias("log_p"))
    own = materialize(own, "log-probabilities")
    for part in grams + contexts:
        part.destroy()
    return own


def score_quality(spark: SparkSession, docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, shard_grams: int = SHARD_GRAMS) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, kept`` for every row of ``docs`` (``doc_id, text, lang``); ``trusted`` lists trusted ids."""
    ship_package(spark)
    trusted = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(True))
    if trusted.count() <= SENT_IDS:
        trusted = F.broadcast(trusted)
    marked = docs.select("doc_id", "text", "lang", F.xxhash64("doc_id", "text", "lang").alias("row")).join(trusted, "doc_id", "left")
    held = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train_model(marked.where(F.col("trusted") & ~held))
    size = model.count()
    if not size:
        return docs.select("doc_id", "lang", F.lit(None).cast("double").alias("perplexity"), F.lit(None).cast("double").alias("threshold"),
                           (F.length(F.trim("text")) > 0).alias("kept"))
    shards = -(-size // shard_grams)
    letters = model.where("length(gram) = 1 and log_p is not null").count()
    free = model.where("gram = ''").select("log_backoff").first()[0]
    code = lambda back: F.ascii(F.substring("gram", back, 1)).cast("long")
    parts = None
    for shard in range(shards):
        mine = lambda last: _shard_of(code(last - 1), code(last), shards) == shard
        grams = model.where("log_p is not null").where((F.length("gram") < 3) | mine(-2)).select("gram", F.col("log_p").alias("value"))
        contexts = model.where("log_backoff is not null and gram != ''").where((F.length("gram") < 2) | mine(-1)).select("gram", F.col("log_backoff").alias("value"))
        part = _scores(marked, shard, shards, _sent_in_parts(grams, size), _sent_in_parts(contexts, size), float(free - np.log(letters + 1)))
        parts = part if parts is None else parts.union(part)
    if shards > 1:  # a repeated row adds its share once per copy, so the mean over copies is taken by counting them
        parts = parts.groupBy("row", "doc_id", "lang", "trusted", "chars").agg((F.sum("log_p") / (F.count("*") / shards)).alias("log_p"), (F.count("*") / shards).cast("int").alias("copies"))
        parts = parts.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    scored = materialize(parts.select("doc_id", "lang", "trusted", F.exp(-F.col("log_p") / F.col("chars")).alias("perplexity")), "perplexity")
    measured = scored.where(F.col("trusted") & held)
    overall = measured.agg(F.percentile_approx("perplexity", quantile, 10_000)).first()[0]
    limits = measured.groupBy("lang").agg(F.percentile_approx("perplexity", quantile, 10_000).alias("limit")).withColumnRenamed("lang", "_lang")
    limit = F.coalesce("limit", F.lit(overall if overall is not None else float("inf")))
    return (scored.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left").select("doc_id", "lang", "perplexity", limit.alias("threshold"))
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Perplexity of every row of ``documents`` under a model of those labelled as good."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_quality(spark, docs, spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1"))
