"""Small helpers shared by the text operators: scratch tables, bounded driver tables and word hashes."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import scratch_path

WORD = re.compile(r"[^\W_]+")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint location and read it back.

    Later jobs start from the written files, so a lost executor costs at most
    the tasks that were running on it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def driver_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of rows the caller already holds on the Spark driver, marked for broadcast."""
    names = [part.split()[0] for part in schema.split(",")]
    data = pd.DataFrame(rows, columns=names) if rows else []
    return F.broadcast(spark.createDataFrame(data, schema))


def uniform(*columns) -> F.Column:
    """A number in (0, 1) that depends only on the values of ``columns``."""
    return (F.pmod(F.xxhash64(*columns), F.lit(1 << 40)).cast("double") + 0.5) / float(1 << 40)


class WordHashes(dict):
    """Maps words to 64-bit hashes; forgets its entries when it holds too many to keep in memory."""

    LIMIT = 500_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the lower-case words of a text, in order; punctuation only separates words."""
        found = WORD.findall(text.lower()) if text else []
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the splitmix64 finalizer)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` words; a shorter text is one shingle, an empty one has none."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(width):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    return mix64(total)
