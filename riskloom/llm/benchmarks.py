"""Find benchmark items inside documents, so that they can be kept out of training data.

A SimHash fingerprint of 64 bits is taken of document windows about as long as an
item.  Windows start every few words; each item is fingerprinted at every offset
that such a start can have inside it, so a verbatim passage always meets an
equal fingerprint.  Fingerprints are looked up by each of their eight bytes:
two that differ in at most seven bits agree in one byte, so no pair within that
radius is missed.  Candidates are settled by the share of the item's shingles
(five words, weighted by how few items contain them) that the passage holds.

An edited passage can have a distant fingerprint, so shingles are looked up as well.
Where a text holds enough of an item's shingles, passages are tried from each of
them on: the best passage of any text can be moved to start with one.

Items are compared in blocks of ``BLOCK_ITEMS``, each sent to all executors; any
number of items works.  Defined results: null and wordless texts and items match
nothing; items under five words must occur as a whole; equal items are all
reported; texts are read whole; case and punctuation are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import WordHashes, mix64, shingle_hashes
from riskloom.session import ship_package

SHINGLE = 5
RADIUS = 7
BLOCK_ITEMS = 20_000
CHUNK = 16_384
#: Leading bits of a shingle's hash by which most shingles of a text are ruled out.
SIEVE_BITS = 22
FOUND = "array<struct<item_id:long,similarity:double,at:long>>"


def stride(window: int) -> int:
    return max(1, window // 4)


def window_of(words: int) -> int:
    """The longest of the window lengths in use (each 30 % above the last) that fits an item at every offset."""
    best, size = min(words, SHINGLE), SHINGLE
    while size + stride(size) - 1 <= words:
        best, size = size, max(size + 1, size * 13 // 10)
    return best


def word_votes(words: np.ndarray) -> np.ndarray:
    """Running sums of each word's 64 votes, with a first row of zeros."""
    bits = np.unpackbits(mix64(words).view(np.uint8).reshape(-1, 8), axis=1)
    long = len(words) >= 1 << 15
    sums = np.zeros((len(words) + 1, 64), np.int32 if long else np.int16)
    sums[1:] = bits
    added = sums if long else sums.view(np.int64)  # four counters to a number; short texts cannot overflow one
    np.cumsum(added, axis=0, out=added)
    return 2 * sums - np.arange(len(sums), dtype=sums.dtype)[:, None]


def fingerprints(sums: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    return np.packbits(sums[starts + window] > sums[starts], axis=1).view(np.uint64).ravel()


class ItemIndex:
    """Fingerprints and shingles of one block of items."""

    def __init__(self, ids: Iterable[int], texts: Iterable[str | None], threshold: float):
        hashes, self.threshold = WordHashes(), threshold
        known = [(i, w) for i, w in ((i, hashes.of(t)) for i, t in zip(ids, texts)) if len(w)]
        self.ids, self.words = [i for i, _ in known], [len(w) for _, w in known]
        self.shingles = [np.unique(shingle_hashes(w, SHINGLE)) for _, w in known]
        every, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles]), return_counts=True)
        weights = np.log1p(len(known) / counts)
        self.weights = [weights[np.searchsorted(every, s)] for s in self.shingles]
        runs = [shingle_hashes(w, SHINGLE) if len(w) >= SHINGLE else w[:0] for _, w in known]
        places = np.concatenate([np.zeros(0, np.uint64), *runs])
        order = np.argsort(places, kind="stable")
        self.places = places[order], np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order], np.concatenate([np.zeros(0, int), *[np.arange(len(r)) for r in runs]])[order]
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[places >> np.uint64(64 - SIEVE_BITS)] = True
        by_window: dict[int, list] = {}
        for k, (_, w) in enumerate(known):
            window = window_of(len(w))
            offsets = np.arange(len(w) - window + 1)
            sums = word_votes(w)
            by_window.setdefault(window, []).append((fingerprints(sums, offsets, window), np.full(len(offsets), k), offsets))
        self.windows = {}
        for window, parts in by_window.items():
            prints, items, offsets = (np.concatenate(x) for x in zip(*parts))
            tables = []
            for byte in prints.view(np.uint8).reshape(-1, 8).T:
                order = np.argsort(byte, kind="stable")
                tables.append((order, np.searchsorted(byte[order], np.arange(257))))
            self.windows[window] = prints, items, offsets, tables

    def search(self, words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, float, int]]:
        """Matches (text number, item number, similarity, first word) in texts joined to one array of words."""
        found: dict = {}
        longest = max(self.windows, default=0)
        begins = np.concatenate([[0], ends[:-1]])
        for low in range(0, len(words), CHUNK):
            sums = word_votes(words[low:low + CHUNK + longest])
            here = slice(int(np.searchsorted(ends, low, "right")), int(np.searchsorted(begins, low + CHUNK)))
            for window, (prints, items, offsets, tables) in self.windows.items():
                step = stride(window)
                skipped = np.maximum(-((begins[here] - low) // step), 0)  # each text has its own strides, whatever stands beside it
                last = np.minimum(ends[here] - window, low + CHUNK - 1)
                n = np.maximum((last - begins[here]) // step + 1 - skipped, 0)
                if not n.any():
                    continue
                text = np.repeat(np.arange(here.start, here.stop), n)
                starts = np.repeat(begins[here] - low + step * (skipped - np.cumsum(n) + n), n) + step * np.arange(n.sum())
                own = fingerprints(sums, starts, window)
                close = []
                for byte, (order, first) in zip(own.view(np.uint8).reshape(-1, 8).T, tables):
                    n = first[byte.astype(int) + 1] - first[byte]
                    at = np.repeat(np.arange(len(own)), n)
                    entry = order[np.arange(len(at)) - np.repeat(np.cumsum(n) - n - first[byte], n)]
                    near = np.bitwise_count(own[at] ^ prints[entry]) <= RADIUS
                    close.append(at[near] * len(prints) + entry[near])
                at, entry = np.divmod(np.unique(np.concatenate(close)), len(prints))  # close fingerprints agree in several bytes
                start = np.maximum(low + starts[at] - offsets[entry], begins[text[at]])
                for t, k, start in set(zip(text[at].tolist(), items[entry].tolist(), start.tolist())):
                    if (t, k, start) not in found:
                        found[t, k, start] = self.similarity(k, words[start:min(start + self.words[k], ends[t])])
        for t, k, start in self.shared_starts(words, begins, ends):
            if (t, k, start) not in found:
                found[t, k, start] = self.similarity(k, words[start:min(start + self.words[k], ends[t])])
        best: dict = {}
        for (t, k, start), s in found.items():
            if s >= self.threshold and (s, -start) > best.get((t, k), (0.0, 0)):
                best[t, k] = s, -start
        return [(t, k, s, -start - int(begins[t])) for (t, k), (s, start) in sorted(best.items())]

    def shared_starts(self, words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> Iterable[tuple[int, int, int]]:
        """Where passages can start (text number, item number, word) in texts that hold enough of an item's shingles."""
        shingles = shingle_hashes(words, SHINGLE)
        at = np.flatnonzero(self.sieve[shingles >> np.uint64(64 - SIEVE_BITS)])
        text = np.searchsorted(ends, at, "right")
        at, text = at[at + SHINGLE <= ends[text]], text[at + SHINGLE <= ends[text]]
        places, items, offsets = self.places
        first = np.searchsorted(places, shingles[at])
        n = np.searchsorted(places, shingles[at], "right") - first
        entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)
        at, text, item = np.repeat(at, n), np.repeat(text, n), items[entry]
        order = np.lexsort((at, item, text))
        at, text, item, offset = at[order], text[order], item[order], offsets[entry][order]
        cuts = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]))) if len(at) else []
        for low, high in zip(cuts, [*cuts[1:], len(at)]):
            t, k = int(text[low]), int(item[low])
            held = np.isin(self.shingles[k], shingles[at[low:high]])
            if self.weights[k][held].sum() >= self.threshold * self.weights[k].sum() * (1 - 1e-9):
                aligned = np.maximum(at[low:high] - offset[low:high], begins[t])
                whole = len(held) == held.sum() and (aligned == aligned[0]).all()
                yield from ((t, k, start) for start in np.unique(aligned if whole else np.append(aligned, at[low:high])).tolist())

    def similarity(self, k: int, passage: np.ndarray) -> float:
        """The weighted share of an item's shingles that a passage holds."""
        own, other = self.shingles[k], shingle_hashes(passage, min(SHINGLE, self.words[k]))
        at = np.minimum(np.searchsorted(own, other), len(own) - 1)
        held = np.zeros(len(own), bool)
        held[at[own[at] == other]] = True
        return float(self.weights[k][held].sum() / self.weights[k].sum())


def benchmark_matches(spark: SparkSession, docs: DataFrame, items: DataFrame, threshold: float = 0.8, text: str = "text") -> Column:
    """A column with the items (``item_id, similarity, at``: first word of the passage) found in each text."""
    ship_package(spark)
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    columns = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toPandas()
        columns.append(_search(spark.sparkContext.broadcast(ItemIndex(part["item_id"], part["text"], threshold)))(docs[text]))
    return F.concat(*columns)


def _search(sent):
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.Series:
        hashes, index = WordHashes(), sent.value
        words = [hashes.of(t) for t in texts]
        out: list[list] = [[] for _ in words]
        if words:
            for t, k, s, at in index.search(np.concatenate(words), np.cumsum([len(w) for w in words])):
                out[t].append({"item_id": index.ids[k], "similarity": s, "at": at})
        return pd.Series(out)

    return search


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """One row per document and ``benchmark`` item that it holds."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    matches = benchmark_matches(spark, docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.select("doc_id", F.explode(matches).alias("m")).select("doc_id", "m.*")
