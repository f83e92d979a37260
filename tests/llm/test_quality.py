"""Run counts and hash lookups of the text quality model against plain Python."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskloom.llm import quality


def test_runs_are_counted_as_slices_across_pieces(monkeypatch):
    monkeypatch.setattr(quality, "PIECE", 7)
    texts = ["a banana  and a band", "x", "\x02 odd \x02", "   ", None, "banana" * 5]
    got = Counter()
    for part in quality._count([pd.DataFrame({"text": texts})]):
        got.update(dict(zip(part["gram"], part["n"])))
    expected = Counter()
    for text in filter(None, texts):
        text = quality._prepared(text) if text.strip() else ""
        expected.update(text[i:i + quality.ORDER] for i in range(len(text) - quality.ORDER + 1))
    assert got == expected


def test_lookup_finds_exactly_the_stored_keys():
    keys = np.random.default_rng(3).integers(0, 2**64 - 2, 5000, np.uint64)
    keys[:2500].sort()
    table = quality.HashTable(keys[:2500], np.arange(2500))
    found, value = table.find(keys)
    assert found[:2500].all() and not found[2500:].any() and (value[:2500] == np.arange(2500)).all()
    assert not quality.HashTable(keys[:0], np.zeros(0)).find(keys)[0].any()


def plain_perplexity(trusted: list[str], text: str) -> float:
    """Interpolated modified Kneser-Ney, written out with dictionaries and one recursion."""
    order, counts = quality.ORDER, {quality.ORDER: Counter()}
    for t in trusted:
        t = quality._prepared(t)
        counts[order].update(t[i:i + order] for i in range(len(t) - order + 1))
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    discounts = {}
    for k, own in counts.items():
        n1, n2, n3, n4 = (sum(v == i for v in own.values()) or 1 for i in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        discounts[k] = [min(max(x, 0.05), i - 0.05) for i, x in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]

    def p(gram: str) -> float:
        k = len(gram)
        if not k:
            return 1 / (len(counts[1]) + 1)
        follow = {g: n for g, n in counts[k].items() if g[:-1] == gram[:-1]}
        if not follow:
            return p(gram[1:])
        cut = lambda n: discounts[k][min(n, 3) - 1]
        total, n = sum(follow.values()), follow.get(gram, 0)
        return ((n - cut(n)) / total if n else 0) + sum(map(cut, follow.values())) / total * p(gram[1:])

    text = quality._prepared(text)
    logs = [np.log(p(text[i:i + order])) for i in range(len(text) - order + 1)]
    return float(np.exp(-np.mean(logs)))


def test_perplexity_and_decisions_equal_plain_model_in_one_shard_and_in_many(spark, monkeypatch):
    monkeypatch.setattr(quality, "PART_GRAMS", 200)
    rng = np.random.default_rng(4)
    word = lambda letters: "".join(rng.choice(list(letters), rng.integers(1, 6)))
    texts = {i: " ".join(word("abcdé") for _ in range(12)) for i in range(40)} | {100: "zzz qq  z", 101: "", 102: None, 103: "é𝄞 a"}
    docs = spark.createDataFrame([("x", i, t, "en" if i % 2 else None) for i, t in texts.items()], "row string, doc_id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(30)] + [(None,), (3,)], "doc_id long")
    held = {i for i in range(30) if zlib.crc32(str(i).encode()) % 10 == 0}
    assert held
    learned = [texts[i] for i in range(30) if i not in held]
    for grams in (10**6, 150):
        rows = {r.doc_id: r for r in quality.score_quality(spark, docs, trusted, shard_grams=grams).collect()}
        assert set(rows) == set(texts)
        for i, text in texts.items():
            if text:
                assert np.isclose(rows[i].perplexity, plain_perplexity(learned, text), rtol=1e-4)
                limit = [rows[j].perplexity for j in held if j % 2 == i % 2] or [rows[j].perplexity for j in held]
                assert np.isclose(rows[i].threshold, max(limit)) and rows[i].kept == (rows[i].perplexity <= rows[i].threshold)
            else:
                assert rows[i].perplexity is None and not rows[i].kept
        assert not rows[100].kept
    assert quality.score_quality(spark, docs.limit(0), trusted).count() == 0


def test_texts_are_not_shuffled_to_find_the_trusted_ones(spark, monkeypatch):
    class Seen(Exception):
        pass

    def look(trusted):
        raise Seen(trusted._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(quality, "train_model", look)
    docs = spark.createDataFrame([(i, f"text {i}", "en") for i in range(20)], "doc_id long, text string, lang string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more ids than Spark sends by itself
    try:
        with pytest.raises(Seen) as plan:
            quality.score_quality(spark, docs, docs.select("doc_id").where("doc_id % 2 = 0"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in str(plan.value) and "SortMergeJoin" not in str(plan.value)
