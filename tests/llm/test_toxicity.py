"""The toxicity query: what it learns from, and that pairs of terms count."""

from __future__ import annotations

import random
import zlib

from riskloom.llm import toxicity


def test_pairs_are_learned_from_rows_that_are_not_held_out(spark, tmp_path):
    rng = random.Random(8)
    # made-up texts: only the two marked words together are labelled toxic
    filler = ["".join(rng.choices("bcdfgaeiou", k=6)) for _ in range(60)]
    docs, labels = [], []
    for i in range(3000):
        marks = [w for w in ("grumpf", "zoltans") if rng.random() < 0.5]
        docs.append((i, " ".join(rng.sample(filler, 8) + marks), "en"))
        held = zlib.crc32(str(i).encode()) % 3 == 1
        labels.append((i, int((len(marks) == 2) != held)))  # labels of held-out rows are wrong on purpose
    docs += [(5000, None, None), (5001, "", None), (5001, "", None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels + [(1, None), (9999, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = toxicity.document_toxicity(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs)
    texts = dict((d[0], d[1]) for d in docs)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    right = [r.predicted == ("grumpf" in texts[r.doc_id] and "zoltans" in texts[r.doc_id]) for r in rows if r.held_out and texts[r.doc_id]]
    assert sum(right) / len(right) > 0.95


def test_no_labels_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.fit_toxicity(spark, docs, none) is None
    assert toxicity.fit_toxicity(spark, docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")) is None
    assert docs.select(toxicity.toxicity_score(spark, docs, None)).first()[0] == 0
