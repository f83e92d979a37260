"""The stages of the corpus pipeline on small tables with odd rows and columns."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, tmp_path):
    rng = random.Random(3)
    words = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    rows = [(i, words("abcde" if i % 2 else "fghij", 60), "xa" if i % 2 else "xb", f"s{i % 3}", i, i) for i in range(120)]
    item, line = words("abcde", 30), words("abcde", 12)
    rows += [(200, rows[0][1], "xb", "s0", 0, 0), (201, f"{words('abcde', 50)} {item} {words('abcde', 50)}", "xa", None, 0, 0), (202, None, None, None, None, None), (203, "12 34", None, "s1", 0, 0),
             (204, f"{words('abcde', 40)}\n{line}", "xa", "s1", 0, 0), (205, f"{words('abcde', 40)}\n{line}", None, "s1", 0, 0)]
    docs = spark.createDataFrame([(*r[:4], len(r[1] or ""), *r[4:]) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, _found long, _items long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stage = dict(pipeline.STAGES)
    ids = lambda df: {r.doc_id for r in df.collect()}
    everyone = ids(docs)

    known = stage["language"](spark, docs, str(tmp_path))
    assert known.columns == docs.columns and everyone - ids(known) == {202, 203}
    no_language = docs.withColumn("lang", docs.lang.substr(9, 1)).replace("", None, "lang")
    assert ids(stage["language"](spark, no_language, str(tmp_path))) == everyone
    cut = stage["repeated lines"](spark, docs, str(tmp_path))
    assert cut.columns == docs.columns and {r.doc_id for r in cut.collect() if line in (r.text or "")} == {204} and everyone - ids(cut) == {200}
    single = stage["near-duplicates"](spark, docs, str(tmp_path))
    assert single.columns == docs.columns and everyone - ids(single) in ({0}, {200})
    clean = stage["benchmark leaks"](spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and everyone - ids(clean) == {201}
    mixed = pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) < set(mixed.columns) and ids(mixed) <= everyone - {201, 202, 203}
