"""The text operators against brute force, exact round trips and small odd tables."""

from __future__ import annotations

import glob
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import benchmarks, chat, components, documents, language, lines, mixing, toxicity, vectors, web

DOCS = "doc_id long, text string, lang string, source string"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n)]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_banded_distance_equals_full_distance(spark, edits):
    rng, pairs = random.Random(4), [("", ""), ("", "a"), ("abc", "abc")]
    for _ in range(400):
        a = rng.choices("abé", k=rng.randint(0, 14))
        b = list(a)
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randint(0, 1)] = rng.choices("abé", k=rng.randint(0, 1))
        pairs.append(("".join(a), "".join(b)))
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", lines.within_edits(F.col("a"), F.col("b"), edits).alias("near")).collect()
    assert all(r.near == (edit_distance(r.a, r.b) <= edits) for r in rows)


def test_repeated_and_nearly_repeated_lines_go_once(spark):
    rng = random.Random(5)
    passage, other = " ".join(words(rng, 55)), " ".join(words(rng, 30))
    near = other[:40] + "X" + other[41:]
    rows = [(1, f"first own line of text number one\n{passage}"), (2, f"{passage}\nYes."), (3, f"Yes.\n{other}"), (4, near), (5, None), (6, "")]
    out = {r.doc_id: r for r in lines.remove_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[1].text == rows[0][1] and out[2].text == "Yes." and out[5].text is None and out[6].text == ""
    assert sorted([len(out[3].removed_lines), len(out[4].removed_lines)]) == [0, 1]


def test_near_repeats_of_a_common_template_are_all_found(spark):
    rng = random.Random(5)  # log lines made up for the test
    bodies = sorted({f"Backup finished on 2024-0{rng.randint(1, 9)}-1{rng.randint(0, 9)} at 1{rng.randint(0, 9)}:{rng.randint(10, 59)} without errors" for _ in range(250)})
    table = spark.createDataFrame([(b,) for b in bodies], "body string").select(F.xxhash64("body").alias("line"), "body")
    a, b = table.select(F.col("line").alias("low"), F.col("body").alias("a")), table.withColumnRenamed("body", "b")
    want = a.join(b, F.col("low") < F.col("line")).where(lines.within_edits(F.col("a"), F.col("b"), 2)).select("line").distinct()
    found = {r.line for r in lines.near_repeats(table).collect()}
    assert found == {r.line for r in want.collect()} and len(found) > 50


def test_chat_round_trip_with_control_strings(spark):
    # made-up turns that hold the marks of chat formats
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>assistant\n&amp; &3; é", None, "a & b < c"]
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)] + [(2, 0, "assistant", "x"), (None, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    said = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows[:4])
    learned = "".join(t or "" for t in texts[1::2])
    assert out[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and out[1].n_turns == 4 and out[1].valid
    assert out[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest() and out[1].loss_chars == len(learned)
    assert not out[2].valid and out[None].n_turns == 1


def test_main_text_leaves_surroundings_out():
    html = """<html><head><title>T</title><script>if (a < b) x("</p>")</script></head><body><nav><a href="/">Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article class="post-12"><h1>Title &amp; more</h1><p>One <b>two</b>three<br>four
      <p>Five&nbsp;six</p><div class="ad">Buy</div><section id="comments"><p>First!</p></section></article><aside>Related</aside>
      <form><label>Mail</label></form><footer>&copy; us</footer></body></html>"""
    assert web.main_text(html, ">body>article.post-#") == "Title & more One twothree four Five six"
    assert web.main_text(html, ">body>missing") == web.main_text(html, ">body>article.post-#")
    assert web.main_text(None, None) == "" and web.main_text("plain < text", None) == "plain < text"


def test_targets_are_shared_and_stop_at_the_most():
    sizes = {"a": 100, "b": 1000, None: 400}
    targets = mixing.share_targets(sizes)
    assert targets["a"] == 200 and sum(targets.values()) == pytest.approx(2250)
    assert targets[None] == 800 and targets["b"] == 1250
    assert mixing.share_targets({"a": 0}) == {"a": 0.0} and mixing.share_targets({}) == {}


def test_mix_meets_targets_and_is_repeatable(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)) or None, None, rng.choice(["a", "a", "a", "b", None])) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    first, second = (sorted(mixing.mix_documents(spark, docs).select("doc_id", "source", "size", "target", "copies").collect(), key=lambda r: r.doc_id)
                     for _ in range(2))
    assert first == second and max(r.copies for r in first) <= 2
    for source in ("a", "b", None):
        own = [r for r in first if r.source == source]
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, abs=60)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + rng.normal(size=16) * rng.choice([0, 0.1, 0.2])).astype(np.float32).tolist(), int(i % 2)) for i in range(400)]
    rows += [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, rows[0][1], None), (404, [1.0], 1)]
    out = {r.vec_id: r for r in vectors.link_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    x = np.array([r[1] for r in rows[:400]], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = (x @ x.T >= 0.98) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2) & ~np.eye(400, dtype=bool)
    group = np.arange(400)
    for _ in range(400):
        group = np.minimum(group, np.where(near, group, 400).min(axis=1))
    assert near.sum() > 400
    assert all((out[i].n_links, out[i].component_id) == (near[i].sum(), group[i]) for i in range(400))
    assert all((out[i].n_links, out[i].component_id) == (0, i) for i in range(400, 405))


def test_vectors_travel_in_few_tiles_that_meet_once(spark, monkeypatch):
    rng = np.random.default_rng(11)
    base = rng.normal(size=(300, 16))
    x = (base[np.arange(3000) % 300] + rng.normal(size=(3000, 16)) * 0.1).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    units = x / np.linalg.norm(x.astype(float), axis=1)[:, None]
    links = (units @ units.T >= 0.98).sum(axis=1) - 1
    tiles = lambda: set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/vector-tiles-*"))
    for size, fewest, most in ((vectors.TILE_BYTES, 1, 1), (16 * 4 * 400, 8, 40)):
        monkeypatch.setattr(vectors, "TILE_BYTES", size)
        before = tiles()
        assert [r.n_links for r in vectors.link_vectors(spark, table).sort("vec_id").collect()] == links.tolist()
        assert fewest <= spark.read.parquet(*(tiles() - before)).count() <= most


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30) if i % 10 != 9] + [(50, 50)], "a long, b long")
    assert {(r.node, r.component) for r in components.connected_components(links).collect()} == {(i, i // 10 * 10) for i in range(30)}


def test_near_duplicate_documents_are_grouped(spark):
    rng = random.Random(8)
    rows = []
    for i in range(0, 60, 3):
        text = words(rng, 200)
        changed = text[:50] + ["changed"] + text[51:]
        rows += [(i, " ".join(text)), (i + 1, " ".join(changed).upper()), (i + 2, " ".join(text[:100] + words(rng, 100)))]
    rows += [(90, None), (91, ""), (92, "...")]
    out = {r.doc_id: r for r in documents.group_documents(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[i].class_id == i and out[i + 1].class_id == i and out[i + 2].class_id == i + 2 for i in range(0, 60, 3))
    assert all(out[i].kept for i in (90, 91, 92)) and sum(r.kept for r in out.values()) == 43


def test_large_groups_of_near_copies_are_one_class(spark):
    rng = random.Random(12)
    base, rows = words(rng, 150), []
    for i in range(60):  # copies are closer to the first text than to each other
        text = list(base)
        if i:
            text[rng.randrange(150)] = f"edit{i}"
        rows.append((i, " ".join(text)))
    rows += [(100 + i, " ".join(words(rng, 150))) for i in range(20)]
    out = {r.doc_id: r for r in documents.group_documents(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[i].class_id == 0 for i in range(60)) and sum(out[i].kept for i in range(60)) == 1
    assert all(out[i].class_id == i and out[i].kept for i in range(100, 120))


def test_copies_that_resemble_only_the_original_are_one_class(spark):
    rng = random.Random(21)
    base = words(rng, 200)
    rows = [(0, " ".join(base))]
    for i in range(1, 150):
        text = list(base)
        for at in (rng.randrange(5, 95), rng.randrange(105, 195)):
            text[at] = f"edit{i}at{at}"
        rows.append((i, " ".join(text)))
    out = documents.group_documents(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in out} == {0} and sum(r.kept for r in out) == 1


def test_pairs_that_no_common_text_joins_are_found_in_a_large_bucket(spark):
    rng = random.Random(22)
    base, rows = words(rng, 200), []
    for i in range(0, 600, 2):  # pairs of copies; two pairs share half of the text
        text = base[:150] + words(rng, 50)
        rows += [(i, " ".join(text)), (i + 1, " ".join(text[:-1] + ["changed"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r.class_id for r in documents.group_documents(spark, docs).collect()}
    assert all(out[i] == i - i % 2 for i in range(600))


def test_shared_weights_equal_sums_over_pairs():
    rng = np.random.default_rng(4)
    sets = []
    for n in (1, 5, 40, 60):
        shingles = np.sort(rng.choice(80, n, replace=False)).astype(np.uint64)
        sets.append((shingles, (shingles % 7 + 1) * rng.integers(1, 4, n).astype(float)))
    held = [dict(zip(s.tolist(), w.tolist())) for s, w in sets]
    want = [[sum(min(w, b.get(s, 0)) for s, w in a.items()) for b in held[1:]] for a in held]
    assert (documents.shared_weights(sets, np.arange(4), np.arange(1, 4)) == want).all()


def test_vote_sums_equal_sums_of_bits():
    for n in (0, 1, 700, 1 << 15):
        hashed = np.arange(n, dtype=np.uint64)
        bits = np.unpackbits(benchmarks.mix64(hashed).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int64)
        assert (benchmarks.word_votes(hashed)[1:] == np.cumsum(2 * bits - 1, axis=0)).all()


def test_benchmark_items_are_found_whole_and_edited():
    rng = random.Random(9)
    items = [words(rng, rng.randint(3, 60)) for _ in range(80)]
    index = benchmarks.ItemIndex(range(80), [" ".join(i) for i in items], 0.8)
    hashes, found, edited = benchmarks.WordHashes(), 0, 0
    for k, item in enumerate(items):
        text = words(rng, rng.randint(0, 300)) + item + words(rng, 20)
        own = hashes.of(" ".join(text))
        found += [m[1] for m in index.search(own, np.array([len(own)]))] == [k]
        if len(item) >= 35:
            at = len(text) - 20 - len(item) // 2
            own = hashes.of(" ".join(text[:at] + ["other"] + text[at + 1:]))
            edited += [m[1] for m in index.search(own, np.array([len(own)]))] == [k]
    assert found == 80
    assert edited >= 0.8 * sum(len(i) >= 35 for i in items)


def test_every_edited_benchmark_item_is_found_whatever_stands_beside_it():
    rng = random.Random(31)
    items = [words(rng, 100) for _ in range(150)]
    index = benchmarks.ItemIndex(range(150), [" ".join(i) for i in items], 0.8)
    hashes, texts = benchmarks.WordHashes(), []
    for item in items:
        edited = list(item)
        for at in rng.sample(range(100), 3):
            edited[at] = "other"
        texts.append(hashes.of(" ".join(words(rng, rng.randint(0, 90)) + edited + words(rng, 30))))
    alone = [(k, *m[1:]) for k, text in enumerate(texts) for m in index.search(text, np.array([len(text)]))]
    assert [m[:2] for m in alone] == [(k, k) for k in range(150)]
    assert index.search(np.concatenate(texts), np.cumsum([len(t) for t in texts])) == alone


def test_language_is_recognised_on_texts_not_learned_from(spark):
    rng, rows = random.Random(10), []
    letters = {"xa": "abcde", "xb": "defgh", "xc": "ghijk"}
    for i in range(300):
        lang = rng.choice(sorted(letters))
        rows.append((i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(20)), lang, None))
    docs = spark.createDataFrame(rows, DOCS)
    model = language.fit_languages(spark, docs.where("doc_id < 200"))
    assert np.mean([model.predict(r[1])[0] == r[2] for r in rows[200:]]) > 0.95
    assert model.predict(None) == model.predict("12 !") == model.predict("½ ² ① Ⅷ") == (language.UNKNOWN, 0.0)


def test_factorization_machine_learns_a_pair():
    rng, rows = random.Random(11), []
    for _ in range(3000):
        terms = set(rng.sample(range(10, 40), 4)) | {t for t in (1, 2) if rng.random() < 0.5}
        rows.append((int({1, 2} <= terms), np.array(sorted(terms))))
    model = toxicity.train_machine(rows, epochs=10)
    both, one = (np.mean([model.score(t) for y, t in rows if want == ({1, 2} & set(t.tolist()))]) for want in ({1, 2}, {1}))
    assert both > 0.8 > 0.3 > one
