"""Secret search against Python's own patterns and pairs compared one by one."""

from __future__ import annotations

import random
import re

from riskloom.llm import credentials

DOCS = "lang string, doc_id long, text string, start string, number string"


def strong_spans(text: str) -> list[tuple]:
    spans = []
    for m in re.finditer(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[1]) >= 6:
            spans.append((m.start(), 0, m.end()))
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def weak_spans(text: str) -> list[tuple]:
    """Every weak part compared with every other part."""
    parts = credentials.PARTS
    found = strong_spans(text)
    for i, part in enumerate(parts):
        if not part.strong:
            found += [(m.start(), i, m.end()) for m in re.finditer(part.pattern, text) if len(m[part.group]) >= part.least]
    gap = lambda a, b: max(b[0] - a[2], a[0] - b[2], 0)
    between = lambda a, b: text[min(a[2], b[2]):max(a[0], b[0])]
    return sorted(a for a in found if not parts[a[1]].strong and not any(parts[b[1]].strong and b[0] < a[2] and a[0] < b[2] for b in found) and any(
        parts[b[1]].role in credentials.COMPLEMENTS[parts[a[1]].role] and gap(a, b) <= credentials.REACH and not re.search(r"\n[\t\r ]*\n", between(a, b)) for b in found))


def test_spans_equal_python_patterns_and_pairwise_links(spark):
    rng = random.Random(6)
    # credentials made up for the test
    pieces = ["token = ", "Secret:", "secret=token:abcdef1 ", "API_KEY='", "apikey\" : \"", "passwd==", "abc12", "Zz9+/_.=-", "AKIA", "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7, "0af" * 8,
              "0af" * 7, " ", "\n", "\n \n", "é𝄞", "user=joe", "login: anna.b", "https://db.example.com:5432/x", "pwd=hunter22", "secret_key = abcdefgh", "plain words here ", "x" * 150, "password"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(500)] + [None, "", "token=abcdef " * 3000, "user=joe pwd=secret99 " * 500 + "\n\nuser=joe"]
    rows = [("en", i, t, "a column of the caller", None) for i, t in enumerate(texts)] + [("en", 3, texts[3], None, None)]
    out = credentials.find_secrets(spark.createDataFrame(rows, DOCS)).collect()
    assert len(out) == len(texts)
    weak = 0
    for r in out:
        text = texts[r.doc_id] or ""
        spans = [(s.start, s.number, s.end) for s in r.secrets]
        assert [s for s in spans if credentials.PARTS[s[1]].strong] == strong_spans(text), text
        if len(text) < 10_000:
            assert [s for s in spans if not credentials.PARTS[s[1]].strong] == weak_spans(text), text
            weak += len(spans) - len(strong_spans(text))
    assert weak > 100


def test_lone_parts_are_not_reported(spark):
    # credentials made up for the test
    texts = ["see https://example.com/a and user=joe", "pwd=hunter22 alone", "host https://example.com/a with pwd=hunter22", "user=joe\n\npwd=hunter22", "user=joe " + "w " * 150 + "pwd=hunter22"]
    out = {r.doc_id: [s.kind for s in r.secrets] for r in credentials.find_secrets(spark.createDataFrame([("en", i, t, None, None) for i, t in enumerate(texts)], DOCS)).collect()}
    assert out == {0: [], 1: [], 2: ["endpoint", "key"], 3: [], 4: []}
    assert credentials.find_secrets(spark.createDataFrame([], DOCS)).count() == 0
