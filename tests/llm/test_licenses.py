"""Licence notices against a comparison of every block with every template."""

from __future__ import annotations

import math
import random
import re

from starmart.llm import licenses

SCHEMA = "doc_id long, text string, label string, step int"
TEMPLATES = [("one", "alpha beta gamma"), ("two", "alpha beta gamma delta"), ("three", "alpha beta epsilon"),
             ("long", " ".join(f"w{i}" for i in range(20))), ("longer", " ".join(f"w{i}" for i in range(22)))]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text, phrases):
    words = _words(text)
    places = sorted((i, label) for phrase, label in phrases.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    labels, score = set(), 0.0
    for step in (16, 32):
        for start in range(0, len(words), step):
            block, met = set(words[start:start + 2 * step]), []
            for label, template in TEMPLATES:
                own = set(_words(template))
                size = 16 if len(_words(template)) <= 16 else 32
                if size == step and len(own & block) >= math.ceil(round(0.9 * len(own), 9)):
                    met.append((label, len(own & block) / len(own), own & block))
            for label, share, shared in met:
                if not any(shared <= other and (better > share or better == share and len(other) > len(shared))
                           for _, better, other in met):
                    labels.add(label)
                    score = max(score, share)
    base = {label for _, label in places}
    return len(words), places, sorted(base), sorted(base | labels), 1.0 if places else score


def test_notices_equal_a_full_comparison(spark):
    draw = random.Random(11)
    pool = ["alpha", "Beta", "gamma", "delta", "epsilon", "the", "MIT", "license", "é", *["filler"] * 6]
    rows = [(i, " ".join(draw.choice(pool) for _ in range(draw.randrange(80))), "clash", 1) for i in range(150)]
    for i in range(60):
        run = [f"W{k}" for k in range(22) if draw.random() > 0.06]
        rows.append((200 + i, "x " * draw.randrange(40) + "\n".join(run), None, None))
    rows += [(900, None, None, None), (901, "", "", 0), (902, "...", "", 0), (903, "filler " * 200_000 + "mit-license", "", 0)]
    phrases = {"mit license": "mit", "the mit license": "named"}
    got = {r.doc_id: (r.n_words, [tuple(p) for p in r.places], r.base_labels, r.labels, r.score)
           for r in licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA), TEMPLATES, phrases).collect()}
    want = {i: _plain(text, phrases) for i, text, *_ in rows}
    assert {i: (n, sorted(p), *rest) for i, (n, p, *rest) in got.items()} == want
    assert {"one", "two", "three", "long", "longer"} <= {label for _, _, _, labels, _ in got.values() for label in labels}


def test_known_notices_get_their_own_label_only(spark):
    rows = [(i, f"Some text before it.\n# {text}\nand more after it", None, None)
            for i, (_, text) in enumerate(licenses.TEMPLATES)]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (label, _) in enumerate(licenses.TEMPLATES):
        assert set(found[i].labels) == {label} | set(found[i].base_labels)
        assert found[i].score == 1.0


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "All rights reserved", None, None)] * 2
    assert [r.labels for r in licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()] == 2 * [["all-rights-reserved"]]
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
