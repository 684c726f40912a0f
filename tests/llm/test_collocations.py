"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from starmart.llm import collocations as co

SCHEMA = "doc_id long, text string, lang string, node int, phrase string"


def _plain(rows, least, top):
    places, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                places[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, counts in places.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        rows = []
        for phrase, a in candidates.items():
            if any(len(q) > len(phrase) and 100 * f >= 50 * a and phrase in (q[:2], q[1:])
                   for q, f in candidates.items()):
                continue
            cuts = [(1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return found


@pytest.mark.parametrize("part", [7, 1_000_000])
def test_phrases_equal_a_plain_count(spark, monkeypatch, part):
    monkeypatch.setattr(co, "PART_WORDS", part)
    monkeypatch.setattr(co, "MOST_READ", 20 * part)
    draw = random.Random(5)
    vocabulary = ["New", "york", "é", "the", "a", " b", "of"]
    rows = [(i, "".join(draw.choice(vocabulary) + draw.choice([" ", " ", "  ", "\t", ". ", "\r\n"])
                        for _ in range(draw.randrange(60))), draw.choice(["en", "fr", None]), 1, "clash")
            for i in range(120)]
    rows += [(900, None, "en", 1, None), (901, "", None, None, None), (902, ".,;", "en", None, None)]
    rows += [(902 + i, "all of this passage comes back word for word", "en", 0, "") for i in range(12)]
    got = co.collocations(spark.createDataFrame(rows, SCHEMA), least=4, top=40)
    want = _plain(rows, 4, 40)
    assert {tuple(r)[:8] for r in got.collect()} == want
    assert len(want) > 60
    lengths = {r.phrase: r.path_words for r in got.collect()}
    assert lengths["this passage comes"] == lengths["word for word"] == 9


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 4_000_000_007, 5_000_000_029
    counts = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, left), ("en", "y", 1, right)],
                                   "lang string, phrase string, words int, places long")
    row = co.cut_scores(counts).first()
    assert (row.l, row.r, row.score) == (left, right, 1_000_000 * a * a // (left * right))


def test_no_documents_have_no_phrases(spark):
    assert co.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
