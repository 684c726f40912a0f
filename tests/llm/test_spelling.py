"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

from starmart.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int"


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _plain(texts):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run)
                   for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in runs.items() if len(w) >= 6 and n >= 5}
    forms, result = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if _one_edit(word, o))
        if near and -near[0][0] >= 5 * n:
            forms[word] = near[0][1]
        result[word] = (n, len(near))
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        yield word, form, root, *result[word], counts.get(form)


def test_variants_equal_a_full_comparison(spark):
    draw = random.Random(3)
    stems = ["banana", "Straße", "épaule", "aabbaa", "letters", "ÀÉÎÕÜ÷×", "sevenths"]
    letters = "abenÉéß×"
    rows = []
    for i in range(150):
        words = []
        for _ in range(60):
            word = draw.choice(stems[:draw.randrange(1, 8)])
            for _ in range(draw.choice([0, 0, 0, 0, 1, 2])):
                at = draw.randrange(len(word))
                word = word[:at] + draw.choice(["", draw.choice(letters), word[at] + draw.choice("ab")]) + word[at + 1:]
            words.append(word)
        rows.append((i, draw.choice([" ", "7", "Ā", "\n"]).join(words), "clash", 0))
    rows += [(900, None, None, None), (901, "", "x", 1), (902, "12 34 €", "", 2), (903, "a" * 100_000, "", 2)]
    for long in ("ab" * 19 + "c", "ab" * 20, "ab" * 20 + "c", "abc" * 30, "a" * 3_000):
        middle = len(long) // 2
        for word in (long, "x" + long, long + "x", long[:-1], long[:middle] + "x" + long[middle + 1:]):
            rows.append((910, f"{word} " * 5, None, None))
    rows += 2 * [(1, "chains chainz chainy " * 3, None, None)]
    for level, word in enumerate(["ladder", "laddes", "laddss", "ladsss"]):
        rows.append((950, f"{word} " * 5 * 6 ** (3 - level), None, None))
    got = {tuple(r) for r in spelling.group_variants(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == set(_plain([r[1] for r in rows]))
    assert ("ladsss", "laddss", "ladder", 5, 1, 30) in got


def test_no_documents_have_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], SCHEMA)).count() == 0
