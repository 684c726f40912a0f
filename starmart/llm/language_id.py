"""Language identification from character n-grams.

A text is its letters, lower-cased, with one blank for anything between them.
Its features are the relative frequencies of runs of one to three characters,
hashed and weighted by how few texts of the fitting sample hold them (TF-IDF).
A multinomial logistic regression over them is trained with the
follow-the-regularised-leader rule, whose elastic-net penalty keeps most
weights at zero, and a temperature fitted on held-out texts calibrates its
probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import append_columns, stage

BUCKETS = 1 << 16
# Weights of a model, about 60 bytes each in training. With more languages than
# fit at full size, n-grams share fewer buckets; every language stays.
MOST_WEIGHTS = 1 << 23
LONGEST_GRAM = 3
UNKNOWN = "und"
# The fitting sample: about this many texts of each language, fewer where the
# languages are many, each up to the character limit. It is all that ever
# reaches the driver.
SAMPLE_PER_LANGUAGE = 1_500
SAMPLE_TEXTS = 15_000
LEAST_PER_LANGUAGE = 20
SAMPLE_TEXT_CHARS = 16_384
EPOCHS = 3
RATE, L1, L2 = 0.5, 1e-4, 1e-4
FEATURE_SCALE = 10.0
# Long texts are scored in steps of this many characters.
STEP = 1 << 18

_NO_LETTERS = regex.compile(r"\P{L}+")


def letters_of(text: str | None) -> str:
    """The lower-cased words with single blanks around them; empty without a letter."""
    letters = _NO_LETTERS.sub(" ", text.lower()).strip() if text else ""
    return f" {letters} " if letters else ""


def grams_of(letters: str) -> np.ndarray:
    """The bucket of every run of one to ``LONGEST_GRAM`` characters."""
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    runs, found = codes, []
    for n in range(1, LONGEST_GRAM + 1):
        if n > 1:
            runs = runs[:-1] * np.uint64(1_000_003) + codes[n - 1:]
        mixed = (runs + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        found.append((mixed >> np.uint64(48)).astype(np.int64))
    return np.concatenate(found)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each bucket and a column for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, letters: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for at in range(0, len(letters), STEP):
            grams = grams_of(letters[at:at + STEP + LONGEST_GRAM - 1]) % len(self.weights)
            total += self.weights[grams].sum(axis=0, dtype=np.float64)
            count += len(grams)
        return FEATURE_SCALE * total / count + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        letters = letters_of(text)
        if not letters or not self.languages:
            return UNKNOWN, 0.0
        p = _softmax(self.logits(letters) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    p = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return p / p.sum(axis=-1, keepdims=True)


def fit_model(texts: list[str], languages: list[str]) -> LanguageModel:
    """Train on four fifths of each language's texts and calibrate on the rest."""
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0))
    size = BUCKETS
    while size > 1 and size * len(names) > MOST_WEIGHTS:
        size //= 2
    labels_of = {name: i for i, name in enumerate(names)}
    seen = [0] * len(names)
    train, held = [], []
    for text, language in zip(texts, languages, strict=True):
        letters = letters_of(text)
        if letters:
            buckets, counts = np.unique(grams_of(letters) % size, return_counts=True)
            label = labels_of[language]
            seen[label] += 1
            (train if seen[label] % 5 else held).append((buckets, FEATURE_SCALE * counts / counts.sum(), label))
    holding = np.bincount(np.concatenate([b for b, _, _ in train] or [[]]).astype(int), minlength=size)
    idf = np.log((1 + len(train)) / (1 + holding)) + 0.1

    z, n = np.zeros((size + 1, len(names))), np.zeros((size + 1, len(names)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) <= L1, 0.0, shrunk / ((1 + np.sqrt(n[at])) / RATE + L2))

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(train)):
            buckets, share, label = train[i]
            at = np.append(buckets, size)  # the last row is the bias
            x = np.append(share * idf[buckets], 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / RATE * w
            n[at] += g * g
    final = weights(slice(None))
    table = (final[:size] * idf[:, None]).astype(np.float32)
    model = LanguageModel(names, table, final[size])
    if not held:
        return model
    logits = np.array([share @ table[buckets] + model.bias for buckets, share, _ in held])
    labels = np.array([label for _, _, label in held])
    grid = np.geomspace(0.1, 10, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return LanguageModel(names, table, model.bias, float(grid[int(np.argmin(loss))]))


def fit_on_documents(documents: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of ``documents`` (doc_id, text, lang), drawn by a hash of the id.

    Every value of lang is learned, however many there are.
    """
    known = documents.where("text is not null and lang is not null").select(
        "doc_id", F.substring("text", 1, SAMPLE_TEXT_CHARS).alias("text"), "lang")
    sizes = stage(known.groupBy("lang").agg(F.count("*").alias("texts")), "language-sizes")
    languages = sizes.count()
    if not languages:
        return fit_model([], [])
    each = max(LEAST_PER_LANGUAGE, min(SAMPLE_PER_LANGUAGE, SAMPLE_TEXTS // languages))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    rows = (known.join(sizes, "lang").where(draw * F.col("texts") < each)
            .select("doc_id", "text", "lang").limit(2 * each * languages).collect())
    rows.sort(key=lambda r: (r.doc_id * 2_654_435_761 % 2**32, r.text, r.lang))
    return fit_model([r.text for r in rows], [r.lang for r in rows])


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and its probability ``score``.

    Texts that are null or hold no letter are ``und`` with score 0. Columns
    that already have these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
        return [pa.array([name for name, _ in found], pa.string()),
                pa.array([score for _, score in found], pa.float64())]

    return append_columns(documents, "lang_pred string, score double", compute)
