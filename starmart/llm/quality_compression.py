"""Text quality from compressed sizes under a good and a bad dictionary.

Two zstandard dictionaries are trained, one on texts labelled good and one on
texts labelled bad. A text in the style of one class compresses better with
that class's dictionary. The difference of the two compressed sizes, divided
by their sum, is the signal; a logistic curve fitted on labelled texts that
neither dictionary has seen turns it into a score from 0 (bad) to 1 (good).

Texts are compressed whole, in independent blocks, so that the dictionary
counts throughout a long text and not only at its start.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import append_columns, utf8_values

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 65_536
LEVEL = 3
# The fitting sample: at most about this many labelled texts of each class,
# none longer than the byte limit. It is all that ever reaches the driver.
SAMPLE_PER_CLASS = 3_000
SAMPLE_TEXT_BYTES = 65_536


@dataclass(frozen=True)
class CompressionModel:
    """Both dictionaries, and the weights of the calibration curve."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = None
    if dictionary:
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                    write_dict_id=False)


def compression_features(text: bytes | None, good: bytes, bad: bytes) -> tuple[float, ...]:
    """Signals of one text; all zero but the constant for a null or empty one.

    They are the constant, the normalised size difference (positive: closer to
    the good texts), how far the text compresses at all (endless repetition
    looks alike under both dictionaries), and a term that fades with length.
    """
    if not text:
        return 1.0, 0.0, 0.0, 0.0
    with_good, with_bad = _compressor(good), _compressor(bad)
    parts = blocks(text)
    size_good = sum(len(with_good.compress(p)) for p in parts)
    size_bad = sum(len(with_bad.compress(p)) for p in parts)
    return (1.0, 10 * (size_bad - size_good) / (size_bad + size_good),
            1 - min(size_good, size_bad) / len(text), 10 / (10 + len(text)))


def fit_calibration(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a ridge-penalised logistic curve, by Newton's method."""
    w = np.zeros(features.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[0, 0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (labels - p) - penalty @ w
        hessian = (features * (p * (1 - p))[:, None]).T @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_model(texts: list[bytes], labels: list[int]) -> CompressionModel:
    """Train both dictionaries on the even texts and calibrate on the odd ones.

    Lines that several sample texts share say nothing about either class and
    are left out of the dictionaries. With a class missing, or too little text
    to train a dictionary, the model compresses without one and its score is
    close to the share of good labels.
    """
    seen = Counter(line for text in texts for line in set(text.split(b"\n")))

    def dictionary(label: int) -> bytes:
        own = [b"\n".join(x for x in text.split(b"\n") if seen[x] == 1)
               for text, y in zip(texts[::2], labels[::2], strict=True) if y == label]
        samples = [part for text in own for part in blocks(text) if len(part) >= 8]
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:
            return b""

    good, bad = dictionary(1), dictionary(0)
    if not good or not bad:
        good = bad = b""
    rest, y = texts[1::2], np.array(labels[1::2], dtype=float)
    if not rest:
        return CompressionModel(good, bad, (0.0, 0.0, 0.0, 0.0))
    x = np.array([compression_features(t, good, bad) for t in rest])
    return CompressionModel(good, bad, tuple(fit_calibration(x, y)))


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> CompressionModel:
    """Fit on a bounded sample of labelled documents.

    ``labels`` has doc_id and quality (0 or 1; other rows are ignored). The
    sample is drawn by a hash of the id, so a rerun draws the same one. Only
    its ids are broadcast; the documents are not shuffled.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(
        "doc_id is not null and quality in (0, 1)")
    sizes = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.when(F.col("quality") == 1, SAMPLE_PER_CLASS / max(1, sizes.get(1, 0))).otherwise(
        SAMPLE_PER_CLASS / max(1, sizes.get(0, 0)))
    drawn = known.where(draw < share).limit(3 * SAMPLE_PER_CLASS)
    rows = (documents.select("doc_id", "text")
            .where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
            .join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "text", "quality").limit(3 * SAMPLE_PER_CLASS).collect())
    rows.sort(key=lambda r: (r.doc_id * 2_654_435_761 % 2**32, r.text, r.quality))
    return fit_model([r.text.encode() for r in rows], [r.quality for r in rows])


def score_quality(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """``documents`` with ``score``, from 0 to 1; higher: a good label is likelier.

    Every row gets a score. Null and empty texts get the calibration's value
    for no evidence, which follows the share of good labels. A column that is
    already named ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(batch: pa.RecordBatch) -> list[pa.Array]:
        m = shared.value
        x = np.array([compression_features(t, m.good, m.bad) for t in utf8_values(batch, "text")])
        logits = x.reshape(-1, len(m.weights)) @ np.array(m.weights)
        return [pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())]

    return append_columns(documents, "score double", scores)
