"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint has 64 bits; bit b is set if more than half of the text's word
shingles have hashes with that bit. Documents whose fingerprints differ in few
bits are linked, and chains of links form groups.

Links are found among distinct fingerprints, so copies cost nothing:

* Each fingerprint's Hamming distances to a fixed set of reference
  fingerprints, the pivots, are computed once. By the triangle inequality, two
  fingerprints within ``k`` bits differ by at most ``k`` in every such distance.
* Two fingerprints within ``k`` bits agree entirely in at least two of any
  ``k + 2`` parts. Only those that share two parts meet.
* Pairs that meet are discarded by their largest pivot difference; the bits of
  the survivors are compared.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import smallest_reachable
from starmart.llm.tables import append_columns, stage, utf8_values

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
PIVOTS = 8
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# For each byte value, which of its eight bits are set, lowest first.
BYTE_BITS = np.array([[value >> bit & 1 for bit in range(8)] for value in range(256)])
BIT_VALUES = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text; 0 for a text without words.

    A-Z are lower-cased and words are runs of anything but ASCII white space.
    Repeated shingles count each time; a text with fewer words is one shingle.
    """
    words = text.translate(LOWER).split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    bytes_of = hashes.view(np.uint8).reshape(-1, 8)
    set_in = np.concatenate([np.bincount(bytes_of[:, k], minlength=256) @ BYTE_BITS for k in range(8)])
    return int(BIT_VALUES[2 * set_in > len(hashes)].sum(dtype=np.uint64))


def add_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with ``fingerprint``, the 64 bits as a long."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        values = [fingerprint(t, shingle_words) for t in utf8_values(batch, "text")]
        return [pa.array(np.array(values, dtype=np.uint64).view(np.int64), pa.int64())]

    return append_columns(documents, "fingerprint long", compute)


def pivot_distances(bits: Column) -> list[Column]:
    """Hamming distances to the reference fingerprints, which are hashes of 0, 1, 2 ..."""
    return [F.bit_count(bits.bitwiseXOR(F.xxhash64(F.lit(i)))).cast("byte").alias(f"pivot_{i}")
            for i in range(PIVOTS)]


def shared_parts(bits: Column, max_bits: int) -> Column:
    """One key for every two of the ``max_bits + 2`` parts of a fingerprint."""
    parts = max_bits + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << cuts[i + 1]) - (1 << cuts[i])) for i in range(parts)]

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    return F.array(*[F.struct(F.lit(n).cast("byte").alias("parts"),
                              bits.bitwiseAND(F.lit(signed(masks[a] | masks[b])).cast("long")).alias("value"))
                     for n, (a, b) in enumerate(combinations(range(parts), 2))])


def similar_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of nodes whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` has ``node`` and ``fingerprint``, each fingerprint once. A pair
    comes up once, under the first two parts that it shares.
    """
    keyed = prints.select("node", "fingerprint", *pivot_distances(F.col("fingerprint")),
                          F.inline(shared_parts(F.col("fingerprint"), max_bits)))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = F.greatest(*[F.abs(F.col(f"a.pivot_{i}") - F.col(f"b.pivot_{i}")) for i in range(PIVOTS)])
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    parts = max_bits + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    same = [F.shiftrightunsigned(F.shiftleft(differing, 64 - cuts[i + 1]), 64 - cuts[i + 1] + cuts[i]) == 0
            for i in range(parts)]
    first = F.coalesce(*[F.when(same[x] & same[y], n)
                         for n, (x, y) in enumerate(combinations(range(parts), 2))])
    return (a.join(b, (F.col("a.parts") == F.col("b.parts")) & (F.col("a.value") == F.col("b.value"))
                   & (F.col("a.node") < F.col("b.node")) & (near <= max_bits)
                   & (F.bit_count(differing) <= max_bits) & (first == F.col("a.parts")))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def duplicate_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``prints`` (doc_id, fingerprint) with ``component_id``.

    That is the smallest doc_id reachable over links of at most ``max_bits``
    differing bits, the document's own included. Repeated rows stay. The table
    is read several times and should be a written one.
    """
    nodes = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    reached = smallest_reachable(similar_pairs(nodes, max_bits))
    component = stage(nodes.join(reached, "node", "left")
                      .select("fingerprint", F.coalesce("component", "node").alias("component_id")),
                      "components")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id of every document."""
    prints = add_fingerprints(documents.select("doc_id", "text"), shingle_words).drop("text")
    return duplicate_groups(stage(prints, "simhash"), max_bits)
