"""Packing tokenized documents into sequences of fixed capacity.

How well documents pack depends only on how many there are of each length. So
the best-fit plan is made over the histogram of lengths, which has at most as
many entries as the capacity, however many documents there are. The plan says:
of the pieces of length L, those ranked a to b fill sequences s onwards, n to
a sequence, from offset o. Each piece then takes its slot by its rank among the
pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import quoted, stage, unused_name, without
from starmart.llm.tokenizing import encoder
from starmart.session import broadcast_if_small

CAPACITY = 4096
# Ranks are counted within slices of a length, so that a length that very many
# documents share is spread over tasks.
LEAST_SLICES = 512
SLICE_ROWS = 1_000_000


class Slots(NamedTuple):
    """Pieces of one length, by rank, and where they go."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(counts: dict[int, int], capacity: int = CAPACITY) -> list[Slots]:
    """Best-fit decreasing over counts of lengths.

    Every piece, longest first, goes to the sequence with the least space that
    still holds it. Sequences filled alike are handled as one group.
    """
    groups: dict[int, list[tuple[int, int]]] = {}
    spaces: list[int] = []
    plan: list[Slots] = []
    sequences = 0

    def leave(space: int, first: int, number: int) -> None:
        if space and number:
            if space not in groups:
                groups[space] = []
                insort(spaces, space)
            groups[space].append((first, number))

    for length in sorted((n for n in counts if n > 0), reverse=True):
        if length > capacity:
            raise ValueError(f"a piece of {length} exceeds the capacity of {capacity}")
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, number = groups[space].pop()
                if not groups[space]:
                    del groups[space], spaces[at]
            else:
                space, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            most = space // length
            full = min(number, left // most)
            last = min(most, left - full * most) if full < number else 0
            for sequences_used, each in ((full, most), (1, last)):
                if sequences_used and each:
                    taken = sequences_used * each
                    plan.append(Slots(length, rank, rank + taken, first, each, capacity - space))
                    leave(space - each * length, first, sequences_used)
                    rank, left = rank + taken, left - taken
                    first, number = first + sequences_used, number - sequences_used
            leave(space, first, number)
    return plan


def tokenize_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                    end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """The token pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document's ids are those of its whole text, then ``end_id``; null and
    empty texts are ``end_id`` alone. Documents over the capacity are cut into
    full pieces and a last one that may be shorter. ``ids_crc32`` is over the
    ids as little-endian unsigned 32-bit integers. ``keep_ids`` adds ``ids``.
    Repeated rows are documents of their own; other columns are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()
    width = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(data), width)):
                    part = data[at:at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part),
                                 part if keep_ids else None))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            arrays = [pa.array(c, t) for c, t in zip(columns, (
                batch.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=False)]
            if keep_ids:
                arrays.append(pa.array([np.frombuffer(x, "<u4").astype("i4") for x in columns[5]],
                                       pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    schema += ", ids array<int>" if keep_ids else ""
    names = [part.split()[0] for part in schema.split(", ")]
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place for every row.

    ``pieces`` has ``length`` (1 to the capacity) and any other columns, and
    should be a written table, as it is read three times. Offsets are gapless
    from 0 in each sequence. Rows of equal length are ranked by a hash of all
    their columns, so only rows equal in everything can trade places.
    """
    spark = pieces.sparkSession
    pieces = without(pieces, ["sequence_id", "offset"])
    kept = [quoted(c) for c in pieces.columns]
    order, part, rank = (unused_name(pieces, n) for n in ("_order", "_slice", "_rank"))

    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    total = sum(counts.values())
    slice_rows = max(1, min(SLICE_ROWS, total // LEAST_SLICES))
    slices = spark.createDataFrame([(n, -(-c // slice_rows)) for n, c in counts.items()],
                                   "_length long, _slices long")
    ordered = (pieces.withColumn(order, F.xxhash64(*kept))
               .join(F.broadcast(slices), F.col("length") == F.col("_length"))
               .withColumn(part, F.pmod(F.col(order), F.col("_slices"))).drop("_length", "_slices"))

    by_length = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = stage(
        ordered.groupBy(F.col("length").alias("_length"), F.col(part).alias("_part"))
        .agg(F.count("*").alias("_rows"))
        .select("_length", "_part", F.coalesce(F.sum("_rows").over(by_length), F.lit(0)).alias("_before")),
        "slice-ranks")
    within = Window.partitionBy("length", part).orderBy(order, *kept_order(pieces))
    ranked = (ordered.withColumn(rank, F.row_number().over(within) - 1)
              .join(broadcast_if_small(before),
                    (F.col("length") == F.col("_length")) & (F.col(part) == F.col("_part")))
              .withColumn(rank, F.col(rank) + F.col("_before")).drop("_length", "_part", "_before"))

    # The plan's size is bounded by the capacity, not by the number of pieces.
    plan = spark.createDataFrame(
        plan_slots(counts, capacity),
        "_length long, _first long, _end long, _sequence long, _each long, _offset long")
    place = F.col(rank) - F.col("_first")
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                        & (F.col(rank) >= F.col("_first")) & (F.col(rank) < F.col("_end")))
            .select(*kept,
                    (F.col("_sequence") + F.floor(place / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + place % F.col("_each") * F.col("length")).alias("offset")))


def kept_order(pieces: DataFrame) -> list[str]:
    """Columns that settle ties between equal hashes."""
    return [c for c in ("doc_id", "piece") if c in pieces.columns]


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, for training; ``packed`` carries ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
