"""Dealing records into shards of nearly equal bytes by sampled splitters.

Records are ordered by a key. A sample, in which a record's chance grows with
its size, shows where the quantiles of the bytes lie; the keys there split the
order into many small ranges. The ranges are then measured exactly, those that
came out overfull are split again, and consecutive ranges are joined into
shards. A record's slot is its place in its shard's order.

The key follows the text, so equal texts lie side by side, and then the id, so
that a text with very many copies can be divided like any other stretch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import quoted, stage, unused_name, without

SHARDS = 8
# Ranges to a shard: a shard is off its ideal size by at most half a range.
RANGES_PER_SHARD = 256
RANGE_BYTES = 256 * 1024 * 1024
MOST_RANGES = 65_536
# Expected sample rows for each range, and how often overfull ranges are split.
SAMPLE_PER_RANGE = 32
SPLIT_ROUNDS = 6
# Low bits of the key that tell apart the copies of one text.
COPY_BITS = 24


def text_key(text: Column, *ids: Column) -> Column:
    """A long that orders records by text hash, then by id hash."""
    high = F.shiftleft(F.shiftright(F.xxhash64(text), COPY_BITS), COPY_BITS)
    return high.bitwiseOR(F.xxhash64(*ids).bitwiseAND(F.lit((1 << COPY_BITS) - 1)))


def draw_sample(keys: DataFrame, per_byte: float, seed: int) -> list:
    """Keys drawn in proportion to their size, each with the bytes it stands for."""
    chance = F.col("bytes") * F.lit(float(per_byte))
    draw = F.shiftrightunsigned(F.xxhash64("key", "bytes", F.lit(seed)), 1) / F.lit(2.0 ** 63)
    return (keys.where(draw < chance)
            .select("key", F.greatest(F.col("bytes").cast("double"), F.lit(1 / per_byte)).alias("weight"))
            .collect())


def quantile_keys(sample: list, parts: int) -> np.ndarray:
    """The sampled keys that cut the sampled weight into equal parts."""
    if not sample or parts < 2:
        return np.array([], dtype=np.int64)
    keys = np.array([r.key for r in sample], dtype=np.int64)
    order = np.argsort(keys, kind="stable")
    weight = np.cumsum(np.array([r.weight for r in sample])[order])
    at = np.searchsorted(weight, weight[-1] * np.arange(1, parts) / parts)
    return np.unique(keys[order][np.minimum(at, len(keys) - 1)])


def range_of(key: Column, splitters: np.ndarray) -> Column:
    """The number of the range that holds the key; a splitter opens its range."""

    @F.pandas_udf("int")
    def locate(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype("int32"))

    return locate(key)


def in_ranges(key: Column, splitters: np.ndarray, chosen: np.ndarray) -> Column:
    """Whether one of the ``chosen`` ranges holds the key."""

    @F.pandas_udf("boolean")
    def inside(keys: pd.Series) -> pd.Series:
        return pd.Series(np.isin(np.searchsorted(splitters, keys.to_numpy(), side="right"), chosen))

    return inside(key)


def measure_ranges(keys: DataFrame, splitters: np.ndarray) -> pd.DataFrame:
    """Exact bytes, rows and key span of every range that has rows."""
    found = (keys.groupBy(range_of(F.col("key"), splitters).alias("range"))
             .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"),
                  F.min("key").alias("low"), F.max("key").alias("high")).collect())
    return pd.DataFrame(found, columns=["range", "bytes", "rows", "low", "high"],
                        dtype="int64").sort_values("range")


def find_ranges(keys: DataFrame, shards: int) -> tuple[np.ndarray, pd.DataFrame]:
    """Splitters and the exact measures of their ranges; ``keys`` has key and bytes."""
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    parts = int(min(MOST_RANGES, max(shards * RANGES_PER_SHARD, total // RANGE_BYTES)))
    target = max(1.0, total / parts)
    per_byte = SAMPLE_PER_RANGE / target
    splitters = quantile_keys(draw_sample(keys, per_byte, 0), parts)
    ranges = measure_ranges(keys, splitters)
    for seed in range(1, SPLIT_ROUNDS):
        overfull = ranges[(ranges.bytes > 2 * target) & (ranges.low < ranges.high)]
        if overfull.empty:
            break
        inside = keys.where(in_ranges(F.col("key"), splitters, overfull.range.to_numpy()))
        sample = pd.DataFrame(draw_sample(inside, per_byte, seed), columns=["key", "weight"])
        owner = np.searchsorted(splitters, sample.key.to_numpy(dtype=np.int64), side="right")
        drawn = {own: list(rows.itertuples()) for own, rows in sample.groupby(owner)}
        finer = [splitters, overfull.high.to_numpy(dtype=np.int64)]
        for own, size in zip(overfull.range, overfull.bytes, strict=True):
            finer.append(quantile_keys(drawn.get(own, []), int(size // target) + 1))
        splitters = np.unique(np.concatenate(finer))
        ranges = measure_ranges(keys, splitters)
    return splitters, ranges


def assign_shards(records: DataFrame, key: Column, size: Column, shards: int = SHARDS) -> DataFrame:
    """``records`` with ``shard`` (0 up) and ``slot`` (gapless from 0 in each shard).

    Shards get consecutive stretches of the key order with nearly equal sums of
    ``size``, which is positive; they can differ by about one range or one
    record, whichever is larger. Every row is placed, repeated ones too. With
    fewer records than shards, some shards stay empty. Columns already named
    ``shard`` or ``slot`` are replaced.
    """
    records = without(records, ["shard", "slot"])
    kept = [quoted(c) for c in records.columns]
    own_key, own_range = (unused_name(records, n) for n in ("_key", "_range"))
    keys = stage(records.select(key.alias("key"), size.cast("long").alias("bytes")), "shard-keys")
    splitters, ranges = find_ranges(keys, shards)

    middle = ranges.bytes.cumsum() - ranges.bytes / 2
    shard = np.minimum(shards - 1, middle * shards // max(1, ranges.bytes.sum())).astype(int)
    first = ranges.rows.groupby(shard).cumsum() - ranges.rows
    plan = records.sparkSession.createDataFrame(
        [(int(a), int(b), int(c)) for a, b, c in zip(ranges.range, shard, first, strict=True)],
        "_planned int, _shard int, _first long")
    in_range = Window.partitionBy(own_range).orderBy(own_key, F.xxhash64(*kept))
    return (records.withColumn(own_key, key)
            .withColumn(own_range, range_of(F.col(own_key), splitters))
            .withColumn("slot", F.row_number().over(in_range) - 1)
            .join(F.broadcast(plan), F.col(own_range) == F.col("_planned"))
            .select(*kept, F.col("_shard").alias("shard"),
                    (F.col("slot") + F.col("_first")).alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder below ``path``, every file in slot order.

    The rows stay in the tasks that numbered them, so a shard is written by many
    tasks at once and no text moves a second time. ``slot`` orders the whole shard.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
