"""Turning raw feed lines into CSV records.

``feed_lines`` holds one row per line of a delivered file. A line may have
been ingested twice (identical copies); every (file_name, line_no) counts
once. Line 1 of each file is its header and empty lines are skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.charsets import decode_single_byte, decode_text
from starmart.functions.parsing import drop_trailing_cr, field, split_fields
from starmart.session import broadcast_if_small, work_dir

FEED_CHARSET = "ISO-8859-2"
FIELD_NAMES = ("date", "shop", "article", "units", "profit")


def distinct_lines(feed_lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no).

    Rows sharing (file_name, line_no) are copies, identical in every column,
    so a ``distinct`` over all columns keeps each line once. It groups by key
    columns only, which runs as a code-generated hash aggregation and drops
    copies within an input split before the exchange. This is the one
    shuffle of the whole feed; line keys are nearly unique, so it cannot be
    skewed by a hot shop or article.
    """
    return feed_lines.select("file_name", "line_no", "delivered_at", "raw").distinct()


def decoded_lines(lines: DataFrame, charset: str = FEED_CHARSET) -> DataFrame:
    """Adds ``text``: the line decoded without its trailing carriage return."""
    return lines.withColumn("text", drop_trailing_cr(decode_single_byte(F.col("raw"), charset)))


def scan_lines(lines: DataFrame, charset: str = FEED_CHARSET) -> DataFrame:
    """Flags records and splits them into fields; keeps every line.

    Adds ``is_record`` (not a header, not empty), ``field_count`` and the
    first five fields as text. Keeping non-records lets per-file reports
    count files that hold nothing but a header.

    Separator and quote are ASCII and so the same byte in every candidate
    charset: the line is split as ISO-8859-1 text (a plain byte-to-char
    mapping) and only the five kept fields are translated to the feed's
    charset, so trailing extra fields cost nothing.
    """
    latin1 = drop_trailing_cr(decode_single_byte(F.col("raw"), "ISO-8859-1"))
    is_record = (F.col("line_no") > 1) & (F.col("_latin1") != "")
    fields = F.when(is_record, split_fields(F.col("_latin1")))
    return (
        lines.withColumn("_latin1", latin1)
        .withColumn("is_record", is_record)
        .withColumn("_fields", fields)
        .select(
            "file_name",
            "line_no",
            "delivered_at",
            "is_record",
            *[decode_text(field(F.col("_fields"), i), charset).alias(name)
              for i, name in enumerate(FIELD_NAMES)],
            F.size("_fields").cast("int").alias("field_count"),
        )
    )


BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files as ``feed_lines`` rows: file_name, line_no, delivered_at, raw.

    A file of any size is read in parallel, in blocks. Only the end of a block
    shows how many lines it holds, so the lines are written once to the work
    folder, each with its place in its block; the blocks before give the rest of
    its number. A line ends at each ``\\n`` and nowhere else, and keeps its bytes
    whatever the charset. ``delivered_at`` is the file's modification time.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("_metadata.file_size").alias("file_bytes"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),  # gapless within a block
        F.col("value").cast("binary").alias("raw"),
    )
    target = f"{work_dir(spark)}/starmart/feed-files/{uuid.uuid4().hex}"
    lines.write.parquet(target)
    stored = spark.read.schema(lines.schema).parquet(target)

    file = Window.partitionBy("file_name")
    blocks = (stored.groupBy("file_name", "block", "file_bytes")
              .agg(F.count("*").alias("lines"), F.min("place").alias("first"),
                   F.sum(F.octet_length("raw") + 1).alias("bytes"))
              .select("file_name", "block", "first",
                      (F.sum("lines").over(file.orderBy("block")) - F.col("lines")).alias("before"),
                      # The text reader leaves out a byte-order mark: three bytes are missing then.
                      (F.col("file_bytes") - F.sum("bytes").over(file) >= 2).alias("marked")))
    line_no = F.col("before") + F.col("place") - F.col("first") + 1
    mark = F.when(F.col("marked") & (F.col("line_no") == 1), F.lit(BYTE_ORDER_MARK)).otherwise(F.lit(b""))
    return (stored.join(broadcast_if_small(blocks), ["file_name", "block"]).withColumn("line_no", line_no)
            .select("file_name", "line_no", "delivered_at", F.concat(mark, F.col("raw")).alias("raw")))
