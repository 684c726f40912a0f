"""Byte-level charset profiling of the raw feed.

Feed files should arrive in ISO-8859-2, but some are sent in UTF-8 or a
Windows code page. These jobs look at the bytes themselves: which non-ASCII
byte values occur and what each would mean in every candidate charset, and
per file whether its lines look like UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.charsets import CHARSETS, high_half
from starmart.model import schema

# Characters U+0080..U+00FF stand for the bytes 0x80..0xFF after ISO-8859-1 decoding.
_HIGH_CHARS = "[\\x{80}-\\x{FF}]"


def _high_chars(raw: F.Column) -> F.Column:
    """The line's bytes of value 128 and above, one character each."""
    return F.regexp_extract_all(F.decode(raw, "ISO-8859-1"), F.lit(_HIGH_CHARS), 0)


def charset_table(spark: SparkSession, charsets=tuple(CHARSETS)) -> DataFrame:
    """byte, charset, decoded: what every high byte means in each charset.

    A fixed table of 128 rows per charset (NULL where a charset leaves the
    byte undefined), built from the standard codec tables.
    """
    rows = [
        (0x80 + offset, charset, char)
        for charset in charsets
        for offset, char in enumerate(high_half(charset))
    ]
    return spark.createDataFrame(rows, schema("byte int, charset string, decoded string"))


def encoding_profile(lines: DataFrame, charsets=tuple(CHARSETS)) -> DataFrame:
    """byte, charset, occurrences, lines, decoded over distinct feed lines.

    Each line contributes one row per distinct high byte with its count in
    that line, so the aggregation has at most 128 groups and partial
    aggregation keeps the shuffle tiny whatever the feed size.
    """
    high = lines.select(_high_chars(F.col("raw")).alias("_chars"))
    per_line = high.select(
        F.explode(
            F.transform(
                F.array_distinct("_chars"),
                lambda c: F.struct(
                    F.ascii(c).alias("byte"),
                    F.size(F.filter("_chars", lambda x: x == c)).alias("n"),
                ),
            )
        ).alias("b")
    )
    counts = per_line.groupBy(F.col("b.byte").alias("byte")).agg(
        F.sum("b.n").cast("long").alias("occurrences"),
        F.count("*").alias("lines"),
    )
    table = charset_table(lines.sparkSession, charsets)
    return counts.join(F.broadcast(table), "byte").select(
        "byte", "charset", "occurrences", "lines", "decoded"
    )


def encoding_by_file(lines: DataFrame) -> DataFrame:
    """file_name, lines, non_ascii_bytes, utf8_lines, latin_lines, bom per file.

    A line with high bytes that is valid UTF-8 as a whole is a UTF-8 sign;
    one that is not is a single-byte (Latin) sign. ``bom`` is true when line
    1 starts with the UTF-8 byte-order mark EF BB BF.
    """
    high = F.size(_high_chars(F.col("raw")))
    has_high = high > 0
    valid_utf8 = F.is_valid_utf8(F.col("raw").cast("string"))
    bom = (F.col("line_no") == 1) & (F.hex(F.substring("raw", 1, 3)) == "EFBBBF")
    return lines.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.sum(high).cast("long").alias("non_ascii_bytes"),
        F.count_if(has_high & valid_utf8).alias("utf8_lines"),
        F.count_if(has_high & ~valid_utf8).alias("latin_lines"),
        F.max(bom).alias("bom"),
    )
