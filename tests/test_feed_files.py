"""Reading delivered CSV files from disk into feed lines."""

from __future__ import annotations

import os
import random
import tempfile
from starmart.plans.pipeline import Pipeline
from starmart.sources.feed import read_feed_files
from starmart.sources.tables import SOURCE_SCHEMAS

from . import brute
from .conftest import data_root


def test_files_become_lines(spark):
    folder = tempfile.mkdtemp(prefix="starmart-files-")
    # A made-up delivery: Windows line ends, ISO-8859-2 bytes, a trailing newline.
    first = "date;shop;article;units;profit\r\n01.02.2017;Shop Ł1;Cam A;2;10,50\r\n\r\n"
    second = "Datum;Filiale;Artikel;Menge;Gewinn\n1.2.2017;Shop B1;|Box;Ö|;1;1,00"
    for name, text in (("a.csv", first), ("b.csv", second)):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(text.encode("iso8859_2"))
    rows = read_feed_files(spark, folder).collect()
    got = {(os.path.basename(r.file_name), r.line_no): bytes(r.raw) for r in rows}
    assert got == {
        ("a.csv", 1): b"date;shop;article;units;profit\r",
        ("a.csv", 2): "01.02.2017;Shop Ł1;Cam A;2;10,50\r".encode("iso8859_2"),
        ("a.csv", 3): b"\r",
        ("b.csv", 1): b"Datum;Filiale;Artikel;Menge;Gewinn",
        ("b.csv", 2): "1.2.2017;Shop B1;|Box;Ö|;1;1,00".encode("iso8859_2"),
    }
    schema = read_feed_files(spark, folder).schema
    assert [(f.name, f.dataType) for f in schema] == \
        [(f.name, f.dataType) for f in SOURCE_SCHEMAS["feed_lines"]]


def test_load_from_files_equals_load_from_table(spark):
    source = f"{data_root()}/sf0.001"
    folder = tempfile.mkdtemp(prefix="starmart-files-")
    by_file = {}
    for r in brute.rows(source, "feed_lines"):
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["raw"]
    for name, lines in by_file.items():
        with open(os.path.join(folder, name.replace("/", "_")), "wb") as f:
            f.write(b"\n".join(lines[i] for i in sorted(lines)) + b"\n")
    from_table = Pipeline.from_folder(spark, source)
    from_files = Pipeline(from_table.sources.replace(feed_lines=read_feed_files(spark, folder)))
    want = sorted(map(tuple, from_table.outcome_counts().collect()))
    assert sorted(map(tuple, from_files.outcome_counts().collect())) == want


def test_one_file_is_numbered_across_its_parts(spark):
    """A made-up file with a byte-order mark, blank lines, any bytes and long lines."""
    folder = tempfile.mkdtemp(prefix="starmart-files-")
    draw = random.Random(4)
    lines = [draw.randbytes(draw.choice([0, 1, 20, 300])).replace(b"\n", b"") for _ in range(5_000)]
    lines[0], lines[-1] = b"\xef\xbb\xbfhead", b"last"
    for name, end in (("a.csv", b""), ("b.csv", b"\n")):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"\n".join(lines) + end)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        parts = spark.read.text(folder).rdd.getNumPartitions()
        rows = read_feed_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert parts > 10
    for name in ("a.csv", "b.csv"):
        own = {r.line_no: bytes(r.raw) for r in rows if r.file_name.endswith(name)}
        assert [own[i + 1] for i in range(len(own))] == lines
