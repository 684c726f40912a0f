"""Recovering refused sales and adding files to a stored star, against a plain model."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.plans import extend
from starmart.sources.tables import read_sources

from . import brute


def _recovered(folder):
    records, _, shops, articles = brute.load(folder)
    raw = defaultdict(dict)
    for r in brute.rows(folder, "feed_lines"):
        raw[r["file_name"]][r["line_no"]] = r["raw"]

    def is_utf8(data):
        try:
            return bool(data.decode()) or True
        except UnicodeDecodeError:
            return False

    utf8 = {name for name, lines in raw.items() if all(map(is_utf8, lines.values()))}

    def known_name(name, known, index):
        if name is None or name in known:
            return name
        fits = index.get(name.strip(" ").upper(), ())
        return fits[0] if len(fits) == 1 else name

    indexes = []
    for known in (shops, articles):
        index = defaultdict(list)
        for name in known:
            index[name.strip(" ").upper()].append(name)
        indexes.append(index)
    for r in records:
        if r.reason is None:
            continue
        fields = r.fields
        if r.file_name in utf8:
            fields = [f.encode("iso8859_2").decode() for f in fields]
        date, shop, article, units, profit = (fields[i] if i < len(fields) else None for i in range(5))
        shop, article = known_name(shop, shops, indexes[0]), known_name(article, articles, indexes[1])
        day, units, profit = brute.parse_day(date), brute.parse_units(units), brute.parse_profit(profit)
        if len(fields) >= 5 and units and profit and day and shop in shops and article in articles:
            yield r.file_name, r.line_no, r.reason, day, shop, article, units, profit


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_new_files_are_chosen_without_shuffling_the_feed(spark, tiny, monkeypatch):
    root, chosen = tempfile.mkdtemp(prefix="starmart-files-"), []
    spark.createDataFrame([("known.csv",)], "file_name string").write.parquet(f"{root}/files")

    def keep_lines(pipeline, folder):
        chosen.append(pipeline.sources.feed_lines)
        raise InterruptedError

    monkeypatch.setattr(extend, "stage_classified", keep_lines)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.raises(InterruptedError):
            extend.load_new_files(read_sources(spark, tiny), root, root)
        assert "SortMergeJoin" not in chosen[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
