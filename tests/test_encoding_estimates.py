"""Byte profiles against Python, and estimates against exact answers."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from starmart.plans import jobs

from . import brute
from .conftest import data_root


@pytest.fixture(scope="module")
def odd_lines():
    seen = {}
    for r in brute.rows(f"{data_root()}/odd", "feed_lines"):
        seen[(r["file_name"], r["line_no"])] = r
    return seen


def test_encoding_profile_counts_bytes(spark, odd_lines):
    occurrences, lines = Counter(), Counter()
    for r in odd_lines.values():
        high = [b for b in r["raw"] if b >= 128]
        occurrences.update(high)
        lines.update(set(high))
    rows = jobs.encoding_profile(spark, f"{data_root()}/odd").collect()
    assert {r.charset for r in rows} == {"ISO-8859-1", "ISO-8859-2", "windows-1250"}
    for r in rows:
        assert (r.occurrences, r.lines) == (occurrences[r.byte], lines[r.byte])
        codec = {"ISO-8859-1": "latin_1", "ISO-8859-2": "iso8859_2", "windows-1250": "cp1250"}
        try:
            want = bytes([r.byte]).decode(codec[r.charset])
        except UnicodeDecodeError:
            want = None
        assert r.decoded == want
    assert len(rows) == 3 * len(occurrences)


def test_encoding_by_file(spark, odd_lines):
    model = defaultdict(lambda: [0, 0, 0, 0, False])
    for (file_name, line_no), r in odd_lines.items():
        raw = r["raw"]
        m = model[file_name]
        high = sum(1 for b in raw if b >= 128)
        m[0] += 1
        m[1] += high
        if high:
            try:
                raw.decode("utf-8")
                m[2] += 1
            except UnicodeDecodeError:
                m[3] += 1
        if line_no == 1 and raw.startswith(b"\xef\xbb\xbf"):
            m[4] = True
    got = {r.file_name: [r.lines, r.non_ascii_bytes, r.utf8_lines, r.latin_lines, r.bom]
           for r in jobs.encoding_by_file(spark, f"{data_root()}/odd").collect()}
    assert got == dict(model)


@pytest.fixture(scope="module")
def sales():
    records, *_ = brute.load(f"{data_root()}/sf0.01")
    return brute.sales(records)


def test_distinct_articles_within_bounds(spark, sales):
    exact = defaultdict(set)
    for s in sales:
        exact[s["state"]].add(s["article"])
    got = {r.state: r.articles
           for r in jobs.approx_distinct_articles_per_state(spark, f"{data_root()}/sf0.01").collect()}
    assert set(got) == set(exact)
    for state, articles in exact.items():
        n = len(articles)
        if n < 100:
            assert got[state] == n
        else:
            assert abs(got[state] - n) <= 0.05 * n


def test_profit_quantiles_rank_condition(spark, sales):
    per = defaultdict(list)
    for s in sales:
        per[s["category"]].append(float(s["profit"]))
    rows = jobs.approx_profit_quantiles(spark, f"{data_root()}/sf0.01").collect()
    assert {r.category for r in rows} == set(per)
    for r in rows:
        values = sorted(per[r.category])
        n = len(values)
        assert r.sales == n
        assert r.q50 <= r.q90 <= r.q99
        for q, value in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert value in values
            lo, hi = values.index(value), n - 1 - values[::-1].index(value)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_heavy_shops(spark, sales):
    counts = Counter(s["shop"] for s in sales)
    n = len(sales)
    got = {r.shop: r.records for r in jobs.approx_heavy_shops(spark, f"{data_root()}/sf0.01").collect()}
    for shop, c in counts.items():
        if c >= 0.01 * n:
            assert shop in got
        if c < 0.009 * n:
            assert shop not in got
    for shop, c in got.items():
        assert abs(c - counts[shop]) <= 0.001 * n


def test_forecast_and_segments_cover_every_member(spark, sales):
    folder = f"{data_root()}/sf0.01"
    forecast = jobs.forecast_state_units(spark, folder).collect()
    assert {r.state for r in forecast} == {s["state"] for s in sales}
    last = max((s["year"], s["quarter"]) for s in sales)
    nxt = (last[0] + last[1] // 4, last[1] % 4 + 1)
    assert {(r.year, r.quarter) for r in forecast} == {nxt}
    assert all(r.forecast_units >= 0 for r in forecast)
    segments = jobs.shop_segments(spark, folder).collect()
    assert {r.shop for r in segments} == {s["shop"] for s in sales}
    assert all(0 <= r.segment < 4 and 0 < r.top_share <= 1 for r in segments)


def test_forecast_recovers_a_seasonal_series(spark):
    from starmart.operators.segments import forecast_next_quarter

    # Made-up quarterly units: a flat level times a fixed seasonal pattern,
    # two full years; the quarter after them is held out and known.
    season = {1: 80, 2: 100, 3: 120, 4: 100}
    rows = [("Flat", year, q, units) for year in (2016, 2017) for q, units in season.items()]
    rows += [("Rising", 2016 + (t // 4), t % 4 + 1, 100 + 10 * t) for t in range(8)]
    sales = spark.createDataFrame(rows, "state string, year int, quarter int, units int")
    got = {r.state: r for r in forecast_next_quarter(sales).collect()}
    assert (got["Flat"].year, got["Flat"].quarter) == (2018, 1)
    assert got["Flat"].forecast_units == season[1]
    assert got["Rising"].forecast_units == 100 + 10 * 8
    assert got["Rising"].history_quarters == 8


def test_segments_separate_distinct_mixes(spark):
    from starmart.operators.segments import shop_segments

    # Made-up shops: three sell only audio, three only video.
    rows = [(f"A{i}", "Audio") for i in range(3) for _ in range(5)]
    rows += [(f"V{i}", "Video") for i in range(3) for _ in range(5)]
    sales = spark.createDataFrame(rows, "shop string, category string")
    got = {r.shop: r for r in shop_segments(sales, ["Audio", "Video"], k=2).collect()}
    assert len({got[f"A{i}"].segment for i in range(3)}) == 1
    assert len({got[f"V{i}"].segment for i in range(3)}) == 1
    assert got["A0"].segment != got["V0"].segment
    assert got["A0"].top_category == "Audio" and got["A0"].top_share == 1.0
