"""The load (records, reasons, lookups, star) against the plain-Python model."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from starmart.plans import jobs

from . import brute

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    from .conftest import data_root

    folder = f"{data_root()}/{request.param}"
    records, files, shops, articles = brute.load(folder)
    return folder, records, files, shops, articles


def test_scan_feed_matches_model(spark, case):
    folder, records, *_ = case
    got = {
        (r.file_name, r.line_no): (r.date, r.shop, r.article, r.units, r.profit, r.field_count)
        for r in jobs.scan_feed(spark, folder).collect()
    }
    want = {
        (r.file_name, r.line_no): (r.field(0), r.field(1), r.field(2), r.field(3), r.field(4),
                                   len(r.fields))
        for r in records
    }
    assert got == want


def test_parse_sales_matches_model(spark, case):
    folder, records, *_ = case
    got = {(r.file_name, r.line_no): (r.day, r.units, r.profit)
           for r in jobs.parse_sales(spark, folder).collect()}
    want = {(r.file_name, r.line_no): (r.day, r.units, r.profit) for r in records}
    assert got == want


def test_reasons_match_model(spark, case):
    folder, records, *_ = case
    got = {(r.file_name, r.line_no): r.reject_reason
           for r in jobs.rejected_sales(spark, folder).collect()}
    want = {(r.file_name, r.line_no): r.reason for r in records if r.reason}
    assert got == want
    summary = {r.reject_reason: r.records for r in jobs.reject_summary(spark, folder).collect()}
    assert summary == dict(Counter(r.reason for r in records if r.reason))


def test_lookups_match_model(spark, case):
    folder, _, _, shops, articles = case
    got = {r.shop: (r.shop_id, (r.land, r.region, r.state, r.shop))
           for r in jobs.dedupe_shops(spark, folder).collect()}
    assert got == shops
    got = {r.article: (r.article_id, (r.category, r.family, r["class"], r.article, r.price))
           for r in jobs.dedupe_articles(spark, folder).collect()}
    assert got == articles


def test_rollup_matches_model(spark, case):
    folder, records, *_ = case
    want = brute.rollup(brute.sales(records), ("land", "category", "year"))
    rows = jobs.rollup_sales(spark, folder).collect()
    got = {(r.land, r.category, r.year, r.grouping_id): (r.profit, r.units) for r in rows}
    assert got == want
    assert len(rows) == len(got)
    # Ordered by the levels, subtotals (NULL) last, grand total at the end.
    keys = [(r.land is None, r.land or "", r.category is None, r.category or "",
             r.year is None, r.year or 0, r.grouping_id) for r in rows]
    assert keys == sorted(keys)


def test_star_is_consistent(spark, case):
    folder, records, *_ = case
    accepted = [r for r in records if r.reason is None]
    fact = jobs.build_fact(spark, folder)
    assert fact.count() == len(accepted)
    joined = jobs.star_join_sales(spark, folder)
    assert joined.count() == len(accepted)
    totals = joined.agg({"units": "sum", "profit": "sum"}).first()
    assert totals["sum(units)"] == sum(r.units for r in accepted)
    assert totals["sum(profit)"] == sum((r.profit for r in accepted), Decimal(0))
    keys = {r.dimension: (r.rows, r.distinct_keys)
            for r in jobs.surrogate_keys(spark, folder).collect()}
    assert all(rows == distinct for rows, distinct in keys.values())
    assert keys["time"][0] == len({r.day for r in accepted})
    assert keys["location"][0] == len({r.loc[1] for r in accepted})
    assert keys["product"][0] == len({r.prod[1] for r in accepted})


def test_star_join_equals_accepted_rows(spark, tiny):
    from starmart.plans.pipeline import Pipeline

    star = Pipeline.from_folder(spark, tiny).star
    joined = star.joined()
    assert joined.columns == star.sales.columns
    assert joined.exceptAll(star.sales).count() == 0
    assert star.sales.exceptAll(joined).count() == 0
