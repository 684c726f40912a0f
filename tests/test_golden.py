"""A small hand-made delivery with every kind of defect, and its exact results.

All rows below are made up for this test. The feed is written as
ISO-8859-2 bytes; 'Ł' is there because its byte means another letter in
ISO-8859-1, so a wrong charset would not match the shop.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import cube, hierarchy, report
from starmart.plans.pipeline import Pipeline
from starmart.sources.tables import SOURCE_SCHEMAS, Sources

FEED = """date;shop;article;units;profit
15.01.2017;Shop B1;Cam A;2;10,50
02.05.2017;Shop XX;Cam A;7;7,00
20.02.2017;Shop B2;Cam B;1;5,25
31.03.2017;Shop B1;|Box;Ö|;4;8,00
1.4.2017;Shop B1;Cam A;3;15,75
15.01.2018;Shop B1;Cam A;5;20,00;extra
15.01.2017;Shop M1;|Box;Ö|;6;12,00
01.10.2017;Shop Ł1;Cam B;-2;-10,50
15.01.2017;Shop B1;Cam A;2;10,50
02.05.2017;Shop B1;Cam A;0;3,00
02.05.2017;Shop XX;Cam A;1;0,00
02.05.2017;Shop B1;Cam Z;1;1,00
02.05.2017;Shop B1;Cam A;1;1.234,56
02.05.2017;Shop B1;Cam A;x;0,00
31.02.2017;Shop B1;Cam A;1;1,00
02.05.2017;Shop B1;Cam A"""

MASTER = {
    "landid": [(1, "Deutschland"), (2, "Österreich")],
    "regionid": [(1, 1, "Ost"), (2, 1, "Süd"), (3, 2, "Donau")],
    "stadtid": [(1, 1, "Berlin"), (2, 2, "München"), (3, 3, "Wien"), (4, 2, "Nürnberg")],
    "shopid": [(1, 1, "Shop B1"), (2, 1, "Shop B2"), (3, 2, "Shop M1"), (4, 3, "Shop Ł1"),
               (5, 4, "Shop N1")],
    "productcategoryid": [(1, "Video"), (2, "Audio")],
    "productfamilyid": [(1, 1, "Kamera"), (2, 2, "Hifi")],
    "productgroupid": [(1, 1, "Camcorder"), (2, 2, "Boxen")],
    "articleid": [(1, 1, "Cam A", 499.0), (2, 1, "Cam B", 299.0), (3, 2, "Box;Ö", 99.5)],
}


def _sources(spark, feed_text=FEED, **overrides) -> Sources:
    delivered = dt.datetime(2018, 2, 1, 8, 0)
    lines = [("feed/2018/02/01/sales.csv", i + 1, delivered, line.encode("iso8859_2"))
             for i, line in enumerate(feed_text.split("\n"))]
    tables = {name: spark.createDataFrame(overrides.get(name, rows), SOURCE_SCHEMAS[name])
              for name, rows in MASTER.items()}
    return Sources(feed_lines=spark.createDataFrame(lines, SOURCE_SCHEMAS["feed_lines"]), **tables)


@pytest.fixture(scope="module")
def golden(spark):
    return Pipeline(_sources(spark))


def test_load_outcomes(golden):
    counts = {r.outcome: r.records for r in golden.outcome_counts().collect()}
    assert counts == {"accepted": 8, "bad_number": 3, "zero_measure": 2, "unknown_shop": 1,
                      "unknown_article": 1, "bad_date": 1}
    star = golden.star
    assert star.dim_location.count() == 4
    assert star.dim_product.count() == 3
    assert star.dim_time.count() == 6
    assert star.fact_sales.groupBy("product_id", "location_id", "time_id").count() \
        .where("count > 1").count() == 1


def test_rollup_rows_in_order(golden):
    rows = [tuple(r) for r in cube.rollup_view(golden.sales, "land", "category", "year").collect()]
    d = Decimal
    assert rows == [
        ("Deutschland", "Audio", 2017, d("20.00"), 10, 0),
        ("Deutschland", "Audio", None, d("20.00"), 10, 1),
        ("Deutschland", "Video", 2017, d("42.00"), 8, 0),
        ("Deutschland", "Video", 2018, d("20.00"), 5, 0),
        ("Deutschland", "Video", None, d("62.00"), 13, 1),
        ("Deutschland", None, None, d("82.00"), 23, 3),
        ("Österreich", "Video", 2017, d("-10.50"), -2, 0),
        ("Österreich", "Video", None, d("-10.50"), -2, 1),
        ("Österreich", None, None, d("-10.50"), -2, 3),
        (None, None, None, d("71.50"), 21, 7),
    ]


def test_crosstab_with_two_columns(golden):
    shown = report.first_articles(golden.star.dim_product, 2)
    rows = [(r.label, r.p0, r.p1, r.shown_total, r.total)
            for r in report.crosstab(golden.sales, shown, width=2).collect()]
    assert rows == [
        ("Berlin, Quarter 1, 2017", 4, 4, 8, 9),
        ("Berlin, Quarter 1, 2018", 0, 5, 5, 5),
        ("Berlin, Quarter 2, 2017", 0, 3, 3, 3),
        ("Total", 4, 12, 16, 17),
        ("München, Quarter 1, 2017", 6, 0, 6, 6),
        ("Total", 6, 0, 6, 6),
        ("Wien, Quarter 4, 2017", 0, 0, 0, -2),
        ("Total", 0, 0, 0, -2),
        ("Table Total", 10, 12, 22, 21),
    ]


def test_literal_city_join_loses_a_shop(spark):
    sources = _sources(spark)
    assert hierarchy.flatten_location(sources).count() == 5
    literal = hierarchy.flatten_location(sources, literal_city_join=True)
    assert {r.shop for r in literal.collect()} == {"Shop B1", "Shop B2", "Shop M1", "Shop Ł1"}


def test_highest_id_wins_a_shared_name(spark):
    shops = MASTER["shopid"] + [(6, 2, "Shop B2")]
    pipeline = Pipeline(_sources(spark, shopid=shops))
    assert pipeline.star.fact_sales.count() == 8
    moved = pipeline.sales.where(F.col("shop") == "Shop B2").select("state").collect()
    assert [r.state for r in moved] == ["München"]


def test_quarter_merges_across_years(golden):
    view = cube.CubeView().drill_down("time").to_df(golden.sales)
    row = view.where("land = 'Deutschland' and category = 'Video' and quarter = 1").first()
    assert (row.profit, row.units) == (Decimal("46.25"), 10)


def test_header_only_feed_gives_one_total(spark):
    pipeline = Pipeline(_sources(spark, feed_text=FEED.split("\n")[0]))
    rows = [tuple(r) for r in cube.CubeView().to_df(pipeline.sales).collect()]
    assert rows == [(None, None, None, None, None, 7)]
