"""Rollups, navigation, all views and the cross table against the Python model."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import cube, report
from starmart.plans import jobs
from starmart.plans.pipeline import Pipeline

from . import brute
from .conftest import data_root


@pytest.fixture(scope="module")
def odd_case(spark):
    folder = f"{data_root()}/odd"
    records, *_ = brute.load(folder)
    return folder, brute.sales(records), Pipeline.from_folder(spark, folder)


@pytest.mark.parametrize("levels", [("state", "family", "quarter"), ("shop", "article", "day"),
                                    ("region", "class", "month")])
def test_rollup_levels_match_model(odd_case, levels):
    _, sales, pipeline = odd_case
    rows = cube.rollup_view(pipeline.sales, *levels).collect()
    got = {(r[0], r[1], r[2], r.grouping_id): (r.profit, r.units) for r in rows}
    assert got == brute.rollup(sales, levels)


def test_drill_and_roll_moves():
    view = cube.CubeView()
    assert view.drill_down("time").levels() == ("land", "category", "quarter")
    assert view.roll_up("time").levels() == ("land", "category", "year")
    finest = cube.CubeView("shop", "article", "day")
    assert finest.drill_down("location").levels() == finest.levels()
    assert cube.CubeView("region", "family", "month").roll_up("time").levels() == \
        ("region", "family", "quarter")


def test_navigate_session(spark, odd_case):
    folder, sales, _ = odd_case
    rows = jobs.navigate_cube(spark, folder).collect()
    levels = {}
    for r in rows:
        levels.setdefault(r.step, (r.location_level, r.product_level, r.time_level))
    assert levels == {
        1: ("land", "category", "quarter"), 2: ("land", "category", "month"),
        3: ("region", "category", "month"), 4: ("region", "category", "month"),
        5: ("region", "family", "month"), 6: ("region", "class", "month"),
        7: ("region", "article", "month"), 8: ("region", "article", "month"),
        9: ("region", "article", "quarter"),
    }
    step9 = {(r.location, r.product, r.time, r.grouping_id): (r.profit, r.units)
             for r in rows if r.step == 9}
    want = {tuple(None if v is None else str(v) for v in k[:3]) + (k[3],): v
            for k, v in brute.rollup(sales, ("region", "article", "quarter")).items()}
    assert step9 == want


def test_all_views_laws(spark, odd_case):
    folder, sales, pipeline = odd_case
    views = cube.all_views(pipeline.sales)
    assert views.select("location_level", "product_level", "time_level").distinct().count() == 64
    totals = views.where(F.col("grouping_id") == 7).select("profit", "units").distinct().collect()
    assert len(totals) == 1
    assert totals[0].units == sum(s["units"] for s in sales)
    # Every subtotal equals the sum of its children within each view.
    keys = ["location_level", "product_level", "time_level"]
    detail = views.where("grouping_id = 0").groupBy(*keys, "location", "product").agg(
        F.sum("units").alias("u"), F.sum("profit").alias("p"))
    sub = views.where("grouping_id = 1").select(*keys, "location", "product", "units", "profit")
    mismatch = detail.join(sub, [*keys, "location", "product"], "full_outer").where(
        ~F.col("u").eqNullSafe(F.col("units")) | ~F.col("p").eqNullSafe(F.col("profit")))
    assert mismatch.count() == 0
    # One view equals the single rollup.
    one = views.where("location_level = 'state' and product_level = 'family' and "
                      "time_level = 'quarter'").collect()
    got = {(r.location, r.product, r.time, r.grouping_id): (r.profit, r.units) for r in one}
    want = {tuple(None if v is None else str(v) for v in k[:3]) + (k[3],): v
            for k, v in brute.rollup(sales, ("state", "family", "quarter")).items()}
    assert got == want


def _crosstab_model(sales, shown):
    rows = defaultdict(lambda: defaultdict(int))
    for s in sales:
        for scope in ((s["state"], s["quarter"], s["year"]), (s["state"],), ()):
            rows[scope]["total"] += s["units"]
            if s["article"] in shown:
                rows[scope][s["article"]] += s["units"]
    return rows


def test_crosstab_matches_model(spark, odd_case):
    _, sales, pipeline = odd_case
    shown = report.shown_articles(pipeline.star.dim_product)
    assert shown == sorted({s["article"] for s in sales})[:10]
    rows = report.crosstab(pipeline.sales, report.first_articles(pipeline.star.dim_product)).collect()
    model = _crosstab_model(sales, shown)
    assert [r.line for r in rows] == list(range(1, len(rows) + 1))
    states = sorted({s["state"] for s in sales})
    expected_labels = []
    for state in states:
        groups = sorted({(s["quarter"], s["year"]) for s in sales if s["state"] == state})
        expected_labels += [(f"{state}, Quarter {q}, {y}", (state, q, y)) for q, y in groups]
        expected_labels.append(("Total", (state,)))
    expected_labels.append(("Table Total", ()))
    assert [r.label for r in rows] == [label for label, _ in expected_labels]
    for r, (_, scope) in zip(rows, expected_labels):
        cells = model[scope]
        assert r.total == cells["total"]
        assert r.shown_total == sum(cells[a] for a in shown)
        for i in range(10):
            value = r[f"p{i}"]
            assert value == (cells[shown[i]] if i < len(shown) else None)


def test_margins_and_slices(spark, odd_case):
    folder, sales, pipeline = odd_case
    shown = report.shown_articles(pipeline.star.dim_product)
    margins = {r.state: (r.total, r.shown_total)
               for r in report.crosstab_margins(pipeline.sales,
                                                report.first_articles(pipeline.star.dim_product)).collect()}
    model = _crosstab_model(sales, shown)
    assert margins[None] == (model[()]["total"], sum(model[()][a] for a in shown))
    first_state = min(s["state"] for s in sales)
    got = {(r.state, r.article): r.units for r in jobs.state_article_slice(spark, folder).collect()}
    want = defaultdict(int)
    for s in sales:
        if s["state"] == first_state:
            want[(first_state, s["article"])] += s["units"]
    assert got == dict(want)


def test_top_articles_match_model(spark, odd_case):
    folder, sales, _ = odd_case
    sums = defaultdict(int)
    for s in sales:
        sums[(s["state"], s["article"])] += s["units"]
    per_state = defaultdict(list)
    for (state, article), units in sums.items():
        per_state[state].append((-units, article))
    want = {(state, rank + 1): (article, -neg)
            for state, items in per_state.items()
            for rank, (neg, article) in enumerate(sorted(items)[:3])}
    got = {(r.state, r.rank): (r.article, r.units)
           for r in jobs.top_articles_per_state(spark, folder).collect()}
    assert got == want


def test_empty_sales_roll_up_to_one_total(spark, odd_case):
    _, _, pipeline = odd_case
    empty = pipeline.sales.where(F.lit(False))
    rows = cube.rollup_view(empty, "land", "category", "year").collect()
    assert [tuple(r) for r in rows] == [(None, None, None, None, None, 7)]
    views = cube.all_views(empty)
    assert views.count() == 64
    no_articles = report.first_articles(pipeline.star.dim_product.where(F.lit(False)))
    table = report.crosstab(empty, no_articles).collect()
    assert [r.label for r in table] == ["Table Total"]
    assert [table[0][f"p{i}"] for i in range(10)] == [None] * 10
    assert (table[0].shown_total, table[0].total) == (0, 0)


def test_sampled_rollup_is_close(spark, odd_case):
    _, sales, pipeline = odd_case
    from starmart.operators.estimate import rollup_of_sample, sample_lines
    from starmart.plans.pipeline import Pipeline

    lines = sample_lines(pipeline.sources.feed_lines, 0.5)
    sample = Pipeline(pipeline.sources.replace(feed_lines=lines)).sales
    total = [r for r in rollup_of_sample(sample, 0.5).collect() if r.grouping_id == 7][0]
    true_units = sum(s["units"] for s in sales)
    assert abs(total.units - true_units) < 0.2 * abs(true_units)
    assert 0 < total.sampled_sales < len(sales)
    assert isinstance(total.profit, Decimal)
