"""Different articles per cube row, against sets built sale by sale."""

from __future__ import annotations

from collections import defaultdict

from starmart.model import LOCATION, PRODUCT, TIME
from starmart.operators.cube import distinct_articles
from starmart.plans import jobs
from starmart.plans.pipeline import Pipeline

from . import brute


def _counts(sales):
    sold = defaultdict(set)
    for place in LOCATION.levels:
        for product in PRODUCT.levels[:3]:
            for time in TIME.levels:
                sold[place, product, time, None, None, None, 7] = set()
                for s in sales:
                    values = [None if s[c] is None else str(s[c]) for c in (place, product, time)]
                    for kept, grouping_id in ((3, 0), (2, 1), (1, 3), (0, 7)):
                        scope = (*values[:kept], *[None] * (3 - kept))
                        sold[place, product, time, *scope, grouping_id].add(s["article"])
    return {row: len(names) for row, names in sold.items()}


def _got(df):
    rows = df.collect()
    found = {tuple(r)[:7]: r.articles for r in rows}
    assert len(found) == len(rows)
    return found


def test_counts_equal_sets_of_names(spark, tiny):
    assert _got(jobs.distinct_articles_all_levels(spark, tiny)) == _counts(brute.sales(brute.load(tiny)[0]))


def test_without_sales_each_view_has_its_total(spark, tiny):
    sales = Pipeline.from_folder(spark, tiny).sales
    assert _got(distinct_articles(spark.createDataFrame([], sales.schema))) == _counts([])
    nameless = [r.asDict() | {"region": None, "family": None} for r in sales.limit(30).collect()]
    df = spark.createDataFrame([tuple(r[c] for c in sales.columns) for r in nameless], sales.schema)
    assert _got(distinct_articles(df)) == _counts(nameless)
