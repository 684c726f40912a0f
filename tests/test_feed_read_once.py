"""Jobs that use the sales several times keep what they need instead of reading the feed again."""

from __future__ import annotations

import pytest

from starmart.operators.cube import all_views, navigate
from starmart.plans import jobs
from starmart.plans.pipeline import Pipeline


def _reads_feed(df) -> bool:
    return any("feed_lines" in file for file in df.inputFiles())


@pytest.mark.parametrize("job", [jobs.star_join_sales, jobs.shop_segments, jobs.forecast_state_units])
def test_result_does_not_read_the_feed_again(spark, tiny, job):
    assert _reads_feed(Pipeline.from_folder(spark, tiny).sales)
    assert not _reads_feed(job(spark, tiny))


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_session_sums_only_the_levels_it_visits(spark, tiny):
    sales = Pipeline.from_folder(spark, tiny).sales
    plan = _plan(navigate(sales.select("land", "region", "category", "year", "quarter", "shop", "profit", "units"),
                          [("drill", "time"), ("drill", "location")]))
    groupings = [line.split("]")[0] for line in plan.splitlines() if "Aggregate [" in line]
    assert groupings and not any("shop#" in grouping and "region#" in grouping for grouping in groupings)


def test_summed_sales_are_not_summed_again_first(spark, tiny):
    sales = Pipeline.from_folder(spark, tiny).sales
    views = [("state", "article", "month"), ("land", "article", "year")]
    stored = sales.groupBy("land", "state", "article", "month", "year").sum("profit", "units").toDF(
        "land", "state", "article", "month", "year", "profit", "units").checkpoint()
    plans = [_plan(all_views(stored, views, summed=summed)).count("Aggregate [") for summed in (False, True)]
    assert plans[1] < plans[0]
    assert sorted(all_views(stored, views, summed=True).collect(), key=str) == sorted(all_views(sales, views).collect(), key=str)
