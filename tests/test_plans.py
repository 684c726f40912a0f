"""Shape of the physical plans: JVM-only, no cross products, one feed scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.model import HIERARCHIES, PROFIT
from starmart.operators.cube import all_views, distinct_articles
from starmart.plans import jobs

from .conftest import data_root

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _executed(df) -> str:
    """The final adaptive plan after running ``df`` (without the initial plan)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", ["rollup_sales", "crosstab_report", "feed_file_report",
                                 "rollup_finest", "top_articles_per_state", "enrich_sales"])
def test_plans_stay_in_the_jvm(spark, job):
    plan = _executed(getattr(jobs, job)(spark, f"{data_root()}/sf0.001"))
    for operator in FORBIDDEN:
        assert operator not in plan, operator
    assert "SortMergeJoin" not in plan


def test_rollup_reads_the_feed_once(spark):
    plan = _executed(jobs.rollup_sales(spark, f"{data_root()}/sf0.001"))
    feed_scans = [line for line in plan.split("\n") if "feed_lines" in line and "Scan" in line]
    assert len(feed_scans) == 1
    # The grand total reads the detail groups' shuffle instead of recomputing them.
    assert "ReusedExchange" in plan


def test_lookup_scans_read_only_needed_columns(spark):
    df = jobs.rollup_sales(spark, f"{data_root()}/sf0.001")
    plan = _executed(df)
    article_scan = [line for line in plan.split("\n") if "articleid.parquet" in line]
    assert article_scan and all("preis" in line or "ReadSchema" not in line for line in article_scan)
    shop_scan = [line for line in plan.split("\n") if "shopid.parquet" in line]
    assert shop_scan


def test_large_lookups_fall_back_to_shuffle_joins(spark):
    """Past the broadcast limit the same results come from shuffle joins."""
    folder = f"{data_root()}/odd"
    expected = sorted(map(tuple, jobs.reject_summary(spark, folder).collect()))
    expected_rollup = sorted(map(tuple, jobs.rollup_sales(spark, folder).collect()),
                             key=lambda r: tuple((v is None, str(v)) for v in r))
    spark.conf.set("starmart.broadcast.maxRows", "10")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.reject_summary(spark, folder)
        plan = _executed(df)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert sorted(map(tuple, df.collect())) == expected
        rollup = sorted(map(tuple, jobs.rollup_sales(spark, folder).collect()),
                        key=lambda r: tuple((v is None, str(v)) for v in r))
        assert rollup == expected_rollup
    finally:
        spark.conf.unset("starmart.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_groups_of_all_views_are_shuffled_only_as_sums_of_sales(spark):
    """Groups that name an article, day, shop or state are whole within a task."""
    names = [F.concat(F.lit(level), F.col("id")).alias(level) for h in HIERARCHIES for level in h.levels]
    views = all_views(spark.range(9).select(*names, F.lit(1).alias("units"), F.lit(2).cast(PROFIT).alias("profit")))
    plan = views._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert any("hashpartitioning(article" in line for line in shuffles)
    assert not any("grouping_id" in line or "_member" in line for line in shuffles)
    assert sum("_set" in line for line in shuffles) == 1


def test_articles_are_counted_where_their_sales_are_gathered(spark):
    """Only counts per land and region are shuffled with the row that they belong to."""
    names = [F.concat(F.lit(level), F.col("id")).alias(level) for h in HIERARCHIES for level in h.levels]
    counts = distinct_articles(spark.range(9).select(*names))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert sum("location_level" in line for line in shuffles) == 1
    assert not any("_member" in line for line in shuffles)
