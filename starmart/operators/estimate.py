"""Quick answers over the sales: quantile summaries, heavy hitters, samples.

Every aggregate shrinks to a bounded or small state per group within each task,
and only that crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.cube import rollup_view

# Samples are drawn in steps of one in so many lines.
SAMPLE_STEPS = 1_000_000


def distinct_per(sales: DataFrame, group: str, item: str) -> DataFrame:
    """``group`` and its number of different ``item`` values, as ``articles``.

    Repeated pairs go within each task, and the rest are spread by both
    columns, so a hot group is counted by many tasks.
    """
    return sales.select(group, item).distinct().groupBy(group).agg(F.count(item).alias("articles"))


def profit_quantiles(sales: DataFrame, group: str = "category",
                     accuracy: int = 10_000) -> DataFrame:
    """``group``, sales, q50, q90, q99 of profit per sale.

    Greenwald-Khanna summaries: each returned value is a profit that occurs,
    with rank error at most sales / ``accuracy``.
    """
    quantiles = F.percentile_approx(F.col("profit").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return sales.groupBy(group).agg(
        F.count("*").alias("sales"), quantiles.alias("_q")
    ).select(
        group, "sales",
        F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"),
    )


def heavy_hitters(sales: DataFrame, item: str = "shop", share: float = 0.01) -> DataFrame:
    """``item``, records for items holding at least ``share`` of all rows.

    Counts are exact: tasks count before the shuffle, which then holds a row
    per item and task. The total adds up those counts.
    """
    counts = sales.groupBy(item).agg(F.count("*").alias("records"))
    total = counts.agg(F.sum("records")).scalar()
    return counts.where(F.col(item).isNotNull() & (F.col("records") >= total * share))


def sample_lines(feed_lines: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """A repeatable sample of feed lines by file and line number; copies stay together.

    It is drawn before any other step, so that those work on the sample alone.
    """
    place = F.pmod(F.xxhash64("file_name", "line_no", F.lit(seed)), F.lit(SAMPLE_STEPS))
    return feed_lines.where(place < round(fraction * SAMPLE_STEPS))


def rollup_of_sample(sample: DataFrame, fraction: float, location: str = "land",
                     product: str = "category", time: str = "year") -> DataFrame:
    """The rollup estimated from a sample of sales, scaled by 1/``fraction``.

    Columns as in the rollup, plus ``sampled_sales``: the sample rows behind
    each estimate, so a reader can judge its reliability.
    """
    view = rollup_view(sample.withColumn("sampled_sales", F.lit(1).cast("long")),
                       location, product, time, measures=("profit", "units", "sampled_sales"))
    scale = F.lit(1.0 / fraction)
    return view.select(
        location, product, time,
        (F.col("profit") * scale).cast("decimal(28,2)").alias("profit"),
        F.round(F.col("units") * scale).cast("long").alias("units"),
        "grouping_id",
        F.coalesce("sampled_sales", F.lit(0)).cast("long").alias("sampled_sales"),
    )
