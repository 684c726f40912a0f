"""Shop segments by product mix, and a quarterly units forecast per city."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shop_segments(sales: DataFrame, categories: list[str], k: int = 4,
                  seed: int = 7) -> DataFrame:
    """shop, segment, sales, top_category, top_share.

    Each shop is described by the share of its sales (records, so returns
    count as activity) in every product category; k-means groups shops with
    a similar mix. ``categories`` is the category list of the master data
    (a fixed table), which makes the pivot's width known in advance. The counts
    per shop are kept, since k-means reads them many times.
    """
    mix = sales.groupBy("shop").agg(
        F.count("*").alias("sales"),
        *[F.count_if(F.col("category") == c).alias(f"_c{i}") for i, c in enumerate(categories)],
    ).checkpoint()
    shares = mix.select(
        "shop", "sales",
        *[(F.col(f"_c{i}") / F.col("sales")).alias(f"_s{i}") for i in range(len(categories))],
    )
    features = VectorAssembler(
        inputCols=[f"_s{i}" for i in range(len(categories))], outputCol="features"
    ).transform(shares)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(features)
    names = F.array(*[F.lit(c) for c in categories])
    values = F.array(*[F.col(f"_s{i}") for i in range(len(categories))])
    top = F.array_position(values, F.array_max(values))
    return model.transform(features).select(
        "shop",
        F.col("segment").cast("int").alias("segment"),
        F.col("sales").cast("long").alias("sales"),
        F.element_at(names, top.cast("int")).alias("top_category"),
        F.array_max(values).alias("top_share"),
    )


def forecast_next_quarter(sales: DataFrame, group: str = "state") -> DataFrame:
    """``group``, year, quarter, forecast_units, history_quarters, last_units.

    Per group, units per calendar quarter form a series over the quarter
    index t = 4 * year + quarter - 1, modelled as a linear trend plus a fixed
    effect per calendar quarter. The trend's slope is fitted on deviations
    from each quarter's own means (so seasonality does not bend it); the
    forecast for the quarter after the last one in the data is that
    quarter's mean units plus the slope times its distance from that
    quarter's mean index. A group without history in that quarter uses its
    overall means; a group with one point per quarter falls back to the
    plain trend, and one with a single point repeats it. All of it is
    built-in aggregates over per-group quarterly sums, which are kept so that
    the sales are read once.
    """
    quarterly = sales.groupBy(group, "year", "quarter").agg(F.sum("units").alias("units")).checkpoint()
    indexed = quarterly.withColumn("t", F.col("year") * 4 + F.col("quarter") - 1)
    # The quarter to forecast is one value for all groups: a scalar subquery.
    target = indexed.agg(F.coalesce(F.max("t") + 1, F.lit(0))).scalar()
    quarter = (target % 4 + 1).cast("int")
    per_quarter = indexed.groupBy(group, "quarter").agg(
        F.avg("t").alias("t_q"), F.avg("units").alias("y_q")
    )
    centred = indexed.join(per_quarter, [group, "quarter"])
    fit = centred.groupBy(group).agg(
        F.regr_slope(F.col("units") - F.col("y_q"), F.col("t") - F.col("t_q")).alias("seasonal_slope"),
        F.regr_slope("units", "t").alias("plain_slope"),
        F.avg("units").alias("y_all"),
        F.avg("t").alias("t_all"),
        F.count("*").alias("history_quarters"),
        F.max_by("units", "t").alias("last_units"),
    )
    same_quarter = per_quarter.where(F.col("quarter") == quarter).drop("quarter")
    joined = fit.join(same_quarter, group, "left")
    slope = F.coalesce("seasonal_slope", "plain_slope", F.lit(0.0))
    forecast = F.when(F.col("y_q").isNotNull(), F.col("y_q") + slope * (target - F.col("t_q"))) \
        .otherwise(F.col("y_all") + slope * (target - F.col("t_all")))
    return joined.select(
        group,
        F.floor(target / 4).cast("int").alias("year"),
        quarter.alias("quarter"),
        F.round(F.greatest(forecast, F.lit(0.0)), 1).alias("forecast_units"),
        "history_quarters",
        F.col("last_units").cast("long").alias("last_units"),
    )
