"""Shops that stopped selling: long runs of business days without a sale of theirs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import CALENDAR_DAYS, TIME_BROADCAST_MAX_ROWS, broadcast_if_small

LEAST_DAYS = 30


def silent_shops(sales: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """shop, first_day, last_day, days and ongoing for every silence of a shop.

    Business days are the days on which any shop has a sale; they are numbered in
    order, so that a silence is a gap in a shop's own numbers. It counts
    ``least_days`` or more business days and begins after the shop's first sale;
    ``ongoing`` ones last until the latest business day. Only the distinct days
    of a shop are put in order, never its sales.
    """
    days = sales.select("day").distinct()
    # A calendar at most, so one task can number it.
    numbered = days.select("day", F.row_number().over(Window.orderBy("day")).alias("number"))
    calendar = broadcast_if_small(numbered, max_rows=TIME_BROADCAST_MAX_ROWS, known_max_rows=CALENDAR_DAYS)
    last = F.broadcast(numbered.agg(F.max("number").alias("latest")))
    own = Window.partitionBy("shop").orderBy("number")
    gaps = (sales.select("shop", "day").distinct().join(calendar, "day").crossJoin(last)
            .withColumn("next", F.lead("number").over(own))
            .select("shop", (F.col("number") + 1).alias("from"), F.col("next").isNull().alias("ongoing"),
                    (F.coalesce(F.col("next") - 1, "latest")).alias("to"))
            .where(F.col("to") - F.col("from") + 1 >= least_days))

    def day_of(number: str, name: str) -> DataFrame:
        return broadcast_if_small(numbered.select(F.col("number").alias(number), F.col("day").alias(name)),
                                  max_rows=TIME_BROADCAST_MAX_ROWS, known_max_rows=CALENDAR_DAYS)

    return gaps.join(day_of("from", "first_day"), "from").join(day_of("to", "last_day"), "to").select(
        "shop", "first_day", "last_day", (F.col("to") - F.col("from") + 1).cast("long").alias("days"), "ongoing")
