"""Building the star: three dimensions and the sales fact.

Dimensions hold one row per member seen in accepted sales. Their keys are
functions of the natural key (see ``starmart.functions.keys``), so the fact
gets its keys by projection instead of by joining the dimensions back, and
the only exchanges of the build are the three ``distinct``s, which partial
aggregation shrinks to the number of members before anything is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import location_key, product_key, time_key
from starmart.model import FACT_SALES, SALE_COLUMNS
from starmart.session import CALENDAR_DAYS, TIME_BROADCAST_MAX_ROWS, broadcast_if_small


def _location_id() -> F.Column:
    return location_key(F.col("land"), F.col("region"), F.col("state"), F.col("shop"))


def _product_id() -> F.Column:
    return product_key(F.col("category"), F.col("family"), F.col("class"), F.col("article"))


def build_dim_location(accepted: DataFrame) -> DataFrame:
    """One row per (land, region, state, shop) with accepted sales."""
    return (
        accepted.select("land", "region", "state", "shop").distinct()
        .select(_location_id().alias("location_id"), "land", "region", "state", "shop")
    )


def build_dim_product(accepted: DataFrame) -> DataFrame:
    """One row per (category, family, class, price, article) with accepted sales."""
    return (
        accepted.select("category", "family", "class", "price", "article").distinct()
        .select(_product_id().alias("product_id"), "category", "family", "class", "price", "article")
    )


def build_dim_time(accepted: DataFrame) -> DataFrame:
    """One row per day with accepted sales, with its month, year and quarter."""
    return (
        accepted.select("day").distinct()
        .select(
            time_key(F.col("day")).alias("time_id"),
            "day",
            F.month("day").alias("month"),
            F.year("day").alias("year"),
            F.quarter("day").alias("quarter"),
        )
    )


def build_fact(accepted: DataFrame) -> DataFrame:
    """One row per accepted sale with its three keys; repeated sales stay."""
    return accepted.select(
        _product_id().alias("product_id"),
        _location_id().alias("location_id"),
        time_key(F.col("day")).alias("time_id"),
        F.col("units").cast("int").alias("units"),
        F.col("profit").cast(FACT_SALES["profit"].dataType).alias("profit"),
    )


def star_join(fact: DataFrame, dim_location: DataFrame, dim_product: DataFrame,
              dim_time: DataFrame, location_rows: int | None = None,
              product_rows: int | None = None) -> DataFrame:
    """Inner join of the fact with its three dimensions: one wide row per sale.

    Each dimension is broadcast when its size is proven small: by the given
    upper bounds (``location_rows``, ``product_rows``), else by counting the
    stored dimension. The time dimension is bounded by the calendar. The
    fact is written first so that it stays the streamed side.
    """
    joined = (
        fact.join(broadcast_if_small(dim_location, known_max_rows=location_rows), "location_id")
        .join(broadcast_if_small(dim_product, known_max_rows=product_rows), "product_id")
        .join(broadcast_if_small(dim_time, max_rows=TIME_BROADCAST_MAX_ROWS,
                                 known_max_rows=CALENDAR_DAYS), "time_id")
    )
    return joined.select(*SALE_COLUMNS)


@dataclass(frozen=True)
class Star:
    """The four tables of a star and its sales as wide rows.

    ``sales`` has one row per fact row with every dimension attribute
    (``SALE_COLUMNS``). For a freshly built star it is the accepted records
    themselves, which carry those attributes already and equal the star join
    row for row; for a star read from storage it is the star join.
    """

    dim_location: DataFrame
    dim_product: DataFrame
    dim_time: DataFrame
    fact_sales: DataFrame
    sales: DataFrame
    # Proven upper bounds on dimension rows, when known without a job.
    location_rows: int | None = None
    product_rows: int | None = None

    @staticmethod
    def from_tables(dim_location: DataFrame, dim_product: DataFrame, dim_time: DataFrame,
                    fact_sales: DataFrame) -> "Star":
        return Star(dim_location, dim_product, dim_time, fact_sales,
                    star_join(fact_sales, dim_location, dim_product, dim_time))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_location": self.dim_location,
            "dim_product": self.dim_product,
            "dim_time": self.dim_time,
            "fact_sales": self.fact_sales,
        }

    def joined(self) -> DataFrame:
        """The star join computed from the four tables."""
        return star_join(self.fact_sales, self.dim_location, self.dim_product, self.dim_time,
                         self.location_rows, self.product_rows)


def build_star(accepted: DataFrame, shop_members: int | None = None,
               article_members: int | None = None) -> Star:
    """Dimensions and fact from accepted sales (see ``cleanse.accepted_sales``).

    ``shop_members`` and ``article_members`` are the sizes of the lookups the
    sales were matched against; a dimension cannot have more rows.
    """
    return Star(
        dim_location=build_dim_location(accepted),
        dim_product=build_dim_product(accepted),
        dim_time=build_dim_time(accepted),
        fact_sales=build_fact(accepted),
        sales=accepted.select(*SALE_COLUMNS),
        location_rows=shop_members,
        product_rows=article_members,
    )


def surrogate_key_report(star: Star) -> DataFrame:
    """dimension, rows, distinct_keys: a key is sound when the two are equal."""
    parts = []
    for name, table, key in (
        ("location", star.dim_location, "location_id"),
        ("product", star.dim_product, "product_id"),
        ("time", star.dim_time, "time_id"),
    ):
        parts.append(table.agg(
            F.lit(name).alias("dimension"),
            F.count("*").alias("rows"),
            F.count_distinct(key).alias("distinct_keys"),
        ))
    first, *rest = parts
    for part in rest:
        first = first.unionByName(part)
    return first


def repeated_fact_triples(sales: DataFrame) -> DataFrame:
    """shop, article, day, rows, units, profit: sales sharing all three keys.

    Such rows are legal (each sale is its own fact) and only reported.
    """
    return (
        sales.groupBy("shop", "article", "day")
        .agg(
            F.count("*").alias("rows"),
            F.sum("units").alias("units"),
            F.sum("profit").alias("profit"),
        )
        .where(F.col("rows") >= 2)
    )

