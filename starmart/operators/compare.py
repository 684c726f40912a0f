"""Comparisons: years, versions of the star, and profit against list prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_years(sales: DataFrame) -> DataFrame:
    """Units and profit per state, category and quarter, and those a year earlier.

    A group whose sales stopped still has a row in the year after, up to the
    latest quarter with any sale. ``growth`` is a fraction, and NULL unless both
    sides have sales and the earlier units are above 0.
    """
    keys = ["state", "category", "year", "quarter"]
    sums = sales.groupBy(*keys).agg(F.sum("units").alias("units"),
                                    F.sum("profit").cast("decimal(28,2)").alias("profit"))
    latest = sums.agg(F.max(F.col("year") * 4 + F.col("quarter"))).scalar()

    def in_year(year, now, before):
        # Each group counts in its own year and as the year before of the next.
        return F.struct(year.alias("year"), *[
            F.when(F.lit(shown), F.col(c)).alias(c + suffix)
            for shown, suffix in ((now, ""), (before, "_before")) for c in ("units", "profit")])

    both = sums.select("state", "category", "quarter", F.inline(F.array(
        in_year(F.col("year"), True, False), in_year(F.col("year") + 1, False, True))))
    growth = F.col("units") / F.when(F.col("units_before") > 0, F.col("units_before")) - 1
    return (
        both.where(F.col("year") * 4 + F.col("quarter") <= latest).groupBy(*keys)
        .agg(*[F.max(c).alias(c) for c in ("units", "units_before", "profit", "profit_before")])
        .withColumn("growth", growth)
    )


def compare_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sums per state and quarter that differ between two versions' sales.

    ``change`` is 'added' or 'removed' for groups of one version only, else
    'changed'. The sums of a version without the group are NULL.
    """
    keys = ["state", "year", "quarter"]

    def sums(sales: DataFrame, prefix: str) -> DataFrame:
        return sales.groupBy(*keys).agg(
            F.sum("units").alias(f"{prefix}_units"),
            F.sum("profit").cast("decimal(28,2)").alias(f"{prefix}_profit"))

    columns = ["old_units", "new_units", "old_profit", "new_profit"]
    both = sums(old, "old").unionByName(sums(new, "new"), allowMissingColumns=True)
    same = F.col("old_units").eqNullSafe(F.col("new_units")) & F.col("old_profit").eqNullSafe(F.col("new_profit"))
    change = (F.when(F.col("old_units").isNull(), "added")
              .when(F.col("new_units").isNull(), "removed").otherwise("changed"))
    return (both.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])
            .where(~same).select(*keys, change.alias("change"), *columns))


def changed_members(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Shops and articles that two stored versions have in different places, or only one of them has.

    ``old`` and ``new`` are the versions' tables by name. ``change`` is 'added',
    'removed' or 'changed'; ``old_records`` and ``records`` count the member's sales,
    0 where it is absent.
    """
    def members(tables: dict[str, DataFrame], dimension: str, key: str, name: str, place: str, records: str) -> DataFrame:
        table = tables[dimension]
        sales = tables["fact_sales"].groupBy(key).agg(F.count("*").alias("_sales"))
        attributes = F.struct(*[c for c in table.columns if c not in (key, name)])
        return (table.join(sales, key, "left").groupBy(F.col(name).alias("name"))
                .agg(F.array_sort(F.collect_set(attributes)).alias(place),
                     F.coalesce(F.sum("_sales"), F.lit(0)).alias(records)))

    def changed(kind: str, dimension: str, key: str) -> DataFrame:
        both = members(old, dimension, key, kind, "_before", "old_records").join(
            members(new, dimension, key, kind, "_now", "records"), "name", "full")
        change = (F.when(F.col("_before").isNull(), "added").when(F.col("_now").isNull(), "removed")
                  .when(F.col("_before") != F.col("_now"), "changed"))
        return (both.select(F.lit(kind).alias("kind"), "name", change.alias("change"),
                            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("old_records", "records")])
                .where("change is not null"))

    return changed("shop", "dim_location", "location_id").unionByName(changed("article", "dim_product", "product_id"))


def class_margins(sales: DataFrame) -> DataFrame:
    """Profit as a share of list-price revenue per product group.

    Only sales whose article has a list price above 0 (in whole cents) count
    towards revenue, profit and margin; ``unpriced`` counts the others. The
    margin is NULL where the revenue is 0.
    """
    price = F.col("price").try_cast("decimal(27,2)")
    priced = sales.withColumn("_price", F.when(price > 0, price))
    has_price = F.col("_price").isNotNull()

    def total(amount: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(has_price, amount)), F.lit(0)).cast("decimal(28,2)")

    return (
        priced.groupBy("category", "family", "class")
        .agg(F.count("*").alias("sales"), F.count_if(~has_price).alias("unpriced"),
             total(F.col("units") * F.col("_price")).alias("list_revenue"),
             total(F.col("profit")).alias("profit"))
        .withColumn("margin", F.col("profit").cast("double")
                    / F.nullif(F.col("list_revenue").cast("double"), F.lit(0.0)))
    )
