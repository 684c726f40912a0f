"""Matching returned units to the sales they take back, first sold first returned.

Within a shop and article, sold units are numbered in the order of their sales.
Returned units take these numbers in turn, but never one that is not sold yet: a
return that comes too early stays unmatched and takes nothing from later sales.
Both are running sums, so no return is ever compared with many sales: where the
stretches of numbers of sales and returns overlap, they share units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["shop", "article"]


def unit_numbers(sales: DataFrame) -> DataFrame:
    """Every accepted record with the unit numbers it sells or takes back.

    Adds ``is_return``, ``quantity`` (units without sign), ``start`` (the numbers
    before the record's first) and ``matched`` (how many numbers it has; for a
    sale all of its units). Records follow each other by day, sales before
    returns, then by file and line.
    """
    order = Window.partitionBy(*PAIR).orderBy("day", "is_return", "file_name", "line_no")
    rows = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quantity = F.abs(F.col("units").cast("long"))
    df = (sales.select("file_name", "line_no", *PAIR, "day", (F.col("units") < 0).alias("is_return"), quantity.alias("quantity"))
          .withColumn("sold", F.sum(F.when(~F.col("is_return"), F.col("quantity")).otherwise(0)).over(rows))
          .withColumn("returned", F.sum(F.when(F.col("is_return"), F.col("quantity")).otherwise(0)).over(rows)))
    # What was returned in excess of all that was sold until then finds no sale.
    excess = F.greatest(F.lit(0), F.max(F.col("returned") - F.col("sold")).over(rows))
    df = df.withColumn("taken", F.col("returned") - excess)
    before = F.coalesce(F.lag("taken").over(order), F.lit(0))
    return df.withColumns({
        "start": F.when(F.col("is_return"), before).otherwise(F.col("sold") - F.col("quantity")),
        "matched": F.when(F.col("is_return"), F.col("taken") - before).otherwise(F.col("quantity")),
    }).drop("sold", "returned", "taken")


def _record(condition: Column) -> Column:
    return F.when(condition, F.struct("file_name", "line_no", "day"))


def match_returns(sales: DataFrame) -> DataFrame:
    """One row per return and sale that share units, and per return with unmatched units.

    ``sales`` are accepted records with file_name, line_no, shop, article, day and
    units. Columns: shop, article, return_file, return_line, return_day,
    sale_file, sale_line, sale_day (null for unmatched units) and units. All
    records of one article in one shop are put in order by one task.
    """
    numbered = unit_numbers(sales)
    is_return = F.col("is_return")
    # Every start of a sale or return opens a stretch that belongs to the last of each.
    at = Window.partitionBy(*PAIR).orderBy("start", "is_return")
    so_far = at.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = (numbered.where("matched > 0")
                 .withColumns({
                     "sale": F.last(_record(~is_return), ignorenulls=True).over(so_far),
                     "return": F.last(_record(is_return), ignorenulls=True).over(so_far),
                     "return_end": F.last(F.when(is_return, F.col("start") + F.col("matched")), ignorenulls=True).over(so_far),
                     "next": F.lead("start").over(at)}))
    shared = stretches.withColumn("units", F.least("return_end", F.coalesce("next", "return_end")) - F.col("start"))
    unmatched = numbered.where(is_return & (F.col("quantity") > F.col("matched"))).withColumns({
        "return": _record(F.lit(True)), "sale": _record(F.lit(False)), "units": F.col("quantity") - F.col("matched")})
    columns = [*PAIR, F.col("return.file_name").alias("return_file"), F.col("return.line_no").alias("return_line"),
               F.col("return.day").alias("return_day"), F.col("sale.file_name").alias("sale_file"),
               F.col("sale.line_no").alias("sale_line"), F.col("sale.day").alias("sale_day"), "units"]
    return shared.where("return is not null and units > 0").select(*columns).unionByName(unmatched.select(*columns))
