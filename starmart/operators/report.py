"""Cross table of units by city and quarter against articles, and its parts.

The shown articles are the first ``n`` article names of the product
dimension in code-point order, a table of at most ``n`` rows that is
broadcast to the sales; nothing is collected to the driver. Cells are sums
keyed by the article's column position, so a missing article is a 0 and
never shifts other cells. The whole report is one pass over the sales:
sums per (state, quarter, year) first, then subtotals from those sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHOWN_COLUMNS = 10


def first_articles(dim_product: DataFrame, n: int = SHOWN_COLUMNS) -> DataFrame:
    """position, column_name, article: the legend of the cross table."""
    first = dim_product.select("article").distinct().orderBy("article").limit(n)
    # A window over at most n rows.
    position = F.row_number().over(Window.orderBy("article")) - 1
    return first.select(
        position.cast("int").alias("position"),
        F.concat(F.lit("p"), position.cast("string")).alias("column_name"),
        "article",
    )


def shown_articles(dim_product: DataFrame, n: int = SHOWN_COLUMNS) -> list[str]:
    """The first ``n`` article names as a list (at most ``n`` values reach the driver)."""
    return [r.article for r in first_articles(dim_product, n).orderBy("position").collect()]


def _tag(sales: DataFrame, shown: DataFrame) -> DataFrame:
    """Sales with the column position of their article (NULL when not shown).

    ``shown`` has at most ``SHOWN_COLUMNS`` rows by construction, so it is
    broadcast; every sale keeps its row.
    """
    return sales.join(F.broadcast(shown.select("article", "position")), "article", "left")


def _position_sums(width: int) -> list[F.Column]:
    return [F.sum(F.when(F.col("position") == i, F.col("units"))).alias(f"p{i}")
            for i in range(width)]


def _shown_total() -> F.Column:
    return F.sum(F.when(F.col("position").isNotNull(), F.col("units"))).alias("shown_total")


def _finish_cells(shown: DataFrame, width: int) -> list[F.Column]:
    """p0..p{width-1}: 0 where the article has no units, NULL past the shown articles.

    The number of shown articles is a scalar subquery over ``shown``.
    """
    count = shown.select(F.count("*")).scalar()
    return [F.when(F.lit(i) < count, F.coalesce(F.col(f"p{i}"), F.lit(0))).cast("long").alias(f"p{i}")
            for i in range(width)]


def pivot_articles(sales: DataFrame, shown: DataFrame, width: int = SHOWN_COLUMNS) -> DataFrame:
    """state, quarter, year, p0..p{width-1}: units of each shown article per group."""
    sums = _tag(sales, shown).groupBy("state", "quarter", "year").agg(*_position_sums(width))
    return sums.select("state", "quarter", "year", *_finish_cells(shown, width))


def _resum(cols: list[str]) -> list[F.Column]:
    return [F.sum(c).alias(c) for c in cols]


def crosstab(sales: DataFrame, shown: DataFrame | None = None,
             width: int = SHOWN_COLUMNS) -> DataFrame:
    """The full report: line, label, p0..p{width-1}, shown_total, total.

    Detail rows per (state, quarter, year) labelled ``<state>, Quarter <q>,
    <year>``; after each state's rows its ``Total``; ``Table Total`` last.
    Lines follow states in code-point order, then quarter, then year.

    One pass over the sales: units per (state, quarter, year, article) first;
    the shown articles (when not given: the first ``width`` articles of the
    sales, which are the product dimension's articles) come from that
    aggregate, and the rows, subtotals and table total are sums of it.
    """
    cells = [f"p{i}" for i in range(width)]
    per_article = units_by(sales, "state", "quarter", "year", "article")
    if shown is None:
        shown = first_articles(per_article, width)
    rows = _tag(per_article, shown).groupBy("state", "quarter", "year").agg(
        *_position_sums(width), _shown_total(), F.sum("units").alias("total"),
    )
    sums = cells + ["shown_total", "total"]
    grouped = rows.groupingSets([["state", "quarter", "year"], ["state"]], "state", "quarter", "year") \
        .agg(*_resum(sums), F.grouping_id().alias("_gid"))
    table_total = rows.agg(
        F.lit(None).cast("string").alias("state"),
        F.lit(None).cast("int").alias("quarter"),
        F.lit(None).cast("int").alias("year"),
        *_resum(sums),
        F.lit(7).cast("long").alias("_gid"),
    )
    report = grouped.unionByName(table_total)
    label = (
        F.when(F.col("_gid") == 0, F.format_string("%s, Quarter %d, %d", "state", "quarter", "year"))
        .when(F.col("_gid") == 3, F.lit("Total"))
        .otherwise(F.lit("Table Total"))
    )
    # The report has one row per (state, quarter, year) plus one per state, a
    # size set by the master data; numbering it is a window over the report,
    # not over the sales.
    order = [F.col("_gid") == 7, F.col("state"), F.col("_gid") == 3, F.col("quarter"), F.col("year")]
    line = F.row_number().over(Window.orderBy(*order))
    return report.select(
        line.cast("int").alias("line"), label.alias("label"), *_finish_cells(shown, width),
        F.coalesce("shown_total", F.lit(0)).cast("long").alias("shown_total"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
    ).orderBy("line")


def crosstab_margins(sales: DataFrame, shown: DataFrame) -> DataFrame:
    """state, total, shown_total per state, plus the table row (state NULL)."""
    per_state = _tag(sales, shown).groupBy("state").agg(
        F.sum("units").alias("total"), _shown_total()
    )
    table = per_state.agg(
        F.lit(None).cast("string").alias("state"), F.sum("total").alias("total"),
        F.sum("shown_total").alias("shown_total"),
    )
    return per_state.unionByName(table).select(
        "state",
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("shown_total", F.lit(0)).cast("long").alias("shown_total"),
    )


def units_by(sales: DataFrame, *keys: str) -> DataFrame:
    """Units summed per ``keys`` (returns included)."""
    return sales.groupBy(*keys).agg(F.sum("units").cast("long").alias("units"))


def first_state_slice(sales: DataFrame, dim_location: DataFrame) -> DataFrame:
    """state, article, units for the smallest state name among loaded locations.

    The chosen name is a one-row table joined to the sales, so nothing is
    collected to the driver.
    """
    first = dim_location.agg(F.min("state").alias("state")).where(F.col("state").isNotNull())
    return units_by(sales.join(F.broadcast(first), "state"), "state", "article")


def top_articles(sales: DataFrame, k: int = 3, salt_buckets: int = 16) -> DataFrame:
    """state, rank, article, units: the ``k`` articles with most units per state.

    Ties go to the smaller article name. A state with very many articles is
    ranked in two steps: first within ``salt_buckets`` slices of its articles,
    then among the at most ``k`` survivors of each slice, so no single task
    ever ranks all articles of a hot state.
    """
    sums = units_by(sales, "state", "article")
    ordering = [F.col("units").desc(), F.col("article").asc()]
    sliced = sums.withColumn("_slice", F.pmod(F.xxhash64("article"), F.lit(salt_buckets)))
    local = Window.partitionBy("state", "_slice").orderBy(*ordering)
    survivors = sliced.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy("state").orderBy(*ordering)
    return (
        survivors.withColumn("rank", F.row_number().over(final).cast("int"))
        .where(F.col("rank") <= k)
        .select("state", "rank", "article", "units")
    )
