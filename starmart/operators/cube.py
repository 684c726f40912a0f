"""Rollups over the sales cube and navigation between its levels.

A view picks one level of each hierarchy (location, product, time) and
groups by that level's value alone, so ``quarter`` and ``month`` merge
across years and same-named states merge. Its rows are the detail groups
(grouping_id 0), subtotals per (location, product) (1) and per location (3),
and the grand total (7).

Plans aggregate early: sales are first summed to the view's own grain, and
each subtotal sums the next finer groups instead of every sale (sums compose).
The grand total is a global aggregate, which yields its one row even when there
are no sales at all.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from itertools import product as cartesian

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import HIERARCHIES, LOCATION, PRODUCT, TIME, Hierarchy

MEASURES = ("profit", "units")


def _sums(measures=MEASURES) -> list[F.Column]:
    return [F.sum(m).alias(m) for m in measures]


def rollup_view(sales: DataFrame, location: str, product: str, time: str,
                ordered: bool = True, measures=MEASURES) -> DataFrame:
    """Profit and units at one level per hierarchy, with rollup subtotals.

    Columns: the three level columns (named after the levels), profit
    (decimal 28,2), units (long), grouping_id; further ``measures`` are
    summed the same way. Ordered by the levels with NULLs (subtotals) last
    when ``ordered``.
    """
    levels = [location, product, time]
    for hierarchy, level in zip(HIERARCHIES, levels):
        hierarchy.index(level)
    detail = sales.groupBy(*levels).agg(*_sums(measures))
    # Each subtotal sums the finer one, so no row is repeated per grouping set.
    pairs = detail.groupBy(location, product).agg(*_sums(measures))
    locations = pairs.groupBy(location).agg(*_sums(measures))
    grouped = [(detail, 0), (pairs, 1), (locations, 3), (locations.agg(*_sums(measures)), 7)]
    extra = [m for m in measures if m not in MEASURES]
    result = reduce(DataFrame.unionByName, [
        sums.select(
            *[F.col(c) if c in sums.columns else F.lit(None).cast(sales.schema[c].dataType).alias(c)
              for c in levels],
            F.col("profit").cast("decimal(28,2)").alias("profit"),
            F.col("units").cast("long").alias("units"),
            F.lit(grouping_id).alias("grouping_id"),
            *extra,
        ) for sums, grouping_id in grouped])
    if ordered:
        result = result.orderBy(*[F.col(c).asc_nulls_last() for c in levels], "grouping_id")
    return result


def year_rollups(sales: DataFrame) -> DataFrame:
    """Every sale year rolled up on its own by land, category and quarter.

    Columns: year, land, category, quarter, profit, units, grouping_id (0 for
    details, 1 per category, 3 per land, 7 for the year).
    """
    levels = ["year", "land", "category", "quarter"]
    detail = sales.groupBy(*levels).agg(*_sums())
    return detail.groupingSets([levels[:n] for n in (4, 3, 2, 1)], *levels).agg(
        F.sum("profit").cast("decimal(28,2)").alias("profit"),
        F.sum("units").alias("units"),
        F.grouping_id().cast("int").alias("grouping_id"),
    )


@dataclass(frozen=True)
class CubeView:
    """A position in the cube: one current level per hierarchy.

    Moves return new views; at the end of a hierarchy a move keeps the level.
    """

    location: str = LOCATION.levels[0]
    product: str = PRODUCT.levels[0]
    time: str = TIME.levels[0]

    def levels(self) -> tuple[str, str, str]:
        return self.location, self.product, self.time

    def _move(self, hierarchy: str, finer: bool) -> "CubeView":
        h = _hierarchy(hierarchy)
        current = getattr(self, h.name)
        return replace(self, **{h.name: h.finer(current) if finer else h.coarser(current)})

    def drill_down(self, hierarchy: str) -> "CubeView":
        return self._move(hierarchy, finer=True)

    def roll_up(self, hierarchy: str) -> "CubeView":
        return self._move(hierarchy, finer=False)

    def to_df(self, sales: DataFrame, ordered: bool = True) -> DataFrame:
        return rollup_view(sales, *self.levels(), ordered=ordered)


def _hierarchy(name: str) -> Hierarchy:
    for h in HIERARCHIES:
        if h.name == name:
            return h
    raise ValueError(f"unknown hierarchy {name!r}")


def _as_text(column: str) -> F.Column:
    # Level values as text: numbers in decimal, days as yyyy-MM-dd.
    return F.col(column).cast("string")


def navigate(sales: DataFrame, moves: list[tuple[str, str]], start: CubeView | None = None) -> DataFrame:
    """Replay a session of ``("drill" | "roll", hierarchy)`` moves.

    One block of rows per step (from 1): the view after that move, with the
    level values as text. All views read one aggregate of sales at the levels that the
    session visits, so it costs a single pass over the sales.
    """
    view, visited = start or CubeView(), []
    for kind, hierarchy in moves:
        view = view.drill_down(hierarchy) if kind == "drill" else view.roll_up(hierarchy)
        visited.append(view.levels())
    finest = _finest_grain(sales, visited)
    steps = []
    for step, (loc, prod, tim) in enumerate(visited, start=1):
        steps.append(
            rollup_view(finest, loc, prod, tim, ordered=False).select(
                F.lit(step).alias("step"),
                F.lit(loc).alias("location_level"),
                F.lit(prod).alias("product_level"),
                F.lit(tim).alias("time_level"),
                _as_text(loc).alias("location"),
                _as_text(prod).alias("product"),
                _as_text(tim).alias("time"),
                "profit", "units", "grouping_id",
            )
        )
    return reduce(DataFrame.unionByName, steps).orderBy(
        "step", F.col("location").asc_nulls_last(), F.col("product").asc_nulls_last(),
        F.col("time").asc_nulls_last(), "grouping_id",
    )


def _levels_of(views: list[tuple[str, str, str]]) -> list[str]:
    """Every level that one of the views groups by."""
    return [level for h in HIERARCHIES for level in h.levels if any(level in view for view in views)]


def _finest_grain(sales: DataFrame, views: list[tuple[str, str, str]]) -> DataFrame:
    """Sales summed at the levels of all ``views``, each of which can be computed from it.

    Finer levels, and parents that no view names, are left out: without them there are
    fewer and shorter rows.
    """
    return sales.groupBy(*_levels_of(views)).agg(*_sums())


def every_view() -> list[tuple[str, str, str]]:
    """The 64 views: one level each of location, product and time."""
    return list(cartesian(*[h.levels for h in HIERARCHIES]))


# Levels with many members, each of which brings together all groups that name it.
GATHERED_BY = ("article", "day", "shop", "state")


def all_views(sales: DataFrame, views: list[tuple[str, str, str]] | None = None, summed: bool = False) -> DataFrame:
    """All 64 rollup views, or just the given ones, from one pass over the sales.

    Every view needs the grouping sets (L, P, T), (L, P), (L) and (); across
    all views these are 64 + 16 + 4 + 1 = 85 distinct sets. Most have nearly as
    many groups as there are sales, so their rows are not shuffled: the sums at the
    finest grain are gathered by article, and each task then has whole groups of
    all sets with an article. Sets without one are gathered by day, shop or state.
    Each result row is then fanned out to the views it belongs to: an (L, P)
    subtotal to the four views that differ only in time, an (L) subtotal to sixteen,
    the grand total to all 64. ``sales`` may lack levels that no view asks for. If they
    are ``summed`` already, as a stored aggregate is, they are not summed again first.
    """
    views = every_view() if views is None else views
    finest = sales.select(*_levels_of(views), *MEASURES) if summed else _finest_grain(sales, views)
    # The views that each grouping set belongs to, with the set's grouping_id there.
    views_of: dict[tuple[str, ...], list[tuple[str, str, str, int]]] = {}
    for view in views:
        for kept, grouping_id in ((3, 0), (2, 1), (1, 3)):
            views_of.setdefault(view[:kept], []).append((*view, grouping_id))
    sets_by: dict[str | None, list[tuple[str, ...]]] = {}
    for group in views_of:
        sets_by.setdefault(next((level for level in GATHERED_BY if level in group), None), []).append(group)

    def as_array(rows: list[tuple[str, str, str, int]]) -> F.Column:
        return F.array(*[F.struct(F.lit(a).alias("location_level"), F.lit(b).alias("product_level"),
                                  F.lit(c).alias("time_level"), F.lit(d).alias("grouping_id")) for a, b, c, d in rows])

    number = {group: n for n, group in enumerate(views_of)}
    members = [h.name for h in HIERARCHIES]
    parts = [_grouped(finest, sets, number, level) for level, sets in sets_by.items()]
    mapping = F.create_map(*[item for group, rows in views_of.items() for item in (F.lit(number[group]), as_array(rows))])
    rows = reduce(DataFrame.unionByName, parts).select(*members, *MEASURES, F.inline(mapping[F.col("_set")]))
    total = finest.agg(*_sums()).select(
        *[F.lit(None).cast("string").alias(m) for m in members], *MEASURES, F.inline(as_array([(*view, 7) for view in views])))
    return rows.unionByName(total).select(
        "location_level", "product_level", "time_level", *members,
        F.col("profit").cast("decimal(28,2)").alias("profit"), F.col("units").cast("long").alias("units"), "grouping_id")


def _grouped(finest: DataFrame, sets: list[tuple[str, ...]], number: dict[tuple[str, ...], int],
             gathered_by: str | None) -> DataFrame:
    """Sums of each of the grouping ``sets``, with level values as text and the set's number.

    All sets have the level ``gathered_by``, if given. Sales are first summed to the
    levels that the sets use, so a member with many sales is no larger than others.
    That is not repeated if they use all levels there are.
    """
    used = [c for c in finest.columns if any(c in group for group in sets)]
    whole = "article" in used or len(used) + len(MEASURES) == len(finest.columns)
    sums = finest if whole else finest.groupBy(*used).agg(*_sums())
    if gathered_by:
        # A given number, since the rows of a partition grow manyfold after it is read.
        tasks = int(finest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sums = sums.repartition(tasks, gathered_by)
    scopes = F.array(*[
        F.struct(F.lit(number[group]).alias("_set"), *[
            (_as_text(group[i]) if i < len(group) else F.lit(None).cast("string")).alias(h.name)
            for i, h in enumerate(HIERARCHIES)]) for group in sets])
    keys = ["_set", *[h.name for h in HIERARCHIES]]
    kept = [F.col(gathered_by).alias("_member")] if gathered_by else []
    return sums.select(*kept, *MEASURES, F.inline(scopes)).groupBy(*(["_member"] if kept else []), *keys).agg(
        *_sums()).select(*keys, *MEASURES)


def distinct_articles(sales: DataFrame) -> DataFrame:
    """How many different articles were sold in every row of the views above article level.

    There are 48 such views, by category, family or class. Their rows and columns are
    those of ``all_views``, with ``articles`` in place of the sums. Counts of shops or
    days cannot be added up, since one article sells in many. Those of classes can: an
    article name has one category, family and class. Counts are exact.

    Sales are gathered by day, shop or state for the rows that name one, and by class for
    all others. Each task then has whole groups and counts them, so that no sale is
    shuffled once for every row that it counts in.
    """
    products = PRODUCT.levels[:-1]
    once = sales.select(*LOCATION.levels, *TIME.levels, *products, "article").distinct()
    nothing = F.lit(None).cast("string")
    spans = (*TIME.levels[:-1], None)  # a subtotal has no time
    parts = [_articles_sold(once, gathered_by, scopes) for gathered_by, scopes in (
        ("day", [(place, "day") for place in LOCATION.levels]),
        ("shop", [("shop", time) for time in spans]),
        ("state", [("state", time) for time in spans]),
        ("class", [(place, time) for place in ("land", "region") for time in spans]))]
    rows = reduce(DataFrame.unionByName, parts).withColumn("grouping_id", F.when(
        F.col("product_level").isNull(), 3).when(F.col("time_level").isNull(), 1).otherwise(0))
    total = once.select("article").distinct().agg(F.count("*").alias("articles")).select(
        F.explode(F.array(*map(F.lit, LOCATION.levels))).alias("location_level"),
        *[nothing.alias(c) for c in ("product_level", "time_level", "location", "product", "time")],
        "articles", F.lit(7).alias("grouping_id"))

    def each(column: str, names: tuple[str, ...]) -> F.Column:
        """A subtotal belongs to the views of all levels that it sums over."""
        return F.explode(F.when(F.col(column).isNull(), F.array(*map(F.lit, names))).otherwise(F.array(column))).alias(column)

    return (rows.unionByName(total).withColumn("product_level", each("product_level", products))
            .withColumn("time_level", each("time_level", TIME.levels))
            .select("location_level", "product_level", "time_level", "location", "product", "time", "grouping_id", "articles"))


def _articles_sold(once: DataFrame, gathered_by: str, scopes: list[tuple[str, str | None]]) -> DataFrame:
    """Different articles per product level and over all, at each (location, time) level of ``scopes``.

    Only the rows over all products lack a product, and only those without a time level
    have them. All scopes name a ``gathered_by`` member, or it is a product level.
    """
    products = PRODUCT.levels[:-1]
    nothing = F.lit(None).cast("string")
    used = [level for level in (*LOCATION.levels, *TIME.levels) if any(level in scope for scope in scopes)]
    # Repeated sales go first, so a member with many sales is no larger than others.
    # With a day and a shop there are hardly any.
    sold = once.select(*used, *products, "article")
    sold = sold if {"day", "shop"} <= set(used) else sold.distinct()
    tasks = int(once.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = F.array(*[F.struct(
        F.lit(place).alias("location_level"), (F.lit(time) if time else nothing).alias("time_level"),
        _as_text(place).alias("location"), (_as_text(time) if time else nothing).alias("time")) for place, time in scopes])
    scope = ["location_level", "time_level", "location", "time"]
    by_class = (sold.repartition(tasks, gathered_by)
                .select(F.col(gathered_by).alias("_member"), F.inline(places), *products, "article").distinct()
                .groupBy("_member", *scope, *products).agg(F.count("*").alias("articles")))

    levels = [F.struct(F.lit(p).alias("product_level"), F.col(p).alias("product")) for p in products]
    over_all = F.struct(nothing.alias("product_level"), nothing.alias("product"))
    whole = [] if gathered_by in products else ["_member"]
    return by_class.select("_member", *scope, "articles", F.inline(
        F.when(F.col("time_level").isNull(), F.array(*levels, over_all)).otherwise(F.array(*levels)))).groupBy(
        *whole, *scope, "product_level", "product").agg(F.sum("articles").alias("articles")).drop("_member")
