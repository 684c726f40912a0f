"""Flattening parent-child chains and building name lookups.

Master data arrives normalised: each level is a table of (id, parent id,
name). Flattening joins a chain into one row per leaf with the names of all
its ancestors. Joins run top-down from the root, so the small fixed upper
levels are combined first and the growing leaf table meets a single,
size-checked lookup.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import broadcast_if_small
from starmart.sources.tables import Sources


@dataclass(frozen=True)
class Level:
    """One table of a chain.

    ``parent_key`` is the column of this table that points at the parent's
    ``key``; it is None for the root. ``output`` names the level's name column
    in the flattened result.
    """

    table: DataFrame
    key: str
    output: str
    parent_key: str | None = None
    name: str = "name"


def flatten_chain(levels: list[Level], leaf_id: str, extra: dict[str, str] | None = None) -> DataFrame:
    """One row per leaf whose chain of parent ids reaches the root.

    Output columns: ``leaf_id``, the ``output`` name of every level (root
    first), and ``extra`` leaf columns (source -> output name). NULL parent
    ids match nothing, so broken chains drop out.
    """
    root, *children = levels
    path = root.table.select(
        F.col(root.key).alias("_key"), F.col(root.name).alias(root.output)
    )
    names = [root.output]
    parent_table = root.table
    for position, level in enumerate(children):
        leaf = position == len(children) - 1
        cols = [F.col(level.key).alias("_child_key"), F.col(level.parent_key).alias("_key"),
                F.col(level.name).alias(level.output)]
        if leaf:
            cols += [F.col(src).alias(dst) for src, dst in (extra or {}).items()]
        child = level.table.select(*cols)
        # The upper levels are fixed master tables; the path of the leaf's
        # parents has at most as many rows as the parent table (counted from
        # Parquet footers), which proves or refutes that it is small.
        parents = (
            broadcast_if_small(path, known_max_rows=parent_table.count()) if leaf else path
        )
        parent_table = level.table
        path = child.join(parents, "_key").drop("_key").withColumnRenamed("_child_key", "_key")
        names.append(level.output)
    return path.select(
        F.col("_key").alias(leaf_id), *names, *((extra or {}).values())
    )


def location_levels(src: Sources, literal_city_join: bool = False) -> list[Level]:
    """The location chain. ``literal_city_join`` joins a city to the region
    whose id equals the city's own id instead of its region column, the way
    an earlier version of the load did; it loses or misplaces shops."""
    return [
        Level(src.landid, "landid", "land"),
        Level(src.regionid, "regionid", "region", parent_key="landid"),
        Level(src.stadtid, "stadtid", "state",
              parent_key="stadtid" if literal_city_join else "regionid"),
        Level(src.shopid, "shopid", "shop", parent_key="stadtid"),
    ]


def product_levels(src: Sources) -> list[Level]:
    return [
        Level(src.productcategoryid, "productcategoryid", "category"),
        Level(src.productfamilyid, "productfamilyid", "family", parent_key="productcategoryid"),
        Level(src.productgroupid, "productgroupid", "class", parent_key="productfamilyid"),
        Level(src.articleid, "articleid", "article", parent_key="productgroupid"),
    ]


def flatten_location(src: Sources, literal_city_join: bool = False) -> DataFrame:
    """shop_id, land, region, state, shop: one row per shop with a full path."""
    return flatten_chain(location_levels(src, literal_city_join), "shop_id")


def flatten_product(src: Sources) -> DataFrame:
    """article_id, category, family, class, article, price: one row per article with a path."""
    return flatten_chain(product_levels(src), "article_id", extra={"preis": "price"}).select(
        "article_id", "category", "family", "class", "article", "price"
    )


def dedupe_by_name(flat: DataFrame, name: str, member_id: str) -> DataFrame:
    """One row per non-NULL name; the member with the highest id supplies the rest.

    ``max_by`` is a mergeable aggregate, so shared names are resolved with a
    partial aggregation before the shuffle and a name held by many members
    costs no more than any other.
    """
    others = [c for c in flat.columns if c not in (name,)]
    winner = F.max_by(F.struct(*others), F.col(member_id)).alias("_winner")
    return (
        flat.where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(winner)
        .select(name, *[F.col(f"_winner.{c}").alias(c) for c in others])
    )


def shop_lookup(src: Sources) -> DataFrame:
    """shop, shop_id, land, region, state: decides which feed shop names are known."""
    return dedupe_by_name(flatten_location(src), "shop", "shop_id").select(
        "shop", "shop_id", "land", "region", "state"
    )


def article_lookup(src: Sources) -> DataFrame:
    """article, article_id, category, family, class, price: decides known articles."""
    return dedupe_by_name(flatten_product(src), "article", "article_id").select(
        "article", "article_id", "category", "family", "class", "price"
    )


def orphan_members(src: Sources) -> DataFrame:
    """Master rows that flattening drops because their chain is broken.

    Columns: table_name, member_id, parent_id, name, reason. ``reason`` is
    ``missing_parent`` when the row's own parent id is NULL or unknown, else
    ``broken_ancestor``. Complete chains are found top-down: a member is
    reachable when its parent is reachable.
    """
    chains = [
        [("landid", src.landid, "landid", None), ("regionid", src.regionid, "regionid", "landid"),
         ("stadtid", src.stadtid, "stadtid", "regionid"), ("shopid", src.shopid, "shopid", "stadtid")],
        [("productcategoryid", src.productcategoryid, "productcategoryid", None),
         ("productfamilyid", src.productfamilyid, "productfamilyid", "productcategoryid"),
         ("productgroupid", src.productgroupid, "productgroupid", "productfamilyid"),
         ("articleid", src.articleid, "articleid", "productgroupid")],
    ]
    parts = []
    for chain in chains:
        _, root_df, root_key, _ = chain[0]
        reachable = root_df.select(F.col(root_key).alias("_pid"))
        parent_all = reachable
        for table_name, df, key, parent_key in chain[1:]:
            rows = df.select(
                F.col(key).alias("member_id"), F.col(parent_key).alias("parent_id"), "name"
            )
            exists = broadcast_if_small(
                parent_all.distinct().select(F.col("_pid").alias("parent_id"), F.lit(True).alias("_exists"))
            )
            ok = broadcast_if_small(
                reachable.distinct().select(F.col("_pid").alias("parent_id"), F.lit(True).alias("_ok"))
            )
            tagged = rows.join(exists, "parent_id", "left").join(ok, "parent_id", "left")
            parts.append(
                tagged.where(F.col("_ok").isNull()).select(
                    F.lit(table_name).alias("table_name"),
                    "member_id",
                    "parent_id",
                    "name",
                    F.when(F.col("_exists").isNull(), "missing_parent")
                    .otherwise("broken_ancestor")
                    .alias("reason"),
                )
            )
            reachable = tagged.where(F.col("_ok")).select(F.col("member_id").alias("_pid"))
            parent_all = rows.select(F.col("member_id").alias("_pid"))
    return reduce(DataFrame.unionByName, parts)


def name_conflicts(src: Sources) -> DataFrame:
    """Shop and article names held by several members.

    Columns: kind, name, members, paths (distinct name paths among them),
    winner_id (the highest id, which the lookup uses).
    """
    shops = flatten_location(src).select(
        F.lit("shop").alias("kind"), F.col("shop").alias("name"), F.col("shop_id").alias("id"),
        F.struct("land", "region", "state").alias("path"),
    )
    articles = flatten_product(src).select(
        F.lit("article").alias("kind"), F.col("article").alias("name"),
        F.col("article_id").alias("id"),
        F.struct("category", "family", "class", "price").alias("path"),
    )
    return _conflicts(shops).unionByName(_conflicts(articles))


def _conflicts(members: DataFrame) -> DataFrame:
    return (
        members.where(F.col("name").isNotNull())
        .groupBy("kind", "name")
        .agg(
            F.count("*").alias("members"),
            F.count_distinct(F.col("path")).alias("paths"),
            F.max("id").alias("winner_id"),
        )
        .where(F.col("members") >= 2)
    )
