"""Bringing a stored star up to date after its master data changed.

Shops and articles may have moved in their hierarchies, appeared or gone. Only what
that touches is written again: members' rows, the facts of sale years in which a key
changes, and refused records whose names are known now. Keys are functions of a
member's path, so each fact finds its new key through its old one, without the feed.
The feed is only read for the records of sales whose shop or article is gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import year_of_time_key
from starmart.model import schema
from starmart.operators import cleanse
from starmart.operators.star import build_dim_location, build_dim_product, build_star
from starmart.plans.extend import DIMENSION_KEYS, FILES, Extension
from starmart.plans.load import audit_and_publish, stage_classified
from starmart.plans.pipeline import Pipeline
from starmart.session import broadcast_if_small
from starmart.sources import warehouse
from starmart.sources.tables import Sources

# Which key of the earlier version became which; new_key is null if the member is gone.
KEY_CHANGES = schema("dimension string, old_key long, new_key long")
# Reasons that new master data can lift or replace.
OPEN_REASONS = ("unknown_shop", "unknown_article", "bad_date")


def key_changes(old: dict[str, DataFrame], shops: DataFrame, articles: DataFrame) -> DataFrame:
    """dimension, old_key, new_key of the stored members whose key is not the same any more."""
    def changed(name: str, member: str, known: DataFrame) -> DataFrame:
        key = DIMENSION_KEYS[name]
        new = known.select(member, F.col(key).alias("new_key"))
        return (old[name].select(member, F.col(key).alias("old_key")).join(new, member, "left")
                .where(~F.col("old_key").eqNullSafe(F.col("new_key")))
                .select(F.lit(name).alias("dimension"), "old_key", "new_key"))

    return (changed("dim_location", "shop", build_dim_location(shops))
            .unionByName(changed("dim_product", "article", build_dim_product(articles))))


def rekey(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """``facts`` with their new keys, and ``_moved`` and ``_gone``: whether a key changed or has no successor."""
    moved, gone = F.lit(False), F.lit(False)
    for name in ("dim_location", "dim_product"):
        key, new = DIMENSION_KEYS[name], f"_new_{name}"
        side = changes.where(F.col("dimension") == name).select(
            F.col("old_key").alias(key), F.struct("new_key").alias(new))
        facts = facts.join(broadcast_if_small(side), key, "left")
        found = F.col(new).isNotNull()
        moved, gone = moved | found, gone | (found & F.col(f"{new}.new_key").isNull())
    facts = facts.withColumns({"_moved": moved, "_gone": gone})
    for name in ("dim_location", "dim_product"):
        key, new = DIMENSION_KEYS[name], f"_new_{name}"
        facts = facts.withColumn(key, F.coalesce(f"{new}.new_key", key)).drop(new)
    return facts


def withdrawn_sales(now: Pipeline, old: dict[str, DataFrame]) -> DataFrame:
    """Records of the feed that the stored star holds as sales and that are refused now.

    A record with a good date and good numbers was a sale exactly if the star
    has both its shop and its article.
    """
    refused = now.classified.where(F.col("reject_reason").isin("unknown_shop", "unknown_article")
                                   & F.col("day").isNotNull())
    for name, member in (("dim_location", "shop"), ("dim_product", "article")):
        refused = refused.join(broadcast_if_small(old[name].select(member).distinct()), member, "left_semi")
    return refused


def _judge_rejects(rejects: DataFrame, now: Pipeline) -> DataFrame:
    """The refused records that depend on names, judged by the master data of ``now``."""
    records = rejects.select(
        "file_name", "line_no", F.lit(None).cast("timestamp").alias("delivered_at"), *cleanse.RAW_FIELDS,
        F.lit(5).alias("field_count"))  # records that lack fields are refused for their numbers
    return cleanse.classify(records, now.shops, now.articles, now.shop_rows, now.article_rows)


def apply_master_data(sources: Sources, root: str, base: str) -> Extension:
    """Write the version in the folder ``base`` anew under the master data of ``sources``.

    The result equals a full load of the same feed. ``sources`` must hold the feed
    that the version was loaded from; it may hold newer files too if the version lists
    its own. ``years`` are the sale years whose facts were written. The earlier version
    stays as it is, and audits decide on publishing the new one. Raises ValueError if
    the feed lacks records of sales that have to be withdrawn.
    """
    spark = sources.feed_lines.sparkSession
    version = warehouse.new_version()
    folder = warehouse.version_path(root, version)
    files = warehouse.read_if_stored(spark, f"{base}/files", FILES)
    if files is not None:
        sources = sources.replace(feed_lines=sources.feed_lines.join(files, "file_name", "left_semi"))
        files.write.parquet(f"{folder}/files")
    now, old = Pipeline(sources), warehouse.read_tables(spark, base)

    key_changes(old, now.shops, now.articles).write.parquet(f"{folder}/key_changes")
    changes = spark.read.schema(KEY_CHANGES).parquet(f"{folder}/key_changes")
    members_gone = not changes.where("new_key is null").isEmpty()

    is_open = F.col("reject_reason").isin(*OPEN_REASONS)
    judged = _judge_rejects(old["rejects"].where(is_open), now)
    if members_gone:
        withdrawn = withdrawn_sales(now, old)
        judged = judged.unionByName(withdrawn.select(judged.columns))
    staged = stage_classified(Pipeline(sources, staged=judged), f"{folder}/judged")
    rejects = old["rejects"].where(~is_open).unionByName(staged.rejects)
    if members_gone:
        found = staged.classified.count() - old["rejects"].where(is_open).count()
        missing = rekey(old["fact_sales"], changes).where("_gone").count() - found
        if missing:
            raise ValueError(f"the feed lacks the records of {missing} sales whose shop or article is gone")
    warehouse.write_table(rejects, folder, "rejects")

    years = _write_facts(old["fact_sales"], build_star(staged.accepted).fact_sales, changes, base, folder)
    _write_dimensions(old, staged.accepted, now, folder, members_gone)
    return Extension(audit_and_publish(spark, root, version), years)


def _write_facts(old: DataFrame, new: DataFrame, changes: DataFrame, base: str, folder: str) -> list[int]:
    """Write the years in which facts change; the others stay where they lie."""
    spark = old.sparkSession
    year: Column = year_of_time_key(F.col("time_id")).alias("year")
    touched = rekey(old, changes).where("_moved").select(year).unionAll(new.select(year)).distinct()
    years = sorted(r.year for r in touched.collect())
    kept = rekey(warehouse.read_table(spark, base, "fact_sales", years), changes).where("not _gone")
    warehouse.write_table(kept.drop("_moved", "_gone").unionByName(new), folder, "fact_sales")
    others = {y: path for y, path in warehouse.fact_years(spark, base).items() if y not in years}
    warehouse.write_fact_years(spark, folder, others | warehouse.fact_years(spark, folder))
    return years


def _write_dimensions(old: dict[str, DataFrame], added: DataFrame, now: Pipeline, folder: str,
                      members_gone: bool) -> None:
    """Write the members with sales, as the master data has them now, and the days."""
    def sold(known: DataFrame, name: str, member: str) -> DataFrame:
        names = old[name].select(member).unionAll(added.select(member)).distinct()
        return known.join(names, member, "left_semi")

    days = build_star(added).dim_time.unionByName(old["dim_time"]).distinct()
    tables = {"dim_location": build_dim_location(sold(now.shops, "dim_location", "shop")),
              "dim_product": build_dim_product(sold(now.articles, "dim_product", "article")),
              "dim_time": days}
    for name, table in tables.items():
        if members_gone:  # with a shop, the last sale of an article or a day may go too
            key = DIMENSION_KEYS[name]
            facts = warehouse.read_table(added.sparkSession, folder, "fact_sales")
            table = table.join(facts.select(key).distinct(), key, "left_semi")
        warehouse.write_table(table, folder, name)
