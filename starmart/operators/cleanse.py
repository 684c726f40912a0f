"""Typing, checking and enriching feed records.

A record is accepted whole or rejected whole with the first reason that
applies, so the measures of one sale can never end up on another. Lookups
are left joins against the name lookups; they are broadcast when their size
is proven small, which also makes a hot shop or article free, and otherwise
run as shuffle joins whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_day, parse_profit, parse_units
from starmart.model import REJECT_REASONS
from starmart.session import broadcast_if_small

RAW_FIELDS = ("date", "shop", "article", "units", "profit")


def parse_records(records: DataFrame) -> DataFrame:
    """Adds typed ``day``, ``units_value`` and ``profit_value`` to scanned records."""
    return records.select(
        "*",
        parse_day(F.col("date")).alias("day"),
        parse_units(F.col("units")).alias("units_value"),
        parse_profit(F.col("profit")).alias("profit_value"),
    )


def parse_sales(records: DataFrame) -> DataFrame:
    """file_name, line_no, day, shop, article, units, profit: one typed row per record."""
    return parse_records(records).select(
        "file_name", "line_no", "day", "shop", "article",
        F.col("units_value").alias("units"), F.col("profit_value").alias("profit"),
    )


def filter_zero_sales(parsed: DataFrame) -> DataFrame:
    """Sales with both measures present and neither of them zero; returns stay."""
    return parsed.where(
        F.col("units").isNotNull() & F.col("profit").isNotNull()
        & (F.col("units") != 0) & (F.col("profit") != 0)
    )


def reject_reason() -> F.Column:
    """The first failing check of a looked-up record, or NULL if it is accepted."""
    checks = [
        (F.col("field_count") < 5) | F.col("units_value").isNull() | F.col("profit_value").isNull(),
        (F.col("units_value") == 0) | (F.col("profit_value") == 0),
        F.col("shop_id").isNull(),
        F.col("article_id").isNull(),
        F.col("day").isNull(),
    ]
    expr = F.lit(None).cast("string")
    for reason, failed in reversed(list(zip(REJECT_REASONS, checks))):
        expr = F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def classify(records: DataFrame, shops: DataFrame, articles: DataFrame,
             shop_rows: int | None = None, article_rows: int | None = None) -> DataFrame:
    """Parse, look up and judge every record.

    Adds the typed values, the shop's path (shop_id, land, region, state),
    the article's path (article_id, category, family, class, price) and
    ``reject_reason``. Name matching is exact; a NULL name matches nothing.
    Records are never repeated or dropped because each lookup has one row
    per name.
    """
    shop_side = broadcast_if_small(shops, known_max_rows=shop_rows)
    article_side = broadcast_if_small(articles, known_max_rows=article_rows)
    return (
        parse_records(records)
        .join(shop_side, "shop", "left")
        .join(article_side, "article", "left")
        .withColumn("reject_reason", reject_reason())
    )


def enriched_sales(classified: DataFrame) -> DataFrame:
    """Each parsed record with its shop's and article's paths (NULL if unknown)."""
    return classified.select(
        "file_name", "line_no", "day", "shop", "article",
        F.col("units_value").alias("units"), F.col("profit_value").alias("profit"),
        "land", "region", "state", "category", "family", "class", "price",
    )


def accepted_sales(classified: DataFrame) -> DataFrame:
    """Accepted records with every attribute of the star and both measures."""
    return classified.where(F.col("reject_reason").isNull()).select(
        "file_name", "line_no", "delivered_at",
        "land", "region", "state", "shop",
        "category", "family", "class", "article", "price",
        "day",
        F.month("day").alias("month"),
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.col("units_value").alias("units"),
        F.col("profit_value").alias("profit"),
    )


def rejected_sales(classified: DataFrame) -> DataFrame:
    """The quarantine: raw fields of every refused record and its reason."""
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "file_name", "line_no", *RAW_FIELDS, "reject_reason"
    )


def reject_summary(classified: DataFrame) -> DataFrame:
    """reject_reason, records: how many records each cause refused."""
    return (
        classified.where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(F.count("*").alias("records"))
    )


def unmatched_members(records: DataFrame, shops: DataFrame, articles: DataFrame) -> DataFrame:
    """kind, name, records: feed names that match no known shop or article.

    Names are counted first and only the distinct names meet the lookup, so
    the anti join sees one row per name instead of one per record.
    """
    def unknown(kind: str, column: str, lookup: DataFrame) -> DataFrame:
        counts = (
            records.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("name"))
            .agg(F.count("*").alias("records"))
        )
        known = lookup.select(F.col(column).alias("name"))
        return counts.join(known, "name", "left_anti").select(
            F.lit(kind).alias("kind"), "name", "records"
        )

    return unknown("shop", "shop", shops).unionByName(unknown("article", "article", articles))


def feed_file_report(lines: DataFrame, shops: DataFrame, articles: DataFrame,
                     shop_rows: int | None = None, article_rows: int | None = None) -> DataFrame:
    """Per file: records, accepted, rejects per reason and accepted sums.

    ``lines`` are all distinct scanned lines (see ``scan_lines``), so files
    holding only a header still get a row. One aggregation, no join back.
    """
    judged = classify(lines, shops, articles, shop_rows, article_rows)
    is_record = F.col("is_record")
    accepted = is_record & F.col("reject_reason").isNull()
    reason_counts = [
        F.count_if(is_record & (F.col("reject_reason") == r)).alias(r) for r in REJECT_REASONS
    ]
    return judged.groupBy("file_name").agg(
        F.max("delivered_at").alias("delivered_at"),
        F.count_if(is_record).alias("records"),
        F.count_if(accepted).alias("accepted"),
        *reason_counts,
        F.sum(F.when(accepted, F.col("units_value"))).alias("units"),
        F.sum(F.when(accepted, F.col("profit_value"))).alias("profit"),
    )
