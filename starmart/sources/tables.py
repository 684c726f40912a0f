"""Reading the normalised master data and the raw feed with fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.model import schema

# Source tables: two parent-child chains and the raw lines of sales files.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "landid": schema("landid long, name string"),
    "regionid": schema("regionid long, landid long, name string"),
    "stadtid": schema("stadtid long, regionid long, name string"),
    "shopid": schema("shopid long, stadtid long, name string"),
    "productcategoryid": schema("productcategoryid long, name string"),
    "productfamilyid": schema(
        "productfamilyid long, productcategoryid long, name string"
    ),
    "productgroupid": schema("productgroupid long, productfamilyid long, name string"),
    "articleid": schema(
        "articleid long, productgroupid long, name string, preis double"
    ),
    "feed_lines": schema(
        "file_name string, line_no long, delivered_at timestamp, raw binary"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (never inferred)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The eight master tables and the feed, as DataFrames."""

    landid: DataFrame
    regionid: DataFrame
    stadtid: DataFrame
    shopid: DataFrame
    productcategoryid: DataFrame
    productfamilyid: DataFrame
    productgroupid: DataFrame
    articleid: DataFrame
    feed_lines: DataFrame

    def replace(self, **tables: DataFrame) -> "Sources":
        values = {name: getattr(self, name) for name in SOURCE_SCHEMAS}
        values.update(tables)
        return Sources(**values)


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """All source tables of one delivery folder."""
    return Sources(**{name: read_table(spark, folder, name) for name in SOURCE_SCHEMAS})
