"""Storing the star as versioned Parquet folders and publishing a version.

Layout under a warehouse root::

    <root>/versions/<version>/dim_location/
    <root>/versions/<version>/dim_product/
    <root>/versions/<version>/dim_time/
    <root>/versions/<version>/fact_sales/year=<yyyy>/   (partitioned by sale year)
    <root>/versions/<version>/rejects/
    <root>/versions/<version>/fact_years/               (only where years are shared)
    <root>/published/                                   (append-only manifest)

A load writes a new version folder next to the current one, audits it, and
only then appends one row (version, published_at) to the manifest. Readers
take the highest published version. The append is a single Spark commit, so
readers switch to the new version in one step and never see a version whose
audit failed, a partly written version, or leftovers of a stopped run; the
previous version stays readable throughout.

A version that only adds sales writes the facts of the years that gain any, and
lists in ``fact_years`` where the facts of every year lie, in its own folder or an
earlier version's.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.keys import year_of_time_key
from starmart.model import REJECTS, STAR_SCHEMAS, schema

# Tables in write order: dimensions before facts, the quarantine last.
WRITE_ORDER = ("dim_location", "dim_product", "dim_time", "fact_sales", "rejects")
TABLE_SCHEMAS = {**STAR_SCHEMAS, "rejects": REJECTS}
FACT_YEARS = schema("year int, folder string")
MANIFEST = schema("version string, published_at timestamp")


def new_version() -> str:
    """A sortable, unique version name: UTC time plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}"


def write_table(df: DataFrame, folder: str, name: str) -> None:
    """Write one table with its fixed schema, replacing what the folder held."""
    target = df.select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name].fields])
    writer = target.write.mode("overwrite")
    if name == "fact_sales":
        # Stored by sale year so that year filters prune whole folders.
        # Rows of a year are gathered first; adaptive execution sizes the files.
        target = target.withColumn("year", year_of_time_key(F.col("time_id"))).hint("rebalance", "year")
        writer = target.write.mode("overwrite").partitionBy("year")
    writer.parquet(f"{folder}/{name}")


def read_table(spark: SparkSession, folder: str, name: str,
               years: list[int] | None = None) -> DataFrame:
    """Read one stored table with its declared schema (never inferred).

    ``years`` limits the facts to these sale years; other years' files are not read.
    """
    table_schema = TABLE_SCHEMAS[name]
    if name != "fact_sales":
        return spark.read.schema(table_schema).parquet(f"{folder}/{name}")
    shared = _stored_fact_years(spark, folder)
    if shared is not None:
        folders = [path for year, path in shared.items() if years is None or year in years]
        return spark.read.schema(table_schema).parquet(*folders) if folders else spark.createDataFrame([], table_schema)
    with_year = T.StructType([*table_schema.fields, T.StructField("year", T.IntegerType())])
    facts = spark.read.schema(with_year).parquet(f"{folder}/{name}")
    if years is not None:
        facts = facts.where(F.col("year").isin(years))
    return facts.select(*table_schema.fieldNames())


def read_if_stored(spark: SparkSession, path: str, table_schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or None if there is none."""
    try:
        return spark.read.schema(table_schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _stored_fact_years(spark: SparkSession, folder: str) -> dict[int, str] | None:
    stored = read_if_stored(spark, f"{folder}/fact_years", FACT_YEARS)
    return None if stored is None else {r.year: r.folder for r in stored.collect()}


def fact_years(spark: SparkSession, folder: str) -> dict[int, str]:
    """Where the facts of each sale year of a version lie."""
    shared = _stored_fact_years(spark, folder)
    if shared is not None:
        return shared
    years = spark.read.schema(schema("year int")).parquet(f"{folder}/fact_sales").distinct().collect()
    return {r.year: f"{folder}/fact_sales/year={r.year}" for r in years}


def write_fact_years(spark: SparkSession, folder: str, folders: dict[int, str]) -> None:
    spark.createDataFrame(sorted(folders.items()), FACT_YEARS).coalesce(1).write.parquet(f"{folder}/fact_years")


def read_tables(spark: SparkSession, folder: str, names=WRITE_ORDER) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the current one by appending it to the manifest."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(version, now)], MANIFEST)
    row.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/published")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The highest published version, or None before the first publish."""
    path = f"{root.rstrip('/')}/published"
    try:
        manifest = spark.read.schema(MANIFEST).parquet(path)
        row = manifest.agg(F.max("version").alias("v")).first()
    except Exception as err:  # the manifest folder does not exist yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return row.v if row else None


def read_current(spark: SparkSession, root: str, names=WRITE_ORDER) -> dict[str, DataFrame] | None:
    """The tables of the published version, or None if nothing is published."""
    version = current_version(spark, root)
    if version is None:
        return None
    return read_tables(spark, version_path(root, version), names)
