"""Reading master data from, and delivering the star to, a relational database.

Reads are split into parallel range scans on the table's id column; writes
insert in batches and replace the table's earlier contents, dimensions
before facts. Connection details (URL, user, password, driver) come from
the caller as JDBC properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.tables import SOURCE_SCHEMAS, Sources

# Each master table is split on its own id column.
ID_COLUMNS = {name: name for name in SOURCE_SCHEMAS if name != "feed_lines"}
STAR_ORDER = ("dim_location", "dim_product", "dim_time", "fact_sales")


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partitions: int = 8) -> DataFrame:
    """One master table, read in ``partitions`` parallel id ranges.

    The id range comes from one small MIN/MAX query; the result is cast to
    the table's declared schema.
    """
    id_column = ID_COLUMNS[table]
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds",
        properties=properties,
    ).first()
    if bounds is None or bounds.lo is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(url, table, column=id_column, lowerBound=int(bounds.lo),
                             upperBound=int(bounds.hi) + 1, numPartitions=partitions,
                             properties=properties)
    target = SOURCE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])


def read_sources_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                      feed_lines: DataFrame, partitions: int = 8) -> Sources:
    """The eight master tables from the database and the feed from elsewhere."""
    tables = {name: read_table_jdbc(spark, url, name, properties, partitions)
              for name in ID_COLUMNS}
    return Sources(feed_lines=feed_lines, **tables)


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                     batch_size: int = 100) -> None:
    """Replace the table's contents, inserting ``batch_size`` rows per statement.

    ``truncate`` keeps the table definition (and its constraints) in place.
    Each partition commits on its own, so a failed delivery is repeated as a
    whole: it replaces the contents again.
    """
    (df.write.mode("overwrite").option("truncate", "true").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))


def deliver_star(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                 batch_size: int = 100) -> None:
    """Write the four star tables, dimensions before facts."""
    for name in STAR_ORDER:
        write_table_jdbc(tables[name], url, name, properties, batch_size)
