"""Shared steps: reading tables, staging results, running Arrow functions.

``stage`` writes a result to the session's shared work folder and reads it
back. It cuts the lineage, so that a lost executor costs one file's work and
several readers do not repeat an expensive step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path for ``name`` below the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the work folder and return the written table."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` without the columns of these names, whatever their case."""
    clashing = {n.lower() for n in names}
    return df.select(*[quoted(c) for c in df.columns if c.lower() not in clashing])


def quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def shield(df: DataFrame, used: Sequence[str]) -> DataFrame:
    """``df`` with all but the ``used`` columns packed into ``_others``.

    Steps that add columns of their own then cannot clash with them.
    """
    others = [quoted(c) for c in df.columns if c not in used]
    return df.select(*[quoted(c) for c in df.columns if c in used],
                     F.struct(*others or [F.lit(None).cast("int").alias("none")]).alias("_others"))


def unshield(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The original ``columns`` of a shielded table, in their order."""
    outside = [c for c in df.columns if c in columns]
    inside = df.schema["_others"].dataType.fieldNames()
    return df.select(*[F.col("_others").getField(c).alias(c) if c in inside else quoted(c)
                       for c in columns if c in inside or c in outside])


def append_columns(df: DataFrame, added: str,
                   compute: Callable[[pa.RecordBatch], Sequence[pa.Array]]) -> DataFrame:
    """``df`` with further columns that ``compute`` derives from Arrow batches.

    ``added`` is a DDL schema; columns of ``df`` with those names are replaced.
    """
    new = T._parse_datatype_string(added)
    df = without(df, new.fieldNames())
    result = df.columns + new.fieldNames()
    # Spark resolves dots in names as field access here, so the step goes without.
    df = df.toDF(*[c.replace(".", "_").replace("`", "_") if "." in c else c for c in df.columns])
    schema = T.StructType(df.schema.fields + new.fields)
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch)], names=names)

    return df.mapInArrow(run, schema).toDF(*result)


def utf8_values(batch: pa.RecordBatch, name: str) -> Iterator[bytes | None]:
    """A text column as UTF-8 bytes, one at a time to save memory; null stays None."""
    return (value.as_py() for value in batch.column(name).cast(pa.binary()))


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id's decimal text modulo ``divisor``: a stable split of the rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
