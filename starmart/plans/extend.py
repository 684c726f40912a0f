"""Adding sales to a stored star without loading its earlier files again.

A new version takes over what does not change: dimension members keep their keys,
and the facts of a sale year are only written again if the year gains sales.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.model import schema
from starmart.operators import cleanse, recover
from starmart.operators.star import build_star
from starmart.plans.load import STAGED_COLUMNS, LoadOutcome, audit_and_publish, stage_classified, write_version
from starmart.plans.pipeline import Pipeline
from starmart.session import broadcast_if_small
from starmart.sources import warehouse
from starmart.sources.tables import Sources

FILES = schema("file_name string")
DIMENSION_KEYS = {"dim_location": "location_id", "dim_product": "product_id", "dim_time": "time_id"}


@dataclass(frozen=True)
class Extension:
    """A new version, the sale years whose facts it wrote, and what was added to it."""

    outcome: LoadOutcome
    years: list[int]
    added: DataFrame | None = None


def _write_extended(base: str, folder: str, accepted: DataFrame, rejects: DataFrame) -> list[int]:
    """Write the star at ``base`` with further ``accepted`` sales, and ``rejects``, to ``folder``."""
    spark = accepted.sparkSession
    new = build_star(accepted).tables()
    for name, key in DIMENSION_KEYS.items():
        old = warehouse.read_table(spark, base, name)
        warehouse.write_table(old.unionByName(new[name].join(old, key, "left_anti")), folder, name)
    years = sorted(r.year for r in accepted.select("year").distinct().collect())
    facts = warehouse.read_table(spark, base, "fact_sales", years).unionByName(new["fact_sales"])
    warehouse.write_table(facts, folder, "fact_sales")
    own = {year: f"{folder}/fact_sales/year={year}" for year in years}
    warehouse.write_fact_years(spark, folder, warehouse.fact_years(spark, base) | own)
    warehouse.write_table(rejects, folder, "rejects")
    return years


def load_new_files(sources: Sources, root: str, base: str | None = None) -> Extension:
    """Load the files of the feed that the version in the folder ``base`` does not hold.

    Without ``base`` that is every file. The new version lists its files, so that
    one delivered again changes nothing. Audits decide on publishing, as always.
    """
    spark = sources.feed_lines.sparkSession
    version = warehouse.new_version()
    folder = warehouse.version_path(root, version)
    files = sources.feed_lines.select("file_name").distinct()
    if base is None:
        write_version(Pipeline(sources), folder)
        years = sorted(warehouse.fact_years(spark, folder))
    else:
        known = spark.read.schema(FILES).parquet(f"{base}/files")
        # The feed is not shuffled for a list of files.
        lines = sources.feed_lines.join(broadcast_if_small(known), "file_name", "left_anti")
        staged = stage_classified(Pipeline(sources.replace(feed_lines=lines)), f"{folder}/judged")
        rejects = warehouse.read_table(spark, base, "rejects").unionByName(staged.rejects)
        years = _write_extended(base, folder, staged.accepted, rejects)
        files = files.unionAll(known).distinct()
    files.write.parquet(f"{folder}/files")
    return Extension(audit_and_publish(spark, root, version), years)


def recover_rejects(sources: Sources, root: str, base: str) -> Extension:
    """Add the repairable rejects of the version in the folder ``base`` to its sales.

    ``added`` has the recovered records as ``recover.judge_again`` gives them.
    What stays refused is kept as it was read, with the reason that is left.
    """
    spark = sources.feed_lines.sparkSession
    version = warehouse.new_version()
    folder = warehouse.version_path(root, version)
    lookups = Pipeline(sources)
    rejects = warehouse.read_table(spark, base, "rejects")
    judged = recover.judge_again(rejects, sources.feed_lines, lookups.shops, lookups.articles,
                                 lookups.shop_rows, lookups.article_rows).select(*STAGED_COLUMNS, "old_reason")
    path = f"{folder}/judged-{uuid.uuid4().hex}"
    judged.write.parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)
    left = judged.where(F.col("reject_reason").isNotNull()).select("file_name", "line_no", "reject_reason")
    remaining = rejects.drop("reject_reason").join(left, ["file_name", "line_no"])
    years = _write_extended(base, folder, cleanse.accepted_sales(judged), remaining)
    return Extension(audit_and_publish(spark, root, version), years, judged.where(F.col("reject_reason").isNull()))
