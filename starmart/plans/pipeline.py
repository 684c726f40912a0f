"""The load as one lazy plan: sources -> records -> lookups -> star.

Nothing here runs a job by itself except the size checks of broadcast
lookups; every attribute is a DataFrame that Spark plans when an action
needs it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import cleanse, hierarchy
from starmart.operators.star import Star, build_star
from starmart.sources.feed import distinct_lines, scan_lines
from starmart.sources.tables import Sources, read_sources


@dataclass
class Pipeline:
    """Every intermediate result of a load from one set of source tables."""

    sources: Sources
    # A written copy of ``classified``; when set, the star is derived from it.
    staged: DataFrame | None = None
    # Set when the feed has each line once already, as files on disk do.
    lines_are_distinct: bool = False

    @staticmethod
    def from_folder(spark: SparkSession, folder: str) -> "Pipeline":
        return Pipeline(read_sources(spark, folder))

    @cached_property
    def lines(self) -> DataFrame:
        """All distinct feed lines, scanned; non-records are flagged, not dropped."""
        lines = self.sources.feed_lines
        return scan_lines(lines if self.lines_are_distinct else distinct_lines(lines))

    @cached_property
    def records(self) -> DataFrame:
        return self.lines.where("is_record").drop("is_record")

    @cached_property
    def shops(self) -> DataFrame:
        return hierarchy.shop_lookup(self.sources)

    @cached_property
    def articles(self) -> DataFrame:
        return hierarchy.article_lookup(self.sources)

    @cached_property
    def shop_rows(self) -> int:
        """Upper bound on the shop lookup: the rows of the shop table.

        Counting a Parquet table reads only file footers, so this bound is
        free, and the lookup can hold no more names than there are shops.
        """
        return self.sources.shopid.count()

    @cached_property
    def article_rows(self) -> int:
        """Upper bound on the article lookup: the rows of the article table."""
        return self.sources.articleid.count()

    @cached_property
    def classified(self) -> DataFrame:
        if self.staged is not None:
            return self.staged
        return cleanse.classify(self.records, self.shops, self.articles,
                                self.shop_rows, self.article_rows)

    @cached_property
    def accepted(self) -> DataFrame:
        return cleanse.accepted_sales(self.classified)

    @cached_property
    def rejects(self) -> DataFrame:
        return cleanse.rejected_sales(self.classified)

    @cached_property
    def star(self) -> Star:
        return build_star(self.accepted, self.shop_rows, self.article_rows)

    @property
    def sales(self) -> DataFrame:
        return self.star.sales

    def outcome_counts(self) -> DataFrame:
        """outcome, records, units, profit: accepted and each reject reason."""
        outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
        accepted = F.col("reject_reason").isNull()
        return self.classified.groupBy(outcome.alias("outcome")).agg(
            F.count("*").alias("records"),
            F.sum(F.when(accepted, F.col("units_value"))).cast("long").alias("units"),
            F.sum(F.when(accepted, F.col("profit_value"))).cast("decimal(28,2)").alias("profit"),
        )
