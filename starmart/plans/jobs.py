"""Jobs over a folder of source tables.

Each function takes a SparkSession and the folder that holds the source
tables (``landid`` ... ``articleid`` and ``feed_lines`` as Parquet) and
returns a DataFrame; nothing is collected. They are the entry points a data
team schedules; the operators they compose live in ``starmart.operators``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import year_of_time_key
from starmart.model import PROFIT_SUM, schema
from starmart.operators import (
    audit,
    cleanse,
    compare,
    cube,
    encoding,
    estimate,
    hierarchy,
    report,
    returns,
    segments,
    silence,
)
from starmart.operators.star import Star, repeated_fact_triples, surrogate_key_report
from starmart.plans import extend, levels, load
from starmart.plans.pipeline import Pipeline
from starmart.session import broadcast_if_small, work_dir
from starmart.sources import warehouse
from starmart.sources.feed import decoded_lines, distinct_lines
from starmart.sources.tables import read_sources


def _pipeline(spark: SparkSession, folder: str) -> Pipeline:
    return Pipeline.from_folder(spark, folder)


# --- master data -----------------------------------------------------------

def flatten_location(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shop with its country, region and city names."""
    return hierarchy.flatten_location(read_sources(spark, folder))


def flatten_location_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Shops flattened with a city joined on its own id to the region id."""
    return hierarchy.flatten_location(read_sources(spark, folder), literal_city_join=True)


def flatten_product(spark: SparkSession, folder: str) -> DataFrame:
    """One row per article with its category, family and group names and price."""
    return hierarchy.flatten_product(read_sources(spark, folder))


def dedupe_shops(spark: SparkSession, folder: str) -> DataFrame:
    """The shop lookup: one path per shop name, highest shop id winning."""
    return hierarchy.shop_lookup(read_sources(spark, folder))


def dedupe_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article lookup: one path and price per name, highest id winning."""
    return hierarchy.article_lookup(read_sources(spark, folder))


def orphan_hierarchy_members(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows whose chain to the top level is broken."""
    return hierarchy.orphan_members(read_sources(spark, folder))


def name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Shop and article names held by several members."""
    return hierarchy.name_conflicts(read_sources(spark, folder))


# --- feed ------------------------------------------------------------------

def decode_feed_latin2(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct feed line decoded as ISO-8859-2 text."""
    lines = distinct_lines(read_sources(spark, folder).feed_lines)
    return decoded_lines(lines).select("file_name", "line_no", "text")


def scan_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's CSV records: five text fields by position and the field count."""
    return _pipeline(spark, folder).records.select(
        "file_name", "line_no", "date", "shop", "article", "units", "profit", "field_count"
    )


def parse_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every record typed: day, names, units and profit; NULL where unparsable."""
    return cleanse.parse_sales(_pipeline(spark, folder).records)


def filter_zero_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records with non-zero units and profit."""
    return cleanse.filter_zero_sales(cleanse.parse_sales(_pipeline(spark, folder).records))


def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records with their shop's and article's paths."""
    return cleanse.enriched_sales(_pipeline(spark, folder).classified)


def rejected_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of refused records with their first failing reason."""
    return _pipeline(spark, folder).rejects


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refused records counted by reason."""
    return cleanse.reject_summary(_pipeline(spark, folder).classified)


def unmatched_members(spark: SparkSession, folder: str) -> DataFrame:
    """Feed shop and article names that match no member, with their counts."""
    p = _pipeline(spark, folder)
    return cleanse.unmatched_members(p.records, p.shops, p.articles)


def feed_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: records, accepted, rejects per reason, accepted sums."""
    p = _pipeline(spark, folder)
    return cleanse.feed_file_report(p.lines, p.shops, p.articles, p.shop_rows, p.article_rows)


# --- star ------------------------------------------------------------------

def build_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day with accepted sales: time_id (yyyymmdd), day, month, year, quarter."""
    return _pipeline(spark, folder).star.dim_time


def build_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (land, region, state, shop) with accepted sales, keyed by a hash."""
    return _pipeline(spark, folder).star.dim_location


def build_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (category, family, class, price, article) with accepted sales."""
    return _pipeline(spark, folder).star.dim_product


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """One row per accepted sale: its three dimension keys, units and profit."""
    return _pipeline(spark, folder).star.fact_sales


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct keys per dimension; equal counts mean sound keys."""
    return surrogate_key_report(_pipeline(spark, folder).star)


def star_join_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The fact joined to its three dimensions: one wide row per sale.

    All four tables come from the judged records, which are written once for them.
    """
    target = f"{work_dir(spark)}/starmart/judged/{warehouse.new_version()}"
    return load.stage_classified(_pipeline(spark, folder), target).star.joined()


def repeated_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Sales sharing shop, article and day (legal; reported as a warning)."""
    return repeated_fact_triples(_pipeline(spark, folder).sales)


# --- cube ------------------------------------------------------------------

def rollup_at(spark: SparkSession, folder: str, location: str, product: str, time: str) -> DataFrame:
    """Profit and units at the given levels with rollup subtotals."""
    return cube.rollup_view(_pipeline(spark, folder).sales, location, product, time)


def rollup_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The starting view: profit and units by country, category and year."""
    return cube.CubeView().to_df(_pipeline(spark, folder).sales)


def rollup_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """The middle of the cube: city, family and quarter with subtotals."""
    return rollup_at(spark, folder, "state", "family", "quarter")


def rollup_finest(spark: SparkSession, folder: str) -> DataFrame:
    """The finest view: shop, article and day with subtotals."""
    return rollup_at(spark, folder, "shop", "article", "day")


def drill_location(spark: SparkSession, folder: str) -> DataFrame:
    """The starting view drilled once on location: region, category, year."""
    return cube.CubeView().drill_down("location").to_df(_pipeline(spark, folder).sales)


def drill_product(spark: SparkSession, folder: str) -> DataFrame:
    """The starting view drilled once on product: land, family, year."""
    return cube.CubeView().drill_down("product").to_df(_pipeline(spark, folder).sales)


def drill_time(spark: SparkSession, folder: str) -> DataFrame:
    """The starting view drilled once on time: land, category, quarter."""
    return cube.CubeView().drill_down("time").to_df(_pipeline(spark, folder).sales)


def roll_up_time(spark: SparkSession, folder: str) -> DataFrame:
    """The view at (region, family, month) after one roll-up on time."""
    view = cube.CubeView("region", "family", "month").roll_up("time")
    return view.to_df(_pipeline(spark, folder).sales)


# A drill-down and roll-up session over the cube, starting at the top.
SESSION_MOVES = [
    ("drill", "time"), ("drill", "time"), ("drill", "location"), ("roll", "product"),
    ("drill", "product"), ("drill", "product"), ("drill", "product"), ("drill", "product"),
    ("roll", "time"),
]


def navigate_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The view after every move of ``SESSION_MOVES``."""
    return cube.navigate(_pipeline(spark, folder).sales, SESSION_MOVES)


def cube_all_views(spark: SparkSession, folder: str) -> DataFrame:
    """All 64 rollup views in one job."""
    return cube.all_views(_pipeline(spark, folder).sales)


def distinct_articles_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """How many different articles were sold in every row of the 48 views above article level."""
    return cube.distinct_articles(_pipeline(spark, folder).sales)


# --- cross table -----------------------------------------------------------

def first_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The cross table's legend: the first ten article names and their columns."""
    return report.first_articles(_pipeline(spark, folder).star.dim_product)


def distinct_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article names loaded into the product dimension."""
    return _pipeline(spark, folder).star.dim_product.select("article").distinct()


def _crosstab_inputs(spark: SparkSession, folder: str):
    p = _pipeline(spark, folder)
    return p.sales, report.first_articles(p.star.dim_product)


def crosstab_report(spark: SparkSession, folder: str) -> DataFrame:
    """The full cross table of units by city and quarter against the first ten articles."""
    sales, shown = _crosstab_inputs(spark, folder)
    return report.crosstab(sales, shown)


def crosstab_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's total and the table total, over all and over the shown articles."""
    sales, shown = _crosstab_inputs(spark, folder)
    return report.crosstab_margins(sales, shown)


def pivot_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Units of the first ten articles as columns, per city, quarter and year."""
    sales, shown = _crosstab_inputs(spark, folder)
    return report.pivot_articles(sales, shown)


def units_by_state_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Units per city, quarter and year over all articles."""
    return report.units_by(_pipeline(spark, folder).sales, "state", "quarter", "year")


def units_by_state_quarter_article(spark: SparkSession, folder: str) -> DataFrame:
    """Units per city, quarter, year and article."""
    return report.units_by(_pipeline(spark, folder).sales, "state", "quarter", "year", "article")


def units_by_state_article(spark: SparkSession, folder: str) -> DataFrame:
    """Units per city and article."""
    return report.units_by(_pipeline(spark, folder).sales, "state", "article")


def units_by_article(spark: SparkSession, folder: str) -> DataFrame:
    """Units per article over everything."""
    return report.units_by(_pipeline(spark, folder).sales, "article")


def state_article_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Units per article in the first city by name."""
    p = _pipeline(spark, folder)
    return report.first_state_slice(p.sales, p.star.dim_location)


def top_articles_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """The three articles with the most units in each city."""
    return report.top_articles(_pipeline(spark, folder).sales)



# --- audits, storage and publishing ------------------------------------------

def warehouse_root(spark: SparkSession) -> str:
    """Where jobs keep the star: under the session's shared work folder."""
    return f"{work_dir(spark)}/starmart/warehouse"


def audit_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts for every column of the star's four tables."""
    return audit.audit_not_null(_pipeline(spark, folder).star.tables())


def audit_length(spark: SparkSession, folder: str) -> DataFrame:
    """Names longer than 255 characters per dimension column."""
    return audit.audit_length(_pipeline(spark, folder).star.tables())


def audit_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or NULL keys per star table; repeated fact triples only warn."""
    return audit.audit_primary_key(_pipeline(spark, folder).star.tables())


def audit_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys that point at no dimension row, per key column."""
    star = _pipeline(spark, folder).star
    return audit.audit_foreign_key(star.tables(), {"dim_location": star.location_rows,
                                                   "dim_product": star.product_rows})


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Whole load into the shared warehouse; one summary row per written table."""
    return load.load_star(read_sources(spark, folder), warehouse_root(spark)).summary


def reload_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A load stopped while writing the facts, then run again to completion."""
    sources = read_sources(spark, folder)
    return load.reload_after_stop(sources, warehouse_root(spark), "write:fact_sales").summary


PUBLISH_RESULT = schema("published boolean, violations long, warnings long")


def publish_star_version(spark: SparkSession, folder: str) -> DataFrame:
    """Write a new version, audit it, publish it only if it is clean."""
    outcome = load.load_star(read_sources(spark, folder), warehouse_root(spark))
    return spark.createDataFrame(
        [(outcome.published, outcome.violations, outcome.warnings)], PUBLISH_RESULT
    )


def warehouse_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star to a fresh folder and return the fact as read back."""
    target = f"{work_dir(spark)}/starmart/roundtrip/{warehouse.new_version()}"
    load.write_version(_pipeline(spark, folder), target)
    return warehouse.read_table(spark, target, "fact_sales")


# --- reports on a stored star --------------------------------------------------

def _load_and_read(spark: SparkSession, folder: str) -> Star:
    """Write a version of the star and read it back, whatever its audits say."""
    outcome = load.load_star(read_sources(spark, folder), warehouse_root(spark))
    return load.stored_star(spark, outcome.folder)


def stored_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """The cross table from the written star, without reading the feed again."""
    star = _load_and_read(spark, folder)
    return report.crosstab(star.sales, report.first_articles(star.dim_product))


def stored_year_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's profit and units by country, category and quarter, from the written star."""
    return cube.year_rollups(_load_and_read(spark, folder).sales)


def store_cube_levels(spark: SparkSession, folder: str) -> DataFrame:
    """All 64 views answered from stored aggregates: their rows, losses, and rows read."""
    target = f"{work_dir(spark)}/starmart/levels/{warehouse.new_version()}"
    stored = levels.write_levels(_load_and_read(spark, folder).sales, target)
    return levels.view_report(stored.all_views())


# Deliveries from this day on are what the new version adds to the old one.
NEW_DELIVERIES = "2019-01-01 00:00:00+00:00"


def compare_star_versions(spark: SparkSession, folder: str) -> DataFrame:
    """City quarters whose figures the deliveries from ``NEW_DELIVERIES`` on change."""
    new = read_sources(spark, folder)
    before = F.col("delivered_at") < F.lit(NEW_DELIVERIES).cast("timestamp")
    old = new.replace(feed_lines=new.feed_lines.where(before))
    root = f"{work_dir(spark)}/starmart/comparisons"
    stars = [load.stored_star(spark, load.load_star(s, root).folder) for s in (old, new)]
    return compare.compare_versions(stars[0].sales, stars[1].sales)


# --- adding to a stored star ---------------------------------------------------

def recover_rejected_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Refused sales that the right charset or spelling of a name makes acceptable.

    The star is loaded, and a new version of it takes the recovered sales in.
    """
    sources = read_sources(spark, folder)
    base = load.load_star(sources, warehouse_root(spark)).folder
    return extend.recover_rejects(sources, warehouse_root(spark), base).added.select(
        "file_name", "line_no", "old_reason", "day", "shop", "article",
        F.col("units_value").alias("units"), F.col("profit_value").alias("profit"))


def load_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Each version's figures by sale year while quarter after quarter is added to the star.

    The first version holds all files delivered before ``NEW_DELIVERIES``.
    """
    sources = read_sources(spark, folder)
    files = sources.feed_lines.groupBy("file_name").agg(F.min("delivered_at").alias("_delivered"))
    start = F.lit(NEW_DELIVERIES).cast("timestamp")
    quarters = files.where(F.col("_delivered") >= start).select(quarter_end(F.col("_delivered")).alias("end")).distinct()
    base, parts, most_files = None, [], files.count()
    for number, end in enumerate([start, *[F.timestamp_seconds(F.lit(r.end)) for r in quarters.orderBy("end").collect()]]):
        delivered = broadcast_if_small(files.where(F.col("_delivered") < end).select("file_name"), known_max_rows=most_files)
        so_far = sources.replace(feed_lines=sources.feed_lines.join(delivered, "file_name", "left_semi"))
        added = extend.load_new_files(so_far, warehouse_root(spark), base)
        base = added.outcome.folder
        year = year_of_time_key(F.col("time_id")).alias("year")
        parts.append(warehouse.read_table(spark, base, "fact_sales").groupBy(year).agg(
            F.count("*").alias("records"), F.sum("units").alias("units"), F.sum("profit").cast(PROFIT_SUM).alias("profit"))
            .select(F.lit(number).alias("version"), "*", F.col("year").isin(added.years).alias("changed")))
    return reduce(DataFrame.unionByName, parts)


def quarter_end(moment: Column) -> Column:
    """The second at which the UTC calendar quarter of a timestamp ends."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
    return F.unix_date(F.add_months(F.trunc(day, "quarter"), 3)).cast("long") * 86400


# --- comparisons -----------------------------------------------------------------

def compare_years(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's and category's quarter next to the same quarter a year earlier."""
    return compare.compare_years(_pipeline(spark, folder).sales)


def class_margins(spark: SparkSession, folder: str) -> DataFrame:
    """The share of list-price revenue that each product group keeps as profit."""
    return compare.class_margins(_pipeline(spark, folder).sales)


# --- returns and silences ----------------------------------------------------

def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Each returned unit with the sale that it takes back, or with none."""
    return returns.match_returns(_pipeline(spark, folder).accepted)


def silent_shops(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of 30 or more business days on which a shop sold nothing."""
    return silence.silent_shops(_pipeline(spark, folder).sales)


# --- encoding --------------------------------------------------------------

def encoding_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-ASCII byte of the feed with what it means per candidate charset."""
    return encoding.encoding_profile(distinct_lines(read_sources(spark, folder).feed_lines))


def encoding_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file, byte-level signs of UTF-8 versus single-byte text."""
    return encoding.encoding_by_file(distinct_lines(read_sources(spark, folder).feed_lines))


# --- estimates and analytics -------------------------------------------------

def approx_distinct_articles_per_state(spark: SparkSession, folder: str) -> DataFrame:
    """How many different articles were sold per city."""
    return estimate.distinct_per(_pipeline(spark, folder).sales, "state", "article")


def approx_profit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of profit per sale in each category."""
    return estimate.profit_quantiles(_pipeline(spark, folder).sales, "category")


def approx_heavy_shops(spark: SparkSession, folder: str) -> DataFrame:
    """Shops holding at least one percent of all accepted sales."""
    return estimate.heavy_hitters(_pipeline(spark, folder).sales, "shop", share=0.01)


def sampled_rollup_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The starting view estimated from a 10% sample of the feed."""
    sources = read_sources(spark, folder)
    sampled = sources.replace(feed_lines=estimate.sample_lines(sources.feed_lines, 0.1))
    return estimate.rollup_of_sample(Pipeline(sampled).sales, 0.1)


def shop_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Shops clustered by the mix of product categories they sell."""
    p = _pipeline(spark, folder)
    # Category names of the master table (a small, fixed table).
    names = sorted(r.name for r in p.sources.productcategoryid.select("name").distinct().collect()
                   if r.name is not None)
    return segments.shop_segments(p.sales, names)


def forecast_state_units(spark: SparkSession, folder: str) -> DataFrame:
    """Next quarter's units per city from its past quarters."""
    return segments.forecast_next_quarter(_pipeline(spark, folder).sales, "state")
