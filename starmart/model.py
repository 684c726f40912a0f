"""Schemas and hierarchies of the retail star.

The warehouse has one fact table (sales) and three dimensions (location,
product, time). Each dimension is a hierarchy of levels from coarse to fine;
rollups pick one level per hierarchy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Profit is stored exactly; sums widen to PROFIT_SUM.
PROFIT = T.DecimalType(18, 2)
PROFIT_SUM = T.DecimalType(28, 2)

# Names longer than this violate the warehouse's varchar limit.
MAX_NAME_LENGTH = 255


@dataclass(frozen=True)
class Hierarchy:
    """A named dimension hierarchy; ``levels`` run from coarse to fine."""

    name: str
    levels: tuple[str, ...]

    def index(self, level: str) -> int:
        try:
            return self.levels.index(level)
        except ValueError:
            raise ValueError(f"{level!r} is not a level of {self.name}: {self.levels}") from None

    def finer(self, level: str) -> str:
        """One level down; the finest level stays where it is."""
        i = self.index(level)
        return self.levels[min(i + 1, len(self.levels) - 1)]

    def coarser(self, level: str) -> str:
        """One level up; the top level stays where it is."""
        i = self.index(level)
        return self.levels[max(i - 1, 0)]


LOCATION = Hierarchy("location", ("land", "region", "state", "shop"))
PRODUCT = Hierarchy("product", ("category", "family", "class", "article"))
TIME = Hierarchy("time", ("year", "quarter", "month", "day"))
HIERARCHIES = (LOCATION, PRODUCT, TIME)


_TYPES = {
    "long": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
    "boolean": T.BooleanType(),
    "decimal(18,2)": PROFIT,
    "decimal(28,2)": PROFIT_SUM,
}


def schema(spec: str) -> T.StructType:
    """A schema from ``"name type, name type"``; works without a session."""
    fields = []
    for part in spec.split(", "):
        name, type_name = part.split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_schema = schema


DIM_LOCATION = _schema("location_id long, land string, region string, state string, shop string")
DIM_PRODUCT = _schema(
    "product_id long, category string, family string, class string, price double, article string"
)
DIM_TIME = _schema("time_id long, day date, month int, year int, quarter int")
FACT_SALES = _schema("product_id long, location_id long, time_id long, units int, profit decimal(18,2)")
REJECTS = _schema(
    "file_name string, line_no long, date string, shop string, article string, "
    "units string, profit string, reject_reason string"
)

STAR_SCHEMAS = {
    "dim_location": DIM_LOCATION,
    "dim_product": DIM_PRODUCT,
    "dim_time": DIM_TIME,
    "fact_sales": FACT_SALES,
}

# Columns of one joined sale: every dimension attribute and both measures.
SALE_COLUMNS = (
    "land", "region", "state", "shop",
    "category", "family", "class", "article", "price",
    "day", "month", "year", "quarter",
    "units", "profit",
)

# Reasons a feed record is refused, in the order they are checked.
REJECT_REASONS = ("bad_number", "zero_measure", "unknown_shop", "unknown_article", "bad_date")
