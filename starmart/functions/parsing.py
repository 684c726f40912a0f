"""Column expressions that split and type the fields of a feed record.

Records are ``;``-separated with ``|`` as the quote character. A ``;`` inside
quotes is text; quotes are removed and ``||`` inside quotes stands for one
``|``. Every step is a built-in expression, so parsing stays inside the JVM
and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"
QUOTE = "|"

# One field after its ';': plain text and quoted runs, which may hold a ';'. The
# line is first given a leading ';' and an even number of quotes. Possessive
# groups never go back, so fields may be of any length.
_FIELD = r";((?:[^;|]++|\|[^|]*+\|)*+)"
# Pieces of one field: a quoted run (with '||' escapes) or unquoted text.
_FIELD_TOKENS = r"\|(?:[^|]++|\|\|)*+\||[^|]+"

_DATE_SHAPE = r"\A[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}\z"
_INTEGER = r"\A\s*([+-]?[0-9]+)\s*\z"
_DECIMAL = r"\A\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*\z"


def drop_trailing_cr(text: Column) -> Column:
    """Remove one carriage return at the very end (files written on Windows)."""
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)) \
        .otherwise(text)


def _unquote(field_text: Column) -> Column:
    """Remove the quotes of one field; ``||`` inside quotes becomes ``|``."""
    tokens = F.regexp_extract_all(field_text, F.lit(_FIELD_TOKENS), 0)
    pieces = F.transform(
        tokens,
        lambda t: F.when(
            t.startswith(QUOTE),
            F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit("||"), F.lit(QUOTE)),
        ).otherwise(t),
    )
    return F.array_join(pieces, "")


def split_fields(text: Column) -> Column:
    """Split a record into its unquoted fields (an array of strings).

    Lines without quotes take a plain split; the others a split that skips
    quoted separators, then quote removal per field. An unterminated quote
    runs to the end of the line.
    """
    quotes = F.length(text) - F.length(F.replace(text, F.lit(QUOTE), F.lit("")))
    balanced = F.when(quotes % 2 == 1, F.concat(text, F.lit(QUOTE))).otherwise(text)
    fields = F.regexp_extract_all(F.concat(F.lit(SEPARATOR), balanced), F.lit(_FIELD), 1)
    quoted = F.transform(fields, _unquote)
    return F.when(quotes == 0, F.split(text, SEPARATOR, -1)).otherwise(quoted)


def field(fields: Column, position: int) -> Column:
    """The field at 0-based ``position``; NULL when the record is shorter."""
    return F.try_element_at(fields, F.lit(position + 1))


def parse_day(date: Column) -> Column:
    """``day.month.year`` with 1-2 digit day and month and a 4-digit year.

    Anything else, or a date that is not in the calendar, is NULL.
    """
    return F.when(date.rlike(_DATE_SHAPE), F.try_to_date(date, "d.M.yyyy"))


def parse_units(units: Column) -> Column:
    """Signed integer with optional outer white space, within 32 bits; else NULL."""
    digits = F.regexp_extract(units, _INTEGER, 1)
    return F.when(units.rlike(_INTEGER), digits.try_cast("int"))


def parse_profit(profit: Column, scale: int = 2) -> Column:
    """Decimal-comma number rounded half away from zero to ``scale`` places.

    Thousands separators, exponents, ``nan``, ``inf`` and empty text are NULL,
    as are values that do not fit ``decimal(18, scale)``.
    """
    dotted = F.replace(profit, F.lit(","), F.lit("."))
    number = F.regexp_extract(dotted, _DECIMAL, 1)
    return F.when(dotted.rlike(_DECIMAL), number.try_cast(f"decimal(18,{scale})"))
