"""Deterministic surrogate keys for dimension members.

A key is a pure function of the member's natural key, so the same member gets
the same key in every load, whatever the order or partitioning of the input,
and the fact table can carry its keys without joining the dimensions. The
time key is the readable ``yyyymmdd`` number. Location and product keys are
64-bit xxHash values of their non-NULL name path; the primary-key audit
catches the (astronomically unlikely at this size) collision before a load is
published.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separate hash seeds so equal name paths in two dimensions get unrelated keys.
_LOCATION_SEED = 1
_PRODUCT_SEED = 2


def location_key(land: Column, region: Column, state: Column, shop: Column) -> Column:
    return F.xxhash64(F.lit(_LOCATION_SEED), land, region, state, shop)


def product_key(category: Column, family: Column, klass: Column, article: Column) -> Column:
    return F.xxhash64(F.lit(_PRODUCT_SEED), category, family, klass, article)


def time_key(day: Column) -> Column:
    """``yyyymmdd`` of the day as a long, e.g. 2017-04-01 -> 20170401."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")


def year_of_time_key(time_id: Column) -> Column:
    return (time_id / 10000).cast("int")
