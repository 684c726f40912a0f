"""A plain-Python model of the load, used as an independent check.

It reads the same Parquet files with pyarrow and follows the rules one row
at a time: a character-by-character CSV split, calendar checks with
``datetime``, half-up rounding with ``Decimal`` and dictionary lookups. It is
slow and only meant for the small test folders.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

_DATE = re.compile(r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", re.ASCII)
_INT = re.compile(r"\s*([+-]?[0-9]+)\s*", re.ASCII)
_DEC = re.compile(r"\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*", re.ASCII)


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def split(text: str) -> list[str]:
    fields, current, quoted, i = [], [], False, 0
    while i < len(text):
        ch = text[i]
        if ch == "|":
            if quoted and i + 1 < len(text) and text[i + 1] == "|":
                current.append("|")
                i += 2
                continue
            quoted = not quoted
        elif ch == ";" and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
        i += 1
    fields.append("".join(current))
    return fields


def parse_day(s):
    if s is None or not _DATE.fullmatch(s):
        return None
    d, m, y = (int(x) for x in s.split("."))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def parse_units(s):
    if s is None:
        return None
    m = _INT.fullmatch(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def parse_profit(s):
    if s is None:
        return None
    m = _DEC.fullmatch(s.replace(",", "."))
    if not m:
        return None
    try:
        v = Decimal(m.group(1)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def flatten(folder: str, names: list[tuple[str, str, str | None]], extra: str | None = None):
    """names: (table, key, parent_key) root first -> {leaf_id: (path names..., extra)}."""
    table, key, _ = names[0]
    paths = {r[key]: (r["name"],) for r in rows(folder, table)}
    for position, (table, key, parent_key) in enumerate(names[1:]):
        leaf = position == len(names) - 2
        nxt = {}
        for r in rows(folder, table):
            p = r[parent_key]
            if p is not None and p in paths:
                nxt[r[key]] = paths[p] + (r["name"],) + ((r[extra],) if leaf and extra else ())
        paths = nxt
    return paths


LOCATION = [("landid", "landid", None), ("regionid", "regionid", "landid"),
            ("stadtid", "stadtid", "regionid"), ("shopid", "shopid", "stadtid")]
PRODUCT = [("productcategoryid", "productcategoryid", None),
           ("productfamilyid", "productfamilyid", "productcategoryid"),
           ("productgroupid", "productgroupid", "productfamilyid"),
           ("articleid", "articleid", "productgroupid")]


def lookup(flat: dict, name_pos: int) -> dict:
    best: dict = {}
    for member_id, path in flat.items():
        name = path[name_pos]
        if name is None:
            continue
        if name not in best or member_id > best[name][0]:
            best[name] = (member_id, path)
    return best


@dataclass
class Record:
    file_name: str
    line_no: int
    delivered_at: object
    fields: list[str]
    day: object
    units: object
    profit: object
    reason: str | None
    loc: tuple | None
    prod: tuple | None

    def field(self, i):
        return self.fields[i] if i < len(self.fields) else None


def load(folder: str):
    shops = lookup(flatten(folder, LOCATION), 3)
    articles = lookup(flatten(folder, PRODUCT, extra="preis"), 3)
    seen = {}
    for r in rows(folder, "feed_lines"):
        seen[(r["file_name"], r["line_no"])] = r
    records, files = [], {}
    for (file_name, line_no), r in seen.items():
        files.setdefault(file_name, r["delivered_at"])
        text = r["raw"].decode("iso8859_2")
        if text.endswith("\r"):
            text = text[:-1]
        if line_no == 1 or text == "":
            continue
        fields = split(text)
        date, shop, article, units_text, profit_text = (
            fields[i] if i < len(fields) else None for i in range(5)
        )
        day, units, profit = parse_day(date), parse_units(units_text), parse_profit(profit_text)
        loc = shops.get(shop) if shop is not None else None
        prod = articles.get(article) if article is not None else None
        if len(fields) < 5 or units is None or profit is None:
            reason = "bad_number"
        elif units == 0 or profit == 0:
            reason = "zero_measure"
        elif loc is None:
            reason = "unknown_shop"
        elif prod is None:
            reason = "unknown_article"
        elif day is None:
            reason = "bad_date"
        else:
            reason = None
        records.append(Record(file_name, line_no, r["delivered_at"], fields, day, units, profit,
                              reason, loc, prod))
    return records, files, shops, articles


def sale(rec: Record) -> dict:
    land, region, state, shop = rec.loc[1]
    category, family, klass, article, price = rec.prod[1]
    d = rec.day
    return dict(land=land, region=region, state=state, shop=shop, category=category,
                family=family, **{"class": klass}, article=article, price=price, day=d,
                month=d.month, year=d.year, quarter=(d.month - 1) // 3 + 1,
                units=rec.units, profit=rec.profit)


def sales(records) -> list[dict]:
    return [sale(r) for r in records if r.reason is None]


def rollup(sales_rows, levels):
    sums = defaultdict(lambda: [Decimal(0), 0])
    for s in sales_rows:
        key = tuple(s[c] for c in levels)
        for n, gid in ((3, 0), (2, 1), (1, 3)):
            k = key[:n] + (None,) * (3 - n) + (gid,)
            sums[k][0] += s["profit"]
            sums[k][1] += s["units"]
    total = [Decimal(0), 0] if sales_rows else [None, None]
    for s in sales_rows:
        total[0] += s["profit"]
        total[1] += s["units"]
    out = {k: tuple(v) for k, v in sums.items()}
    out[(None, None, None, 7)] = tuple(total)
    return out
