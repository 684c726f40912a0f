"""Returns and silent shops against plain-Python versions, on the stored tables and made-up sales."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict, deque

import pytest

from starmart.operators.returns import match_returns
from starmart.operators.silence import silent_shops
from starmart.plans import jobs

from . import brute

SALES = "file_name string, line_no long, shop string, article string, day date, units int"


def _made_up(seed):
    draw = random.Random(seed)
    start = dt.date(2020, 1, 1)
    return [(f"f{draw.randrange(3)}", i, f"s{draw.randrange(3)}", f"a{draw.randrange(2)}",
             start + dt.timedelta(draw.randrange(25) * draw.choice([1, 4])), draw.choice([1, 2, 5, 5, -1, -2, -4, -7]))
            for i in range(400)]


def _matched(sales):
    groups = defaultdict(list)
    for file, line, shop, article, day, units in sales:
        groups[shop, article].append((day, units < 0, file, line, units))
    for (shop, article), rows in groups.items():
        left = deque()
        for day, is_return, file, line, units in sorted(rows):
            if not is_return:
                left.append([file, line, day, units])
                continue
            need = -units
            while need and left:
                taken = min(need, left[0][3])
                yield shop, article, file, line, day, *left[0][:3], taken
                need -= taken
                left[0][3] -= taken
                if not left[0][3]:
                    left.popleft()
            if need:
                yield shop, article, file, line, day, None, None, None, need


@pytest.mark.parametrize("seed", range(3))
def test_made_up_returns_take_the_earliest_sales(spark, seed):
    sales = _made_up(seed)
    got = match_returns(spark.createDataFrame(sales, SALES)).collect()
    assert Counter(map(tuple, got)) == Counter(_matched(sales))


def test_returns_of_the_feed(spark, odd):
    records = [r for r in brute.load(odd)[0] if r.reason is None]
    want = _matched([(r.file_name, r.line_no, r.field(1), r.field(2), r.day, r.units) for r in records])
    assert Counter(map(tuple, jobs.match_returns(spark, odd).collect())) == Counter(want)


def _silences(sales, least):
    days = sorted({day for _, day in sales})
    for shop in {shop for shop, _ in sales}:
        own, run = {day for s, day in sales if s == shop}, []
        for day in [*(d for d in days if d >= min(own)), None]:
            if day is not None and day not in own:
                run.append(day)
                continue
            if len(run) >= least:
                yield shop, run[0], run[-1], len(run), day is None
            run = []


def test_silences_equal_a_day_by_day_search(spark, odd):
    sales = [(shop, day) for _, _, shop, _, day, _ in _made_up(7)]
    sales += [("s0", dt.date(9999, 1, 1)), *sales[:50]]
    df = spark.createDataFrame(sales, "shop string, day date")
    for least in (1, 3):
        assert Counter(map(tuple, silent_shops(df, least).collect())) == Counter(_silences(sales, least))
    stored = [(s["shop"], s["day"]) for s in brute.sales(brute.load(odd)[0])]
    found = Counter(map(tuple, jobs.silent_shops(spark, odd).collect()))
    assert found == Counter(_silences(stored, 30)) and found
