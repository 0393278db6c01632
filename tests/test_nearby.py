import datetime
import math
import statistics

import numpy as np
import pytest

from quarry.operators import nearby
from quarry.plans import sales
from tests.conftest import assert_same_rows, duck_rows

SALES = "sale_id long, sale_price long, sale_date timestamp, latitude double, longitude double"
START = datetime.datetime(2010, 1, 1)


def metres(one, other):
    a, b = (tuple(math.radians(v) for v in place) for place in (one, other))
    half = math.sin((a[0] - b[0]) / 2) ** 2 + math.cos(a[0]) * math.cos(b[0]) * math.sin((a[1] - b[1]) / 2) ** 2
    return 2 * nearby.EARTH_RADIUS * math.asin(min(1, math.sqrt(half)))


def test_comparables_equal_sql(spark, sf001):
    assert_same_rows(sales.comparable_sales_query(spark, sf001), duck_rows(sf001, sales.COMPARABLE_SALES_SQL))


@pytest.mark.parametrize("centre", [(0, 0), (60, 180), (-89.998, 10), (90, 0), (45.001, -180)])
def test_comparables_anywhere_on_earth(spark, monkeypatch, centre):
    monkeypatch.setattr(nearby, "TASK_SALES", 20)
    random = np.random.default_rng(5)
    rows = []
    for i in range(150):
        north, east = random.uniform(-0.01, 0.01, 2)
        lat = min(max(centre[0] + north, -90), 90)
        lon = centre[1] + east / max(math.cos(math.radians(lat)), 1e-4)
        lon = (lon + 180) % 360 - 180
        when = START + datetime.timedelta(days=int(random.integers(0, 1500)))
        rows.append((i, int(random.integers(0, 5)) * 1000, when, float(lat), float(lon)))
    rows += [(150, 5, None, *map(float, centre)), (151, 5, START, None, 1.0), (152, None, START + datetime.timedelta(days=900), *map(float, centre))]
    expected = []
    for sale, _, when, *place in rows:
        near = [] if when is None or None in place else [
            price for _, price, before, *other in rows if price and before and None not in other
            and datetime.timedelta(0) < when - before <= datetime.timedelta(days=365) and metres(place, other) <= 500]
        expected.append((sale, len(near), float(statistics.median(near)) if near else None))
    assert sum(row[1] for row in expected) > 0
    assert_same_rows(nearby.comparable_sales(spark.createDataFrame(rows, SALES)), expected)


def test_close_sales_share_their_comparables(monkeypatch):
    random = np.random.default_rng(3)
    angle, year = 500 / nearby.EARTH_RADIUS, 365 * nearby.DAY
    longest = 4 * math.sin(angle / 2) ** 2
    compared, merge = [], nearby._merged_medians
    monkeypatch.setattr(nearby, "PAIRS", 20_000)
    monkeypatch.setattr(nearby, "_merged_medians", lambda own, when, open_, *rest: compared.append(
        len(when) * len(open_[-1])) or merge(own, when, open_, *rest))

    def sales(count):
        lat, lon = 0.5 + random.uniform(-1, 1, count) * angle, random.uniform(-1, 1, count) * angle
        places = np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
        return places, random.integers(0, 2 * year, count)

    (places, at), (others, times) = sales(3000), sales(6000)
    prices = np.sort(random.integers(1, 500, 6000))
    counts, medians = nearby._medians(places, at, (*others, times, prices), longest, year)
    for i in range(0, 3000, 10):
        near = prices[(((others - places[:, i, None]) ** 2).sum(axis=0) <= longest) & (times < at[i]) & (times >= at[i] - year)]
        assert counts[i] == len(near) and (not len(near) or medians[i] == np.median(near))
    # each sale has about 3,000 sales in the year before within the same square kilometre
    assert sum(compared) < 0.5 * 3000 * 3000
