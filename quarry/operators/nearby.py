"""Median price of earlier sales near each sale.

The earth is divided into cells wider than the distance asked for. A sale is sent to its own cell and to
those whose border is near it, so each cell holds all that its sales need. Inside a cell, sales close in place and time are
answered together: most of their comparables are the same, and only those that some of them miss are compared one by one.
Pairs of sales never become rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_code_by_value

EARTH_RADIUS = 6_371_000
DAY = 86_400_000_000
#: Sales of one cell and period that one task answers; fuller periods are cut into shorter ones.
TASK_SALES = 100_000
#: Pairs of sales compared at once. More sales than that are split into closer ones, which share more comparables.
PAIRS = 500_000
#: Cells and periods are this many times as long as the distance and time asked for. Longer ones share
#: fewer sales with their neighbours, and compare more that turn out too far away.
CELL, PERIOD = 2, 10


def _cells_near(band: Column, longitude: Column, angle: float) -> list[Column]:
    """Cells of a band of latitude that hold a longitude and what lies ``angle`` to its west and east."""
    # the meridians are closest at the band's edge towards the pole
    polar = F.least(F.greatest(F.abs(band), F.abs(band + 1)) * CELL * angle + angle, F.lit(math.pi / 2))
    turn = F.lit(math.sin(angle)) / F.greatest(F.cos(polar), F.lit(1e-12))
    reach = F.asin(F.least(turn, F.lit(1.0)))
    # around a pole every longitude is near
    count = F.when(turn < 1, F.greatest(F.floor(2 * math.pi / CELL / reach), F.lit(1))).otherwise(1)
    return [F.pmod(F.floor(((F.radians(longitude) + reach * step) / (2 * math.pi) + 0.5) * count), count) for step in (0, -1, 1)]


def _medians(places: np.ndarray, at: np.ndarray, offered: tuple[np.ndarray, ...], longest: float,
             look_back: int) -> tuple[np.ndarray, np.ndarray]:
    """For every place (x, y, z on the unit sphere) and time, how many offered sales are comparable and their median price.

    ``offered`` holds x, y, z, time and price in ascending order of price, ``longest`` is a squared distance.
    """
    counts, medians = np.zeros(len(at), np.int64), np.zeros(len(at))
    radius = math.sqrt(longest)
    *columns, all_prices = offered
    waiting = [(np.arange(len(at)), (*columns, np.arange(len(all_prices))), [])] if len(at) else []
    while waiting:
        # the sales asked for, those that may be comparable, and those comparable to all of them
        chosen, open_, shared = waiting.pop()
        own, when = places[:, chosen], at[chosen]
        low, high, first, last = own.min(axis=1), own.max(axis=1), when.min(), when.max()
        centre = (low + high) / 2
        # what rounding could decide is left to the comparison one by one
        reach = math.sqrt(((own - centre[:, None]) ** 2).sum(axis=0).max()) + 1e-12
        x, y, z, times, numbers = open_
        away = np.sqrt((x - centre[0]) ** 2 + (y - centre[1]) ** 2 + (z - centre[2]) ** 2)
        for_all = (away <= radius - reach) & (times < first) & (times >= last - look_back)
        for_some = (away <= radius + reach) & (times < last) & (times >= first - look_back) & ~for_all
        shared = [*shared, numbers[for_all]]
        kept = np.flatnonzero(for_some)
        open_ = tuple(column[kept] for column in open_)
        if len(chosen) == 1 or len(chosen) * len(open_[-1]) <= PAIRS:
            taken = np.zeros(len(all_prices), bool)
            taken[np.concatenate(shared)] = True
            counts[chosen], medians[chosen] = _merged_medians(
                own, when, (*open_[:-1], all_prices[open_[-1]]), all_prices[np.flatnonzero(taken)], longest, look_back)
            continue
        spans = [*(high - low) / radius, (last - first) / look_back]
        widest = int(np.argmax(spans))
        half = len(chosen) // 2
        order = np.argpartition(when if widest == 3 else own[widest], half)
        waiting += [(chosen[order[:half]], open_, shared), (chosen[order[half:]], open_, shared)]
    return counts, medians


def _merged_medians(own: np.ndarray, when: np.ndarray, open_: tuple[np.ndarray, ...], shared: np.ndarray, longest: float,
                    look_back: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and median of the ``shared`` prices together with those of ``open_`` that are comparable to each sale."""
    *axes, times, prices = open_
    # squared distances from products of positions, precise because these count from a place close by
    centre = own.mean(axis=1, keepdims=True)
    own, axes = own - centre, np.stack(axes) - centre
    left, right = np.vstack([-2 * own, np.ones(len(when))]).T, np.vstack([axes, (axes ** 2).sum(axis=0)])
    limit = (longest - (own ** 2).sum(axis=0))[:, None]
    blocks = len(prices) // 64 + 1
    near = np.zeros((len(when), blocks * 64), bool)
    # few at a time, which stay in the processor's cache
    step = max(1, 16_000 // max(len(prices), 1))
    for first in range(0, len(when), step):
        some = slice(first, first + step)
        until = when[some, None]
        near[some, :len(prices)] = (left[some] @ right <= limit[some]) & (times < until) & (times >= until - look_back)
    # prices that are comparable to each sale in the blocks of 64 before, in ascending order
    found = np.cumsum(np.bitwise_count(np.packbits(near, axis=1).view(np.uint64)), axis=1, dtype=np.int64)
    counts = found[:, -1] + len(shared)
    found = np.pad(found[:, :-1], ((0, 0), (1, 0)))
    edges = found + np.searchsorted(shared, prices[::64] if len(prices) % 64 else np.append(prices[::64], prices[-1:]))[:blocks]
    rows = np.arange(len(when))
    # one more entry each, for sales whose middle price is of the other kind
    prices, shared_ = np.append(prices, np.zeros(64, prices.dtype)), np.append(shared, 0)
    middle = []
    for place in (np.maximum(counts - 1, 0) // 2, counts // 2):
        block = np.maximum((edges <= place[:, None]).sum(axis=1) - 1, 0)
        columns = block[:, None] * 64 + np.arange(64)
        inside = near[rows[:, None], columns]
        before = found[rows, block][:, None] + np.cumsum(inside, axis=1) - inside
        # how many prices are lower than each of this block
        rank = before + np.searchsorted(shared, prices[columns])
        last = ((rank <= place[:, None]) & (columns < len(prices) - 64)).sum(axis=1) - 1
        at = np.maximum(last, 0)
        own_kind = (last >= 0) & inside[rows, at] & (rank[rows, at] == place)
        lower = before[rows, at] + np.where(last >= 0, inside[rows, at], 0)
        other = shared_[np.clip(place - lower, 0, len(shared))]
        middle.append(np.where(own_kind, prices[columns[rows, at]], other).astype(float))
    return counts, (middle[0] + middle[1]) / 2


def comparable_sales(sales: DataFrame, metres: float = 500, days: int = 365) -> DataFrame:
    """``sale_id, comparables, median_price`` of every sale.

    Comparable are sales with a price above 0 that are at most ``metres`` away and earlier by at most
    ``days``. Sales without a date or place have none and are nobody's comparable.
    """
    ship_code_by_value()
    # a little wider than asked, so that rounding never moves a sale two cells away
    angle = metres / EARTH_RADIUS * (1 + 1e-6)
    longest = 4 * math.sin(metres / EARTH_RADIUS / 2) ** 2
    look_back = days * DAY

    placed = sales.select(
        "sale_id", F.col("sale_price").alias("price"), F.unix_micros(F.col("sale_date").cast("timestamp")).alias("at"),
        F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))
    usable = F.coalesce(F.col("at").isNotNull() & (F.abs("lat") <= 90) & (F.abs("lon") < float("inf")), F.lit(False))
    placed = placed.where(usable).withColumn("band", F.floor(F.radians("lat") / (CELL * angle))).withColumn(
        "period", F.expr(f"floor(at / {PERIOD * look_back})"))

    own = _cells_near(F.col("band"), F.col("lon"), angle)[0]
    asked = placed.select("sale_id", "at", "lat", "lon", "band", "period", own.alias("cell"))

    periods = F.array_distinct(F.array("period", F.floor((F.col("at") + look_back) / (PERIOD * look_back))))
    bands = F.array_distinct(F.array(*[F.floor((F.radians("lat") + angle * step) / (CELL * angle)) for step in (-1, 0, 1)]))
    offered = placed.where("price > 0").select("price", "at", "lat", "lon", F.explode(periods).alias("period")).withColumn(
        "band", F.explode(bands)).withColumn(
        "cell", F.explode(F.array_distinct(F.array(*_cells_near(F.col("band"), F.col("lon"), angle)))))

    place = ["band", "cell", "period"]
    parts = asked.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / TASK_SALES).alias("parts"))

    def part(time: Column) -> Column:
        inside = (time - F.col("period") * PERIOD * look_back) / (PERIOD * look_back)
        return F.greatest(F.lit(0), F.least(F.floor(inside * F.col("parts")), F.col("parts") - 1)).cast("long")

    asked = asked.join(parts, place).withColumn("part", part(F.col("at")))
    # cells without a sale of their own drop out here
    offered = offered.join(parts, place).withColumn("part", F.explode(F.sequence(part(F.col("at")), part(F.col("at") + look_back))))

    # both sides come from one table; new names keep their columns apart
    offered = offered.select(*[F.col(c).alias(c) for c in (*place, "part", "price", "at", "lat", "lon")])

    def points(table: pa.Table) -> np.ndarray:
        lat, lon = np.radians(table["lat"].to_numpy()), np.radians(table["lon"].to_numpy())
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])

    def compare(asked: pa.Table, offered: pa.Table) -> pa.Table:
        offered = offered.sort_by("price")
        counts, medians = _medians(points(asked), asked["at"].to_numpy(), (
            *points(offered), offered["at"].to_numpy(), offered["price"].to_numpy()), longest, look_back)
        return pa.table({"sale_id": asked["sale_id"], "comparables": pa.array(counts),
                         "median_price": pa.array(medians, mask=counts == 0)})

    keys = [*place, "part"]
    # the rows are small and their comparison is not, so tasks are not to be merged by size
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked, offered = asked.repartition(tasks, *keys), offered.repartition(tasks, *keys)
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
        compare, "sale_id long, comparables long, median_price double")
    # sales without date or place are read again instead of being carried through the comparison
    left_out = sales.select("sale_id", F.unix_micros(F.col("sale_date").cast("timestamp")).alias("at"),
                            F.col("latitude").alias("lat"), F.col("longitude").alias("lon")).where(~usable)
    return found.unionByName(left_out.select(F.col("sale_id").cast("long").alias("sale_id"), F.lit(0).cast("long").alias("comparables"),
                                             F.lit(None).cast("double").alias("median_price")))
