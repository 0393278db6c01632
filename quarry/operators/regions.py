"""Connected white regions of pictures, however large.

Pictures are cut into strips of rows. Each strip is labelled on its own; regions that reach its edge go on
with their runs of pixels on that edge. Neighbouring strips are then joined, several at a time, until no
region is open. A task holds one strip, or the edges of a few, and never a whole picture.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_code_by_value

#: Pixels of one strip, and strips joined in one step.
STRIP_PIXELS = 1 << 20
STRIPS_JOINED = 16

REGION = ("y", "x", "left", "right", "bottom", "pixels")


def _touching(starts, ends, above_starts, above_ends) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (run, run above) that share a side or a corner. The first runs are sorted and apart."""
    first = np.searchsorted(ends, above_starts - 1)
    count = np.searchsorted(starts, above_ends + 1, side="right") - first
    above = np.repeat(np.arange(len(count)), count)
    return np.arange(len(above)) - np.repeat(np.cumsum(count) - count, count) + first[above], above


def _first_members(size: int, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The smallest number each of ``size`` numbers is linked with, directly or not."""
    parent = list(range(size))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for one, other in zip(ones.tolist(), others.tolist(), strict=True):
        one, other = root(one), root(other)
        parent[max(one, other)] = min(one, other)
    return np.array([root(i) for i in range(size)], np.int64)


def _joined(parts: dict[str, np.ndarray], links, top, bottom) -> dict[str, pa.Array]:
    """Regions made of linked parts, which are sorted by y and x.

    ``top`` and ``bottom`` hold (starts, ends, parts) of the runs on the edges of the new strip.
    """
    kept, region = np.unique(_first_members(len(parts["y"]), *links), return_inverse=True)
    out = {name: parts[name][kept].copy() for name in REGION}
    np.minimum.at(out["left"], region, parts["left"])
    np.maximum.at(out["right"], region, parts["right"])
    np.maximum.at(out["bottom"], region, parts["bottom"])
    out["pixels"] = np.bincount(region, parts["pixels"], len(kept)).astype(np.int64)
    columns = {name: pa.array(values, pa.int64() if name == "pixels" else pa.int32()) for name, values in out.items()}
    for name, (starts, ends, owners) in {"top": top, "under": bottom}.items():
        runs = [[] for _ in kept]
        for start, end, owner in zip(starts.tolist(), ends.tolist(), region[owners].tolist(), strict=True):
            runs[owner] += [start, end]
        columns[name] = pa.array(runs, pa.list_(pa.int32()))
    return columns


def _with_place(table: pa.Table, key: str, strip: int, strips: int, columns: dict[str, pa.Array]) -> pa.Table:
    count = len(columns["y"])
    return pa.table({key: pa.repeat(table[key][0], count), "strip": pa.array([strip] * count, pa.int32()),
                     "strips": pa.array([strips] * count, pa.int32()), **columns})


def white_regions(mask: DataFrame, out_dir: str, key: str = "image_id", strip_pixels: int = STRIP_PIXELS,
                  strips_joined: int = STRIPS_JOINED) -> DataFrame:
    """One row per region of touching white pixels: ``key, x, y, left, right, bottom, pixels``.

    Pixels touch at sides and corners. ``y`` is a region's topmost row and ``x`` its leftmost pixel there;
    ``left``, ``right`` and ``bottom`` are its bounds. ``mask`` is a pixel table in which white pixels have
    ``r`` above 0; rows repeated for one pixel count once. Each step is stored under ``out_dir``.
    """
    ship_code_by_value()
    spark = mask.sparkSession

    def label(table: pa.Table) -> pa.Table:
        strip, strips, rows = (table[name][0].as_py() for name in ("strip", "strips", "rows"))
        line = table["x"].to_numpy().astype(np.int64).max() + 3
        pixels = np.unique(table["y"].to_numpy() * line + table["x"].to_numpy())
        breaks = np.flatnonzero(np.diff(pixels) > 1) + 1
        starts, ends = pixels[np.r_[0, breaks]], pixels[np.r_[breaks - 1, len(pixels) - 1]]
        y, x = np.divmod(starts, line)
        parts = {"y": y, "x": x, "left": x, "right": ends % line, "bottom": y, "pixels": ends - starts + 1}
        top = np.flatnonzero((y == strip * rows) & (strip > 0))
        bottom = np.flatnonzero((y == strip * rows + rows - 1) & (strip < strips - 1))
        columns = _joined(parts, _touching(starts, ends, starts + line, ends + line),
                          *((x[at], parts["right"][at], at) for at in (top, bottom)))
        return _with_place(table, key, strip, strips, columns)

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by([("y", "ascending"), ("x", "ascending")])
        parts = {name: table[name].to_numpy() for name in REGION}
        strip, strips = table["strip"].to_numpy(), table["strips"][0].as_py()
        line = int(parts["right"].max()) + 3

        def edge(name: str):
            runs = table[name].combine_chunks()
            owners = np.repeat(np.arange(len(table)), runs.value_lengths().to_numpy() // 2)
            starts, ends = runs.flatten().to_numpy().reshape(-1, 2).T.astype(np.int64)
            order = np.lexsort((starts, strip[owners]))
            return starts[order], ends[order], owners[order]

        top, under = edge("top"), edge("under")
        offset, above = strip[top[2]].astype(np.int64) * line, (strip[under[2]].astype(np.int64) + 1) * line
        ones, others = _touching(top[0] + offset, top[1] + offset, under[0] + above, under[1] + above)
        outer = (strip[top[2]] % strips_joined == 0, strip[under[2]] % strips_joined == strips_joined - 1)
        columns = _joined(parts, (top[2][ones], under[2][others]),
                          *([values[at] for values in runs] for runs, at in zip((top, under), outer, strict=True)))
        return _with_place(table, key, int(strip[0]) // strips_joined, -(-strips // strips_joined), columns)

    rows = F.greatest(F.floor(F.lit(strip_pixels) / F.col("width")), F.lit(1)).cast("int")
    white = mask.where("r > 0").select(key, "x", "y", rows.alias("rows"), "height").select(
        key, "x", "y", "rows", F.expr("cast(y div rows as int)").alias("strip"),
        F.ceil(F.col("height") / F.col("rows")).cast("int").alias("strips"))
    schema = (f"{key} {mask.schema[key].dataType.simpleString()}, strip int, strips int, y int, x int, left int, right int, "
              "bottom int, pixels long, top array<int>, under array<int>")
    found, step = white.groupBy(key, "strip").applyInArrow(label, schema), 0
    closed = []
    while True:
        found.write.parquet(f"{out_dir}/step_{step}")
        stored = spark.read.schema(schema).parquet(f"{out_dir}/step_{step}")
        is_open = (F.size("top") > 0) | (F.size("under") > 0)
        closed.append(stored.where(~is_open))
        if stored.where(is_open).isEmpty():
            break
        found = stored.where(is_open).groupBy(key, F.expr(f"strip div {strips_joined}")).applyInArrow(join, schema)
        step += 1
    regions = closed[0]
    for more in closed[1:]:
        regions = regions.unionByName(more)
    return regions.select(key, "x", "y", "left", "right", "bottom", "pixels")
