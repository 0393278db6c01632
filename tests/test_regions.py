import numpy as np
import pytest

from quarry.operators.regions import white_regions
from quarry.plans import pixels

PIXELS = "image_id long, width int, height int, x int, y int, r int"


def flood(mask):
    """(x, y, left, right, bottom, pixels) of every region, pixel by pixel."""
    left_over, found = {(int(y), int(x)) for y, x in np.argwhere(mask)}, set()
    while left_over:
        first = min(left_over)
        left_over.remove(first)
        region = [first]
        for y, x in region:
            near = {(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)} & left_over
            left_over -= near
            region += near
        columns = [x for _, x in region]
        found.add((first[1], first[0], min(columns), max(columns), max(region)[0], len(region)))
    return found


def spiral(size):
    mask = np.zeros((size, size), bool)
    y, x, dy, dx = 0, 0, 0, 1
    mask[0, 0] = True
    while True:
        for _ in range(2):
            ahead = [(y + dy * k, x + dx * k) for k in (1, 2)]
            inside = [0 <= a < size and 0 <= b < size for a, b in ahead]
            if inside[0] and not mask[ahead[0]] and not (inside[1] and mask[ahead[1]]):
                break
            dy, dx = dx, -dy
        else:
            return mask
        y, x = ahead[0]
        mask[y, x] = True


@pytest.mark.parametrize("strip_pixels", [1, 60, 1 << 20])
def test_regions_equal_flood_filling(spark, scratch, strip_pixels):
    random = np.random.default_rng(4)
    masks = [random.random((31, 20)) < share for share in (0.2, 0.4, 0.6)]
    masks += [spiral(21), np.ones((1, 1), bool), np.zeros((3, 3), bool), np.ones((17, 1), bool), np.eye(19, dtype=bool)[::-1]]
    rows = [(i, m.shape[1], m.shape[0], x, y, 255 * int(m[y, x])) for i, m in enumerate(masks)
            for y in range(m.shape[0]) for x in range(m.shape[1])]
    assert len(flood(masks[3])) == 1
    table = spark.createDataFrame(rows + rows[:50], PIXELS)
    got = white_regions(table, f"{scratch}/out", strip_pixels=strip_pixels, strips_joined=3).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, *region) for i, m in enumerate(masks) for region in flood(m))
    assert white_regions(table.limit(0), f"{scratch}/none").count() == 0


def test_regions_of_the_eroded_pictures(spark, sf001):
    got = pixels.white_regions_query(spark, sf001).toPandas()
    mask = pixels.erosion_chain_query(spark, sf001).toPandas()
    expected = set()
    for image, rows in mask.groupby("image_id"):
        grid = np.zeros((rows.height.iloc[0], rows.width.iloc[0]), bool)
        grid[rows.y, rows.x] = rows.r > 0
        expected |= {(image, *region) for region in flood(grid)}
    assert set(got.itertuples(index=False, name=None)) == expected and len(got) == len(expected) > 0
