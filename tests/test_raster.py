import pytest

from quarry.operators import raster
from quarry.plans import pixels
from tests.conftest import assert_same_rows, duck_rows

SCHEMA = "image_id long, width int, height int, x int, y int, r int, g int, b int"
G = [[10, 20, 30, 40, 50], [15, 25, 35, 45, 55], [60, 50, 40, 30, 20], [5, 0, 90, 100, 7]]

#: (y, x, level) of pixels that are missing neighbours, repeated, or without a place.
ODD_ROWS = [
    (0, 0, 10.2), (0, 1, 11.75), (0, 1, 2.5), (0, 1, 2.5), (0, 2, 10.0), (0, 3, 47.0), (1, 0,
    21.5), (1, 1, 92.0), (1, 3, 0.0), (1, None, 7.0), (2, 0, 31.0), (2, 1, 0.0), (2, 2, 0.0),
    (2, 3, 0.0), (2, 3, 9.0), (None, 0, 0.0), (None, 1, 10.0)]


def picture(spark, matrix, image_id=1, partitions=3):
    h, w = len(matrix), len(matrix[0])
    rows = [(image_id, w, h, x, y, matrix[y][x], matrix[y][x], matrix[y][x])
            for y in range(h) for x in range(w)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def grid(df, channel="r"):
    rows = df.collect()
    if not rows:
        return []
    w, h = max(r.x for r in rows) + 1, max(r.y for r in rows) + 1
    out = [[None] * w for _ in range(h)]
    for r in rows:
        out[r.y][r.x] = r[channel]
    return out


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_emboss_golden(spark, partitions):
    assert grid(raster.emboss(picture(spark, G, partitions=partitions))) == [
        [0, 0, 0, 0, 193], [0, 255, 213, 163, 255], [0, 255, 255, 137, 255], [73, 255, 255, 255, 255]]
    flat = picture(spark, [[100] * 3] * 3, partitions=partitions)
    assert grid(raster.emboss(flat)) == [[116, 144, 228], [144, 228, 255], [228, 255, 255]]


def test_downscale_and_chains_golden(spark):
    df = picture(spark, G)
    assert grid(raster.downscale(df)) == [[17, 37], [28, 65]]
    assert grid(raster.relief(df)) == [[63, 94], [145, 225]]
    assert grid(raster.relief_float(df)) == [[58, 54], [55, 70]]
    out = raster.relief(df).first()
    assert (out.width, out.height) == (2, 2)


def test_normalised_weights_golden(spark):
    assert raster.weight_multiple() == 60
    three = picture(spark, [[100] * 3] * 3)
    weights = grid(three.select("*", raster.in_bounds_weight().alias("w")), "w")
    assert weights == [[5, 4, 1], [4, 1, -2], [1, -2, -3]]
    row = picture(spark, [[10, 20, 30]])
    assert grid(row.select("*", raster.in_bounds_weight().alias("w")), "w") == [[2, 1, 0]]
    # The last pixel of a one-row picture has in-bounds weight 0 and keeps its value.
    assert grid(raster.convolve_normalized(row))[0][2] == pytest.approx(30 / 255)
    # A flat picture is a fixed point of the normalised emboss and of the downscale.
    flat = picture(spark, [[77] * 4] * 5)
    assert all(v == pytest.approx(77 / 255) for line in grid(raster.convolve_normalized(flat))
               for v in line)
    assert all(v == 77 for line in grid(raster.downscale(flat)) for v in line)


def test_side_of_one_gives_no_rows(spark):
    assert raster.downscale(picture(spark, [[1, 2, 3]])).count() == 0
    assert raster.relief(picture(spark, [[1], [2], [3]])).count() == 0


def test_threshold_and_erosion_golden(spark):
    px = spark.createDataFrame([(1, 2, 1, 0, 0, 150, 150, 149), (1, 2, 1, 1, 0, 150, 150, 150)], SCHEMA)
    assert [r.r for r in raster.binarize(px).orderBy("x").collect()] == [0, 255]
    white = [[255] * 7 for _ in range(7)]
    eroded = grid(raster.erode(picture(spark, white)))
    assert sum(v == 255 for line in eroded for v in line) == 9
    assert all(eroded[y][x] == 255 for y in range(2, 5) for x in range(2, 5))
    white[0][0] = 0
    eroded = grid(raster.erode(picture(spark, white)))
    assert sum(v == 255 for line in eroded for v in line) == 8 and eroded[2][2] == 0


def test_erosion_never_adds_white(spark, sf001):
    mask = raster.binarize(pixels.load_pixels(spark, sf001))
    eroded = raster.erode(mask)
    joined = mask.alias("m").join(eroded.alias("e"), ["image_id", "x", "y"])
    assert joined.filter("e.r = 255 AND m.r = 0").count() == 0


SQL_CASES = [
    ("image_emboss_query", pixels.IMAGE_EMBOSS_SQL),
    ("image_convolve_normalized_query", pixels.IMAGE_CONVOLVE_NORMALIZED_SQL),
    ("image_downscale_query", pixels.IMAGE_DOWNSCALE_SQL),
    ("image_downscale_float_query", pixels.IMAGE_DOWNSCALE_FLOAT_SQL),
    ("image_intensity_query", pixels.IMAGE_INTENSITY_SQL),
    ("image_binarize_query", pixels.IMAGE_BINARIZE_SQL),
    ("image_erode_query", pixels.IMAGE_ERODE_SQL),
    ("image_to_unit_query", pixels.IMAGE_TO_UNIT_SQL),
    ("relief_chain_query", pixels.RELIEF_CHAIN_SQL),
    ("erosion_chain_query", pixels.EROSION_CHAIN_SQL),
    ("relief_float_chain_query", pixels.RELIEF_FLOAT_CHAIN_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES)
def test_pixel_queries_match_sql(spark, sf001, name, sql):
    df = getattr(pixels, name)(spark, sf001)
    assert_same_rows(df, duck_rows(sf001, sql))


@pytest.mark.parametrize("side", [2, 3, 60])
def test_neighbours_of_odd_rows(spark, monkeypatch, side):
    monkeypatch.setattr(raster, "TILE_SIDE", side, raising=False)
    places = [(x, y) for y in range(3) for x in range(4) if (x, y) != (2, 1)]  # one pixel is missing
    places += [(1, 0), (1, 0), (3, 2)]  # repeated
    places += [(0, None), (1, None), (None, 1)]
    rows = [(None, 4, 3, x, y, *[10 * (x or 0) + 7 * (y or 0)] * 3) for x, y in places]
    got = raster.convolve_normalized(spark.createDataFrame(rows, SCHEMA).repartition(1)).collect()
    assert sorted(((r.y, r.x, None if r.r is None else round(r.r * 255, 2)) for r in got), key=str) == ODD_ROWS
    assert all(r.image_id is None and r.r == r.g == r.b for r in got)


def test_normalised_emboss_costs_one_shuffle(spark, sf001):
    plan = pixels.image_convolve_normalized_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_in_bounds_weight_is_computed_once_for_all_channels(spark):
    plan = raster.convolve_normalized(picture(spark, G))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" < width#") == sum(weight != 0 for row in raster.RELIEF_KERNEL for weight in row)


def test_relief_adds_no_shuffle_for_the_downscale(spark, sf001):
    plan = pixels.relief_chain_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
