"""Uploads of mixed formats, checked against pictures that the tests encode and against Java's decoders."""

import struct
import zlib

import numpy as np
import pytest
from quarry.plans.catalog import load_table
from quarry.sources import picture_codecs


def chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def encode_png(levels, colour, depth=8, palette=b"", interlaced=False):
    """A PNG whose rows take turns in using the five filters. ``levels`` is (height, width, samples)."""
    height, width, samples = levels.shape
    size = max(samples * depth // 8, 1)
    data = b""
    for x, y, dx, dy in picture_codecs.PNG_PASSES if interlaced else [(0, 0, 1, 1)]:
        part = levels[y::dy, x::dx]
        if not part.size:
            continue
        before = None
        for at, row in enumerate(part):
            if depth < 8:
                bits = "".join(f"{v:0{depth}b}" for v in row[:, 0])
                line = bytes(int(bits[i:i + 8].ljust(8, "0"), 2) for i in range(0, len(bits), 8))
            else:
                line = b"".join(int(v).to_bytes(1, "big") * (depth // 8) for v in row.ravel())
            before = before or bytes(len(line))
            coded = bytearray([at % 5])
            for i, value in enumerate(line):
                left, up = line[i - size] if i >= size else 0, before[i]
                corner = before[i - size] if i >= size else 0
                nearest = min((left, up, corner), key=lambda v: abs(left + up - corner - v))
                coded.append((value - (0, left, up, (left + up) // 2, nearest)[at % 5]) % 256)
            data += coded
            before = line
    packed = zlib.compress(data)
    return (picture_codecs.PNG_SIGNATURE
            + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlaced))
            + chunk(b"gAMA", struct.pack(">I", 45455)) + (chunk(b"PLTE", palette) if palette else b"")
            + chunk(b"IDAT", packed[:20]) + chunk(b"IDAT", packed[20:]) + chunk(b"IEND", b""))


def encode_gif(indexes, palette, interlaced=False, frames=1):
    """A GIF of 7-bit indexes that clears its words before codes would grow wider."""
    height, width = indexes.shape
    lines = indexes
    if interlaced:
        lines = np.concatenate([indexes[first::step] for first, step in picture_codecs.GIF_PASSES])
    out = b"GIF89a" + struct.pack("<HHBBB", width, height, 0xF6, 0, 0) + palette.tobytes().ljust(384, b"\0")
    for frame in range(frames):
        codes = b""
        for at, value in enumerate((lines if frame == 0 else 127 - lines).ravel()):
            codes += (bytes([128]) if at % 100 == 0 else b"") + bytes([value])
        codes += bytes([129])
        blocks = b"".join(bytes([len(codes[i:i + 200])]) + codes[i:i + 200] for i in range(0, len(codes), 200))
        out += b"\x21\xf9\x04\x01\0\0\x05\0" + b"," + struct.pack("<HHHHB", 0, 0, width, height, 64 * interlaced)
        out += b"\x07" + blocks + b"\0"
    return out + b";"


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("shape", [(1, 1), (7, 5), (3, 19), (12, 1)])
def test_png_kinds(shape, interlaced):
    random = np.random.default_rng(1)
    for colour, samples in picture_codecs.PNG_SAMPLES.items():
        for depth in {0: (1, 2, 4, 8, 16), 3: (1, 2, 4, 8)}.get(colour, (8, 16)):
            levels = random.integers(0, 2 ** min(depth, 8), (*shape, samples))
            palette = random.integers(0, 256, (256, 3)).astype(np.uint8)
            got = picture_codecs.decode(encode_png(levels, colour, depth, palette.tobytes() if colour == 3 else b"", interlaced))
            if colour == 3:
                expected = palette[levels[:, :, 0]]
            elif samples < 3:
                expected = np.repeat(levels[:, :, :1], 3, axis=2) * (255 // (2 ** min(depth, 8) - 1))
            else:
                expected = levels[:, :, :3]
            assert np.array_equal(got, expected), (colour, depth)


@pytest.mark.parametrize("interlaced", [False, True])
def test_gif_takes_the_first_frame(interlaced):
    random = np.random.default_rng(2)
    indexes, palette = random.integers(0, 128, (21, 13)), random.integers(0, 256, (128, 3)).astype(np.uint8)
    content = encode_gif(indexes, palette, interlaced, frames=2)
    assert np.array_equal(picture_codecs.decode(content), palette[indexes])


def test_no_prefix_of_a_file_decodes(spark, sf001):
    files = [bytes(r.content) for r in load_table(spark, sf001, "picture_uploads").collect()]
    whole = [content for content in files if picture_codecs.decode(content) is not None]
    assert {content[:3] for content in whole} == {b"\x89PN", b"GIF", b"\xff\xd8\xff"}
    for content in whole:
        for size in {0, 3, 9, 30, len(content) // 2, len(content) - 2, len(content) - 1}:
            assert picture_codecs.decode(content[:size]) is None


def test_levels_equal_those_of_java(spark, sf001, tmp_path):
    """Spark's image source is another decoder; it returns blue, green and red, with alpha last."""
    files = {r.path: bytes(r.content) for r in load_table(spark, sf001, "picture_uploads").collect()}
    ours = {path: picture_codecs.decode(content) for path, content in files.items()}
    ours = {path.rsplit("/", 1)[1]: (picture, files[path][:2]) for path, picture in ours.items() if picture is not None}
    for path, content in files.items():
        if path.rsplit("/", 1)[1] in ours:
            (tmp_path / path.rsplit("/", 1)[1]).write_bytes(content)
    rows = spark.read.format("image").load(str(tmp_path)).select("image.*").collect()
    assert len(rows) == len(ours)
    for row in rows:
        picture, start = ours[row.origin.rsplit("/", 1)[1]]
        java = np.frombuffer(row.data, np.uint8).reshape(row.height, row.width, row.nChannels)
        java = np.repeat(java, 3, axis=2) if row.nChannels == 1 else java[:, :, 2::-1]
        assert java.shape == picture.shape
        # the source does not keep the colour beneath full transparency in every format
        seen = np.ones(picture.shape[:2], bool)
        if row.nChannels == 4:
            seen = np.frombuffer(row.data, np.uint8).reshape(row.height, row.width, 4)[:, :, 3] > 0
        apart = np.abs(java.astype(int) - picture)[seen].max(initial=0)
        assert apart <= (4 if start == b"\xff\xd8" else 0), (row.origin, apart)
