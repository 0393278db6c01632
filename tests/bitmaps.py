"""A tiny bitmap writer and reader used to build and check test pictures."""

import struct


def encode_bmp(rgb_rows, bpp=24, top_down=False, palette=None):
    """Bytes of a BMP for rows of (r, g, b) tuples (or palette indexes when bpp == 8)."""
    h, w = len(rgb_rows), len(rgb_rows[0])
    stride = ((w * bpp + 31) // 32) * 4
    pal = b""
    if bpp == 8:
        pal = b"".join(bytes((b, g, r, 0)) for r, g, b in palette)
    offset = 54 + len(pal)
    body = b""
    order = rgb_rows if top_down else list(reversed(rgb_rows))
    for row in order:
        line = b""
        for px in row:
            if bpp == 24:
                line += bytes((px[2], px[1], px[0]))
            elif bpp == 32:
                line += bytes((px[2], px[1], px[0], 255))
            else:
                line += bytes((px,))
        body += line + b"\0" * (stride - len(line))
    header = struct.pack("<2sIHHI", b"BM", offset + len(body), 0, 0, offset)
    info = struct.pack("<IiiHHIIiiII", 40, w, -h if top_down else h, 1, bpp, 0, len(body),
                       2835, 2835, len(palette or []), 0)
    return header + info + pal + body


def decode_bmp_24(data):
    """Pixels {(x, y): (r, g, b)} of a 24-bit bottom-up BMP, or None if it is incomplete."""
    if data[:2] != b"BM" or len(data) < 54:
        return None
    offset = struct.unpack_from("<I", data, 10)[0]
    w, h = struct.unpack_from("<ii", data, 18)
    bpp = struct.unpack_from("<H", data, 28)[0]
    if bpp != 24:
        return None
    stride = ((w * 24 + 31) // 32) * 4
    if len(data) < offset + stride * abs(h):
        return None
    out = {}
    for y in range(abs(h)):
        row = (abs(h) - 1 - y) if h > 0 else y
        base = offset + row * stride
        for x in range(w):
            b, g, r = data[base + 3 * x: base + 3 * x + 3]
            out[(x, y)] = (r, g, b)
    return w, abs(h), out
