"""Levels of PNG, GIF and baseline JPEG files as stored: arrays of (height, width, 3) red, green and blue.

Transparency is dropped and keeps the colour beneath it; gamma, colour profiles and orientation tags
change nothing. Files that are cut short or malformed give None.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: Samples of a pixel for each PNG colour type: grey, RGB, palette, grey with alpha, RGB with alpha.
PNG_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
#: First column, first row, column step and row step of the seven passes of an interlaced PNG.
PNG_PASSES = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))
#: First row and row step of the four passes of an interlaced GIF.
GIF_PASSES = ((0, 8), (4, 8), (2, 4), (1, 2))


def decode(content: bytes) -> np.ndarray | None:
    """Levels of a complete PNG, GIF or JPEG file, recognised by its first bytes."""
    for start, decoder in ((PNG_SIGNATURE, decode_png), (b"GIF8", decode_gif), (b"\xff\xd8\xff", decode_jpeg)):
        if content.startswith(start):
            try:
                return decoder(content)
            except (ValueError, IndexError, KeyError, struct.error, zlib.error):
                return None
    return None


def _undo_filters(lines: np.ndarray, size: int) -> np.ndarray:
    """Bytes of PNG rows before filtering; ``size`` bytes make a pixel.

    A byte depends on its left, upper and upper left neighbours, so all pixels of a diagonal are
    restored at once, whatever filters their rows use.
    """
    filters, coded = lines[:, 0], lines[:, 1:].reshape(len(lines), -1, size)
    if filters.max(initial=0) > 4:
        raise ValueError("unknown filter")
    height, width = coded.shape[:2]
    out = np.zeros((height + 1, width + 1, size), np.uint8)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, corner = (out[a, b].astype(np.int16) for a, b in ((y + 1, x), (y, x + 1), (y, x)))
        by_left, by_up, by_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where((by_left <= by_up) & (by_left <= by_corner), left, np.where(by_up <= by_corner, up, corner))
        guess = np.choose(filters[y][:, None], [np.zeros_like(left), left, up, (left + up) // 2, nearest])
        out[y + 1, x + 1] = (coded[y, x] + guess) & 255
    return out[1:, 1:].reshape(height, -1)


def decode_png(content: bytes) -> np.ndarray:
    """All colour types and depths; of 16-bit levels the upper byte counts."""
    at, data, header, palette, kind = len(PNG_SIGNATURE), [], None, np.zeros((0, 3), np.uint8), b""
    while kind != b"IEND":
        size, kind = struct.unpack_from(">I4s", content, at)
        body = content[at + 8:at + 8 + size]
        if struct.unpack_from(">I", content, at + 8 + size)[0] != zlib.crc32(kind + body):
            raise ValueError("damaged chunk")
        at += size + 12
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            data.append(body)
    if header is None:
        raise ValueError("no header")
    width, height, depth, colour, _, _, interlaced = header
    samples = PNG_SAMPLES[colour]
    if not width or not height or depth not in (1, 2, 4, 8, 16):
        raise ValueError("impossible size")
    passes = PNG_PASSES if interlaced else ((0, 0, 1, 1),)
    parts = [(x, y, dx, dy, -(-(width - x) // dx), -(-(height - y) // dy)) for x, y, dx, dy in passes
             if width > x and height > y]
    strides = [(part[4] * samples * depth + 7) // 8 + 1 for part in parts]
    expected = sum(stride * part[5] for stride, part in zip(strides, parts, strict=True))
    packed = b"".join(data)
    # compression shrinks data 1,032 times at most, so absurd sizes are found before unpacking
    if expected > 1032 * len(packed) + 1032:
        raise ValueError("impossible size")
    raw = zlib.decompressobj().decompress(packed, expected)
    if len(raw) != expected:
        raise ValueError("cut short")
    values = np.zeros((height, width, samples), np.uint8)
    at = 0
    for (x, y, dx, dy, columns, rows), stride in zip(parts, strides, strict=True):
        lines = np.frombuffer(raw, np.uint8, stride * rows, at).reshape(rows, stride)
        at += stride * rows
        line = _undo_filters(lines, max(samples * depth // 8, 1))
        if depth == 16:
            line = line[:, ::2]
        elif depth < 8:
            bits = np.unpackbits(line, axis=1).reshape(rows, -1, depth)
            line = (bits << np.arange(depth - 1, -1, -1, dtype=np.uint8)).sum(axis=2, dtype=np.uint8)[:, :columns]
        values[y::dy, x::dx] = line.reshape(rows, columns, samples)
    if colour == 3:
        return palette[values[:, :, 0]]
    if depth < 8:
        values = values * np.uint8(255 // (2 ** depth - 1))
    return values[:, :, :3] if samples > 2 else np.repeat(values[:, :, :1], 3, axis=2)


def _gif_blocks(content: bytes, at: int) -> tuple[bytes, int]:
    """Joined data blocks from ``at`` on, and the place behind them."""
    blocks = []
    while size := content[at]:
        blocks.append(content[at + 1:at + 1 + size])
        at += size + 1
    return b"".join(blocks), at + 1


def _gif_indexes(data: bytes, bits: int, pixels: int) -> bytes:
    """Palette indexes of a frame, unpacked from codes of growing width."""
    clear = 1 << bits
    first = [bytes((i,)) for i in range(clear)] + [b"", b""]
    words, width, before = list(first), bits + 1, b""
    out, count, held, kept, at = [], 0, 0, 0, 0
    while count < pixels:
        while kept < width:
            held |= data[at] << kept
            kept, at = kept + 8, at + 1
        code = held & ((1 << width) - 1)
        held, kept = held >> width, kept - width
        if code == clear:
            words, width, before = list(first), bits + 1, b""
            continue
        if code == clear + 1:
            break
        if code > len(words) or (code == len(words) and not before):
            raise ValueError("unknown code")
        word = words[code] if code < len(words) else before + before[:1]
        if before and len(words) < 4096:
            words.append(before + word[:1])
            if len(words) == 1 << width and width < 12:
                width += 1
        out.append(word)
        count += len(word)
        before = word
    if count < pixels:
        raise ValueError("cut short")
    return b"".join(out)[:pixels]


def decode_gif(content: bytes) -> np.ndarray:
    """The first frame, at its own size."""
    flags, at = content[10], 13
    shared = b""
    if flags & 128:
        shared = content[at:at + (6 << (flags & 7))]
        at += 6 << (flags & 7)
    frame = None
    while (mark := content[at]) != 0x3B:
        if mark == 0x21:
            _, at = _gif_blocks(content, at + 2)
        elif mark == 0x2C:
            width, height, flags = struct.unpack_from("<HHB", content, at + 5)
            at, colours = at + 10, shared
            if flags & 128:
                colours = content[at:at + (6 << (flags & 7))]
                at += 6 << (flags & 7)
            bits = content[at]
            data, at = _gif_blocks(content, at + 1)
            frame = frame or (width, height, flags, colours, bits, data)
        else:
            raise ValueError("unknown block")
    if frame is None or not frame[0] or not frame[1] or not 1 <= frame[4] <= 8:
        raise ValueError("no picture")
    width, height, flags, colours, bits, data = frame
    lines = np.frombuffer(_gif_indexes(data, bits, width * height), np.uint8).reshape(height, width)
    if flags & 64:
        order = [y for first, step in GIF_PASSES for y in range(first, height, step)]
        lines = lines[np.argsort(order)]
    return np.frombuffer(colours, np.uint8).reshape(-1, 3)[lines]


def zigzag() -> list[int]:
    """Place in an 8x8 block, row by row, of each coefficient in the order of a JPEG file."""
    return sorted(range(64), key=lambda i: (i // 8 + i % 8, i // 8 if (i // 8 + i % 8) % 2 else i % 8))


ZIGZAG = zigzag()


def _code_table(counts: bytes, symbols: bytes) -> list[tuple[int, int]]:
    """(length, symbol) of the code that starts each 16-bit number; unused codes have length 0."""
    table, at = [], 0
    for length, count in enumerate(counts, 1):
        for symbol in symbols[at:at + count]:
            table += [(length, symbol)] * (1 << (16 - length))
        at += count
    if len(table) > 1 << 16:
        raise ValueError("too many codes")
    return table + [(0, 0)] * ((1 << 16) - len(table))


class _Bits:
    """Reads codes and numbers from the packed part of a JPEG file."""

    def __init__(self, data: bytes):
        self.data, self.at, self.held, self.kept, self.left = data + b"\xff" * 8, 0, 0, 0, len(data) * 8

    def _need(self) -> None:
        if self.kept < 32:
            self.held = (self.held & ((1 << self.kept) - 1)) << 32 | int.from_bytes(self.data[self.at:self.at + 4].ljust(4), "big")
            self.kept, self.at = self.kept + 32, self.at + 4

    def _take(self, count: int) -> None:
        self.kept -= count
        self.left -= count
        if self.left < 0:
            raise ValueError("cut short")

    def symbol(self, table: list[tuple[int, int]]) -> int:
        self._need()
        length, symbol = table[self.held >> (self.kept - 16) & 0xFFFF]
        if not length:
            raise ValueError("unknown code")
        self._take(length)
        return symbol

    def number(self, size: int) -> int:
        """A signed number of ``size`` bits; those that start with 0 are negative."""
        if not size:
            return 0
        self._need()
        value = self.held >> (self.kept - size) & ((1 << size) - 1)
        self._take(size)
        return value if value >> (size - 1) else value - (1 << size) + 1


def _read_block(bits: _Bits, levels: list, scales: list, before: int, block: np.ndarray) -> int:
    """Fill ``block`` with the next coefficients and return the first of them."""
    block[0] = before = before + bits.number(bits.symbol(levels))
    at = 1
    while at < 64:
        code = bits.symbol(scales)
        skip, size = code >> 4, code & 15
        if not size and skip < 15:
            break
        at += skip
        if size:
            block[ZIGZAG[at]] = bits.number(size)
        at += 1
    return before


def _samples(blocks: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Levels of a component from its coefficients, (rows, columns, 64)."""
    place = np.arange(8)
    wave = np.cos((2 * place[None, :] + 1) * place[:, None] * np.pi / 16) / 2
    wave[0] /= np.sqrt(2)
    rows, columns = blocks.shape[:2]
    values = wave.T @ (blocks * scale).reshape(rows, columns, 8, 8) @ wave
    return np.clip(np.rint(values + 128), 0, 255).transpose(0, 2, 1, 3).reshape(rows * 8, columns * 8)


def decode_jpeg(content: bytes) -> np.ndarray:
    """Baseline files, grey or with three components in one scan; progressive files count as malformed."""
    at, scales, codes, frame, restart, plain_rgb = 2, {}, {}, None, 0, False
    while True:
        mark, kind, size = struct.unpack_from(">BBH", content, at)
        if mark != 0xFF:
            raise ValueError("no marker")
        if kind == 0xFF:
            at += 1
            continue
        body, at = content[at + 4:at + 2 + size], at + 2 + size
        if kind == 0xDB:
            while body:
                wide = body[0] >> 4
                table = np.zeros(64)
                table[ZIGZAG] = np.frombuffer(body, ">u2" if wide else "u1", 64, 1)
                scales[body[0] & 15] = table
                body = body[65 + 64 * wide:]
        elif kind == 0xC4:
            while body:
                count = sum(body[1:17])
                codes[body[0]] = _code_table(body[1:17], body[17:17 + count])
                body = body[17 + count:]
        elif kind in (0xC0, 0xC1):
            depth, height, width, count = struct.unpack_from(">BHHB", body)
            frame = [(body[i], body[i + 1] >> 4, body[i + 1] & 15, body[i + 2]) for i in range(6, 6 + 3 * count, 3)]
            if depth != 8 or count not in (1, 3) or not width or not height:
                raise ValueError("unsupported")
        elif kind == 0xDD:
            restart = struct.unpack(">H", body)[0]
        elif kind == 0xEE and body.startswith(b"Adobe"):
            plain_rgb = body[11] == 0
        elif kind == 0xDA:
            break
        elif 0xC0 < kind < 0xD0:
            raise ValueError("unsupported")
    if frame is None or body[0] != len(frame):
        raise ValueError("unsupported")
    tables = {body[i]: (codes[body[i + 1] >> 4], codes[16 + (body[i + 1] & 15)]) for i in range(1, 1 + 2 * body[0], 2)}
    end = content.find(b"\xff\xd9", at)
    if end < 0:
        raise ValueError("cut short")
    packed = content[at:end]
    if len(frame) == 1:
        frame = [(frame[0][0], 1, 1, frame[0][3])]
    across, down = max(part[1] for part in frame), max(part[2] for part in frame)
    columns, rows = -(-width // (8 * across)), -(-height // (8 * down))
    # each block takes two bits at least, so absurd sizes are found before memory is taken
    if columns * rows * len(frame) > 4 * len(packed):
        raise ValueError("cut short")
    blocks = [np.zeros((rows * v, columns * h, 64), np.int32) for _, h, v, _ in frame]
    stretches = [packed]
    if restart:
        for mark in range(0xD0, 0xD8):
            packed = packed.replace(bytes((0xFF, mark)), b"\xff\xd0")
        stretches = packed.split(b"\xff\xd0")
    each = restart or rows * columns
    if len(stretches) < -(-rows * columns // each):
        raise ValueError("cut short")
    for unit in range(rows * columns):
        if unit % each == 0:
            bits, before = _Bits(stretches[unit // each].replace(b"\xff\x00", b"\xff")), [0] * len(frame)
        row, column = divmod(unit, columns)
        for i, (name, h, v, _) in enumerate(frame):
            for y in range(row * v, row * v + v):
                for x in range(column * h, column * h + h):
                    before[i] = _read_block(bits, *tables[name], before[i], blocks[i][y, x])
    planes = []
    for (_, h, v, scale), part in zip(frame, blocks, strict=True):
        levels = _samples(part, scales[scale])
        planes.append(levels.repeat(down // v, axis=0).repeat(across // h, axis=1)[:height, :width])
    if len(planes) == 1:
        return np.repeat(planes[0][:, :, None], 3, axis=2).astype(np.uint8)
    if not plain_rgb:
        light, blue, red = planes[0], planes[1] - 128, planes[2] - 128
        planes = [light + 1.402 * red, light - 0.344136 * blue - 0.714136 * red, light + 1.772 * blue]
    return np.clip(np.rint(np.stack(planes, axis=2)), 0, 255).astype(np.uint8)
