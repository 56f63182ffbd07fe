"""Build small PNG files (and EXIF blocks) for tests, with zlib and struct only."""

from __future__ import annotations

import struct
import zlib

import numpy as np


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def tiff_exif(entries: dict[int, str | int], big_endian: bool = False) -> bytes:
    """A TIFF-structured EXIF block with one IFD: ASCII strings and SHORT integers."""
    order = ">" if big_endian else "<"
    header = (b"MM" if big_endian else b"II") + struct.pack(order + "HI", 42, 8)
    n = len(entries)
    data_start = 8 + 2 + 12 * n + 4
    table = b""
    data = b""
    for tag, value in sorted(entries.items()):
        if isinstance(value, int):
            table += struct.pack(order + "HHI", tag, 3, 1) + struct.pack(order + "H", value) + b"\x00\x00"
        else:
            raw = value.encode("utf-8") + b"\x00"
            if len(raw) <= 4:
                table += struct.pack(order + "HHI", tag, 2, len(raw)) + raw.ljust(4, b"\x00")
            else:
                table += struct.pack(order + "HHI", tag, 2, len(raw)) + struct.pack(order + "I", data_start + len(data))
                data += raw
    return header + struct.pack(order + "H", n) + table + struct.pack(order + "I", 0) + data


def png_bytes(pixels: np.ndarray, color_type: int | None = None, exif: bytes | None = None,
              filter_type: int | list[int] = 0, palette: np.ndarray | None = None) -> bytes:
    """Encode an (h, w) or (h, w, c) uint8 array; filter_type is one filter for every row, or one per row."""
    arr = np.asarray(pixels, dtype=np.uint8)
    if arr.ndim == 2:
        arr = arr[:, :, None]
    h, w, c = arr.shape
    if color_type is None:
        color_type = {1: 0, 3: 2, 4: 6}[c]
    bpp = c
    raw = bytearray()
    prev = np.zeros(w * c, dtype=np.int32)
    for y in range(h):
        line = arr[y].reshape(-1).astype(np.int32)
        kind = filter_type[y % len(filter_type)] if isinstance(filter_type, list) else filter_type
        if kind == 0:
            out = line
        elif kind == 1:
            left = np.concatenate([np.zeros(bpp, dtype=np.int32), line[:-bpp]])
            out = line - left
        elif kind == 2:
            out = line - prev
        elif kind == 3:
            left = np.concatenate([np.zeros(bpp, dtype=np.int32), line[:-bpp]])
            out = line - (left + prev) // 2
        else:
            left = np.concatenate([np.zeros(bpp, dtype=np.int32), line[:-bpp]])
            up_left = np.concatenate([np.zeros(bpp, dtype=np.int32), prev[:-bpp]])
            p = left + prev - up_left
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - up_left)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, up_left))
            out = line - pred
        raw.append(kind)
        raw += (out % 256).astype(np.uint8).tobytes()
        prev = line
    parts = [b"\x89PNG\r\n\x1a\n", _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0))]
    if exif is not None:
        parts.append(_chunk(b"eXIf", exif))
    if palette is not None:
        parts.append(_chunk(b"PLTE", np.asarray(palette, dtype=np.uint8).tobytes()))
    parts.append(_chunk(b"IDAT", zlib.compress(bytes(raw))))
    parts.append(_chunk(b"IEND", b""))
    return b"".join(parts)


def four_color_image(w: int, h: int, colors) -> np.ndarray:
    """Pixel (x, y) takes colour (x + y*w) % 4, so exactly four colours appear."""
    idx = (np.arange(w * h) % 4).reshape(h, w)
    return np.asarray(colors, dtype=np.uint8)[idx]
