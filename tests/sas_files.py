"""A minimal writer of uncompressed SAS7BDAT files, for testing the SAS reader.

It writes the 32-bit little-endian layout: a 1024-byte header, one metadata
page (row size, column size, column text, column names, column attributes and
one format subheader per column) and as many data pages of fixed-width rows as
needed. Numbers are 8-byte doubles (NaN stands for a missing value); text is
space-padded to the column's widest value.
"""

from __future__ import annotations

import math
import struct

MAGIC = (b"\x00" * 12 + b"\xc2\xea\x81\x60\xb3\x14\x11\xcf\xbd\x92\x08\x00"
         b"\x09\xc7\x31\x8c\x18\x1f\x10\x11")
HEADER = 1024
PAGE = 8192
PAGE_HEADER = 24          # 16-byte page offset + type, block count, subheader count
POINTER = 12              # offset, length, compression, type, padding


def _header(pages: int) -> bytes:
    h = bytearray(HEADER)
    h[0:32] = MAGIC
    h[32] = ord("2")      # 32-bit layout
    h[35] = ord("2")
    h[37] = 0x01          # little endian
    h[39] = ord("1")
    h[70] = 29            # latin1
    h[92:100] = b"ARRIVALS"
    h[156:164] = b"DATA    "
    struct.pack_into("<dd", h, 164, 0.0, 0.0)
    struct.pack_into("<III", h, 196, HEADER, PAGE, pages)
    return bytes(h)


def _subheaders(names: list[str], kinds: list[str], offsets: list[int], widths: list[int],
                row_length: int, rows: int) -> list[bytes]:
    n = len(names)
    row_size = bytearray(480)
    row_size[0:4] = b"\xF7\xF7\xF7\xF7"
    struct.pack_into("<I", row_size, 20, row_length)
    struct.pack_into("<I", row_size, 24, rows)
    struct.pack_into("<I", row_size, 36, n)
    struct.pack_into("<I", row_size, 40, 0)
    struct.pack_into("<I", row_size, 60, 0)
    col_size = bytearray(16)
    col_size[0:4] = b"\xF6\xF6\xF6\xF6"
    struct.pack_into("<I", col_size, 4, n)
    # Text block: its own 2-byte size, padding, then the names back to back.
    text = bytearray(8)
    name_at = []
    for name in names:
        name_at.append(len(text))
        text += name.encode("latin-1")
    while len(text) % 4:
        text += b"\x00"
    struct.pack_into("<H", text, 0, len(text))
    col_text = b"\xFD\xFF\xFF\xFF" + bytes(text)
    col_name = bytearray(20 + 8 * n)
    col_name[0:4] = b"\xFF\xFF\xFF\xFF"
    for i, name in enumerate(names):
        struct.pack_into("<HHH", col_name, 12 + 8 * i, 0, name_at[i], len(name))
    attrs = bytearray(20 + 12 * n)
    attrs[0:4] = b"\xFC\xFF\xFF\xFF"
    for i in range(n):
        struct.pack_into("<II", attrs, 12 + 12 * i, offsets[i], widths[i])
        attrs[22 + 12 * i] = 1 if kinds[i] == "d" else 2
    formats = []
    for _ in range(n):
        f = bytearray(52)
        f[0:4] = b"\xFE\xFB\xFF\xFF"
        formats.append(bytes(f))
    return [bytes(row_size), bytes(col_size), col_text, bytes(col_name), bytes(attrs)] + formats


def _meta_page(subheaders: list[bytes]) -> bytes:
    page = bytearray(PAGE)
    struct.pack_into("<HHH", page, 16, 0x0000, len(subheaders), len(subheaders))
    at = PAGE_HEADER + POINTER * len(subheaders)
    at += (-at) % 8
    for i, sub in enumerate(subheaders):
        struct.pack_into("<IIBB", page, PAGE_HEADER + POINTER * i, at, len(sub), 0, 0)
        page[at:at + len(sub)] = sub
        at += len(sub) + (-len(sub)) % 8
    if at > PAGE:
        raise ValueError("metadata does not fit one page")
    return bytes(page)


def write_sas7bdat(path: str, columns: list[tuple[str, str]], rows: list[tuple]) -> None:
    """Write ``rows`` (tuples in ``columns`` order; kinds 'd' number, 's' text)."""
    names = [c for c, _ in columns]
    kinds = [k for _, k in columns]
    widths = []
    for j, kind in enumerate(kinds):
        if kind == "d":
            widths.append(8)
        else:
            widest = max((len((r[j] or "").encode("latin-1")) for r in rows), default=1)
            widths.append(max(1, widest))
    offsets, at = [], 0
    for w in widths:
        offsets.append(at)
        at += w
    row_length = at
    per_page = (PAGE - PAGE_HEADER) // row_length
    data_pages = []
    for start in range(0, len(rows), per_page):
        chunk = rows[start:start + per_page]
        page = bytearray(PAGE)
        struct.pack_into("<HHH", page, 16, 0x0100, len(chunk), 0)
        for i, row in enumerate(chunk):
            base = PAGE_HEADER + i * row_length
            for j, value in enumerate(row):
                if kinds[j] == "d":
                    v = math.nan if value is None else float(value)
                    struct.pack_into("<d", page, base + offsets[j], v)
                else:
                    raw = (value or "").encode("latin-1").ljust(widths[j], b" ")
                    page[base + offsets[j]:base + offsets[j] + widths[j]] = raw
        data_pages.append(bytes(page))
    meta = _meta_page(_subheaders(names, kinds, offsets, widths, row_length, len(rows)))
    with open(path, "wb") as f:
        f.write(_header(1 + len(data_pages)))
        f.write(meta)
        for page in data_pages:
            f.write(page)
