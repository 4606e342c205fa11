"""Picture checks on PNG files built byte by byte for the test."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from boxset.functions import imaging
from boxset.functions.image_udfs import PIXEL_BATCH_BYTES, decoded_slices


def png(lines: bytes, width: int = 2, height: int = 2) -> bytes:
    """A colour PNG with the given scan lines, each led by its filter byte."""
    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return (imaging.PNG_SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(lines))
            + chunk(b"IEND", b""))


@pytest.mark.parametrize("kind, second", [
    (0, [10, 20, 30, 40, 50, 60]), (1, [10, 20, 30, 50, 70, 90]), (2, [11, 22, 33, 44, 55, 66]),
    (3, [10, 21, 31, 47, 63, 78]), (4, [11, 22, 33, 51, 72, 93])])
def test_filters(kind, second):
    first = [1, 2, 3, 4, 5, 6]
    data = png(bytes([0, *first, kind, 10, 20, 30, 40, 50, 60]))
    assert imaging.inspect(data) == (True, 2, 2, 3, None)
    assert np.array_equal(imaging.decode_rgb(data).ravel(), first + second)


@pytest.mark.parametrize("lines", [
    bytes([0, *range(6), 9, *range(6)]),  # no such filter
    bytes([0, *range(6)]),  # a line is missing
    bytes(1 << 24),  # far more than the header tells
])
def test_broken_image_data(lines):
    data = png(lines)
    assert imaging.inspect(data) == (False, None, None, None, "corrupt")
    assert imaging.decode_rgb(data) is None


def test_large_pictures_are_decoded_a_few_at_a_time():
    picture = np.zeros((1000, 1000, 3), np.uint8)
    picture[200:300, 100:400] = 7, 8, 9
    batch = pa.record_batch({"n": range(7), "content": [imaging.encode_png(picture)] * 6 + [b"none"]})
    rows = []
    for piece, pictures in decoded_slices([batch]):
        assert sum(x.nbytes for x in pictures if x is not None) < PIXEL_BATCH_BYTES + picture.nbytes
        rows += zip(piece.column("n").to_pylist(), pictures)
    assert [n for n, _ in rows] == list(range(7)) and rows[6][1] is None
    assert all(np.array_equal(x, picture) for _, x in rows[:6])
