"""Per-row picture helpers run inside Arrow-batched Spark tasks.

No imaging library is assumed on the executors, so this module carries a
small PNG decoder (zlib plus the five scan-line filters) and a structural
JPEG check (markers, frame header, entropy data, end marker). Both accept a
file only when it is complete: every PNG chunk CRC must match, the image data
must inflate to exactly the expected size and the end chunk must be present.

Channel counts follow the JVM image reader that Spark's ``image`` source
uses: grey (with or without alpha) is 1, colour is 3, colour with alpha 4.
"""

from __future__ import annotations

import struct
import sys
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
JPEG_SIGNATURE = b"\xff\xd8\xff"

# PNG colour type -> samples per pixel
_SAMPLES = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# Adam7 passes: (x start, y start, x step, y step)
_ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2),
          (0, 1, 1, 2))


class Corrupt(ValueError):
    """The bytes carry a picture signature but do not form a valid picture."""


def kind(data: bytes) -> str | None:
    if data.startswith(PNG_SIGNATURE):
        return "png"
    if data.startswith(JPEG_SIGNATURE):
        return "jpeg"
    return None


def _png_chunks(data: bytes):
    pos, n = len(PNG_SIGNATURE), len(data)
    while True:
        if pos + 12 > n:
            raise Corrupt("truncated chunk")
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > n:
            raise Corrupt("truncated chunk")
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length:end])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise Corrupt("chunk checksum")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = end


def _unfilter(raw: np.ndarray, rows: int, stride: int, bpp: int) -> np.ndarray:
    out = np.zeros((rows, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.uint8)
    for r in range(rows):
        line = raw[r * (stride + 1):(r + 1) * (stride + 1)]
        ftype, cur = int(line[0]), line[1:].astype(np.uint8)
        if ftype == 0:
            rec = cur
        elif ftype == 1:
            rec = cur.copy()
            for i in range(bpp, stride):
                rec[i] = (int(rec[i]) + int(rec[i - bpp])) & 0xFF
        elif ftype == 2:
            rec = (cur.astype(np.uint16) + prior).astype(np.uint8)
        elif ftype == 3:
            rec = cur.copy()
            for i in range(stride):
                left = int(rec[i - bpp]) if i >= bpp else 0
                rec[i] = (int(rec[i]) + ((left + int(prior[i])) >> 1)) & 0xFF
        elif ftype == 4:
            rec = cur.copy()
            for i in range(stride):
                a = int(rec[i - bpp]) if i >= bpp else 0
                b = int(prior[i])
                c = int(prior[i - bpp]) if i >= bpp else 0
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
                rec[i] = (int(rec[i]) + pred) & 0xFF
        else:
            raise Corrupt("filter type")
        out[r] = rec
        prior = rec
    return out


def _samples(rows: np.ndarray, width: int, depth: int, nsamp: int) -> np.ndarray:
    """Scan lines (rows x bytes) -> samples (rows x width x nsamp), 8 bit."""
    h = rows.shape[0]
    if depth == 8:
        return rows.reshape(h, width, nsamp)
    if depth == 16:
        return rows.reshape(h, width, nsamp, 2)[..., 0]
    bits = np.unpackbits(rows, axis=1)[:, :width * depth].reshape(h, width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    vals = (bits * weights).sum(axis=2).astype(np.uint16)
    return vals.reshape(h, width, 1).astype(np.uint8)


def decode_png(data: bytes, want_pixels: bool = True):
    """Validate a PNG; return (width, height, channels, rgb array or None)."""
    chunks = _png_chunks(data)
    ctype, ihdr = next(chunks)
    if ctype != b"IHDR" or len(ihdr) != 13:
        raise Corrupt("header")
    width, height, depth, colour, comp, filt, interlace = struct.unpack(">IIBBBBB", ihdr)
    if (width == 0 or height == 0 or colour not in _SAMPLES or depth not in _DEPTHS[colour]
            or comp != 0 or filt != 0 or interlace not in (0, 1)):
        raise Corrupt("header")
    idat, palette, has_trns, ended = [], None, False, False
    for ctype, body in chunks:
        if ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"tRNS":
            has_trns = True
        elif ctype == b"IEND":
            ended = True
    if not ended or not idat or (colour == 3 and palette is None):
        raise Corrupt("missing chunk")
    nsamp = _SAMPLES[colour]
    bpp = max(1, nsamp * depth // 8)
    passes = [(0, 0, 1, 1)] if interlace == 0 else list(_ADAM7)
    expected, dims = 0, []
    for x0, y0, dx, dy in passes:
        pw, ph = (width - x0 + dx - 1) // dx, (height - y0 + dy - 1) // dy
        if pw > 0 and ph > 0:
            stride = (pw * nsamp * depth + 7) // 8
            dims.append((x0, y0, dx, dy, pw, ph, stride, expected))
            expected += ph * (stride + 1)
    inflater = zlib.decompressobj()
    try:
        # one byte more than expected is enough to tell that there is too much
        raw = inflater.decompress(b"".join(idat), min(expected + 1, sys.maxsize))
    except zlib.error as exc:
        raise Corrupt("image data") from exc
    if not inflater.eof or len(raw) != expected:
        raise Corrupt("image data")
    buf = np.frombuffer(raw, dtype=np.uint8)
    for *_, ph, stride, offset in dims:
        if buf[offset:offset + ph * (stride + 1):stride + 1].max() > 4:
            raise Corrupt("filter type")
    channels = 1 if colour in (0, 4) else (4 if colour == 6 or (colour == 3 and has_trns) else 3)
    if not want_pixels and colour != 3:  # palette indexes are only known once decoded
        return width, height, channels, None
    samples = np.zeros((height, width, nsamp), dtype=np.uint8)
    for x0, y0, dx, dy, pw, ph, stride, offset in dims:
        rows = _unfilter(buf[offset:offset + ph * (stride + 1)], ph, stride, bpp)
        samples[y0::dy, x0::dx] = _samples(rows, pw, depth, nsamp)
    if colour == 3:
        idx = samples[..., 0]
        if idx.max(initial=0) >= len(palette):
            raise Corrupt("palette index")
        rgb = palette[idx]
    elif colour in (0, 4):
        grey = samples[..., 0]
        if depth < 8:
            grey = (grey.astype(np.uint16) * 255 // ((1 << depth) - 1)).astype(np.uint8)
        rgb = np.repeat(grey[..., None], 3, axis=2)
    else:
        rgb = samples[..., :3]
    return width, height, channels, np.ascontiguousarray(rgb) if want_pixels else None


def encode_png(rgb: np.ndarray) -> bytes:
    """A PNG file of (h, w, 3) uint8 pixels, packed for speed."""
    height, width = rgb.shape[:2]
    lines = np.zeros((height, 1 + 3 * width), np.uint8)
    lines[:, 1:] = rgb.reshape(height, 3 * width)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    chunks = ((b"IHDR", header), (b"IDAT", zlib.compress(lines, 1)), (b"IEND", b""))
    return PNG_SIGNATURE + b"".join(
        struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
        for kind, body in chunks)


_SOF = {0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF}


def inspect_jpeg(data: bytes):
    """Walk the JPEG marker structure; return (width, height, channels)."""
    pos, n, frame, scanned = 2, len(data), None, False
    while pos < n:
        if data[pos] != 0xFF:
            raise Corrupt("marker")
        while pos < n and data[pos] == 0xFF:
            pos += 1
        if pos >= n:
            break
        marker = data[pos]
        pos += 1
        if marker == 0xD9:
            if frame is None or not scanned:
                raise Corrupt("no image data")
            return frame
        if marker == 0x01 or 0xD0 <= marker <= 0xD7:
            continue
        if pos + 2 > n:
            break
        (length,) = struct.unpack(">H", data[pos:pos + 2])
        if length < 2 or pos + length > n:
            break
        if marker in _SOF:
            if length < 8:
                raise Corrupt("frame header")
            height, width, comps = struct.unpack(">HHB", data[pos + 3:pos + 8])
            if width == 0 or height == 0 or comps not in (1, 3, 4):
                raise Corrupt("frame header")
            frame = (width, height, 1 if comps == 1 else 3)
        pos += length
        if marker == 0xDA:
            if frame is None:
                raise Corrupt("scan before frame")
            scanned = True
            pos = data.find(b"\xff", pos)
            while 0 <= pos < n - 1 and (data[pos + 1] == 0 or 0xD0 <= data[pos + 1] <= 0xD7):
                pos = data.find(b"\xff", pos + 2)
            if not 0 <= pos < n - 1:
                break
    raise Corrupt("truncated")


def inspect(data) -> tuple:
    """(ok, width, height, channels, reason) of one file's bytes."""
    if data is None or len(data) == 0:
        return False, None, None, None, "empty"
    data = bytes(data)
    k = kind(data)
    if k is None:
        return False, None, None, None, "not_image"
    try:
        if k == "png":
            w, h, c, _ = decode_png(data, want_pixels=False)
        else:
            w, h, c = inspect_jpeg(data)
    except (Corrupt, struct.error, ValueError):
        return False, None, None, None, "corrupt"
    return True, w, h, c, None


def decode_rgb(data) -> np.ndarray | None:
    """Pixels as an (h, w, 3) uint8 array, or None when they cannot be
    decoded here (invalid input, or a JPEG, whose entropy decoding needs a
    codec)."""
    if data is None or len(data) == 0:
        return None
    data = bytes(data)
    if kind(data) != "png":
        return None
    try:
        return decode_png(data)[3]
    except (Corrupt, struct.error, ValueError):
        return None


def resize_bilinear(rgb: np.ndarray, width: int, height: int) -> np.ndarray:
    """Stretch to (height, width) with bilinear sampling at pixel centres.

    A picture of one colour keeps it, a picture already of the target size
    keeps its pixels, and every output value lies within the input range of
    its channel.
    """
    h, w = rgb.shape[:2]
    if (h, w) == (height, width):
        return rgb.copy()

    def axis(n_in, n_out):
        pos = np.clip((np.arange(n_out) + 0.5) * n_in / n_out - 0.5, 0, n_in - 1)
        lo = np.floor(pos).astype(np.int64)
        hi = np.minimum(lo + 1, n_in - 1)
        return lo, hi, (pos - lo)

    y0, y1, fy = axis(h, height)
    x0, x1, fx = axis(w, width)
    # rows flattened to (h, w * 3) so that numpy loops run along long rows
    flat = rgb.reshape(h, w * 3).astype(np.float32)
    chan = np.arange(3)
    c0 = (x0[:, None] * 3 + chan).ravel()
    c1 = (x1[:, None] * 3 + chan).ravel()
    wx = np.repeat(fx.astype(np.float32), 3)
    rows = flat[:, c0] * (1 - wx) + flat[:, c1] * wx
    wy = fy.astype(np.float32)[:, None]
    out = rows[y0] * (1 - wy) + rows[y1] * wy
    return np.clip(np.rint(out), 0, 255).astype(np.uint8).reshape(height, width, 3)
