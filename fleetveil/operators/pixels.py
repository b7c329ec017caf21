"""Per-frame pixel kernels: PNG codec, scene mask and image techniques.

These are the small NumPy helpers that run inside Arrow batches; Spark
partitions the frames and moves them.  Pixels are ``(H, W, 3)`` uint8
arrays in blue, green, red order; a flat ``data`` buffer is rows top to
bottom, pixels left to right.  Only 8-bit RGB non-interlaced PNG is read,
which is what the cameras write; anything else is "undecodable".
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


class FrameError(ValueError):
    """A frame that cannot be decoded or processed."""


def _chunks(buf: bytes):
    pos = len(PNG_SIGNATURE)
    n = len(buf)
    while pos + 8 <= n:
        length, ctype = struct.unpack(">I4s", buf[pos:pos + 8])
        end = pos + 8 + length + 4
        if end > n:
            raise FrameError("truncated chunk")
        data = buf[pos + 8:pos + 8 + length]
        crc = struct.unpack(">I", buf[pos + 8 + length:end])[0]
        if zlib.crc32(ctype + data) & 0xFFFFFFFF != crc:
            raise FrameError("bad chunk checksum")
        yield ctype, data
        pos = end
        if ctype == b"IEND":
            return
    raise FrameError("missing end chunk")


def _unfilter(raw: bytes, h: int, w: int) -> np.ndarray:
    """Undo the row filters of a PNG."""
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(h, w * 3 + 1)
    kinds, lines = rows[:, 0], rows[:, 1:].reshape(h, w, 3)
    if kinds.max() > 4:
        raise FrameError("unknown filter")
    if kinds.max() > 2:
        return _unfilter_slanted(kinds, lines)
    out = np.empty((h, w, 3), dtype=np.uint8)
    above = np.zeros((w, 3), dtype=np.uint8)
    for y, kind in enumerate(kinds):
        if kind == 1:
            out[y] = np.cumsum(lines[y], axis=0, dtype=np.uint8)
        else:
            out[y] = lines[y] + above if kind == 2 else lines[y]
        above = out[y]
    return out


def _unfilter_slanted(kinds: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Undo filters that need the pixels to the left, above and between.

    A pixel's neighbours lie on the two slanted lines before its own, so each
    slanted line (column plus row is constant) is done at once.
    """
    h, w, _ = lines.shape
    # Row y starts y places later, below a row of zeros.
    slanted = np.zeros((h + w + 1, h + 1, 3), dtype=np.int16)
    kind = kinds.astype(np.int16)[:, None]
    ys = np.arange(h)
    for t in range(h + w - 1):
        first, last = max(t - w + 1, 0), min(t + 1, h)
        y, k = ys[first:last], kind[first:last]
        left = slanted[t + 1, first + 1:last + 1]
        up = slanted[t + 1, first:last]
        corner = slanted[t, first:last]
        to_left, to_up = np.abs(up - corner), np.abs(left - corner)
        to_corner = np.abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left,
                           np.where(to_up <= to_corner, up, corner))
        guess = np.where(k == 4, nearest, np.where(k == 3, (left + up) >> 1, np.where(
            k == 2, up, np.where(k == 1, left, 0))))
        slanted[t + 2, first + 1:last + 1] = (lines[y, t - y] + guess) & 255
    place = ys[:, None] + np.arange(w) + 2
    return slanted[place, ys[:, None] + 1].astype(np.uint8)


def decode_png(buf: bytes | None) -> np.ndarray:
    """PNG bytes to an ``(H, W, 3)`` BGR array; raises FrameError."""
    if buf is None or len(buf) < 8 or bytes(buf[:8]) != PNG_SIGNATURE:
        raise FrameError("not a PNG")
    buf = bytes(buf)
    header, idat, seen_end = None, [], False
    for ctype, data in _chunks(buf):
        if ctype == b"IHDR":
            if len(data) != 13:
                raise FrameError("bad header length")
            header = struct.unpack(">IIBBBBB", data)
        elif ctype == b"IDAT":
            idat.append(data)
        elif ctype == b"IEND":
            seen_end = True
    if header is None or not seen_end or not idat:
        raise FrameError("incomplete PNG")
    w, h, depth, color, comp, filt, interlace = header
    if (depth, color, comp, filt, interlace) != (8, 2, 0, 0, 0) or w == 0 or h == 0:
        raise FrameError("not 8-bit RGB non-interlaced")
    d = zlib.decompressobj()
    try:
        # One byte more than the header promises is enough to tell a wrong length.
        raw = d.decompress(b"".join(idat), h * (w * 3 + 1) + 1)
    except zlib.error as exc:
        raise FrameError("bad compressed data") from exc
    if not d.eof or len(raw) != h * (w * 3 + 1):
        raise FrameError("wrong image data length")
    rgb = _unfilter(raw, h, w)
    return np.ascontiguousarray(rgb[:, :, ::-1])


def encode_png(bgr: np.ndarray) -> bytes:
    """An ``(H, W, 3)`` BGR array to 8-bit RGB non-interlaced PNG bytes."""
    h, w, _ = bgr.shape
    rgb = np.ascontiguousarray(bgr[:, :, ::-1]).reshape(h, w * 3)
    raw = np.hstack([np.zeros((h, 1), dtype=np.uint8), rgb]).tobytes()

    def chunk(ctype: bytes, data: bytes) -> bytes:
        return (struct.pack(">I", len(data)) + ctype + data
                + struct.pack(">I", zlib.crc32(ctype + data) & 0xFFFFFFFF))
    ihdr = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return (PNG_SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw, 6))
            + chunk(b"IEND", b""))


def hidden_lookup(priorities: dict[int, int], threshold: int = 7) -> np.ndarray:
    """256-entry table: 1 for class ids to hide (priority below the
    threshold, or no scene class at all), else 0."""
    lut = np.ones(256, dtype=np.uint8)
    for cid, prio in priorities.items():
        if 0 <= cid < 256:
            lut[cid] = 1 if prio < threshold else 0
    return lut


def known_lookup(priorities: dict[int, int]) -> np.ndarray:
    lut = np.zeros(256, dtype=bool)
    for cid in priorities:
        if 0 <= cid < 256:
            lut[cid] = True
    return lut


def class_mask(class_map: bytes, lut: np.ndarray) -> np.ndarray:
    """Mask bytes (1 hide, 0 keep) for a row-major class map."""
    return lut[np.frombuffer(class_map, dtype=np.uint8)]


def _round_half_up(v: np.ndarray) -> np.ndarray:
    return np.floor(v + 0.5).clip(0, 255).astype(np.uint8)


def _axis_samples(n_in: int, n_out: int):
    s = (np.arange(n_out) + 0.5) * n_in / n_out - 0.5
    s = np.clip(s, 0, n_in - 1)
    i0 = np.floor(s).astype(np.int64)
    i1 = np.minimum(i0 + 1, n_in - 1)
    return i0, i1, s - i0


def bilinear(img: np.ndarray, out_w: int, out_h: int) -> np.ndarray:
    """Bilinear resample at pixel centres, rounded half up."""
    h, w, _ = img.shape
    x0, x1, fx = _axis_samples(w, out_w)
    y0, y1, fy = _axis_samples(h, out_h)
    upper, lower = img[y0], img[y1]
    top = upper[:, x0] * (1 - fx)[None, :, None] + upper[:, x1] * fx[None, :, None]
    bot = lower[:, x0] * (1 - fx)[None, :, None] + lower[:, x1] * fx[None, :, None]
    return _round_half_up(top * (1 - fy)[:, None, None] + bot * fy[:, None, None])


def apply_mask(img: np.ndarray, replacement: np.ndarray, mask: np.ndarray) -> np.ndarray:
    h, w, _ = img.shape
    m = mask.reshape(h, w).astype(bool)
    out = img.copy()
    out[m] = replacement[m]
    return out


def blackout(img: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Hidden pixels turn black."""
    return apply_mask(img, np.zeros_like(img), mask)


def pixelate(img: np.ndarray, mask: np.ndarray, cells: int = 50) -> np.ndarray:
    """Hidden pixels come from a ``cells x cells`` bilinear copy, enlarged
    by nearest neighbour."""
    h, w, _ = img.shape
    small = bilinear(img, cells, cells)
    ys = (np.arange(h) * cells) // h
    xs = (np.arange(w) * cells) // w
    return apply_mask(img, small[ys][:, xs], mask)


def reflect101(i: np.ndarray, n: int) -> np.ndarray:
    """Reflect indices without repeating the edge: -1 -> 1, n -> n - 2."""
    if n == 1:
        return np.zeros_like(i)
    p = 2 * (n - 1)
    j = np.mod(i, p)
    return np.where(j > n - 1, p - j, j)


def _box_sum(a: np.ndarray, axis: int, kernel: int) -> np.ndarray:
    n = a.shape[axis]
    lo = -(kernel // 2)
    idx = reflect101(np.arange(lo, n + lo + kernel - 1), n)
    ext = np.take(a, idx, axis=axis).astype(np.int64)
    c = np.cumsum(ext, axis=axis)
    zero_shape = list(c.shape)
    zero_shape[axis] = 1
    c = np.concatenate([np.zeros(zero_shape, dtype=np.int64), c], axis=axis)
    hi = np.take(c, np.arange(kernel, kernel + n), axis=axis)
    lo_ = np.take(c, np.arange(0, n), axis=axis)
    return hi - lo_


def box_blur(img: np.ndarray, kernel: int = 50) -> np.ndarray:
    """Mean over a ``kernel x kernel`` box (offsets -k/2 .. k - 1 - k/2),
    reflect-101 borders, rounded half up in exact integer arithmetic."""
    s = _box_sum(_box_sum(img, 1, kernel), 0, kernel)
    area = kernel * kernel
    return ((2 * s + area) // (2 * area)).astype(np.uint8)


def blur(img: np.ndarray, mask: np.ndarray, kernel: int = 50) -> np.ndarray:
    """Hidden pixels come from the box blur of the frame."""
    return apply_mask(img, box_blur(img, kernel), mask)


def resize(img: np.ndarray, width: int, height: int) -> np.ndarray:
    return bilinear(img, width, height)
