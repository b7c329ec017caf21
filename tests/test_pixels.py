"""PNG codec and pixel techniques against direct formulas."""

from __future__ import annotations

import datetime as dt
import math
import zlib

import numpy as np
import pytest

from fleetveil.operators import pixels as px


def image(h=12, w=16, seed=0):
    return np.random.default_rng(seed).integers(0, 256, (h, w, 3), dtype=np.uint8)


def test_png_round_trip():
    img = image()
    assert np.array_equal(px.decode_png(px.encode_png(img)), img)


def paeth(a, b, c):
    """The one of left, above and between that is nearest to a + b - c."""
    return min((abs(b - c), 0, a), (abs(a - c), 1, b), (abs(a + b - 2 * c), 2, c))[2]


@pytest.mark.parametrize("height, width, kinds", [
    (5, 4, [0, 1, 2, 3, 4]), (23, 9, [4, 3]), (4, 31, [2, 1, 0]), (1, 6, [4]), (7, 1, [3, 4, 1]),
    (40, 40, [4, 4, 0, 3, 1, 2])])
def test_png_filters_decode(height, width, kinds):
    img = image(height, width, 1)
    rgb = img[:, :, ::-1].astype(np.int32)
    rows, prev = [], np.zeros(3 * width, dtype=np.int32)
    for y in range(height):
        kind, cur = kinds[y % len(kinds)], rgb[y].reshape(-1)
        left = np.concatenate([[0, 0, 0], cur[:-3]])
        corner = np.concatenate([[0, 0, 0], prev[:-3]])
        guess = [0, left, prev, (left + prev) // 2,
                 np.array([paeth(*map(int, x)) for x in zip(left, prev, corner)])][kind]
        rows.append(bytes([kind]) + bytes(((cur - guess) % 256).astype(np.uint8)))
        prev = cur
    png = px.encode_png(img)
    idat = zlib.compress(b"".join(rows))
    chunk = len(idat).to_bytes(4, "big") + b"IDAT" + idat + \
        (zlib.crc32(b"IDAT" + idat) & 0xFFFFFFFF).to_bytes(4, "big")
    assert np.array_equal(px.decode_png(png[:33] + chunk + png[-12:]), img)


def test_truncated_png_is_undecodable():
    png = px.encode_png(image())
    with pytest.raises(px.FrameError):
        px.decode_png(png[:-20])
    with pytest.raises(px.FrameError):
        px.decode_png(b"not an image")


def test_blur_matches_definition():
    img = image(7, 9, 2)
    k = 4
    h, w, _ = img.shape
    want = np.zeros_like(img)

    def r(i, n):
        p = 2 * (n - 1)
        j = i % p
        return p - j if j > n - 1 else j
    for y in range(h):
        for x in range(w):
            for c in range(3):
                s = sum(int(img[r(y + dy, h), r(x + dx, w), c])
                        for dy in range(-k // 2, k - k // 2) for dx in range(-k // 2, k - k // 2))
                want[y, x, c] = math.floor(s / (k * k) + 0.5)
    assert np.array_equal(px.box_blur(img, k), want)


def test_pixelate_matches_definition():
    img = image(12, 16, 3)
    cells = 4
    h, w, _ = img.shape
    mask = np.ones(h * w, dtype=np.uint8)
    out = px.pixelate(img, mask, cells)

    def sample(u, n):
        s = min(max((u + 0.5) * n / cells - 0.5, 0), n - 1)
        i0 = math.floor(s)
        return i0, min(i0 + 1, n - 1), s - i0
    for y in range(h):
        for x in range(w):
            v, u = (y * cells) // h, (x * cells) // w
            y0, y1, fy = sample(v, h)
            x0, x1, fx = sample(u, w)
            for c in range(3):
                val = ((1 - fy) * ((1 - fx) * img[y0, x0, c] + fx * img[y0, x1, c])
                       + fy * ((1 - fx) * img[y1, x0, c] + fx * img[y1, x1, c]))
                assert abs(int(out[y, x, c]) - math.floor(val + 0.5)) <= 1


def test_mask_keeps_people_and_vehicles():
    prio = {0: 5, 1: 8, 2: 8, 3: 4, 11: 0, 12: 7, 14: 9}
    lut = px.hidden_lookup(prio, 7)
    m = px.class_mask(bytes([0, 1, 2, 3, 11, 12, 14, 200]), lut)
    assert list(m) == [1, 0, 0, 1, 1, 0, 0, 1]
    img = image(2, 4, 4)
    out = px.blackout(img, m)
    kept = m.reshape(2, 4) == 0
    assert np.array_equal(out[kept], img[kept]) and not out[~kept].any()


def test_user_technique_changes_hidden_pixels_or_withholds_the_frame(spark):
    from fleetveil.operators.frames import anonymise_frames, register_image_technique

    def invert(pixels, hidden, params):
        if pixels[0, 0, 0] == int(params["refused"]):
            raise ValueError("refused")
        pixels[hidden] = 255 - pixels[hidden]
        return pixels

    register_image_technique("test.invert", invert)
    good, bad = image(2, 2), image(2, 2)
    good[0, 0, 0], bad[0, 0, 0] = 8, 7
    frames = spark.createDataFrame(
        [(i, 1, None, 5, bytearray(px.encode_png(x)), bytearray([0, 1, 0, 1]))
         for i, x in enumerate([good, bad])],
        "frame_id long, vehicle_id long, frame_ts timestamp, image_policy int, content binary, "
        "class_map binary")
    scenes = spark.createDataFrame([(0, 9), (1, 0)], "class_id int, priority int")
    rows = anonymise_frames(frames, scenes, {5: ("test.invert", {"refused": "7"})}) \
        .orderBy("frame_id").collect()
    want = good.copy()
    want[:, 1] = 255 - want[:, 1]
    assert np.array_equal(px.decode_png(rows[0].content), want) and rows[0].reason is None
    assert rows[1].content is None and rows[1].reason == "technique_failed"


def street(height=512, width=1024):
    """A made-up frame: flat areas with hard edges, a slope and some grain."""
    y, x = np.mgrid[:height, :width]
    img = np.stack([x * 255 // width, y * 255 // height, (x // 90 + y // 70) % 2 * 200], 2)
    img[height // 2:] += np.random.default_rng(1).integers(0, 20, (height - height // 2, width, 3))
    return img.clip(0, 255).astype(np.uint8)


def read_jpeg(spark, folder, jpeg: bytes) -> np.ndarray:
    """Decoded by the session, which did not write it."""
    with open(f"{folder}/frame.jpg", "wb") as file:
        file.write(jpeg)
    row = spark.read.format("image").load(f"{folder}/frame.jpg").select("image.*").first()
    return np.frombuffer(row.data, np.uint8).reshape(row.height, row.width, -1)


def test_release_of_full_size_frames(spark, scratch):
    from fleetveil.operators.frames import anonymise_frames

    img = street()
    classes = np.where(np.mgrid[:512, :1024][0] < 300, 3, 12).astype(np.uint8)  # scenery above
    far = dt.datetime(5000, 1, 1)  # a clock far off
    frames = spark.createDataFrame(
        [(i, 1, far, p, bytearray(px.encode_png(img)), bytearray(c) if c else None)
         for i, (p, c) in enumerate([(0, None), (1, classes.tobytes()), (2, classes.tobytes()), (1, None),
                                     (9, classes.tobytes()), (None, classes.tobytes())])],
        "frame_id long, vehicle_id long, frame_ts timestamp, image_policy int, content binary, "
        "class_map binary")
    scenes = spark.createDataFrame([(3, 2), (12, 9)], "class_id int, priority int")
    techniques = {0: None, 1: ("pixelate", {}), 2: ("blur", {})}
    mask = (classes == 3).astype(np.uint8).reshape(-1)
    want = [img, px.pixelate(img, mask), px.blur(img, mask)]
    for image_format in ("png", "jpeg"):
        rows = anonymise_frames(frames, scenes, techniques, image_format=image_format).selectExpr(
            "frame_id", "content", "reason", "year(frame_ts) year").orderBy("frame_id").collect()
        assert [r.reason for r in rows] == [None] * 3 + ["no_class_map"] + ["unknown_technique"] * 2
        assert {r.year for r in rows} == {5000} and not any(r.content for r in rows[3:])
        for row, exact in zip(rows, want):
            if image_format == "png":
                assert np.array_equal(px.decode_png(row.content), exact)
            else:
                assert np.abs(read_jpeg(spark, scratch, row.content).astype(int) - exact).mean() <= 1.5


def test_large_images_are_stored_in_small_groups(spark):
    import os

    import pyarrow.parquet as pq

    from fleetveil.session import materialize_images

    def noise(batches):
        for batch in batches:
            yield batch.assign(content=[os.urandom(50_000) for _ in batch.id])

    stored = materialize_images(spark.range(0, 800, 1, 1).mapInPandas(noise, "id long, content binary"))
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in stored.inputFiles()]
    assert sum(f.num_rows for f in files) == 800
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 200
