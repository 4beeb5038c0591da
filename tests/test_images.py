import os
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sporeline.functions import pixels as P
from sporeline.operators import images as I
from sporeline.sources.tables import read_table
from tests.conftest import rows_of


def _png(samples, ctype, filters=(0,), depth=8, palette=None):
    """Encode an (h, w, c) sample array as PNG using the given scanline filters (round robin)."""
    h, w, c = samples.shape
    bpp = max(1, c * depth // 8)
    lines = samples.reshape(h, w * c).astype(np.int64)
    raw, prior = b"", np.zeros(w * c, dtype=np.int64)
    for y in range(h):
        ft = filters[y % len(filters)]
        cur = lines[y]
        left = np.concatenate([np.zeros(bpp, dtype=np.int64), cur[:-bpp]])
        upleft = np.concatenate([np.zeros(bpp, dtype=np.int64), prior[:-bpp]])
        if ft == 0:
            f = cur
        elif ft == 1:
            f = cur - left
        elif ft == 2:
            f = cur - prior
        elif ft == 3:
            f = cur - ((left + prior) >> 1)
        else:
            p = left + prior - upleft
            pa, pb, pc = np.abs(p - left), np.abs(p - prior), np.abs(p - upleft)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prior, upleft))
            f = cur - pred
        raw += bytes([ft]) + (f & 0xFF).astype(np.uint8).tobytes()
        prior = cur

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    body = P.PNG_MAGIC + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, depth, ctype, 0, 0, 0))
    if palette is not None:
        body += chunk(b"PLTE", palette.astype(np.uint8).tobytes())
    return body + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


@pytest.mark.parametrize("ft", [0, 1, 2, 3, 4])
def test_png_filters_and_modes(ft):
    rng = np.random.default_rng(ft)
    rgb = rng.integers(0, 256, (5, 7, 3))
    assert (P.decode_png(_png(rgb, 2, (ft, 4, 3))) == rgb).all()
    rgba = rng.integers(0, 256, (4, 6, 4))
    assert (P.decode_png(_png(rgba, 6, (ft,))) == rgba[..., :3]).all()
    grey = rng.integers(0, 256, (3, 5, 1))
    assert (P.decode_png(_png(grey, 0, (ft,))) == np.repeat(grey, 3, axis=2)).all()
    ga = rng.integers(0, 256, (3, 5, 2))
    assert (P.decode_png(_png(ga, 4, (ft,))) == np.repeat(ga[..., :1], 3, axis=2)).all()
    pal = rng.integers(0, 256, (4, 3))
    idx = rng.integers(0, 4, (3, 5, 1))
    assert (P.decode_png(_png(idx, 3, (ft,), palette=pal)) == pal[idx[..., 0]]).all()


def test_pixel_cases():
    px = np.array([[[10, 20, 30]]])
    assert P.decode_png(_png(np.array([[[10, 20, 30, 40]]]), 6)).tolist() == [[[10, 20, 30]]]
    assert P.decode_png(_png(px, 2)).tolist() == [[[10, 20, 30]]]
    assert P.decode_png(_png(np.array([[[77]]]), 0)).tolist() == [[[77, 77, 77]]]
    good = _png(px, 2)
    assert P.is_complete_image(good)
    assert not P.is_complete_image(good[:-12]) and not P.is_complete_image(b"") and not P.is_complete_image(b"<html>")
    a = np.array([[1, 2, 3], [4, 5, 6]])
    assert P.flip(a, True, False).tolist() == [[3, 2, 1], [6, 5, 4]]
    assert P.rot90(a, 1).tolist() == [[3, 6], [2, 5], [1, 4]]
    assert P.rot90(a, 4).tolist() == a.tolist()
    assert abs(P.normalize_chw(np.array([[[255, 0, 0]]], dtype=np.uint8))[0, 0, 0] - 2.248908) < 1e-6
    sym = P.scale_hwc(np.array([[[0, 255, 0]]]), 1 / 127.5, -1.0)
    assert sym.ravel().tolist()[:2] == [-1.0, 1.0]


def _bilinear_expected(img, s):
    h, w, _ = img.shape
    out = np.zeros((s, s, 3))
    for i in range(s):
        for j in range(s):
            y = min(max((i + 0.5) * h / s - 0.5, 0), h - 1)
            x = min(max((j + 0.5) * w / s - 0.5, 0), w - 1)
            y0, x0 = int(np.floor(y)), int(np.floor(x))
            y1, x1 = min(y0 + 1, h - 1), min(x0 + 1, w - 1)
            dy, dx = y - y0, x - x0
            out[i, j] = ((1 - dy) * (1 - dx) * img[y0, x0] + (1 - dy) * dx * img[y0, x1]
                         + dy * (1 - dx) * img[y1, x0] + dy * dx * img[y1, x1])
    return np.rint(out)


def test_resize_matches_bilinear_when_growing():
    img = np.random.default_rng(1).integers(0, 256, (6, 9, 3)).astype(np.uint8)
    got = P.resize_bytes(img, 20).astype(int)
    assert np.abs(got - _bilinear_expected(img.astype(float), 20)).max() <= 1
    uniform = np.full((5, 8, 3), 123, dtype=np.uint8)
    assert (P.resize_bytes(uniform, 3) == 123).all() and (P.resize_bytes(uniform, 30) == 123).all()


@pytest.fixture(scope="module")
def fetched(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "fetch_responses")


def test_status_counts_against_python(fetched):
    final = {}
    for r in fetched.collect():
        if r.url not in final or r.attempt > final[r.url].attempt:
            final[r.url] = r
    want = {}
    for r in final.values():
        if r.status_code != 200:
            s = "download_error"
        else:
            s = "ok" if P.try_decode(None if r.body is None else bytes(r.body)) is not None else "decode_error"
        want[s] = want.get(s, 0) + 1
    assert dict(rows_of(I.fetch_status_counts(fetched))) == want


def test_decode_and_kernels_on_table(fetched):
    dec = I.decode_fetched_images(fetched).cache()
    ok = dec.where("status = 'ok'")
    assert ok.where(F.col("pixels").isNull()).count() == 0
    assert dec.where("status != 'ok' AND pixels IS NOT NULL").count() == 0
    for r in ok.limit(20).collect():
        assert len(r.pixels) == r.height * r.width * 3
    imgs = ok.select("url", "height", "width", "pixels")
    resized = I.resize_images(imgs, 16)
    assert resized.where("height != 16 OR width != 16 OR length(pixels) != 768").count() == 0
    flipped = I.random_flip(imgs, seed=5)
    back = I.random_flip(flipped.drop("h_flip", "v_flip"), seed=5)
    assert rows_of(back.select("url", "pixels")) == rows_of(imgs.select("url", "pixels"))
    share = flipped.agg(F.avg(F.col("h_flip").cast("double")), F.avg(F.col("v_flip").cast("double"))).first()
    assert 0.35 < share[0] < 0.65 and 0.35 < share[1] < 0.65
    rot = I.random_rot90(imgs, seed=5).cache()
    for r, src in zip(sorted(rot.collect(), key=lambda r: r.url)[:30], sorted(imgs.collect(), key=lambda r: r.url)):
        a = P.from_bytes(src.height, src.width, src.pixels)
        assert (P.from_bytes(r.height, r.width, r.pixels) == np.rot90(a, r.k)).all()
    norm = I.normalize_channels(imgs)
    den = I.denormalize(norm)
    for r, src in zip(sorted(den.collect(), key=lambda r: r.url)[:30], sorted(imgs.collect(), key=lambda r: r.url)):
        assert np.abs(np.asarray(r.values) - np.frombuffer(src.pixels, dtype=np.uint8) / 255.0).max() < 1e-5
    scaled = I.scale_pixels(imgs)
    assert scaled.count() == 2 * imgs.count()


def test_large_results_leave_the_worker_in_small_frames(spark):
    imgs = spark.createDataFrame([(f"u{i}", 2, 2, bytes(range(12))) for i in range(40)] + [("none", None, None, None)],
                                 "url string, height int, width int, pixels binary").coalesce(1)
    sizes = []

    class Images:
        """Stands in for a table, and runs the kernel here to see its frames."""
        columns, schema = imgs.columns, imgs.schema

        def mapInPandas(self, run, _):
            sizes.extend(sum(map(len, f["pixels"].dropna())) for f in run(iter([imgs.toPandas()])))

    I.resize_images(Images(), 1000)
    assert sum(sizes) == 40 * 3_000_000 and max(sizes) < 20_000_000
    got = {r.url: r for r in I.normalize_channels(imgs).collect()}
    assert len(got) == 41 and got["none"]["values"] is None and len(got["u3"]["values"]) == 12


def test_workers_hold_few_values_at_once(spark):
    imgs = spark.createDataFrame([(f"u{i}", 100, 100, bytes(30_000)) for i in range(40)],
                                 "url string, height int, width int, pixels binary").coalesce(1)
    sizes = []

    class Images:
        """Stands in for a table of black images, and runs the kernel here to see its frames."""
        columns, schema = imgs.columns, imgs.schema

        def mapInPandas(self, run, _):
            sizes.extend(sum(v.nbytes for v in f["values"]) for f in run(iter([imgs.toPandas()])))
            return imgs.withColumn("values", F.lit(None))

    I.normalize_channels(Images())
    assert sum(sizes) == 40 * 120_000 and max(sizes) < 3_000_000


def test_input_paths(fetched):
    imgs = I.ok_images(fetched).limit(12)
    src = {r.url: r for r in imgs.collect()}
    prepared = I.prepare_model_inputs(imgs, side=32, train=F.lit(False))
    for r in prepared.collect():
        t = np.frombuffer(r.tensor, dtype="<f4").reshape(r.d0, r.d1, r.d2)
        s = src[r.url]
        want = P.normalize_chw(P.resize_bytes(P.from_bytes(s.height, s.width, s.pixels), 32))
        assert np.abs(t - want).max() < 1e-5
    aug = I.augment_train_images(imgs, side=32, train=F.lit(False))
    for r in aug.collect():
        t = np.frombuffer(r.tensor, dtype="<f4").reshape(r.d0, r.d1, r.d2)
        assert t.shape == (32, 32, 3) and t.min() >= -1 - 1e-6 and t.max() <= 1 + 1e-6 and r.k == 4


def test_fetch_retry_report_against_python(fetched):
    got = {r.url: r for r in I.fetch_retry_report(fetched).collect()}
    by_url = {}
    for r in fetched.collect():
        by_url.setdefault(r.url, []).append(r)
    assert set(got) == set(by_url)
    for url, rs in by_url.items():
        final = max(rs, key=lambda r: (r.attempt, r.fetched_at))
        first = min(r.fetched_at for r in rs)
        g = got[url]
        assert g.n_attempts == len({r.attempt for r in rs}) and g.final_attempt == final.attempt
        assert abs(g.seconds_to_final - (final.fetched_at - first).total_seconds()) < 1e-6
