"""Photo files: headers, pixels through Spark's image reader, copies between splits, and species names."""

import os
import struct
import zlib

import numpy as np
import pytest

from sporeline.functions import pixels
from sporeline.functions.jpeg import encode_jpeg
from sporeline.operators import images, photos

SCHEMA = "photo_id long, split string, species string, body binary"


def picture(seed, height=40, width=30):
    """An invented smooth picture, so that JPEG keeps it nearly as it is."""
    spots = np.random.default_rng(seed).integers(0, 256, (4, 4, 3)).astype(np.uint8)
    return np.clip(np.rint(pixels.resize(spots, height, width)), 0, 255).astype(np.uint8)


def test_headers_of_whole_cut_and_wrong_files(spark):
    whole = encode_jpeg(picture(1))
    preview = encode_jpeg(picture(2, 8, 8))
    # A made-up metadata segment that holds a smaller JPEG.
    with_preview = whole[:2] + b"\xff\xe1" + struct.pack(">H", len(preview) + 2) + preview + whole[2:]
    png = pixels.encode_png(picture(3, 5, 7))
    bodies = [whole, with_preview, with_preview[:len(preview) + 200], whole[:-2], png, png[:-5], b"", None, b"<html>no photo</html>"]
    rows = spark.createDataFrame([(i, "train", "s", b) for i, b in enumerate(bodies)], SCHEMA)
    found = {r["photo_id"]: tuple(r)[1:] for r in photos.audit_photo_files(rows).collect()}
    broken = ("broken", None, None, None)
    assert [found[i] for i in range(9)] == [("ok", "jpeg", 40, 30)] * 2 + [broken] * 2 + [("ok", "png", 5, 7)] + [broken] * 4


def test_fetched_jpegs_have_pixels_and_wrong_headers_are_errors(spark):
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    # A deliberately wrong interlaced PNG: its header claims 200,000 x 200,000 pixels.
    huge = (pixels.PNG_MAGIC + chunk(b"IHDR", struct.pack(">IIBBBBB", 200_000, 200_000, 8, 2, 0, 0, 1))
            + chunk(b"IDAT", zlib.compress(b"\0" * 100)) + chunk(b"IEND", b""))
    jpeg = encode_jpeg(picture(5))
    rows = [("a", 200, jpeg), ("b", 200, jpeg), ("c", 200, huge), ("d", 404, jpeg), ("e", 200, pixels.encode_png(picture(5))), ("f", None, None)]
    table = spark.createDataFrame([(u, 1, s, b, None, None) for u, s, b in rows],
                                  "url string, attempt int, status_code int, body binary, fetched_at timestamp, error string")
    found = {r["url"]: r for r in images.decode_fetched_images(table).collect()}
    want = {"a": "ok", "b": "ok", "c": "decode_error", "d": "download_error", "e": "ok", "f": "download_error"}
    assert {u: r["status"] for u, r in found.items()} == want and found["a"]["height"] == 40
    assert {r["status"]: r["n_urls"] for r in images.fetch_status_counts(table).collect()} == {"ok": 3, "decode_error": 1, "download_error": 2}


def test_each_image_is_decoded_once(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/fetch_responses.parquet")
    plan = images.resize_images(images.ok_images(table))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def cells_of(table):
    return {r["photo_id"]: np.array(r["cells"]) for r in photos.photo_cells(table).collect()}


def check_overlap(table):
    cells, split = cells_of(table), {r["photo_id"]: r["split"] for r in table.select("photo_id", "split").collect()}
    train = [i for i in cells if split[i] == "train"]
    known = np.array([cells[i] for i in train])
    found = {r["photo_id"]: r for r in photos.find_photo_overlap(table).collect()}
    for i in (i for i in cells if split[i] == "val"):
        nearest = np.abs(known - cells[i]).mean(axis=1).min()
        assert nearest > 2 or i in found
        assert nearest <= 4 or i not in found
        if i in found:
            assert split[found[i]["train_id"]] == "train" and np.abs(cells[i] - cells[found[i]["train_id"]]).mean() <= 4
    return found


def test_overlap_matches_brute_force(spark, sf_dir):
    check_overlap(spark.read.parquet(f"{sf_dir}/photos.parquet"))


def test_overlap_with_thousands_of_copies_of_one_picture(spark):
    shared = [encode_jpeg(picture(0, *size), quality) for size in ((40, 30), (48, 36)) for quality in (70, 90)]
    rows = [(i, "val" if i % 4 == 0 else "train", "s", shared[i // 4 % 4]) for i in range(4000)]
    rows += [(i, "val" if i % 3 == 0 else "train", "s", pixels.encode_png(picture(i % 50))) for i in range(5000, 5200)]
    found = check_overlap(spark.createDataFrame(rows, SCHEMA))
    assert sum(i < 4000 for i in found) == 1000 and all(found[i]["same_file"] for i in found)


def test_patterns_never_differ_by_more_than_the_distance():
    a, b = np.random.default_rng(3).uniform(0, 255, (2, 500, 64))
    assert (np.abs((a - b) @ photos._patterns().T).max(axis=1) <= np.abs(a - b).mean(axis=1) + 1e-9).all()


def test_a_light_and_a_dark_subject_do_not_meet():
    """Two invented pictures of the same mean brightness: they must not be compared cell by cell."""
    light = np.full((8, 8), 100.0)
    light[2:6, 2:6] = 160
    dark = 2 * light.mean() - light
    assert np.abs((light - dark).ravel() @ photos._patterns()[:4].T).max() > 4 * photos.APART


@pytest.mark.parametrize("side", [8, 13, 24, 3])
def test_cell_means_keep_the_mean(side):
    plane = np.random.default_rng(side).uniform(0, 255, (side, side + 5))
    assert pixels.cell_means(plane).mean() == pytest.approx(plane.mean())
