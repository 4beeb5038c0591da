import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sporeline.functions import pixels as P
from sporeline.functions.jpeg import encode_jpeg
from sporeline.operators import images, ingest, store
from sporeline.plans import store_job
from sporeline.plans.ingest_job import run_ingest
from sporeline.sources.tables import read_table
from tests.conftest import rows_of


def _png(rgb):
    return P.encode_png(np.asarray(rgb, dtype=np.uint8))


@pytest.fixture(scope="module")
def made_up(spark):
    # made-up plan rows and responses: a good image, a 404, an HTML body on a 200, a retry
    img = np.arange(6 * 4 * 3).reshape(6, 4, 3) * 3
    plan = spark.createDataFrame([
        ("a", "Amanita muscaria", "u1", "/data/imagesets/fungi_2024/train/Amanita muscaria/a.jpg"),
        ("b", "Amanita muscaria", "u2", "/data/imagesets/fungi_2024/train/Amanita muscaria/b.jpg"),
        ("c", "x/y", "u3", "/data/imagesets/fungi_2024/train/x/y/c.jpg"),
        ("d", "Boletus", "u4", "/data/imagesets/fungi_2024/train/Boletus/d.jpg"),
        ("e", "Boletus", "u5", "/data/imagesets/fungi_2024/train/Boletus/e.jpg"),
    ], "uniqueID string, species string, identifier string, path string")
    responses = spark.createDataFrame([
        ("u1", 1, 200, "image/png", _png(img), None),
        ("u2", 1, 404, "text/html", b"<html>missing</html>", None),
        ("u3", 1, 200, "image/jpeg", b"<!DOCTYPE html><html></html>", None),
        ("u4", 1, None, None, None, "timeout"),
        ("u4", 2, 200, "image/png", _png(img[:3]), None),
    ], "url string, attempt int, status_code int, content_type string, body binary, error string")
    return plan, responses.withColumn("fetched_at", F.current_timestamp()), img


def test_ingest_statuses(spark, made_up):
    plan, responses, img = made_up
    rows = {r.uniqueID: r for r in ingest.ingest_fetched_images(plan, responses, size=8).collect()}
    assert {k: r.status for k, r in rows.items()} == {
        "a": "ok", "b": "download_error", "c": "decode_error", "d": "ok", "e": "download_error"}
    assert rows["a"].height == 8 and len(rows["a"].image) == 8 * 8 * 3 and rows["a"].split == "train"
    assert rows["b"].image is None and rows["b"].height is None
    want = P.resize_bytes(img.astype(np.uint8), 8)
    assert np.frombuffer(rows["a"].image, dtype=np.uint8).reshape(8, 8, 3).tolist() == want.tolist()


def test_image_set_write_is_idempotent(spark, made_up, tmp_path):
    from sporeline.session import checkpoint_root
    checkpoint_root(spark)
    plan, responses, _ = made_up
    rows = ingest.ingest_fetched_images(plan, responses, size=8)
    path = str(tmp_path / "set")
    ingest.write_image_set(spark, rows, path)
    again = ingest.write_image_set(spark, rows, path)
    assert sorted(r.uniqueID for r in again.collect()) == ["a", "d"]
    assert dict(((r.split, r.species), r.n_images) for r in ingest.class_counts(again).collect()) == {
        ("train", "Amanita muscaria"): 1, ("train", "Boletus"): 1}


def test_export_folders(spark, made_up, tmp_path):
    plan, responses, _ = made_up
    rows = ingest.ingest_fetched_images(plan, responses, size=16)
    root = str(tmp_path / "export")
    out = {r.uniqueID: r for r in ingest.export_image_folders(rows, root).collect()}
    assert out["a"].written and out["a"].path == f"{root}/train/Amanita muscaria/a.jpg"
    assert os.path.exists(out["a"].path)
    again = {r.uniqueID: r for r in ingest.export_image_folders(rows, root).collect()}
    assert again["a"].written
    decoded = spark.read.format("image").load(out["a"].path).select("image.*").first()
    assert (decoded.height, decoded.width, decoded.nChannels) == (16, 16, 3)
    src = np.frombuffer([r for r in rows.collect() if r.uniqueID == "a"][0].image, dtype=np.uint8).reshape(16, 16, 3)
    back = np.frombuffer(decoded.data, dtype=np.uint8).reshape(16, 16, 3)[..., ::-1]
    assert np.abs(back.astype(int) - src).mean() < 4


def test_export_skips_unsafe_class(spark, tmp_path):
    rows = spark.createDataFrame([("z", "..", "train", "ok", 1, 1, bytes([1, 2, 3]))],
                                 "uniqueID string, species string, split string, status string, height int, "
                                 "width int, image binary")
    out = ingest.export_image_folders(rows, str(tmp_path)).collect()
    assert out[0].path is None and out[0].written is False


def test_jpeg_round_trip_through_spark(spark, tmp_path):
    rng = np.random.default_rng(0)
    yy, xx = np.mgrid[0:21, 0:30]
    img = np.stack([xx * 8 % 256, yy * 12 % 256, (xx + yy) * 4 % 256], axis=2).astype(np.uint8)
    img[5:9, 5:9] = rng.integers(0, 256, (4, 4, 3))
    path = tmp_path / "g.jpg"
    path.write_bytes(encode_jpeg(img, 95))
    r = spark.read.format("image").load(str(path)).select("image.*").first()
    back = np.frombuffer(r.data, dtype=np.uint8).reshape(r.height, r.width, 3)[..., ::-1]
    assert back.shape == img.shape and np.abs(back.astype(int) - img).mean() < 3


def test_run_ingest_with_fake_transport(spark, made_up, tmp_path):
    plan, responses, img = made_up
    bodies = {r.url: (r.status_code, r.content_type, r.body, r.error) for r in responses.where("attempt = 1").collect()}

    def fake(url):
        # made-up transport: serves the first-attempt responses above
        return bodies.get(url, (None, None, None, "connection reset"))

    out = run_ingest(spark, plan, str(tmp_path / "run"), transport=fake, size=8, partitions=2)
    statuses = dict((r.uniqueID, r.status) for r in out["rows"].collect())
    assert statuses["a"] == "ok" and statuses["d"] == "download_error" and statuses["e"] == "download_error"


def test_table_ingest_matches_fetch_status(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    from sporeline.plans import ingest_job
    rows = ingest_job._ingested(spark, d, size=32)
    fr = read_table(spark, d, "fetch_responses")
    final = {r.url: r.status for r in images.classify_fetches(fr).collect()}
    plan = {r.uniqueID: r.identifier for r in ingest_job._plan(spark, d).collect()}
    got = rows.collect()
    assert len(got) == len(plan)
    for r in got:
        assert r.status == final.get(plan[r.uniqueID], "download_error")
        assert (r.image is not None) == (r.status == "ok")


def test_exports_need_a_mounted_folder():
    assert ingest.mounted_folder("file:///tmp/x") == "/tmp/x"
    assert ingest.mounted_folder("/mnt/share/x") == "/mnt/share/x"
    with pytest.raises(ValueError):
        ingest.mounted_folder("hdfs://namenode/x")


def test_move_holdout_and_copy_exemplars(spark, tmp_path):
    root = tmp_path / "store"
    files = []
    for name in ["a", "b", "c"]:
        path = root / "fungi_2024" / "train" / "Amanita muscaria" / f"{name}.jpg"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(name.encode())
        files.append((str(path), name, "Amanita muscaria", "test" if name == "b" else "train"))
    moves = spark.createDataFrame(files, "path string, uniqueID string, species string, split string")
    moved = dict((r.path, r.moved) for r in ingest.move_holdout_files(moves, str(root), "fungi_2024").collect())
    assert sum(moved.values()) == 1
    assert (root / "fungi_2024" / "test" / "Amanita muscaria" / "b.jpg").read_bytes() == b"b"
    ex = spark.createDataFrame([("Amanita muscaria", files[0][0], "Amanita muscaria.jpg")],
                               "species string, source_path string, exemplar_name string")
    copied = ingest.copy_exemplars(ex, str(tmp_path / "exemplars")).collect()
    assert copied[0].copied and (tmp_path / "exemplars" / "Amanita muscaria.jpg").read_bytes() == b"a"


def test_image_whose_species_changed_is_stored_once(spark, tmp_path):
    from sporeline.operators.ingest import write_image_set
    schema = "uniqueID string, split string, species string, status string, height int, width int, image binary"
    path = str(tmp_path / "images")
    # made-up images of one pixel; species "b/c" is a name that holds a path separator
    first = [("1", "train", "a", "ok", 1, 1, b"abc"), ("2", "train", "b/c", "ok", 1, 1, b"abc")]
    write_image_set(spark, spark.createDataFrame(first, schema), path)
    moved = [("1", "train", "b/c", "ok", 1, 1, b"xyz")]
    for _ in range(2):
        stored = write_image_set(spark, spark.createDataFrame(moved, schema), path)
        assert sorted((r.uniqueID, r.species, bytes(r.image)) for r in stored.collect()) == [
            ("1", "b/c", b"xyz"), ("2", "b/c", b"abc")]


def test_split_of_a_species_with_a_separator(spark):
    from sporeline.operators.ingest import ingest_fetched_images
    plan = spark.createDataFrame([("7", "x/y", "u", "store/set/train/x/y/7.jpg")],
                                 "uniqueID string, species string, identifier string, path string")
    fetched = spark.createDataFrame([], "url string, attempt int, status_code int, body binary, fetched_at timestamp")
    row = ingest_fetched_images(plan, fetched).first()
    assert (row["split"], row["status"]) == ("train", "download_error")


def test_merged_images_are_copied_and_counted(spark, tmp_path):
    (tmp_path / "a.jpg").write_bytes(b"first")
    (tmp_path / "b.jpg").write_bytes(b"second")
    rows = [("u1", "Boletus edulis", "test", str(tmp_path / "a.jpg")), ("u2", "Boletus edulis", "train", str(tmp_path / "b.jpg")),
            ("u3", "Boletus edulis", "train", str(tmp_path / "missing.jpg")), ("u4", "a/b", "train", str(tmp_path / "a.jpg"))]
    merged = spark.createDataFrame(rows, "uniqueID string, species string, split string, source_path string")
    for _ in range(2):
        counts = store_job.run_merge(merged, str(tmp_path / "sets"))
        assert rows_of(counts) == [("test", "Boletus edulis", 1), ("train", "Boletus edulis", 1)]
    assert (tmp_path / "sets" / "merged" / "test" / "Boletus edulis" / "u1.jpg").read_bytes() == b"first"
    assert len(list((tmp_path / "sets").rglob("*.jpg*"))) == 2


def test_pixels_are_made_after_the_plan_meets_the_files(spark, sf_dir):
    plan = spark.createDataFrame([("a", "Some species", "u", "/store/set/train/Some species/a.jpg")],
                                 "uniqueID string, species string, identifier string, path string")
    rows = ingest.ingest_fetched_images(plan, spark.read.parquet(f"{sf_dir}/fetch_responses.parquet"))
    steps = rows._jdf.queryExecution().optimizedPlan().toString()
    assert steps.index("MapInArrow") < steps.index("Join")
