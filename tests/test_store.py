import os

import pytest
from pyspark.sql import functions as F

from sporeline.operators import curate, images, sampling, store
from sporeline.sources.tables import read_table
from tests.conftest import assert_same, duck_views, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ctx(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    files = read_table(spark, folder, "stored_files")
    manifest = curate.curate_manifest(read_table(spark, folder, "occurrence"),
                                      read_table(spark, folder, "multimedia")).cache()
    return {"files": files, "index": store.index_stored_images(files).cache(), "manifest": manifest,
            "features": read_table(spark, folder, "image_features"), "media": read_table(spark, folder, "multimedia"), "con": duck_views(folder)}


def test_index_report_exemplars(ctx):
    assert_same(ctx["index"], ctx["con"], store.INDEX_STORED_IMAGES_SQL)
    assert_same(store.report_image_set(ctx["files"]), ctx["con"], store.REPORT_IMAGE_SET_SQL)
    assert_same(store.export_class_exemplars(ctx["index"]), ctx["con"], store.CLASS_EXEMPLARS_SQL)


def test_quota_report_and_leaks(ctx):
    assert_same(store.quota_fill_report(ctx["manifest"], ctx["index"]), ctx["con"], store.QUOTA_FILL_REPORT_SQL)
    assert_same(store.holdout_leak_check(ctx["index"], ctx["manifest"]), ctx["con"], store.HOLDOUT_LEAK_SQL)


def test_plan_counts_paths_and_rerun(ctx, spark):
    plan = store.plan_image_downloads(ctx["manifest"], ctx["index"]).cache()
    report = dict((r.species, r.n_planned) for r in store.quota_fill_report(ctx["manifest"], ctx["index"]).collect())
    got = dict(rows_of(plan.groupBy("species").count()))
    assert got == {s: n for s, n in report.items() if n > 0}
    assert plan.select("uniqueID").distinct().count() == plan.count()
    bad = plan.where(F.col("path") != F.concat(F.lit("/data/imagesets/fungi_2024/train/"), "species",
                                                F.lit("/"), "uniqueID", F.lit(".jpg")))
    assert bad.count() == 0
    # same seed, same plan
    again = store.plan_image_downloads(ctx["manifest"], ctx["index"])
    assert rows_of(again) == rows_of(plan)
    # store every planned file, then plan again: nothing left
    stored = ctx["files"].unionByName(plan.select("path", F.lit(1).cast("long").alias("length"),
                                                  F.current_timestamp().alias("modificationTime")))
    assert store.plan_image_downloads(ctx["manifest"], store.index_stored_images(stored)).count() == 0
    # no class over the cap
    after = store.index_stored_images(stored).where(F.col("dataset") == "fungi_2024").groupBy("species").count()
    over = {s for s, n in rows_of(after) if n > 200}
    before = {s for s, n in rows_of(ctx["index"].where(F.col("dataset") == "fungi_2024").groupBy("species").count())
              if n > 200}
    assert over <= before


def test_quota_small_case(spark):
    # cap 3; 'a' stored, 'b' stored in an excluded dataset; candidates a b c d e
    manifest = spark.createDataFrame([("train", "s", u, "http://x/" + u) for u in "abcde"],
                                     "split string, species string, uniqueID string, identifier string")
    files = spark.createDataFrame([("/data/imagesets/fungi_2024/train/s/a.jpg", 5),
                                   ("/data/imagesets/fungi_2023/test/s/b.jpg", 5)], "path string, length long")
    plan = store.plan_image_downloads(manifest, store.index_stored_images(files), cap=3)
    ids = sorted(r.uniqueID for r in plan.collect())
    assert len(ids) == 2 and set(ids) <= {"c", "d", "e"}


def test_holdout_counts(spark):
    # classes of 200, 190, 180 and 50 train images
    sizes = {"p": 200, "q": 190, "r": 180, "s": 50}
    files = spark.createDataFrame([(f"/data/imagesets/fungi_2024/train/{s}/{s}{i:04d}.jpg", 1)
                                   for s, n in sizes.items() for i in range(n)], "path string, length long")
    moved = store.holdout_image_set(store.index_stored_images(files))
    counts = dict(rows_of(moved.where(F.col("split") == "test").groupBy("species").count()))
    assert counts == {"p": 20, "q": 10}
    assert moved.count() == sum(sizes.values())
    assert store.python_holdout_count(100, 0.57, 100) == 44


def test_exact_picks_of_a_class_spread_over_tasks(spark):
    # a large class split over several ranges still moves exactly n_test rows
    from sporeline.operators.picking import pick_exactly
    df = spark.range(5000).select(F.col("id").cast("string").alias("id"), F.lit("g").alias("g"))
    picked = pick_exactly(df, ["g"], F.lit(1234), 7, "t", ["id"])
    assert picked.where("picked").count() == 1234
    assert picked.count() == 5000


def test_sample_and_minibatches(ctx, spark):
    s1 = sampling.sample_images(ctx["features"], n=16, seed=3)
    s2 = sampling.sample_images(ctx["features"], n=16, seed=3)
    n_train = ctx["features"].where(F.col("split") == "train").count()
    assert s1.count() == min(16, n_train) and rows_of(s1) == rows_of(s2)
    mb = sampling.assign_minibatches(ctx["features"], epochs=3, size=100).cache()
    assert mb.count() == 3 * ctx["features"].count()
    b = -(-n_train // 100)
    assert mb.where((F.col("split") == "train") & ((F.col("batch") < 0) | (F.col("batch") >= b))).count() == 0
    val = [r for r in mb.where((F.col("split") != "train") & (F.col("epoch") == 2)).collect()]
    order = sorted(val, key=lambda r: r.uniqueID)
    assert [r.batch for r in order] == [i // 100 for i in range(len(order))]
    if n_train > 300:
        e1 = dict((r.uniqueID, r.batch) for r in mb.where("split = 'train' AND epoch = 1").collect())
        e2 = dict((r.uniqueID, r.batch) for r in mb.where("split = 'train' AND epoch = 2").collect())
        assert sum(e1[k] == e2[k] for k in e1) < len(e1) * 0.5


def test_samples_take_the_same_rows_on_both_sides_of_the_limit(ctx, monkeypatch):
    one_task = rows_of(sampling.sample_images(ctx["features"], n=50))
    monkeypatch.setattr(sampling, "TOP_N_SAMPLE_LIMIT", 10)
    assert rows_of(sampling.sample_images(ctx["features"], n=50)) == one_task


def test_plan_limits_each_class_before_the_exchange(ctx, spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = store.plan_image_downloads(ctx["manifest"], ctx["index"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The tree lists parents first: what runs before an exchange comes after it.
    limit = plan.find("WindowGroupLimit")
    assert "200, Final" in plan[limit:] and "200, Partial" in plan[limit:]


def test_fetch_schedule_leaves_no_gap(ctx):
    plan = store.plan_image_downloads(ctx["manifest"], ctx["index"]).cache()
    found = store.schedule_image_fetches(plan, workers=7, pause=3)
    slots = sorted((r["start_second"], r["worker"]) for r in found.collect())
    assert slots == [(i // 7 * 3, i % 7) for i in range(plan.count())]
    assert rows_of(found) == rows_of(store.schedule_image_fetches(plan.repartition(3), workers=7, pause=3))


def test_credits_and_reconciliation(ctx):
    assert_same(store.reconcile_image_store(ctx["index"], ctx["manifest"]), ctx["con"], store.RECONCILE_STORE_SQL)
    assert_same(store.compile_image_credits(ctx["index"], ctx["media"]), ctx["con"], store.IMAGE_CREDITS_SQL)


def test_merged_sets_keep_observations_in_one_split(ctx):
    merged = store.merge_image_sets(ctx["index"], ctx["manifest"]).cache()
    assert_same(merged, ctx["con"], store.MERGED_IMAGES_SQL)
    assert merged.groupBy("gbifID").agg(F.countDistinct("split").alias("n")).where("n > 1").isEmpty()
    again = ctx["index"].withColumn("dataset", F.concat("dataset", F.lit("_copy")))
    same = store.merge_image_sets(ctx["index"].unionByName(again), ctx["manifest"])
    assert rows_of(same.drop("source_path")) == rows_of(merged.drop("source_path"))


def test_reconciled_store_needs_no_further_action(ctx):
    done = store.reconcile_image_store(ctx["index"], ctx["manifest"]).where("action <> 'remove'")
    assert done.select("new_path").distinct().count() == done.count()
    after = store.index_stored_images(done.select(F.col("new_path").alias("path"), F.lit(1).cast("long").alias("length")))
    assert {r["action"] for r in store.reconcile_image_store(after, ctx["manifest"]).collect()} <= {"keep"}


def test_observation_split_leaks_and_retries(spark, data_root):
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        con, media = duck_views(folder), curate.dedup_media_urls(read_table(spark, folder, "multimedia"))
        index = store.index_stored_images(read_table(spark, folder, "stored_files"))
        assert_same(store.observation_split_leaks(index, media), con, store.OBSERVATION_SPLIT_LEAKS_SQL)
        assert_same(images.retry_candidates(read_table(spark, folder, "fetch_responses")), con, images.RETRY_CANDIDATES_SQL)
