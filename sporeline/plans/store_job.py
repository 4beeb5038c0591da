"""Store jobs: index, report and plan downloads against what the image store already holds."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from sporeline.operators import curate, ingest, sampling, store
from sporeline.session import scratch_path, stored
from sporeline.sources.tables import read_table


def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.index_stored_images(read_table(spark, data_dir, "stored_files"))


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    from sporeline.plans.curation import curate_manifest
    return curate_manifest(spark, data_dir)


def index_stored_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled image rows of the store listing."""
    return _index(spark, data_dir)


def report_image_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images per class, split and dataset of the store, zeros included."""
    return store.report_image_set(read_table(spark, data_dir, "stored_files"))


def plan_image_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images to fetch next under the per-class cap."""
    return store.plan_image_downloads(_manifest(spark, data_dir), _index(spark, data_dir))


def quota_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each class's plan fills its quota."""
    return store.quota_fill_report(_manifest(spark, data_dir), _index(spark, data_dir))


def holdout_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored train images that are test images of the manifest."""
    return store.holdout_leak_check(_index(spark, data_dir), _manifest(spark, data_dir))


def holdout_image_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus train images moved to test per class."""
    return store.holdout_image_set(_index(spark, data_dir))


def export_class_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One exemplar image per class."""
    return store.export_class_exemplars(_index(spark, data_dir))


def sample_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible random sample of train images with labels."""
    return sampling.sample_images(read_table(spark, data_dir, "image_features"))


def assign_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch mini-batch of every image."""
    return sampling.assign_minibatches(read_table(spark, data_dir, "image_features"))


def observation_split_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations shown in both the training and the test folders of a dataset."""
    return store.observation_split_leaks(_index(spark, data_dir),
                                         curate.dedup_media_urls(read_table(spark, data_dir, "multimedia")))


def schedule_image_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which worker requests each planned image, and when."""
    return store.schedule_image_fetches(plan_image_downloads(spark, data_dir))


def reconcile_image_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored images to keep, move, fetch again or remove."""
    return store.reconcile_image_store(_index(spark, data_dir), _manifest(spark, data_dir))


def compile_image_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits of every image of the stored dataset, written as JSON lines to publish with it."""
    found = store.compile_image_credits(_index(spark, data_dir), read_table(spark, data_dir, "multimedia"))
    folder = scratch_path(spark, "image-credits")
    found.write.json(folder)
    return spark.read.schema(found.schema).json(folder)


def merge_image_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored datasets as one training set in which no observation lies in both splits."""
    return store.merge_image_sets(_index(spark, data_dir), _manifest(spark, data_dir))


def run_merge(merged: DataFrame, root: str) -> DataFrame:
    """Copy the images of a merged set into its folders below ``root``; images copied per species and split."""
    merged = stored(merged, "merged-images")
    copied = stored(ingest.copy_merged_images(merged, root).where("copied"), "copied-images")
    return ingest.class_counts(merged.join(copied, "uniqueID", "left_semi"))
