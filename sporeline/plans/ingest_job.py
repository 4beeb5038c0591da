"""Ingest jobs: plan → fetch → decode and resize → stored image set → folder export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sporeline.operators import ingest, store
from sporeline.session import checkpoint_root, scratch_path, stored
from sporeline.sources.fetch import Transport, fetch_urls
from sporeline.sources.tables import read_table


def run_ingest(spark: SparkSession, plan: DataFrame, out_dir: str, transport: Transport | None = None,
               size: int = 256, partitions: int = 16) -> dict:
    """Fetch every planned URL once, store the responses, then ingest and store the images."""
    checkpoint_root(spark)
    responses_dir = os.path.join(out_dir, "fetch_responses")
    fetch_urls(plan, transport, partitions).write.mode("append").parquet(responses_dir)
    responses = spark.read.parquet(responses_dir)
    rows = ingest.ingest_fetched_images(plan, responses, size).checkpoint()
    image_set = ingest.write_image_set(spark, rows, os.path.join(out_dir, "image_set"))
    return {"rows": rows, "image_set": image_set, "counts": ingest.class_counts(image_set)}


def _plan(spark: SparkSession, data_dir: str) -> DataFrame:
    from sporeline.plans.curation import curate_manifest
    index = store.index_stored_images(read_table(spark, data_dir, "stored_files"))
    return store.plan_image_downloads(curate_manifest(spark, data_dir), index)


def _ingested(spark: SparkSession, data_dir: str, size: int = 256) -> DataFrame:
    plan = stored(_plan(spark, data_dir), "download-plan")
    return stored(ingest.ingest_fetched_images(plan, read_table(spark, data_dir, "fetch_responses"), size), "ingested")


def ingest_fetched_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned downloads turned into stored 256 x 256 RGB images, with a status per row.

    The ingested rows are written as an image set (partitioned by split and
    species) under the session's checkpoint folder.
    """
    rows = _ingested(spark, data_dir)
    ingest.write_image_set(spark, rows, scratch_path(spark, "image-set"))
    return rows


def export_image_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested images written as JPEG files in a split/class/uniqueID folder tree."""
    return ingest.export_image_folders(_ingested(spark, data_dir), scratch_path(spark, "image-folders"))
