"""Ingest: planned downloads plus their fetch responses become stored RGB images.

Decoding and resizing happen in one step so full-size rasters never become
a column. The image set is written partitioned by split and species; writes
are idempotent by uniqueID (a rewritten image replaces the stored one).
"""

from __future__ import annotations

import os
import shutil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sporeline.functions.jpeg import encode_jpeg
from sporeline.session import table_exists
from sporeline.operators.images import decode_responses, final_responses
from sporeline.operators.store import MERGED_DATASET

INGEST_COLUMNS = ["uniqueID", "species", "split", "status", "height", "width", "image"]


def ingest_fetched_images(plan: DataFrame, fetch_responses: DataFrame, size: int = 256) -> DataFrame:
    """One row per planned image: status of its URL's final response and, when 'ok', the
    image resized to size x size as RGB bytes. The plan meets the files as fetched, which are far smaller."""
    final = final_responses(fetch_responses).select(F.col("url").alias("identifier"), "status_code", "body")
    # the path ends in <split>/<species>/<uniqueID>.jpg, and a species name may itself hold a '/'
    folder = F.expr("left(path, char_length(path) - char_length(species) - char_length(uniqueID) - 6)")
    rows = plan.withColumn("split", F.element_at(F.split(folder, "/"), -1)).join(final, "identifier", "left")
    rows = rows.select("uniqueID", "species", "split", "status_code", "body")
    return decode_responses(rows, fetch_responses, size).withColumnRenamed("pixels", "image").select(INGEST_COLUMNS)


def write_image_set(spark: SparkSession, images: DataFrame, path: str) -> DataFrame:
    """Store 'ok' images partitioned by split and species, replacing rows with the same uniqueID.

    Only the touched (split, species) partitions are rewritten, those that an image leaves
    included; their other rows are carried over from the stored set (materialized first, since
    the write replaces what is being read). A partition that an image leaves also gets a row
    without a uniqueID, so that it is replaced even when nothing else remains in it; the
    returned table, like ``read_image_set``, leaves such rows out.
    """
    new = images.where(F.col("status") == "ok").select("uniqueID", "split", "species", "height", "width", "image")
    if table_exists(spark, path):
        stored = read_image_set(spark, path)
        left = stored.join(new.select("uniqueID"), "uniqueID", "left_semi").select("split", "species").distinct()
        touched = new.select("split", "species").union(left).distinct()
        kept = (stored.join(touched, ["split", "species"], "left_semi")
                .join(new.select("uniqueID"), "uniqueID", "left_anti")).select(*new.columns)
        new = kept.unionByName(new).unionByName(left, allowMissingColumns=True).checkpoint()
    (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("split", "species").parquet(path))
    return read_image_set(spark, path)


def read_image_set(spark: SparkSession, path: str) -> DataFrame:
    """The images stored by ``write_image_set``."""
    return spark.read.parquet(path).where(F.col("uniqueID").isNotNull())


def class_counts(image_set: DataFrame) -> DataFrame:
    return image_set.groupBy("split", "species").agg(F.count(F.lit(1)).alias("n_images"))


EXPORTED = T.StructType([
    T.StructField("uniqueID", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("written", T.BooleanType()),
])


def mounted_folder(path: str) -> str:
    """A folder every executor reaches as a file path (a shared mount), from a plain or
    ``file:`` path; other schemes (HDFS, object stores) cannot take per-file writes here."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    elif "://" in path:
        raise ValueError(f"{path!r} is not a mounted folder; export image files to a shared mount")
    return path


def safe_folder_name(col: str):
    c = F.col(col)
    return ~(c.contains("/") | (c == ".") | (c == "..") | (c == ""))


def export_image_folders(images: DataFrame, root: str, quality: int = 90) -> DataFrame:
    """Write each 'ok' image as ``root/split/species/uniqueID.jpg`` and report what was written.

    A class name that cannot be a folder ('/' inside, '.' or '..') is skipped
    with a null path. Files are written to a temporary name and renamed, so a
    retried task replaces its files whole. ``root`` must be a folder that every
    executor can write (a shared mount).
    """
    root = mounted_folder(root)
    ok = images.where(F.col("status") == "ok")
    safe = safe_folder_name("species") & safe_folder_name("split") & safe_folder_name("uniqueID")
    target = F.when(safe, F.concat_ws("/", F.lit(root.rstrip("/")), "split", "species",
                                      F.concat(F.col("uniqueID"), F.lit(".jpg"))))
    rows = ok.select("uniqueID", target.alias("path"), "height", "width", "image")

    def write(frames):
        for pdf in frames:
            written = []
            for path, h, w, img in zip(pdf["path"], pdf["height"], pdf["width"], pdf["image"]):
                if path is None:
                    written.append(False)
                    continue
                os.makedirs(os.path.dirname(path), exist_ok=True)
                tmp = f"{path}.part-{os.getpid()}"
                with open(tmp, "wb") as fh:
                    fh.write(encode_jpeg(np.frombuffer(bytes(img), dtype=np.uint8).reshape(int(h), int(w), 3),
                                         quality))
                os.replace(tmp, path)
                written.append(True)
            yield pd.DataFrame({"uniqueID": pdf["uniqueID"], "path": pdf["path"], "written": written})

    return rows.mapInPandas(write, EXPORTED)


def _copy_files(files: DataFrame, key: str) -> DataFrame:
    """Copy each ``source`` to ``target``; ``copied`` is false without a target or a source file."""
    def copy(frames):
        for pdf in frames:
            done = []
            for source, target in zip(pdf["source"], pdf["target"]):
                done.append(bool(target) and os.path.exists(source))
                if done[-1]:
                    os.makedirs(os.path.dirname(target), exist_ok=True)
                    part = f"{target}.part-{os.getpid()}"
                    shutil.copyfile(source, part)
                    os.replace(part, target)
            yield pd.DataFrame({key: pdf[key], "copied": done})

    return files.select(key, "source", "target").mapInPandas(copy, f"{key} string, copied boolean")


def copy_exemplars(exemplars: DataFrame, target_dir: str) -> DataFrame:
    """Copy each exemplar file into one folder as ``<species>.jpg`` (source paths must be readable)."""
    target = F.when(safe_folder_name("species"), F.concat(F.lit(mounted_folder(target_dir) + "/"), "exemplar_name"))
    return _copy_files(exemplars.select("species", F.col("source_path").alias("source"), target.alias("target")), "species")


def copy_merged_images(merged: DataFrame, root: str, dataset: str = MERGED_DATASET) -> DataFrame:
    """Copy the images of a merged set to ``root/dataset/split/species/``.

    A species that cannot name a folder is skipped. Files already there are replaced whole, so a stopped
    run can be repeated.
    """
    folder = F.concat_ws("/", F.lit(mounted_folder(root).rstrip("/")), F.lit(dataset), "split", "species",
                         F.concat("uniqueID", F.lit(".jpg")))
    target = F.when(safe_folder_name("species"), folder)
    return _copy_files(merged.select("uniqueID", F.col("source_path").alias("source"), target.alias("target")), "uniqueID")


def move_holdout_files(moves: DataFrame, root: str, dataset: str) -> DataFrame:
    """Move files chosen for the test split from ``root/dataset/train/<species>/`` to
    ``root/dataset/test/<species>/`` (a missing source counts as already moved)."""
    prefix = os.path.join(mounted_folder(root).rstrip("/"), dataset)

    def move(frames):
        for pdf in frames:
            done = []
            for path, species, split in zip(pdf["path"], pdf["species"], pdf["split"]):
                if split != "test" or "/" in species or species in (".", ".."):
                    done.append(False)
                    continue
                dest = os.path.join(prefix, "test", species, os.path.basename(path))
                if os.path.exists(path):
                    os.makedirs(os.path.dirname(dest), exist_ok=True)
                    os.replace(path, dest)
                done.append(os.path.exists(dest))
            yield pd.DataFrame({"path": pdf["path"], "moved": done})

    return moves.mapInPandas(move, "path string, moved boolean")
