"""Streaming jobs over file sources: each runs to the end of the available input
(``availableNow``) and can be stopped and restarted from its checkpoint.

Sources are folders of Parquet files, or single files, read with declared
schemas. Sums and latest rows live in Spark's state store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from sporeline.operators import curate, images, store
from sporeline.operators.metrics import EPOCH_KEYS
from sporeline.session import table_exists


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """The rows of a Parquet table, whether it is one file or a folder that more files are delivered to."""
    from sporeline.session import ship_package
    ship_package(spark)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    # Spark takes a plain path for a folder; a pattern, here of a single name, may match either.
    folder, name = os.path.split(source.rstrip("/"))
    return reader.parquet(os.path.join(folder, f"{{{name}}}"))


def _run(writer: DataStreamWriter, checkpoint: str) -> None:
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _keep_current(groups: DataFrame, out_dir: str) -> DataFrame:
    """The table of all groups of a streaming aggregation, replaced after each micro-batch.

    A micro-batch that failed is run again after a restart and replaces the table then. Larger
    micro-batches (``files_per_trigger``) replace it less often.
    """
    table = os.path.join(out_dir, "table")

    def replace(batch: DataFrame, _: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(groups.writeStream.outputMode("complete").foreachBatch(replace), os.path.join(out_dir, "checkpoint"))
    return _read_landed(groups, table)


def _read_landed(stream: DataFrame, folder: str) -> DataFrame:
    """What a stream has written so far; no rows if nothing was delivered yet."""
    spark = stream.sparkSession
    if not table_exists(spark, folder):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(folder)


# ---------------------------------------------------------------- epoch metrics

def stream_epoch_metrics(log_stream: DataFrame, out_dir: str) -> DataFrame:
    """Per-epoch metrics from a stream of batch-log lines; copies count once, late lines update their epoch."""
    once = log_stream.dropDuplicates([*EPOCH_KEYS, "step"])
    sums = once.groupBy(*EPOCH_KEYS).agg(
        F.sum("batch_size").cast("long").alias("n_samples"),
        F.sum(F.col("loss") * F.col("batch_size")).alias("loss_sum"),
        F.sum(F.col("species_loss") * F.col("batch_size")).alias("species_sum"),
        F.sum(F.col("genus_loss") * F.col("batch_size")).alias("genus_sum"),
        F.count("genus_loss").alias("genus_n"),
        F.sum("n_correct").alias("correct"),
        F.max_by("lr", "step").alias("lr"))
    n = F.col("n_samples")
    return _keep_current(sums, out_dir).select(
        *EPOCH_KEYS, "n_samples", (F.col("loss_sum") / n).alias("loss"), (F.col("species_sum") / n).alias("species_loss"),
        F.when(F.col("genus_n") == 0, F.lit(0.0)).otherwise(F.col("genus_sum") / n).alias("genus_loss"),
        (F.col("correct") / n).alias("acc"), "lr")


# ---------------------------------------------------------------- fetch status

def stream_fetch_status(fetch_stream: DataFrame, out_dir: str) -> DataFrame:
    """Current outcome per URL; a later attempt supersedes an earlier one whenever it arrives."""
    classified = fetch_stream.select(
        "url", "attempt", images.fetch_status(F.col("status_code"), F.col("body")).alias("status"))
    latest = classified.groupBy("url").agg(F.max(F.struct("attempt", "status")).alias("s"))
    return _keep_current(latest.select("url", F.col("s.attempt").alias("final_attempt"), "s.status"), out_dir)


# ---------------------------------------------------------------- store inventory

def _inventory_facts(files: DataFrame, root: str) -> DataFrame:
    prefix = root.rstrip("/") + "/"
    parts = F.split(F.substring(F.col("path"), len(prefix) + 1, 1 << 30), "/", -1)
    listed = files.where(F.col("path").startswith(prefix)).select(parts.alias("p"))
    name = F.element_at("p", 4)
    is_image = ((F.size("p") == 4) & ~name.startswith(".") & name.endswith(".jpg")
                & (F.length(F.element_at("p", 1)) > 0) & (F.length(F.element_at("p", 2)) > 0)
                & (F.length(F.element_at("p", 3)) > 0))
    facts = F.filter(F.array(
        F.when(F.size("p") >= 3, F.struct(F.lit("split").alias("kind"), F.element_at("p", 1).alias("dataset"),
                                          F.element_at("p", 2).alias("split"), F.lit("").alias("species"))),
        F.when(F.size("p") >= 4, F.struct(F.lit("class").alias("kind"), F.element_at("p", 1).alias("dataset"),
                                          F.lit("").alias("split"), F.element_at("p", 3).alias("species"))),
        F.when(is_image, F.struct(F.lit("image").alias("kind"), F.element_at("p", 1).alias("dataset"),
                                  F.element_at("p", 2).alias("split"), F.element_at("p", 3).alias("species")))),
        lambda x: x.isNotNull())
    return listed.select(F.explode(facts).alias("f")).select("f.*")


def stream_image_inventory(files_stream: DataFrame, out_dir: str, root: str = store.STORE_ROOT) -> DataFrame:
    """Images per (dataset, split, species) with zeros, kept current as listings stream in."""
    counts = _inventory_facts(files_stream, root).groupBy("kind", "dataset", "split", "species").count()
    cur = _keep_current(counts, out_dir)
    splits = cur.where(F.col("kind") == "split").select("dataset", "split")
    classes = cur.where(F.col("kind") == "class").select("dataset", "species")
    imgs = cur.where(F.col("kind") == "image").select("dataset", "split", "species", F.col("count").alias("n"))
    return (splits.join(classes, "dataset").join(imgs, ["dataset", "split", "species"], "left")
            .select("dataset", "split", "species", F.coalesce("n", F.lit(0)).cast("long").alias("n_images")))


# ---------------------------------------------------------------- manifest refresh

def stream_manifest_refresh(occurrence_stream: DataFrame, media_stream: DataFrame, out_dir: str,
                            k: int = curate.TOP_K) -> DataFrame:
    """The image manifest of all deliveries so far, renewed after both streams reach their end.

    Deliveries are appended to Parquet tables, exactly once across restarts. The manifest depends on
    those rows alone, so neither the order of arrival nor the size of micro-batches matters; images that
    drop out of it are gone from the new table.
    """
    def landed(stream: DataFrame, name: str) -> DataFrame:
        folder = os.path.join(out_dir, name)
        _run(stream.writeStream.format("parquet").option("path", folder), os.path.join(out_dir, f"{name}-checkpoint"))
        return _read_landed(stream, folder)

    manifest = curate.curate_manifest(landed(occurrence_stream, "occurrence"), landed(media_stream, "multimedia"), k)
    table = os.path.join(out_dir, "manifest")
    manifest.write.mode("overwrite").parquet(table)
    return manifest.sparkSession.read.schema(manifest.schema).parquet(table)
