"""Random draws over an image table: a visual-check sample and per-epoch mini-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sporeline.functions.hashing import draw_u32
from sporeline.operators.numbering import number_rows

# Up to this size the first n draws are merged in one task; larger samples are numbered over many. Both take the same rows.
TOP_N_SAMPLE_LIMIT = 100_000


def sample_images(image_features: DataFrame, split: str = "train", n: int = 16, seed: int = 42) -> DataFrame:
    """Exactly n distinct random images of one split (all when fewer), reproducible by seed."""
    rows = image_features.where(F.col("split") == split).select("uniqueID", "species")
    drawn = rows.withColumn("_u", draw_u32(seed, "sample", "uniqueID"))
    if n <= TOP_N_SAMPLE_LIMIT:
        picked = drawn.orderBy("_u", "uniqueID").limit(n)
    else:
        picked = number_rows(drawn, ["_u", "uniqueID"]).where(F.col("position") < n)
    return picked.select("uniqueID", "species")


def assign_minibatches(image_features: DataFrame, epochs: int = 3, size: int = 1024, seed: int = 42,
                       train_split: str = "train") -> DataFrame:
    """One row per (epoch, image): train rows get a fresh random batch each epoch, val rows
    (every other split) fill batches in uniqueID order, the same every epoch.

    A train row's batch is a hash of (seed, epoch, uniqueID) modulo B = ceil(n / size), so the
    assignment needs no shuffle; batch sizes are multinomial around n / B.
    """
    base = image_features.select("uniqueID", "split")
    n_train = base.where(F.col("split") == train_split).count()
    n_batches = max(1, -(-n_train // size))
    epoch_list = F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")
    train = (base.where(F.col("split") == train_split).select(epoch_list, "uniqueID", "split")
             .withColumn("batch", F.pmod(draw_u32(seed, "batch", F.col("epoch"), "uniqueID"),
                                         F.lit(n_batches)).cast("int")))
    val = (number_rows(base.where(F.col("split") != train_split), ["uniqueID"]).select(epoch_list, "uniqueID", "split",
                          F.floor(F.col("position") / F.lit(size)).cast("int").alias("batch")))
    return train.unionByName(val).select("epoch", "uniqueID", "split", "batch")
