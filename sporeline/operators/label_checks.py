"""Heads that judge images they were not fitted on: doubtful labels, and the choice of training settings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.functions.hashing import draw_u32
from sporeline.functions.heads import LinearHeads, log_softmax
from sporeline.operators import heads as H

FOLDS = 5
#: One in so many of the other folds' images decides when a fold's head stops, instead of training it.
TUNING_SHARE = 10
RATES, BATCH_SIZES = (0.0005, 0.001, 0.005), (512, 1024)
UNKNOWN = -1


def labelled_rows(images: DataFrame, species_index: DataFrame) -> DataFrame:
    """Images with features and their species id as ``label``, -1 for a species without one."""
    ids = species_index.select(F.col("species").alias("_name"), F.col("species_id").alias("_id"))
    return (images.where(F.col("features").isNotNull()).join(ids, F.col("species") == F.col("_name"), "left")
            .withColumn("label", F.coalesce("_id", F.lit(UNKNOWN))).drop("_name", "_id"))


def judge_labels(rows: DataFrame, model: LinearHeads, theta: np.ndarray, known: np.ndarray | None = None) -> DataFrame:
    """Per row: its id, split, species, the likeliest species id, and the probability of its own label.

    ``known`` tells which species the head has seen; the others get no probability.
    """
    weights = rows.sparkSession.sparkContext.broadcast((theta, known))

    def judge(batches):
        theta, known = weights.value
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)
            scores = model.scores(theta, x)[0]
            if known is not None:
                scores = np.where(known, scores, -np.inf)
            label = batch.column("label").to_numpy()
            own = np.exp(log_softmax(scores)[np.arange(len(label)), label])
            yield pa.record_batch({
                "uniqueID": batch.column("uniqueID"), "split": batch.column("split"), "species": batch.column("species"),
                "best": pa.array(scores.argmax(axis=1), pa.int32()), "label_score": np.where(label == UNKNOWN, 0.0, own)})

    return rows.select("uniqueID", "split", "species", "label", "features").mapInArrow(
        judge, "uniqueID string, split string, species string, best int, label_score double")


def _at_once(spark: SparkSession, jobs: Sequence, run: Callable) -> list:
    """Run small Spark jobs side by side; one alone would leave most of a cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return list(pool.map(inheritable_thread_target(spark)(run), jobs))


def find_mislabelled_images(images: DataFrame, species_index: DataFrame, settings: H.FitSettings | None = None,
                            folds: int = FOLDS, seed: int = 42) -> DataFrame:
    """How likely each image's species is to a head fitted on the other folds, and the species it suggests.

    Images are dealt to folds by their id, so copies of a row stay together. A species that a head
    was not fitted on has a score of 0. Images without features are left out.
    """
    rows = labelled_rows(images, species_index).withColumn("fold", (draw_u32(seed, "fold", "uniqueID") % folds).cast("int"))
    rows = H.deal_to_trainers(rows, rows.sparkSession.sparkContext.defaultParallelism)
    model = LinearHeads(H.feature_width(rows), species_index.count())
    tunes = draw_u32(seed, "tuning", "uniqueID") % TUNING_SHARE == 0

    def judged(fold: int) -> DataFrame:
        others = rows.where((F.col("fold") != fold) & (F.col("label") != UNKNOWN)).withColumn("split", F.when(tunes, "val").otherwise("train"))
        known = np.zeros(model.n_classes, bool)
        known[[r.label for r in others.where("split = 'train'").select("label").distinct().collect()]] = True
        fitted = H.fit_head(rows.sparkSession, others, model, settings)
        return judge_labels(rows.where(F.col("fold") == fold), model, fitted.theta, known)

    found = _at_once(rows.sparkSession, range(folds), judged)
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionByName(part)
    names = species_index.select(F.col("species").alias("suggested"), F.col("species_id").alias("best"))
    return whole.join(names, "best").select("uniqueID", "species", "suggested", "label_score")


def fit_settings_grid(images: DataFrame, species_index: DataFrame, rates: Sequence[float] = RATES,
                      batch_sizes: Sequence[int] = BATCH_SIZES, seed: int = 42) -> tuple[LinearHeads, list[dict]]:
    """Fit a head per learning rate and batch size; a tenth of the train images decides between them.

    Returns the model's shape and a dict per pair: ``rate``, ``batch_size``, ``fit``, ``tune_acc`` on that tenth,
    ``val_acc`` on the val images, which have no part in any decision, and ``chosen``. ``species_index`` should
    number the train images' species.
    """
    held_out = (F.col("split") == "train") & (draw_u32(seed, "held out", "uniqueID") % 10 == 0)
    rows = labelled_rows(images, species_index).withColumn("split", F.when(held_out, "tune").otherwise(F.col("split")))
    rows = H.deal_to_trainers(rows, rows.sparkSession.sparkContext.defaultParallelism)
    model = LinearHeads(H.feature_width(rows), species_index.count())
    ids = species_index.select(F.col("species").alias("suggested"), F.col("species_id").alias("best"))

    def tried(pair: tuple[float, int]) -> dict:
        settings = replace(H.FitSettings(seed=seed), lr=pair[0], batch_size=pair[1])
        fit = H.fit_head(rows.sparkSession, rows.where(F.col("label") != UNKNOWN), model, settings, val_split="tune")
        right = judge_labels(rows.where("split in ('tune', 'val')"), model, fit.theta).join(ids, "best").groupBy("split").agg(
            F.avg(F.col("suggested").eqNullSafe(F.col("species")).cast("double")).alias("share"))
        share = {r.split: r.share for r in right.collect()}
        return {"rate": pair[0], "batch_size": pair[1], "fit": fit, "tune_acc": share.get("tune"), "val_acc": share.get("val")}

    tries = _at_once(rows.sparkSession, [(r, b) for r in rates for b in batch_sizes], tried)
    best = min(tries, key=lambda t: (-(t["tune_acc"] or 0.0), t["rate"], t["batch_size"]))
    return model, [t | {"chosen": t is best} for t in tries]
