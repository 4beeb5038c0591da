"""Training jobs: fit heads on frozen image features, save them as tables, resume and score.

Outputs are written under a models folder (partitioned by run id) inside the
session's shared checkpoint folder unless a folder is passed in.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.functions.heads import LinearHeads, MlpHead
from sporeline.operators import catalog as cat
from sporeline.operators import heads as H
from sporeline.operators import label_checks
from sporeline.session import scratch_path
from sporeline.sources import model_tables as MT
from sporeline.sources.tables import read_table

STAGE_TWO = H.FitSettings(epochs=40, batch_size=512, lr=1e-5)
MLP_SETTINGS = H.FitSettings(epochs=20, batch_size=1024, lr=1e-3, rms_alpha=0.9, rms_eps=1e-7,
                             stop_rule="accuracy", stop_patience=10, stop_gain=0.005)
#: The second stage has a lower rate and smaller batches, with the optimizer and stopping rule of the first.
MLP_STAGE_TWO = replace(MLP_SETTINGS, epochs=40, batch_size=512, lr=5e-5)


class Prepared:
    """Features with label ids, the label maps and the head sizes for one image set."""

    def __init__(self, spark: SparkSession, data_dir: str, with_genus: bool = False):
        self.spark = spark
        self.features = read_table(spark, data_dir, "image_features")
        self.species_index = cat.species_label_index(self.features).cache()
        self.genus_index = None
        genus_ids = None
        if with_genus:
            from sporeline.plans.curation import curate_manifest_lines
            catalog = cat.build_species_catalog(curate_manifest_lines(spark, data_dir))
            self.genus_index = cat.genus_label_index(catalog).cache()
            genus_ids = cat.attach_label_ids(self.features, self.species_index, catalog, self.genus_index)
        self.rows = H.training_rows(self.features, self.species_index, genus_ids)
        self.n_features = H.feature_width(self.rows)
        self.n_classes = self.species_index.count()
        self.n_genera = self.genus_index.count() if self.genus_index is not None else 0

    def names(self, index: DataFrame | None = None, name_col: str = "species", id_col: str = "species_id"):
        index = self.species_index if index is None else index
        pairs = sorted((r[id_col], r[name_col]) for r in index.collect())
        return [n for _, n in pairs]


def _name_array(names: list[str]):
    return F.array(*[F.lit(n) for n in names])


def _label_map(prep: Prepared) -> DataFrame:
    """Names and ids of the species, and of the genera if the model has a genus head."""
    label_map = prep.species_index.select(F.lit("species").alias("head"), F.col("species").alias("name"),
                                          F.col("species_id").alias("id"))
    if prep.genus_index is None:
        return label_map
    return label_map.unionByName(prep.genus_index.select(
        F.lit("genus").alias("head"), F.col("genus").alias("name"), F.col("genus_id").alias("id")))


def _save_fit(prep: Prepared, root: str, run_id: str, model, result: H.FitResult):
    spark = prep.spark
    weights = MT.weights_frame(spark, model.layers(result.theta))
    label_map = _label_map(prep)
    kept = next((h for h in result.history if h["epoch"] == result.best_epoch), result.history[-1])
    metrics = {"best_epoch": result.best_epoch or 0, "epochs_run": len(result.history),
               **{k: v for k, v in kept.items() if k.startswith("val_")}}
    MT.save_run(spark, root, run_id, weights, label_map, result.settings, metrics, result.history)


def _val_predictions(prep: Prepared, model, theta: np.ndarray, k: int = 5) -> DataFrame:
    val = prep.rows.where(F.col("split") == "val")
    scored = H.score_rows(val, model, theta, k)
    names = _name_array(prep.names())
    out = scored.join(val.select("uniqueID", "species"), "uniqueID").select(
        "uniqueID", "species", F.transform("ranked", lambda i: F.element_at(names, i + 1)).alias("top5"),
        "genus_pred")
    return out.withColumn("predicted", F.col("top5")[0])


def models_root(spark: SparkSession, root: str | None = None) -> str:
    return root or scratch_path(spark, "models")


def run_species_head(spark: SparkSession, data_dir: str, root: str | None = None,
                     settings: H.FitSettings | None = None):
    prep = Prepared(spark, data_dir)
    model = LinearHeads(prep.n_features, prep.n_classes)
    result = H.fit_head(spark, prep.rows, model, settings)
    root = models_root(spark, root)
    run_id = f"species-{uuid.uuid4().hex[:8]}"
    _save_fit(prep, root, run_id, model, result)
    return prep, model, result, root, run_id


def fit_species_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a softmax species head; predicted species per val image."""
    prep, model, result, _, _ = run_species_head(spark, data_dir)
    return _val_predictions(prep, model, result.theta).select("uniqueID", "species", "predicted")


def classify_val_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most likely species names per val image from a fitted head and its label map."""
    prep, model, result, root, run_id = run_species_head(spark, data_dir)
    saved = MT.load_heads(spark, root, run_id)["species"]
    labels = MT.load_table(spark, root, "label_map", run_id).where(F.col("head") == "species")
    names = [n for _, n in sorted((r.id, r.name) for r in labels.collect())]
    theta = np.concatenate([saved[0].reshape(-1), saved[1]])
    val = prep.rows.where(F.col("split") == "val")
    arr = _name_array(names)
    scored = H.score_rows(val, model, theta, 5).join(val.select("uniqueID", "species"), "uniqueID")
    top5 = F.transform("ranked", lambda i: F.element_at(arr, i + 1))
    return scored.select("uniqueID", "species", top5[0].alias("predicted"), top5.alias("top5"))


def run_species_genus_heads(spark: SparkSession, data_dir: str, root: str | None = None,
                            settings: H.FitSettings | None = None):
    """Fit both heads on the images whose genus is known, and save them."""
    prep = Prepared(spark, data_dir, with_genus=True)
    prep.rows = prep.rows.where(F.col("genus_label").isNotNull() | (F.col("split") != "train"))
    model = LinearHeads(prep.n_features, prep.n_classes, prep.n_genera)
    result = H.fit_head(spark, prep.rows, model, settings)
    root = models_root(spark, root)
    run_id = f"multitask-{uuid.uuid4().hex[:8]}"
    _save_fit(prep, root, run_id, model, result)
    return prep, model, result, root, run_id


def _species_and_genus(prep: Prepared, model: LinearHeads, theta: np.ndarray) -> DataFrame:
    preds = _val_predictions(prep, model, theta)
    genera = _name_array(prep.names(prep.genus_index, "genus", "genus_id"))
    return preds.select("uniqueID", "species", F.col("predicted").alias("predicted_species"),
                        F.element_at(genera, F.col("genus_pred") + 1).alias("predicted_genus"))


def fit_species_genus_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit species and genus heads together; predicted species and genus per val image."""
    prep, model, result, _, _ = run_species_genus_heads(spark, data_dir)
    return _species_and_genus(prep, model, result.theta)


def resume_species_genus_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both heads' second stage from their saved weights; what they predict per val image before and after it."""
    prep, model, _, root, run_id = run_species_genus_heads(spark, data_dir)
    saved = model.from_layers(MT.load_heads(spark, root, run_id))
    before = _species_and_genus(prep, model, saved).select("uniqueID", F.col("predicted_species").alias("before_species"),
                                                           F.col("predicted_genus").alias("before_genus"))
    _, result, _ = resume_from(spark, prep, root, run_id, model=model)
    return _species_and_genus(prep, model, result.theta).join(before, "uniqueID").select(
        "uniqueID", "species", "before_species", "before_genus", "predicted_species", "predicted_genus")


def run_mlp_head(spark: SparkSession, data_dir: str, root: str | None = None, settings: H.FitSettings = MLP_SETTINGS):
    prep = Prepared(spark, data_dir)
    model = MlpHead(prep.n_features, prep.n_classes)
    result = H.fit_head(spark, prep.rows, model, settings)
    root = models_root(spark, root)
    run_id = f"mlp-{uuid.uuid4().hex[:8]}"
    _save_fit(prep, root, run_id, model, result)
    return prep, model, result, root, run_id


def resume_mlp_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-hidden-layer head's second stage from its saved weights; predicted species before and after it."""
    prep, model, _, root, run_id = run_mlp_head(spark, data_dir)
    saved = model.from_layers(MT.load_heads(spark, root, run_id))
    before = _val_predictions(prep, model, saved).select("uniqueID", F.col("predicted").alias("before"))
    _, result, _ = resume_from(spark, prep, root, run_id, MLP_STAGE_TWO, model)
    return _val_predictions(prep, model, result.theta).join(before, "uniqueID").select("uniqueID", "species", "before", "predicted")


def fit_mlp_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the two-hidden-layer head; predicted species per val image."""
    prep, model, result, _, _ = run_mlp_head(spark, data_dir)
    return _val_predictions(prep, model, result.theta).select("uniqueID", "species", "predicted")


def resume_from(spark: SparkSession, prep: Prepared, root: str, run_id: str,
                settings: H.FitSettings | None = None, model: LinearHeads | MlpHead | None = None,
                ) -> tuple[LinearHeads | MlpHead, H.FitResult, str]:
    """Stage two from a run's saved weights, with a fresh optimizer; saved as its own run.

    ``model`` is the shape of the saved head: a plain species head unless given.
    """
    saved_map = MT.load_table(spark, root, "label_map", run_id).select("head", "name", "id")
    current = _label_map(prep)
    if saved_map.exceptAll(current).limit(1).count() or current.exceptAll(saved_map).limit(1).count():
        raise ValueError(f"label map of run {run_id!r} differs from the image set's species or genus ids")
    model = model or LinearHeads(prep.n_features, prep.n_classes)
    result = H.fit_head(spark, prep.rows, model, settings or STAGE_TWO,
                        init_theta=model.from_layers(MT.load_heads(spark, root, run_id)))
    stage_two = f"{run_id}-finetune"
    _save_fit(prep, root, stage_two, model, result)
    return model, result, stage_two


def resume_head_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one, then stage two from its saved weights; predicted species per val image."""
    prep, _, _, root, run_id = run_species_head(spark, data_dir)
    model, result, _ = resume_from(spark, prep, root, run_id)
    return _val_predictions(prep, model, result.theta).select("uniqueID", "species", "predicted")


def _gradient_head(prep: Prepared, steps: int, rate: float) -> tuple[np.ndarray, np.ndarray]:
    model = LinearHeads(prep.n_features, prep.n_classes, dropout=0.0)
    theta = H.gradient_steps(prep.spark, prep.rows.where(F.col("split") == "train"), model, steps, rate)
    p = model.unpack(theta)
    return p["W"], p["b"]


def head_gradient_steps(spark: SparkSession, data_dir: str, steps: int = 3, rate: float = 0.5) -> DataFrame:
    """Weights and bias per species id after full-batch gradient steps from zero."""
    prep = Prepared(spark, data_dir)
    w, b = _gradient_head(prep, steps, rate)
    return spark.createDataFrame([(i, [float(v) for v in w[i]], float(b[i])) for i in range(w.shape[0])],
                                 "species_id int, weights array<double>, bias double")


def model_tables_round_trip(spark: SparkSession, data_dir: str, steps: int = 3, rate: float = 0.5) -> DataFrame:
    """Save a gradient-step head with its label map and settings, read it back by run id."""
    prep = Prepared(spark, data_dir)
    w, b = _gradient_head(prep, steps, rate)
    model = LinearHeads(prep.n_features, prep.n_classes)
    root = models_root(spark)
    run_id = f"gd-{uuid.uuid4().hex[:8]}"
    label_map = prep.species_index.select(F.lit("species").alias("head"), F.col("species").alias("name"),
                                          F.col("species_id").alias("id"))
    MT.save_run(spark, root, run_id, MT.weights_frame(spark, {"species": (w, b)}), label_map,
                {"steps": steps, "rate": rate}, {"train_loss": H.mean_loss(spark, prep.rows, model, model.from_layers({"species": (w, b)}))})
    weights = MT.load_table(spark, root, "weights", run_id).where(F.col("head") == "species")
    labels = MT.load_table(spark, root, "label_map", run_id).where(F.col("head") == "species")
    return weights.join(labels.select(F.col("id").alias("row"), F.col("name").alias("species")), "row").select(
        F.lit(run_id).alias("run_id"), F.col("row").alias("species_id"), "species", "weights", "bias")


def score_heads(spark: SparkSession, data_dir: str, steps: int = 3, rate: float = 0.5) -> DataFrame:
    """Logits of saved species and genus heads for every featurized image."""
    prep = Prepared(spark, data_dir, with_genus=True)
    ws = _gradient_head(prep, steps, rate)
    gmodel = LinearHeads(prep.n_features, prep.n_genera, dropout=0.0)
    genus_rows = (prep.rows.where((F.col("split") == "train") & F.col("genus_label").isNotNull())
                  .withColumn("label", F.col("genus_label")))
    tg = H.gradient_steps(spark, genus_rows, gmodel, steps, rate)
    pg = gmodel.unpack(tg)
    root = models_root(spark)
    run_id = f"heads-{uuid.uuid4().hex[:8]}"
    MT.save_run(spark, root, run_id, MT.weights_frame(spark, {"species": ws, "genus": (pg["W"], pg["b"])}),
                prep.species_index.select(F.lit("species").alias("head"), F.col("species").alias("name"),
                                          F.col("species_id").alias("id")),
                {"steps": steps, "rate": rate})
    heads = MT.load_heads(spark, root, run_id)
    return H.apply_heads(prep.features, heads["species"], heads["genus"])


def find_mislabelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image's species as judged by a head that was fitted on other images."""
    features = read_table(spark, data_dir, "image_features")
    return label_checks.find_mislabelled_images(features, cat.species_label_index(features).cache())


def search_head_settings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Accuracy of a species head per learning rate and batch size, and which pair was chosen.

    The chosen head is saved with its label map and settings, and the history of every pair beside it.
    """
    features = read_table(spark, data_dir, "image_features")
    index = cat.species_label_index(features.where("split = 'train'")).cache()
    model, tries = label_checks.fit_settings_grid(features, index)
    root, search = models_root(spark, root), f"search-{uuid.uuid4().hex[:8]}"
    MT.save_histories(spark, root, {f"{search}-{t['rate']}-{t['batch_size']}": t["fit"].history for t in tries})
    best = next(t for t in tries if t["chosen"])
    labels = index.select(F.lit("species").alias("head"), F.col("species").alias("name"), F.col("species_id").alias("id"))
    MT.save_run(spark, root, f"{search}-{best['rate']}-{best['batch_size']}", MT.weights_frame(spark, model.layers(best["fit"].theta)),
                labels, best["fit"].settings, {k: best[k] for k in ("tune_acc", "val_acc") if best[k] is not None})
    columns = ("rate", "batch_size", "tune_acc", "val_acc", "chosen")
    return spark.createDataFrame([tuple(t[c] for c in columns) for t in tries],
                                 "rate double, batch_size int, tune_acc double, val_acc double, chosen boolean")
