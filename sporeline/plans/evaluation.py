"""Evaluation and training-history jobs over scored images and the batch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sporeline.operators import metrics
from sporeline.sources.tables import read_table


def _logits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_logits")


def _epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.epoch_metrics(read_table(spark, data_dir, "batch_log"))


def topk_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted species id and five best ids per scored image."""
    return metrics.topk_predictions(_logits(spark, data_dir))


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species, genus and total cross-entropy per scored image."""
    return metrics.cross_entropy_loss(_logits(spark, data_dir))


def softmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities per scored image."""
    return metrics.softmax_scores(_logits(spark, data_dir))


def evaluate_topk_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1..5 accuracy and mean loss per evaluated run."""
    return metrics.evaluate_topk_accuracy(_logits(spark, data_dir))


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-weighted metrics per run, stage, epoch and phase."""
    return _epochs(spark, data_dir)


def history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and val curves side by side."""
    return metrics.history_wide(_epochs(spark, data_dir))


def early_stop_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stopping epoch under the val-loss patience rule."""
    return metrics.early_stop_loss(_epochs(spark, data_dir))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The epoch whose weights are kept."""
    em = _epochs(spark, data_dir)
    return metrics.best_epoch(em, metrics.early_stop_loss(em))


def early_stop_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stopping epoch under the val-accuracy minimum-gain rule."""
    return metrics.early_stop_accuracy(_epochs(spark, data_dir))


def plateau_lr_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce-on-plateau learning rate next to the logged rate."""
    return metrics.plateau_lr_schedule(_epochs(spark, data_dir))


def save_topk_accuracy(spark: SparkSession, data_dir: str, models_root: str) -> DataFrame:
    """Evaluate every run and save its accuracies and mean loss with the run's other outputs."""
    from sporeline.sources.model_tables import save_run_metrics
    per_run = metrics.evaluate_topk_accuracy(_logits(spark, data_dir))
    cols = ["n_rows", *[f"top_{k}_acc" for k in range(1, 6)], "mean_loss"]
    save_run_metrics(per_run, models_root, cols)
    return spark.read.parquet(f"{models_root}/metrics")


def class_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, precision and the most frequent mistake per run and species class."""
    return metrics.class_error_report(_logits(spark, data_dir))


def confidence_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure each run must be before its answers reach the wanted accuracies."""
    return metrics.confidence_cutoffs(_logits(spark, data_dir))
