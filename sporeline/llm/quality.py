"""Document quality by pairwise ranking (Bradley-Terry) on text statistics.

A weight per statistic is learned from pairs of a good and a poor document, by logistic loss on the
difference of their statistics. Every labelled document takes part: they are dealt into groups that
are fitted side by side, and the weights of the groups are averaged. The score at which the labelled
documents split by their share of poor ones, a quantile, becomes the threshold that all scores are
scaled to.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sporeline.llm.stages import id_and_text
from sporeline.operators.numbering import number_rows
from sporeline.session import Scratch

#: Labelled documents in a group, about.
GROUP_DOCS = 20_000
#: Pairs in a group, at least; each of its documents is in one or more of them.
PAIRS = 60_000
#: The score of a document that stands right at the threshold.
THRESHOLD = 0.3
_CLASSES = np.zeros(256, np.int64)
for _k, _members in enumerate((range(0x41, 0x5B), range(0x61, 0x7B), range(0x30, 0x3A), range(0x80, 0x100),
                               b" ", b"\n\r\t", b".,;:'\"()-", b"!?", b"|/\\<>[]{}=_")):
    _CLASSES[list(_members)] = _k + 1


def text_statistics(text: str) -> list[float]:
    """Shares of character classes, and how much the words of a text repeat; all independent of its language."""
    words = text.split()
    counts = Counter(words)
    n = max(1, len(words))
    data = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(_CLASSES[data], minlength=10) / max(1, len(data))
    pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
    lines = text.split("\n")
    return [*shares, *np.sqrt(shares), len(counts) / n, pairs, max(counts.values(), default=0) / n,
            len(set(lines)) / len(lines), math.log1p(len(words)), len(data) / n / 10, float(not words),
            sum(c > 1 for c in map(counts.__getitem__, words[:-1])) / n if words else 0.0,
            sum(a == b for a, b in zip(words, words[1:])) / n]


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, statistics: np.ndarray) -> np.ndarray:
        strength = _standardize(statistics, self.mean, self.scale) @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.threshold + math.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(t or "") for t in batch.column(1).to_pylist()]
        yield pa.record_batch({"doc_id": batch.column(0), "x": pa.array(rows, pa.list_(pa.float64()))})


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(-1, len(text_statistics("")))


def _pairs(good: np.ndarray, poor: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a good and a poor document, in which each occurs as often as the others of its kind, give or take one."""
    longest = max(len(good), len(poor))
    n = longest * math.ceil(PAIRS / longest)
    return tuple(np.concatenate([rng.permutation(kind) for _ in range(math.ceil(n / len(kind)))])[:n] for kind in (good, poor))


def _standardize(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((x - mean) / scale, -8, 8)


def _fit_group(mean: np.ndarray, scale: np.ndarray):
    def fit(table: pa.Table) -> pa.Table:
        x, y = _matrix(table["x"]), table["label"].to_numpy()
        order = np.lexsort([*x.T, y])
        z, y = _standardize(x[order], mean, scale), y[order]
        fitted = []
        if (y > 0).any() and (y <= 0).any():
            good, poor = _pairs(np.flatnonzero(y > 0), np.flatnonzero(y <= 0), np.random.default_rng(11))
            gap = z[good] - z[poor]
            w, m, v = np.zeros(len(mean)), np.zeros(len(mean)), np.zeros(len(mean))
            for step in range(1, 401):
                grad = -(gap / (1 + np.exp(np.clip(gap @ w, -30, 30)))[:, None]).mean(0) + 1e-3 * w
                m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
                w -= 0.03 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
            fitted = [w.tolist()]
        return pa.table({"n": pa.array([len(y)] * len(fitted), pa.int64()), "weights": pa.array(fitted, pa.list_(pa.float64()))})
    return fit


def _strengths(mean: np.ndarray, scale: np.ndarray, weights: np.ndarray):
    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"strength": pa.array(_standardize(_matrix(batch.column(0)), mean, scale) @ weights)})
    return strengths


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                text_col: str = "text", group_docs: int = GROUP_DOCS) -> QualityModel:
    """Learn from all labelled documents (label 1 is good, 0 poor; null labels are left out).

    With only one kind of label there are no pairs, and every document scores at the threshold.
    """
    scratch = Scratch(docs.sparkSession)
    named = labels.select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("label")).where("label is not null")
    texts = id_and_text(docs, id_col, text_col)
    # The statistics are joined with the labels, not the texts, which would all be shuffled.
    found = texts.mapInArrow(_statistics, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, x array<double>")
    rows = scratch.store(found.join(named, "doc_id"), "labelled-statistics")
    try:
        return _fit(rows, group_docs)
    finally:
        scratch.drop("labelled-statistics")


def _fit(rows: DataFrame, group_docs: int) -> QualityModel:
    width = len(text_statistics(""))
    total, poor = rows.agg(F.count("*"), F.count_if(F.col("label") <= 0)).first()
    if poor in (0, total):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    spread = rows.select(F.posexplode("x").alias("k", "v")).groupBy("k").agg(F.avg("v"), F.stddev_pop("v")).orderBy("k").collect()
    mean, scale = np.array([r[1] for r in spread]), np.maximum([r[2] for r in spread], 1e-6)
    groups = math.ceil(total / group_docs)
    part = F.array(F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    if min(poor, total - poor) < 100 * groups:
        # Some groups would have few documents of the rare kind, or none, so each gets all of them.
        rare = F.col("label") <= 0 if 2 * poor < total else F.col("label") > 0
        part = F.when(rare, F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).otherwise(part)
    fitted = (rows.withColumn("part", F.explode(part)).groupBy("part")
              .applyInArrow(_fit_group(mean, scale), "n long, weights array<double>").collect())
    weights = np.average([r["weights"] for r in fitted], axis=0, weights=[r["n"] for r in fitted])
    ordered = number_rows(rows.select("x").mapInArrow(_strengths(mean, scale, weights), "strength double"), ["strength"])
    middle = ordered.where(F.col("position").isin(poor - 1, poor)).agg(F.avg("strength")).first()[0]
    return QualityModel(mean, scale, weights, middle)


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([text_statistics(t or "") for t in batch.column(1).to_pylist()])
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(
                model.value.score(x) if len(x) else [], pa.float64())})
    return score


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher is better) of every document; null texts count as empty."""
    texts = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(_score(shared), f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
