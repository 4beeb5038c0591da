"""Checks of labelled photo files: which are whole, and which validation photos were trained on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from sporeline.functions import pixels as P
from sporeline.session import stored
from sporeline.sources.photos import read_photos

LUMINANCE = np.array([0.299, 0.587, 0.114])
CELLS = 8
#: Copies are closer than SAME; nothing farther than APART counts as one. Both are mean differences of cells.
SAME, APART = 2.0, 4.0
#: Photos this close are represented by one of them, first where they are read and once more among all.
THIN = (APART - SAME) / 2


HEADER = T.StructType([T.StructField("format", T.StringType()), T.StructField("height", T.IntegerType()),
                       T.StructField("width", T.IntegerType())])


@pandas_udf(HEADER)
def _header(body: pd.Series) -> pd.DataFrame:
    found = [P.image_header(b) or (None, None, None) for b in body]
    return pd.DataFrame(found, columns=["format", "height", "width"]).astype({"height": "Int32", "width": "Int32"})


def audit_photo_files(photos: DataFrame) -> DataFrame:
    """Per photo, whether its body is a complete JPEG or PNG, with format and size from its own header."""
    found = photos.select("photo_id", _header("body").alias("h"))
    status = F.when(F.col("h.format").isNull(), F.lit("broken")).otherwise(F.lit("ok"))
    return found.select("photo_id", status.alias("status"), "h.*")


def _patterns() -> np.ndarray:
    """Signs for the 64 cells: all alike, middle against rim, half against half, and their products.

    A sum under such signs differs between two photos by no more than their distance. Photos of a subject
    before a background differ most in the first four.
    """
    one, half = np.ones(CELLS), np.repeat([1, -1], CELLS // 2)
    rim = np.roll(half, CELLS // 4)
    pairs = [(one, one), (one, rim), (rim, one), (rim, rim), (one, half), (half, one), (half, half), (half, rim), (rim, half)]
    return np.stack([np.outer(a, b).ravel() for a, b in pairs]) / CELLS ** 2


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cell means of each photo, and its place along the patterns."""
    patterns = _patterns()
    for batch in batches:
        cells = [P.cell_means(P.from_bytes(row["height"], row["width"], row["pixels"]) @ LUMINANCE, CELLS).ravel()
                 for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))]
        cells = np.array(cells).reshape(-1, CELLS ** 2)
        yield pa.record_batch({"photo_id": batch.column(0), "cells": pa.array(list(cells), pa.list_(pa.float64())),
                               "places": pa.array(list(cells @ patterns.T), pa.list_(pa.float64()))})


def photo_cells(photos: DataFrame) -> DataFrame:
    """``photo_id``, ``cells`` (64 mean brightnesses) and ``places`` of every complete photo."""
    kind = photos.schema["photo_id"].dataType.simpleString()
    pixels = read_photos(photos.select(F.col("photo_id").alias("key"), "body"))
    return pixels.mapInArrow(_sketch, f"photo_id {kind}, cells array<double>, places array<double>")


def _representatives(cells: np.ndarray) -> np.ndarray:
    """Rows such that every photo is within THIN of one of them."""
    left, kept = np.arange(len(cells)), []
    while len(left):
        kept.append(left[0])
        left = left[np.abs(cells[left] - cells[left[0]]).mean(axis=1) > THIN]
    return np.array(kept, np.int64)


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch without the photos that others represent; only photos with the same ``box`` are compared."""
    for batch in batches:
        cells = np.array(batch["cells"].to_pylist()).reshape(-1, CELLS ** 2)
        boxes = batch["box"].to_numpy()
        order = np.argsort(boxes, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(boxes[order])) + 1) if len(order) else []
        kept = [rows if len(rows) == 1 else rows[_representatives(cells[rows])] for rows in groups]
        yield batch.take(pa.array(np.concatenate([np.zeros(0, np.int64), *kept])))


def _bucket(spread: float) -> str:
    """The buckets that places up to ``spread`` away fall into; they are twice APART wide, so at most two a pattern."""
    ends = [f"array_distinct(array(floor((places[{k}] - {spread}) / {2 * APART}), floor((places[{k}] + {spread}) / {2 * APART})))"
            for k in range(4)]
    tuples = "array('')"
    for end in ends:
        tuples = f"flatten(transform({tuples}, t -> transform({end}, e -> concat(t, ':', e))))"
    return tuples


def near_training_photos(cells: DataFrame) -> DataFrame:
    """Each validation photo (``photo_id``) within SAME of a training photo, with a training photo within APART (``train_id``).

    ``cells`` are those of ``photo_cells`` with the ``split``. Only photos alike in the first four patterns meet, and
    all 64 cells are compared only where no pattern tells two photos apart.
    """
    box = F.xxhash64(F.expr(f"transform(places, p -> floor(p / {2 * APART}))"))
    train = cells.where("split = 'train'").drop("split").withColumn("box", box)
    train = train.mapInArrow(_thin, train.schema).repartition("box").sortWithinPartitions("box").mapInArrow(_thin, train.schema)
    train = train.select(F.element_at(F.expr(_bucket(0.0)), 1).alias("bucket"), F.col("photo_id").alias("train_id"),
                         F.col("cells").alias("other"), F.col("places").alias("there"))
    asked = cells.where("split = 'val'").select("photo_id", "cells", "places", F.explode(F.expr(_bucket(APART))).alias("bucket"))
    alike = " and ".join(f"abs(places[{k}] - there[{k}]) <= {APART}" for k in range(len(_patterns())))
    distance = f"aggregate(zip_with(cells, other, (x, y) -> abs(x - y)), 0D, (s, d) -> s + d) / {CELLS ** 2}"
    return (asked.join(train, "bucket").where(f"{alike} and {distance} <= {APART}")
            .groupBy("photo_id").agg(F.min("train_id").alias("train_id")))


def find_photo_overlap(photos: DataFrame) -> DataFrame:
    """Validation photos whose picture is also among the training photos, saved anew or not.

    Photos are compared by the mean brightness of 8 x 8 cells. Each validation photo within SAME of a
    training photo gets a row; ``train_id`` is a training photo within APART. Thousands of training photos
    of one picture are represented by a few of them, so a common picture makes no more pairs than others.
    ``same_file`` tells whether a training photo has the same bytes.
    """
    near = near_training_photos(stored(photo_cells(photos).join(photos.select("photo_id", "split"), "photo_id"), "photo-cells"))
    files = photos.select("photo_id", "split", F.sha2("body", 256).alias("file"))
    known = files.where("split = 'train'").select("file").distinct().withColumn("same", F.lit(True))
    same = files.where("split = 'val'").join(known, "file").select("photo_id", "same")
    return near.join(same, "photo_id", "left").select("photo_id", "train_id", F.coalesce("same", F.lit(False)).alias("same_file"))
