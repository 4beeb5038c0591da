"""Image-column jobs: fetch outcomes, decoding, resizing, augmentation and scaling.

Row selection, joins and random draws stay in Spark expressions; only the
per-image pixel kernels run in Python, on batches with
``(height, width, pixels)`` columns. Draws come from hashes of
(seed, epoch, url), so an augmented image is reproducible across retries.
Full-size tensors are produced only at the end of a chain and are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from sporeline.functions import pixels as P
from sporeline.functions.hashing import draw_u32
from sporeline.sources.photos import BATCH_BYTES, PIXELS, decode_pngs, in_batches, is_jpeg, read_jpegs

VALUES = "height int, width int, values array<float>"
SCALED = "preset string, values array<float>"
DEFAULT_SEED = 42


@pandas_udf(T.BooleanType())
def complete_image_udf(body: pd.Series) -> pd.Series:
    return body.map(lambda b: P.is_complete_image(None if b is None else bytes(b)))


def _map_images(images: DataFrame, make: Callable[[dict], list[dict]], added: str, size: str) -> DataFrame:
    """The columns of each image besides its pixels, with the columns ``added`` that ``make`` gives for its row.

    Results leave the worker in frames of bounded size; ``size`` names the column that takes the space.
    """
    keep = [c for c in images.columns if c not in ("height", "width", "pixels", "values")]

    def results(frame: pd.DataFrame, made: list[tuple[int, dict]]) -> pd.DataFrame:
        new = {c: pd.Series([m[c] for _, m in made], dtype="Int32" if c in ("height", "width") else object) for c in made[0][1]}
        return frame[keep].iloc[[i for i, _ in made]].reset_index(drop=True).assign(**new)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            made, total = [], 0
            for i, values in enumerate(zip(*(frame[c] for c in frame.columns))):
                for new in make(dict(zip(frame.columns, values))):
                    made.append((i, new))
                    total += 0 if new[size] is None else memoryview(new[size]).nbytes
                if total >= BATCH_BYTES:
                    yield results(frame, made)
                    made, total = [], 0
            if made:
                yield results(frame, made)

    types = "".join(f"`{c}` {images.schema[c].dataType.simpleString()}, " for c in keep)
    return images.mapInPandas(run, types + added)


def _image(row: dict) -> np.ndarray:
    return P.from_bytes(int(row["height"]), int(row["width"]), row["pixels"])


def _pixel_columns(image: np.ndarray) -> dict:
    return {"height": image.shape[0], "width": image.shape[1], "pixels": np.ascontiguousarray(image, np.uint8).tobytes()}


def _value_columns(row: dict, values: np.ndarray) -> dict:
    return {"height": row["height"], "width": row["width"], "values": values.astype(np.float32).reshape(-1)}


# ---------------------------------------------------------------- fetch outcomes

def kernel_partitions(spark) -> int:
    """Partitions for stages that run Python image kernels: the session's shuffle parallelism,
    set explicitly so that adaptive coalescing of small inputs cannot fold the CPU-heavy
    work into a few tasks."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def final_responses(fetch_responses: DataFrame) -> DataFrame:
    """Per URL the response of its greatest attempt (verbatim copies collapse).

    Responses are hash-partitioned by URL once; the window reuses that
    partitioning, and so do the kernels and joins on URL that follow.
    """
    spread = fetch_responses.repartition(kernel_partitions(fetch_responses.sparkSession), "url")
    last = Window.partitionBy("url").orderBy(F.col("attempt").desc(), F.col("fetched_at").desc())
    return spread.withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1).drop("_r")


def fetch_status(status_code: Column, body: Column) -> Column:
    """'ok' for a 200 whose body is a complete image, 'decode_error' for another 200,
    'download_error' otherwise."""
    return (F.when(status_code.isNull() | (status_code != 200), F.lit("download_error"))
            .when(complete_image_udf(F.when(status_code == 200, body)), F.lit("ok"))
            .otherwise(F.lit("decode_error")))


def classify_fetches(fetch_responses: DataFrame) -> DataFrame:
    """Outcome of each URL's last attempt; bodies are judged where they are read and never shuffled."""
    status = fetch_status(F.col("status_code"), F.col("body")).alias("status")
    last = F.max(F.struct("attempt", "fetched_at", status, "error")).alias("last")
    return fetch_responses.groupBy("url").agg(last).select(
        "url", F.col("last.attempt").alias("final_attempt"), "last.status", "last.error", "last.fetched_at")


def fetch_status_counts(fetch_responses: DataFrame) -> DataFrame:
    return (classify_fetches(fetch_responses).groupBy("status")
            .agg(F.count(F.lit(1)).alias("n_urls")))


def decode_fetched_images(fetch_responses: DataFrame, side: int | None = None) -> DataFrame:
    """One row per URL: RGB raster of an 'ok' final response, NULLs otherwise; ``side`` resizes it to a square."""
    final = final_responses(fetch_responses).select("url", "status_code", "body")
    return decode_responses(final, fetch_responses, side)


def decode_responses(final: DataFrame, fetch_responses: DataFrame, side: int | None = None) -> DataFrame:
    """The rows of ``final`` with ``status``, ``height``, ``width`` and ``pixels`` in place of ``status_code`` and ``body``.

    Each body of a 200 response is decoded once; one that decodes is 'ok' and one that does not
    is a 'decode_error', the same rule as the status check. ``fetch_responses`` holds all bodies.
    """
    keep = [c for c in final.columns if c not in ("status_code", "body")]
    fetched = F.coalesce(F.col("status_code") == 200, F.lit(False))
    photo = fetched & F.coalesce(is_jpeg("body"), F.lit(False))
    plain = final.where(~photo).select(F.struct(*keep, fetched.alias("fetched")).alias("key"), F.when(fetched, F.col("body")).alias("body"))
    plain = decode_pngs(plain, side).select("key.*", "height", "width", "pixels")
    # Equal bodies are one file for the reader.
    bodies = fetch_responses.where(photo).select(F.md5("body").alias("key"), "body").dropDuplicates(["key"])
    photos = (final.where(photo).select(*keep, F.lit(True).alias("fetched"), F.md5("body").alias("key"))
              .join(read_jpegs(bodies, side), "key", "left").drop("key"))
    status = (F.when(~F.col("fetched"), F.lit("download_error"))
              .when(F.col("pixels").isNotNull(), F.lit("ok")).otherwise(F.lit("decode_error")))
    return plain.unionByName(photos).select(*keep, status.alias("status"), "height", "width", "pixels")


def ok_images(fetch_responses: DataFrame) -> DataFrame:
    return decode_fetched_images(fetch_responses).where(F.col("status") == "ok").select(
        "url", "height", "width", "pixels")


# ---------------------------------------------------------------- geometry and augmentation

def _redrawn(images: DataFrame, change: Callable[[np.ndarray, dict], np.ndarray]) -> DataFrame:
    """Every image changed by a function of its pixels and its row; missing ones stay missing."""
    def make(row: dict) -> list[dict]:
        if row["pixels"] is None:
            return [dict.fromkeys(("height", "width", "pixels"))]
        return [_pixel_columns(change(_image(row), row))]

    return _map_images(images, make, PIXELS, "pixels")


def resize_images(images: DataFrame, side: int = 224, antialias: bool = True, key: str = "url") -> DataFrame:
    return _redrawn(images, lambda image, _: P.resize_bytes(image, side, antialias))


def flip_flags(seed: int, epoch: int, key: str = "url") -> tuple[Column, Column]:
    u = draw_u32(seed, "flip", F.lit(epoch), key)
    return (F.pmod(u, F.lit(2)) == 1), (F.pmod(F.floor(u / F.lit(2)), F.lit(2)) == 1)


def random_flip(images: DataFrame, seed: int = DEFAULT_SEED, epoch: int = 1, key: str = "url",
                when: Column | None = None) -> DataFrame:
    """Independent left-right and top-bottom mirrors, each with probability 1/2."""
    hf, vf = flip_flags(seed, epoch, key)
    if when is not None:
        hf, vf = hf & when, vf & when
    flagged = images.withColumn("h_flip", hf).withColumn("v_flip", vf)
    return _redrawn(flagged, lambda image, row: P.flip(image, bool(row["h_flip"]), bool(row["v_flip"])))


def random_rot90(images: DataFrame, seed: int = DEFAULT_SEED, epoch: int = 1, key: str = "url",
                 when: Column | None = None) -> DataFrame:
    """k counter-clockwise quarter turns, k uniform on 1..4, drawn per image and epoch."""
    k = (F.pmod(draw_u32(seed, "rot90", F.lit(epoch), key), F.lit(4)) + 1).cast("int")
    if when is not None:
        k = F.when(when, k).otherwise(F.lit(4))
    flagged = images.withColumn("k", k)
    return _redrawn(flagged, lambda image, row: P.rot90(image, row["k"]))


def normalize_channels(images: DataFrame) -> DataFrame:
    def make(row: dict) -> list[dict]:
        if row["pixels"] is None:
            return [{"height": row["height"], "width": row["width"], "values": None}]
        return [_value_columns(row, P.normalize_chw(_image(row)))]

    return _map_images(images, make, VALUES, "values").select(*[c for c in images.columns if c != "pixels"], "values")


SCALE_PRESETS = {
    "symmetric": (1.0 / 127.5, -1.0),
    "export": (P.EXPORT_SCALE, tuple(-m / s for m, s in zip(P.CHANNEL_MEAN, P.CHANNEL_STD))),
}


def scale_pixels(images: DataFrame, presets: tuple[str, ...] = ("symmetric", "export")) -> DataFrame:
    """x * scale + bias per value (HWC layout kept), one row per image and preset."""
    def make(row: dict) -> list[dict]:
        return [{"preset": name, "values": None if row["pixels"] is None else
                 P.scale_hwc(_image(row), *SCALE_PRESETS[name]).astype(np.float32).reshape(-1)} for name in presets]

    return _map_images(images.select("url", "height", "width", "pixels"), make, SCALED, "values")


def denormalize(normalized: DataFrame) -> DataFrame:
    def make(row: dict) -> list[dict]:
        if row["values"] is None:
            return [{"height": row["height"], "width": row["width"], "values": None}]
        chw = np.asarray(row["values"], dtype=np.float64).reshape(3, int(row["height"]), int(row["width"]))
        return [_value_columns(row, P.denormalize_chw(chw))]

    return _map_images(normalized.select("url", "height", "width", "values"), make, VALUES, "values")


# ---------------------------------------------------------------- input paths
# Model inputs are float32 tensors stored as little-endian bytes with their shape
# (channels, height, width for the standardized path; height, width, channels for
# the symmetric path), a fraction of the size of an array<float> column.

TENSOR_COLUMNS = ["url", "layout", "d0", "d1", "d2", "tensor"]

def _with_tensors(flagged: DataFrame, make, layout: str, shape: tuple[int, int, int]) -> DataFrame:
    """The draws of each image and its tensor, in batches of bounded size."""
    draws = [c for c in flagged.columns if c not in ("height", "width", "pixels")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([*(batch.schema.field(c) for c in draws), pa.field("tensor", pa.binary())])
            rows = ({**{c: row[c] for c in draws},
                     "tensor": None if row["pixels"] is None else make(P.from_bytes(row["height"], row["width"], row["pixels"]), row)}
                    for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)))
            yield from in_batches(rows, schema, "tensor")

    types = ", ".join(f"{c} {flagged.schema[c].dataType.simpleString()}" for c in draws)
    sizes = [F.lit(n).alias(f"d{i}") for i, n in enumerate(shape)]
    return flagged.mapInArrow(run, f"{types}, tensor binary").select(*draws, F.lit(layout).alias("layout"), *sizes, "tensor")


def prepare_model_inputs(images: DataFrame, side: int = 224, seed: int = DEFAULT_SEED, epoch: int = 1,
                         train: Column | None = None) -> DataFrame:
    """Resize (antialiased) → random flips for training rows → channel standardization."""
    train = F.lit(True) if train is None else train
    hf, vf = flip_flags(seed, epoch)
    flagged = images.select("url", (hf & train).alias("h_flip"), (vf & train).alias("v_flip"), "height", "width", "pixels")

    def make(image: np.ndarray, row: dict) -> bytes:
        x = P.flip(P.resize_bytes(image, side, antialias=True), row["h_flip"], row["v_flip"])
        return P.normalize_chw(x).astype("<f4").tobytes()

    return _with_tensors(flagged, make, "CHW", (3, side, side))


def augment_train_images(images: DataFrame, side: int = 224, seed: int = DEFAULT_SEED, epoch: int = 1,
                         train: Column | None = None) -> DataFrame:
    """Scale to [-1, 1] → bilinear resize without antialiasing → random flips and quarter
    turns for training rows; the tensor stays in height-width-channel layout."""
    train = F.lit(True) if train is None else train
    hf, vf = flip_flags(seed, epoch)
    k = (F.pmod(draw_u32(seed, "rot90", F.lit(epoch), "url"), F.lit(4)) + 1).cast("int")
    flagged = images.select("url", (hf & train).alias("h_flip"), (vf & train).alias("v_flip"), F.when(train, k).otherwise(F.lit(4)).alias("k"),
                            "height", "width", "pixels")

    def make(image: np.ndarray, row: dict) -> bytes:
        x = P.resize(P.scale_hwc(image, 1.0 / 127.5, -1.0), side, side, antialias=False)
        return np.ascontiguousarray(P.rot90(P.flip(x, row["h_flip"], row["v_flip"]), row["k"]), dtype="<f4").tobytes()

    return _with_tensors(flagged, make, "HWC", (side, side, 3))


def retry_candidates(fetch_responses: DataFrame, budget: int = 3) -> DataFrame:
    """URLs to fetch again: the last attempt timed out or met a server error, and fewer than
    ``budget`` attempts were made. No image body is read."""
    last = fetch_responses.groupBy("url").agg(F.max(F.struct("attempt", "status_code", "error")).alias("last"))
    reason = (F.when(F.col("last.status_code").between(500, 599), F.lit("server_error"))
              .when(F.col("last.status_code").isNull() & (F.col("last.error") == "timeout"), F.lit("timeout")))
    return (last.withColumn("reason", reason).where(F.col("reason").isNotNull() & (F.col("last.attempt") < budget))
            .select("url", "reason", (F.col("last.attempt") + 1).cast("int").alias("next_attempt")))


RETRY_CANDIDATES_SQL = """
SELECT url, CASE WHEN status_code IS NULL THEN 'timeout' ELSE 'server_error' END AS reason,
       CAST(attempt + 1 AS INTEGER) AS next_attempt
FROM (SELECT DISTINCT url, attempt, status_code, error FROM fetch_responses
      QUALIFY rank() OVER (PARTITION BY url ORDER BY attempt DESC) = 1)
WHERE attempt < 3 AND (status_code BETWEEN 500 AND 599 OR status_code IS NULL AND error = 'timeout')
"""


def fetch_retry_report(fetch_responses: DataFrame) -> DataFrame:
    """Per URL: distinct attempts made, the final attempt, its outcome, and seconds from the
    first response to the final one (to size retry budgets and timeouts)."""
    spans = (fetch_responses.groupBy("url")
             .agg(F.countDistinct("attempt").alias("n_attempts"), F.min("fetched_at").alias("_first")))
    final = classify_fetches(fetch_responses)
    return final.join(spans, "url").select(
        "url", "n_attempts", "final_attempt", "status", "error",
        (F.unix_micros("fetched_at") - F.unix_micros("_first")).cast("double").alias("_us")).select(
        "url", "n_attempts", "final_attempt", "status", "error", (F.col("_us") / 1e6).alias("seconds_to_final"))
