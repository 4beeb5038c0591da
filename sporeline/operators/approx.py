"""One-pass approximate summaries: heavy-hitter species, distinct URLs, class-size quantiles.

Heavy hitters use a mergeable Misra-Gries summary (Agarwal et al., "Mergeable
Summaries", 2012): each partition keeps at most ``k`` counters, partition
summaries are summed per key and the (k+1)-th largest total is subtracted, so
each estimate is at most ``n / (k + 1)`` below the true count and never above
it. Only summaries (k rows per partition) are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sporeline.functions.nulls import map_null_tokens

SUMMARY = T.StructType([T.StructField("key", T.StringType()), T.StructField("count", T.LongType())])
N_KEY = "\u0000rows"


def _prune(counters: Counter, k: int) -> Counter:
    """Keep at most k counters: subtract the (k+1)-th largest count from all, drop non-positive."""
    if len(counters) <= k:
        return counters
    cut = sorted(counters.values(), reverse=True)[k]
    return Counter({key: c - cut for key, c in counters.items() if c > cut})


def _misra_gries(batches, column: str, k: int):
    counters: Counter = Counter()
    n = 0
    for b in batches:
        if b.num_rows == 0:
            continue
        n += b.num_rows
        counts = pc.value_counts(b.column(column))
        for key, c in zip(counts.field("values").to_pylist(), counts.field("counts").to_pylist()):
            counters[key] += c
        counters = _prune(counters, k)
    keys = [N_KEY, *counters.keys()]
    values = [n, *counters.values()]
    yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(values, pa.int64())],
                                     names=["key", "count"])


def heavy_hitters(df: DataFrame, column: str, support: float = 0.02, error: float = 0.005) -> DataFrame:
    """Keys with estimated counts of at least ``(support - error) * n``.

    Estimates are at most ``error * n`` below the truth and never above it, so
    every key with a true share of ``support`` or more is reported and no key
    with a true count below ``(support - error) * n`` is.
    """
    k = math.ceil(1.0 / error)

    def summarize(batches):
        return _misra_gries(batches, column, k)

    parts = df.select(column).where(F.col(column).isNotNull()).mapInArrow(summarize, SUMMARY)
    totals = parts.groupBy("key").agg(F.sum("count").alias("total")).cache()
    n = totals.where(F.col("key") == N_KEY).select("total").first()
    n = 0 if n is None else n[0]
    ranked = totals.where(F.col("key") != N_KEY).orderBy(F.col("total").desc()).limit(k + 1).collect()
    cut = ranked[k].total if len(ranked) > k else 0
    threshold = (support - error) * n
    out = totals.where(F.col("key") != N_KEY).select(F.col("key").alias(column),
                                                      (F.col("total") - F.lit(cut)).alias("est_count"))
    return out.where(F.col("est_count") >= F.lit(threshold))


def approx_species_frequency(split_records: DataFrame, support: float = 0.02, error: float = 0.0025) -> DataFrame:
    """Heavily observed train species with approximate counts (one pass over the records)."""
    train = split_records.where(F.col("split") == "train")
    return heavy_hitters(train, "species", support, error).select("species", F.col("est_count").cast("long"))


def approx_distinct_urls(multimedia: DataFrame, rsd: float = 0.007, exact_below: int = 1500) -> DataFrame:
    """Per media type: estimated distinct URLs and distinct records with a URL.

    HyperLogLog++ with 2^15 registers (relative standard error about 0.6%, so
    2% is more than three standard errors); groups whose estimate is small are
    counted exactly (their distinct sets are small, so the exact count shuffles
    little after map-side dedup).
    """
    mapped = map_null_tokens(multimedia.select("type", "gbifID", "identifier"), ["gbifID", "identifier"])
    # rows without a URL stay as nulls, which no count includes, so that their type keeps its row
    rows = mapped.withColumn("gbifID", F.when(F.col("identifier").isNotNull(), F.col("gbifID")))
    # one sketch per (type, kind) instead of two sketch columns: half the buffer work
    stacked = rows.select("type", F.explode(F.array(
        F.struct(F.lit("url").alias("kind"), F.col("identifier").alias("value")),
        F.struct(F.lit("record").alias("kind"), F.col("gbifID").alias("value")))).alias("v")).select("type", "v.*")
    # the estimates are one row per (type, kind); they are read once and small groups recounted exactly
    est = {(r.type, r.kind): r.approx for r in
           stacked.groupBy("type", "kind").agg(F.approx_count_distinct("value", rsd).alias("approx")).collect()}
    small = [key for key, n in est.items() if n < exact_below]
    if small:
        cond = F.lit(False)
        for t, k in small:
            cond = cond | ((F.col("type") == t) & (F.col("kind") == k) if t is not None
                           else F.col("type").isNull() & (F.col("kind") == k))
        for r in stacked.where(cond).groupBy("type", "kind").agg(F.countDistinct("value").alias("n")).collect():
            est[(r.type, r.kind)] = r.n
    types = sorted({t for t, _ in est}, key=lambda t: (t is None, t))
    spark = multimedia.sparkSession
    return spark.createDataFrame([(t, float(est.get((t, "url"), 0)), float(est.get((t, "record"), 0))) for t in types],
                                 "type string, n_urls double, n_records double")


def approx_class_size_quantiles(manifest: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000,
                                split: str = "train") -> DataFrame:
    """Approximate quantiles of images per class (rank error at most m / accuracy)."""
    sizes = manifest.where(F.col("split") == split).groupBy("species").agg(F.count(F.lit(1)).alias("n"))
    qarr = F.percentile_approx("n", list(qs), accuracy)
    return sizes.agg(qarr.alias("v")).select(
        F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"))
