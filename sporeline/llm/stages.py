"""Small helpers shared by the document jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.session import Scratch

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS_PER_BATCH = 1000


def bound_text_batches(spark: SparkSession) -> None:
    """Send at most ROWS_PER_BATCH texts to a Python worker at once, unless the session sets its own number.

    Spark's default of 10,000 rows can put a whole file split of texts into one batch, which the
    executor and the worker both hold.
    """
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, str(ROWS_PER_BATCH))


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns a text job needs, under fixed names; other columns cannot clash."""
    bound_text_batches(docs.sparkSession)
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))


def fold(column: str, buckets: int) -> Column:
    """``crc32(id as text) mod buckets``: a fixed split of rows that depends on the id alone."""
    return F.crc32(F.col(column).cast("string")) % F.lit(buckets)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b), as (node, component).

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. Both aggregate before they shuffle; the number of
    rounds grows with the logarithm of the longest path. The result is stored as ``components``.
    """
    links = scratch.store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                          "components")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = scratch.store(small.select("a", F.col("m").alias("b"))
                              .unionByName(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                              .distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
