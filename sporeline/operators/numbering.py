"""Gap-free numbering of rows in an order, without sorting everything in one task.

Rows are sorted by ranges, written once, and counted per range; a row's number is the count of all
earlier ranges plus its place in its own. Only one row per range and group meets in a single window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sporeline.session import stored

_PLACE_BITS = 33


def number_rows(df: DataFrame, order: Sequence[str | Column], groups: Sequence[str] = ()) -> DataFrame:
    """Add ``position``, counted from 0 in ``order`` within each group, and ``group_rows``, the group's size.

    Nulls come first and form a group of their own. Rows that are equal in ``order`` get different
    numbers in any order. A group of any size is spread over as many tasks as its ranges.
    """
    groups = list(groups)
    place = F.monotonically_increasing_id()
    # The last sort key tells equal rows apart, so a key that many rows share still spreads over ranges.
    salted = df.withColumn("_salt", F.xxhash64(place))
    keys = [*groups, *order, "_salt"]
    sorted_rows = salted.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_salt")
    ranges = stored(sorted_rows.withColumn("_place", place), "ordered")
    ranges = ranges.withColumn("_range", F.shiftright("_place", _PLACE_BITS))
    sizes = ranges.groupBy("_range", *groups).agg(F.min("_place").alias("_first"), F.count("*").alias("_size"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(F.col("_range").alias("_r"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_first",
                         F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
                         F.sum("_size").over(whole).alias("group_rows"))
    same = F.col("_range") == F.col("_r")
    for i, group in enumerate(groups):
        same &= F.col(group).eqNullSafe(F.col(f"_g{i}"))
    return (ranges.join(sizes, same)
            .select(*df.columns, (F.col("_before") + F.col("_place") - F.col("_first")).alias("position"), "group_rows"))
