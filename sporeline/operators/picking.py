"""Exact, reproducible random picks per group that stay balanced under skew.

A row's draw depends on its id alone, so the same rows are picked however large a group is and
however the input is partitioned. Ranks come from ``number_rows``, which spreads a hot group over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sporeline.functions.hashing import draw_u32
from sporeline.operators.numbering import number_rows


def pick_exactly(df: DataFrame, group_cols: Sequence[str], quota: Column, seed: int | str,
                 purpose: str, id_cols: Sequence[str]) -> DataFrame:
    """Add boolean ``picked``: exactly min(quota, group size) random rows of each group.

    ``quota`` must have the same value on every row of a group; it may use ``group_rows``, the group's size.
    """
    drawn = df.withColumn("_draw", draw_u32(seed, purpose, *id_cols))
    ranked = number_rows(drawn, ["_draw", *id_cols], group_cols)
    return ranked.withColumn("picked", F.col("position") < quota).drop("_draw", "position", "group_rows")
