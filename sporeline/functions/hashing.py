"""Identifiers and reproducible random draws derived from hashes.

A draw is a pure function of (seed, purpose, row id): it survives task retries,
repartitioning and reruns, and can be recomputed in any SQL engine with MD5.
A distinct ``purpose`` keeps draws for different decisions independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_id(col: str | Column) -> Column:
    """Lowercase hex MD5 of the URL's UTF-8 text (of the address, not the image)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(c)


def draw_hex(seed: int | str, purpose: str, *ids: str | Column) -> Column:
    """MD5 hex of ``seed:purpose:id...``; orders rows uniformly at random."""
    parts = [F.lit(str(seed)), F.lit(purpose)]
    parts += [F.col(i) if isinstance(i, str) else i for i in ids]
    return F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))


def draw_u32(seed: int | str, purpose: str, *ids: str | Column) -> Column:
    """An integer uniform on [0, 2^32) from the first 8 hex digits of the draw."""
    return F.conv(F.substring(draw_hex(seed, purpose, *ids), 1, 8), 16, 10).cast("long")
