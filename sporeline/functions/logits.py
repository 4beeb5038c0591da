"""Expressions over logit arrays, evaluated JVM-side with higher-order array functions.

Class ids are 0-based positions. Log-sum-exp is one online fold per row
(running maximum and rescaled sum), so logits in the thousands stay finite,
and every per-row quantity is computed once: softmax and the loss are taken in
the fold's finish step, and comparisons against the true logit read a plain
column, so each row costs O(classes).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fold(col: str, finish: str) -> Column:
    x = "CAST(x AS DOUBLE)"
    return F.expr(
        f"aggregate(`{col}`, named_struct('m', CAST('-Infinity' AS DOUBLE), 's', CAST(0 AS DOUBLE)), "
        f"(a, x) -> IF({x} > a.m, named_struct('m', {x}, 's', a.s * exp(a.m - {x}) + 1), "
        f"IF({x} = CAST('-Infinity' AS DOUBLE), a, named_struct('m', a.m, 's', a.s + exp({x} - a.m)))), a -> {finish})")


def cross_entropy(col: str, label: str) -> Column:
    """log(sum_j exp(z_j)) - z_y."""
    return _fold(col, f"a.m + ln(a.s) - CAST(get(`{col}`, `{label}`) AS DOUBLE)")


def softmax(col: str) -> Column:
    return _fold(col, f"transform(`{col}`, x -> exp(CAST(x AS DOUBLE) - a.m) / a.s)")


def ranked_ids(col: str, k: int | None = None) -> Column:
    """Class ids by logit descending, lower id first on ties; the first k when given."""
    keyed = f"array_sort(transform(`{col}`, (x, i) -> named_struct('neg', -CAST(x AS DOUBLE), 'id', i)))"
    if k is not None:
        keyed = f"slice({keyed}, 1, {int(k)})"
    return F.expr(f"transform({keyed}, s -> s.id)")


def true_rank(col: str, label: str) -> Column:
    """1 + classes with a larger logit + lower ids with an equal logit."""
    zy = f"get(`{col}`, `{label}`)"
    return F.expr(f"1 + size(filter(`{col}`, x -> x > {zy})) "
                  f"+ size(filter(`{col}`, (x, j) -> j < `{label}` AND x = {zy}))")
