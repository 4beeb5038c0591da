"""A Merkle tree over the rows of a dataset: one root digest vouches for all of them.

Rows are leaves in the order of their ids; each source has its own tree, and the roots of the
sources form the top tree. Every node is labelled with the interval of leaf ranks that it covers.
A node's ancestors are those whose intervals contain its own, and its siblings are what is left of
the parent's interval without it.

Levels are handled in bands of four. All nodes of a band below one ancestor, at most 81, meet in a
row, where their digests are combined. So a tree of a billion leaves needs five shuffles on the way
up, each a hundredth of the one before, and the ancestors' siblings reach the leaves by joins of
such rows, not of single leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sporeline.operators.numbering import number_rows
from sporeline.session import stored

ARITY = 3
#: Levels that are combined in one row, and the nodes that this takes at most.
BAND_LEVELS = 4
BAND_NODES = ARITY ** BAND_LEVELS


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values as text; each is written with its length, so no two rows look alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(steps: str | Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def recomputed_root(steps: str | Column, leaf: str | Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of a proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def _parents(level: str) -> Column:
    """The nodes above a row's nodes: each covers up to three and digests their digests."""
    return F.expr(f"""transform(sequence(0, (size({level}) - 1) div {ARITY}), i -> struct(
        {level}[i * {ARITY}].low as low, {level}[least(i * {ARITY} + {ARITY - 1}, size({level}) - 1)].high as high,
        sha2(array_join(transform(slice({level}, i * {ARITY} + 1, {ARITY}), n -> n.digest), ''), 256) as digest))""")


def _bands(leaves: DataFrame) -> list[DataFrame]:
    """Bottom-up, the rows of each band: ``tree``, ``low``, ``high``, ``leaves`` and ``level0`` to ``level4``.

    Levels above a tree's last node are null. Each tree has ``leaves`` leaves, numbered by ``low``.
    """
    bands, width = [], 1
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    nodes = leaves
    while True:
        info = [c for c in nodes.columns if c not in ("tree", "low", "high", "digest", "leaves")]
        row = nodes.groupBy("tree", "leaves", F.expr(f"low div {width * BAND_NODES}").alias("bucket")).agg(
            F.sort_array(F.collect_list(F.struct("low", "high", "digest", *info))).alias("level0"))
        count = 1
        for k in range(BAND_LEVELS):
            more = F.col("leaves") > width * count
            row = row.withColumn(f"level{k + 1}", F.when(more, _parents(f"level{k}")))
            count *= ARITY
        ends = F.col("level0")
        row = row.withColumns({"low": ends[0]["low"], "high": F.element_at(ends, -1)["high"]}).drop("bucket")
        bands.append(stored(row, "tree-band"))
        width *= BAND_NODES
        if most <= width:
            return bands
        top = F.coalesce(*[F.col(f"level{k}")[0]["digest"] for k in range(BAND_LEVELS, -1, -1)])
        nodes = bands[-1].select("tree", "low", "high", top.alias("digest"), "leaves")


def _nodes_with_steps(width: int) -> Column:
    """The nodes of a row, each with ``steps``: the digests beside it and its ancestors, from its own level up.

    Under each parent, an ancestor's siblings are the nodes that end before it starts or start after it.
    """
    steps = []
    for k in range(BAND_LEVELS):
        span = width * ARITY ** k
        run = f"slice(level{k}, cast((node.low - low) div {ARITY * span} as int) * {ARITY} + 1, {ARITY})"
        start = f"(low + (node.low - low) div {span} * {span})"
        before, after = (f"array_join(transform(filter({run}, n -> {apart}), n -> n.digest), '')"
                         for apart in (f"n.high < {start}", f"n.low > {start}"))
        steps.append(f"if(level{k + 1} is null, null, struct({before} as before, {after} as after))")
    own = f"filter(array({', '.join(steps)}), s -> s is not null)"
    return F.expr(f"explode(transform(level0, node -> struct(node as node, concat({own}, steps) as steps)))")


def _proofs(bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """Each leaf with the siblings on its way up; ``above`` has the ``steps`` beyond each tree (``of_tree``)."""
    carried = [c for c in above.columns if c not in ("of_tree", "steps")]
    width = BAND_NODES ** (len(bands) - 1)
    rows = bands[-1].join(above, F.col("tree").eqNullSafe(F.col("of_tree")))
    for band in reversed(bands[:-1]):
        nodes = rows.select(F.col("tree").alias("of_tree"), *carried, _nodes_with_steps(width).alias("found"))
        nodes = nodes.select("of_tree", *carried, F.col("found.node.low").alias("start"), F.col("found.node.high").alias("end"),
                             "found.steps")
        inside = F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("low") == F.col("start")) & (F.col("high") <= F.col("end"))
        rows = band.join(nodes, inside)
        width //= BAND_NODES
    return rows.select("tree", *carried, _nodes_with_steps(width).alias("found")).select("tree", *carried, "found.node.*", "found.steps")


def prove_rows(leaves: DataFrame, id_col: str = "doc_id", source_col: str = "source", leaf_col: str = "leaf",
               keep: Sequence[str] = ()) -> DataFrame:
    """Build the tree over digests of rows and give each row its proof.

    Per source, leaves follow by id; every three nodes in a row have one parent, whose digest covers
    theirs, until one node is left. The sources' roots, ordered by source, form the top tree in the
    same way. Returns a row per input row: ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root``,
    the columns in ``keep``, and ``steps``: from the leaf up, the digests ``before`` and ``after``
    it under each parent. ``recomputed_root`` then checks a row without the others.

    Missing sources and ids come first in their order; rows with equal ids are ordered by digest. An
    empty table has no rows and no root.
    """
    rows = leaves.select(leaves[id_col].alias("doc_id"), leaves[source_col].alias("tree"), leaves[leaf_col].alias("digest"),
                         F.struct(F.lit(0).alias("none"), *[leaves[c] for c in keep]).alias("kept"))
    ranked = number_rows(rows, ["doc_id", "digest"], ["tree"])
    rank = F.col("position")
    bands = _bands(ranked.select("tree", rank.alias("low"), rank.alias("high"), "digest", F.col("group_rows").alias("leaves"),
                                 "doc_id", "kept"))
    subroot = F.coalesce(*[F.col(f"level{k}")[0]["digest"] for k in range(BAND_LEVELS, -1, -1)])
    ranked = number_rows(bands[-1].select(F.col("tree").alias("source"), subroot.alias("digest")), ["source"])
    rank = F.col("position")
    top = _bands(ranked.select(F.lit(0).alias("tree"), rank.alias("low"), rank.alias("high"), "digest",
                               F.col("group_rows").alias("leaves"), "source"))
    root = top[-1].select(F.lit(0).alias("of_tree"), subroot.alias("root"), F.expr("array()").cast(
        "array<struct<before:string,after:string>>").alias("steps"))
    above = _proofs(top, root).select(F.col("source").alias("of_tree"), F.col("digest").alias("subroot"), "root", "steps")
    found = _proofs(bands, stored(above, "source-proofs"))
    return found.select("doc_id", F.col("tree").alias("source"), F.col("digest").alias("leaf"), "subroot", "root",
                        *[F.col("kept")[c].alias(c) for c in keep], "steps")
