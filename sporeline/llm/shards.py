"""Assign documents to shards of bounded size by extendible hashing, with DataFrame operations only.

A shard is named by the first bits of its documents' hashes. Only a shard over the byte limit is
split, on its next bit, so a document's shard depends on its own hash and the sizes around it, and
adding data splits a few shards but never reshuffles the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sporeline.session import stored

MAX_BITS = 62
#: Bits that the directory grows by at a time, beyond those that the total size asks for.
STEP_BITS = 6


def _prefix(bits: int | str) -> str:
    """The first ``bits`` bits of ``h``, as a number."""
    return f"shiftright(h, {MAX_BITS} - {bits})"


def assign_shards(docs: DataFrame, max_bytes: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard of every document: id, ``n_bytes``, ``shard`` (its hash prefix in binary), ``depth`` (the
    number of its bits), ``shard_bytes`` and ``shard_docs``.

    Sizes are UTF-8 bytes of the text; null texts have none. No shard exceeds ``max_bytes`` but one
    that cannot be split: a single longer document. Repeated rows are told apart by a number that
    is part of the hash, so they spread over shards as well.
    """
    sized = docs.select(docs[id_col].alias("doc_id"), F.coalesce(F.octet_length(docs[text_col]), F.lit(0)).cast("long").alias("n_bytes"))
    sized = stored(sized.withColumn("row", F.monotonically_increasing_id()), "sizes")
    once = sized.groupBy("doc_id").agg(F.count("*").alias("copies"))
    repeated = once.where("copies > 1").select(F.col("doc_id").alias("again")).withColumn("salted", F.lit(True))
    keyed = (sized.join(repeated, F.expr("doc_id <=> again"), "left")
             .withColumn("h", F.expr(f"shiftrightunsigned(xxhash64(doc_id, if(salted, row, 0L)), {64 - MAX_BITS})"))
             .select("doc_id", "n_bytes", "h"))
    keyed = stored(keyed, "hashed-sizes")

    total = keyed.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(MAX_BITS, math.ceil(math.log2(max(1, total / max_bytes))) + STEP_BITS)
    leaves = keyed.groupBy(F.expr(_prefix(bits)).alias("prefix")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n"))
    directory, low, part = None, 0, keyed
    while True:
        # Sizes of all prefixes between the known depth and the new one; a shard is the shortest that fits.
        levels = leaves.select(F.explode(F.sequence(F.lit(low), F.lit(bits))).alias("depth"), "prefix", "bytes", "n")
        levels = (levels.groupBy("depth", F.expr(f"shiftright(prefix, {bits} - depth)").alias("prefix"))
                  .agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
                  .withColumn("fits", F.expr(f"bytes <= {max_bytes} or n = 1 or depth = {MAX_BITS}")))
        parents = levels.where("not fits").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        below = levels.join(parents, (levels["depth"] == parents["depth"])
                            & (F.shiftright("prefix", 1) == parents["parent"]), "left_semi")
        reached = stored(below if low else below.unionByName(levels.where("depth = 0")), "directory")
        shards = reached.where("fits").select("depth", "prefix", "bytes", "n")
        directory = shards if directory is None else directory.unionByName(shards)
        full = reached.where(f"not fits and depth = {bits}").select(F.col("prefix").alias("full"))
        if full.isEmpty():
            break
        part = part.join(full, F.expr(f"{_prefix(bits)} = full"), "left_semi")
        low, bits = bits, min(MAX_BITS, bits + STEP_BITS)
        leaves = part.groupBy(F.expr(_prefix(bits)).alias("prefix")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n"))

    # A document is looked up under its prefix of each depth that occurs; exactly one is a shard.
    depths = [r["depth"] for r in directory.select("depth").distinct().collect()]
    entries = directory.withColumnsRenamed({"bytes": "shard_bytes", "n": "shard_docs"})
    return (keyed.withColumn("depth", F.explode(F.array(*map(F.lit, depths))))
            .withColumn("prefix", F.expr(_prefix("depth")))
            .join(entries, ["depth", "prefix"])
            .select("doc_id", "n_bytes", F.expr("if(depth = 0, '', lpad(bin(prefix), depth, '0'))").alias("shard"),
                    "depth", "shard_bytes", "shard_docs"))
