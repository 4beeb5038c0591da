"""Find documents with equal texts, with DataFrame operations only.

Texts meet by a 128-bit hash, and the row with the smallest id stays. The texts of groups with
several rows are then compared byte by byte, so a collision of hashes can't drop a document.
Every aggregation combines rows before it shuffles them: a text with a billion copies
costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sporeline.session import stored

#: Hash slots of the filter that leaves single texts out of the comparison. All of them fit in a broadcast.
SLOTS = 1 << 20
#: A group with more than this share of all rows is joined by broadcast; there can't be more than its inverse.
HOT_SHARE = 0.001


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*", " ")


def content_hash(digest: Column) -> Column:
    """The first 128 bits of a SHA-256 digest."""
    return F.substring(digest, 1, 16)


def _first_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: its size, and the id and row number of the row that stays."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    return rows.groupBy(*keys).agg(first.alias("first"), F.count("*").alias("group_size"))


def _collided(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """The hashes that stand for more than one text."""
    slot = F.pmod(F.xxhash64("hash"), F.lit(SLOTS))
    repeated = groups.select(slot.alias("slot")).distinct()
    different = texts.join(F.broadcast(repeated), slot == F.col("slot"), "left_semi").groupBy("hash", "text").count()
    return different.groupBy("hash").count().where("count > 1").select("hash")


def _joined(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """Each row with its group; rows of very large groups never move."""
    hot = F.col("group_size") > total * HOT_SHARE
    large = groups.where(hot).select("hash", F.struct("first", "group_size").alias("large"))
    marked = rows.join(F.broadcast(large), "hash", "left")
    small = groups.where(~hot).select("hash", F.struct("first", "group_size").alias("group"))
    rest = marked.where("large is null").drop("large").join(small, "hash", "left")
    return marked.where("large is not null").withColumnRenamed("large", "group").unionByName(rest)


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row stays of each group of equal texts.

    Texts are equal if they only differ in the length and kind of white space. Returns a row per
    input row: the id as ``doc_id``, ``keep_id`` (the id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (lowercase hex, of the text with single spaces). Null and empty
    texts are one group. Rows without an id stay only if no row of their group has one; of rows that
    repeat both id and text, one stays. An empty table gives an empty result.
    """
    text = normalised(docs[text_col])
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    rows = docs.select(docs[id_col].alias("doc_id"), digest)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "text-digests")
    rows = rows.withColumn("hash", content_hash(F.col("digest")))
    groups = stored(_first_rows(rows, ["hash"]).where("group_size > 1"), "copy-groups")
    texts = docs.select(text.alias("text"), digest).withColumn("hash", content_hash(F.col("digest")))
    collided = stored(_collided(texts, groups), "collided")
    found = _joined(rows, groups, rows.count())
    if not collided.isEmpty():
        apart = _first_rows(rows.join(collided, "hash", "left_semi"), ["hash", "digest"])
        apart = apart.select("hash", "digest", F.struct("first", "group_size").alias("exact"))
        found = found.join(apart, ["hash", "digest"], "left").withColumn("group", F.coalesce("exact", "group"))
    keeper = F.col("group.first")
    alone = F.col("group").isNull()
    return found.select("doc_id", F.when(alone, F.col("doc_id")).otherwise(keeper["doc_id"]).alias("keep_id"),
                        F.coalesce("group.group_size", F.lit(1)).cast("long").alias("group_size"),
                        (alone | (keeper["row"] == F.col("row"))).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
