"""Exact similarity join of documents on their sets of word n-grams, by grouped prefixes.

Two documents whose Jaccard similarity reaches the threshold must share one of the first few
n-grams of their sets, whatever order the n-grams are put in, as long as it is the same for all.
Rare n-grams come first here, so texts that only share a common passage do not meet.

1. Documents with equal sets count as one unit; units with equal prefixes and sizes form a group.
2. Each prefix n-gram links its groups to one of them: a star, not all pairs. The pairs are
   checked against a parity sketch, which never rejects a true pair, then against the whole sets.
3. What the links found so far leave apart under a shared n-gram is compared with a few members of
   its largest component, and what is still apart then member by member. So no link between two
   components is missed, while pairs inside a component are never listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sporeline.llm.stages import connected_components, id_and_text
from sporeline.llm.words import LOWER, mix, shingle_hashes, span_hashes, text_slices, word_spans
from sporeline.session import Scratch

#: Counters for the frequency of n-grams; they only decide the order, so collisions are harmless.
SLOTS = 1 << 20
SKETCH_BITS = 512
#: Slots of the filter that picks the documents whose whole sets are needed.
PICK_SLOTS = 1 << 22
#: Members of a large component that the others under an n-gram are compared with first, and how often.
HUBS, HUB_ROUNDS = 8, 2


def _shingles(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice: its first row, all n-gram hashes, and the row bounds among them."""
    for row, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        whole = shingle_hashes(words, size)
        counts = np.diff(first)
        keep = np.zeros(len(words), bool)
        keep[:len(whole)] = True
        for k in range(1, size):
            keep[np.maximum(first[1:] - k, first[:-1])[counts >= 1]] = False
        out = np.zeros(len(words), np.uint64)
        out[:len(whole)] = whole
        short = np.flatnonzero((counts > 0) & (counts < size))
        for i in short:
            keep[first[i]] = True
            out[first[i]] = mix(shingle_hashes(words[first[i]:first[i + 1]], int(counts[i])) + np.uint64(counts[i]))[0]
        yield row, out[keep], np.concatenate([[0], np.cumsum(keep)])[first]


def _parity(items: np.ndarray, bits: int) -> np.ndarray:
    """A bit per slot: whether an odd number of items fall into it."""
    return np.packbits((np.bincount((items & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8))


def _wide_parity(items: np.ndarray, percent: int) -> np.ndarray:
    """A wider sketch for a set that would fill the usual one; unrelated sets then differ in half as
    many bits again as the threshold allows."""
    needed = 6 * (100 - percent) * len(items) // (100 + percent)
    return _parity(items, 1 << needed.bit_length()) if needed > SKETCH_BITS else np.zeros(0, np.uint8)


def _lists(rows: list[np.ndarray], kind) -> pa.Array:
    """A column of 64-bit lists."""
    flat = np.concatenate([np.zeros(0, kind), *rows]).view(np.int64)
    ends = np.cumsum([0] + [r.nbytes // 8 for r in rows])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _slot_counts(size: int):
    """Count n-grams by hash slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, hashes, _ in _shingles(batch.column(0), size):
                counts += np.bincount((hashes >> np.uint64(44)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": pa.array(slots, pa.int32()), "n": pa.array(counts[slots], pa.int64())})
    return count


def frequency_classes(texts: DataFrame, size: int) -> np.ndarray:
    """Per hash slot, 0 or the binary logarithm of its n-grams in all texts if they stand out from the mean."""
    found = (texts.select("text").mapInArrow(_slot_counts(size), "slot int, n bigint")
             .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    frequent = counts > 4 * counts.mean() + 16
    return np.where(frequent, np.log2(np.maximum(counts, 1)), 0).astype(np.uint8)


def _signatures(classes, size: int, percent: int):
    """Per document: set size, key of the whole set, prefix in rare-first order, parity sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = classes.value
        for batch in batches:
            for row, hashes, bounds in _shingles(batch.column(1), size):
                sizes, keys, prefixes, sketches, wide = [], [], [], [], []
                for a, b in zip(bounds, bounds[1:]):
                    own = np.unique(hashes[a:b])
                    n = len(own)
                    order = (rank[(own >> np.uint64(44)).astype(np.int64)].astype(np.uint64) << np.uint64(57)) | (own >> np.uint64(7))
                    length = n - (percent * n + 99) // 100 + 1 if n else 0
                    sizes.append(n)
                    keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    prefixes.append(np.sort(np.partition(order, length - 1)[:length]) if length else order)
                    sketches.append(_parity(own, SKETCH_BITS))
                    wide.append(_wide_parity(own, percent))
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(row, len(sizes)), "n": pa.array(sizes, pa.int64()),
                    "set_key": pa.array(keys, pa.binary()), "prefix": _lists(prefixes, np.uint64),
                    "sketch": _lists(sketches, np.uint8), "wide": _lists(wide, np.uint8)})
    return sign


def _whole_sets(picked, size: int):
    """The whole sets of the documents whose slot is picked."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(picked.value[batch.column(2).to_numpy()]))
            row = 0
            for _, hashes, bounds in _shingles(batch.column(1), size):
                own = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
                yield pa.record_batch({"unit": batch.column(0).slice(row, len(own)), "items": _lists(own, np.uint64)})
                row += len(own)
    return sets


def _may_reach(percent: int, a: str, b: str, na: str, nb: str) -> str:
    """Condition that two sketches allow the threshold: sets differ in at least as many items as sketches in bits."""
    differ = " + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(SKETCH_BITS // 64))
    return f"100 * ({na} + {nb} - ({differ})) >= {percent} * ({na} + {nb} + ({differ}))"


def _size_bit(percent: int) -> str:
    """One of 64 bits for the size ``n``; sizes close enough for the threshold have equal or neighbouring bits."""
    return f"shiftleft(1L, cast(pmod(floor(ln(n) / ln(101 / {percent})), 64) as int))"


def _has_partner(bit: str) -> str:
    """Condition that another group under the same n-gram may have a close enough size.

    ``sizes`` has the bits of all groups, ``odd_sizes`` those held by an odd number of groups. A bit
    held by three or more leaves at least two groups beyond one for each bit.
    """
    return (f"(sizes & (shiftleft({bit}, 1) | shiftrightunsigned({bit}, 63) | shiftrightunsigned({bit}, 1) "
            f"| shiftleft({bit}, 63))) <> 0 or (odd_sizes & {bit}) = 0 or groups >= bit_count(sizes) + 2")


def _folded(wide: str, other: str) -> str:
    """The sketch ``wide``, halved if ``other`` has half its length: slots are remainders, so halves add up."""
    half = f"size({wide}) div 2"
    return (f"if(size({other}) > 0 and size({wide}) = 2 * size({other}), "
            f"zip_with(slice({wide}, 1, {half}), slice({wide}, {half} + 1, {half}), (x, y) -> x ^ y), {wide})")


def _linked(pairs: DataFrame, units: DataFrame, texts: DataFrame, id_type: str, size: int, percent: int,
            scratch: Scratch) -> DataFrame:
    """The pairs (a, b) of units that reach the threshold, checked on their whole sets."""
    side = "unit as {0}, n as n{0}, sketch as s{0}, wide as w{0}"
    near = (pairs.distinct()
            .join(units.selectExpr(*side.format("a").split(", ")), "a")
            .join(units.selectExpr(*side.format("b").split(", ")), "b")
            .where(_may_reach(percent, "sa", "sb", "na", "nb"))
            .withColumns({"wa": F.expr(_folded("wa", "wb")), "wb": F.expr(_folded("wb", "wa"))})
            .withColumn("differ", F.expr("if(size(wa) = size(wb), aggregate(zip_with(wa, wb, (x, y) -> bit_count(x ^ y)), "
                                         "0, (s, x) -> s + x), 0)"))
            .where(f"100 * (na + nb - differ) >= {percent} * (na + nb + differ)")
            .select("a", "b", "na", "nb"))
    near = scratch.store(near, "near-pairs")
    wanted = near.select(F.col("a").alias("unit")).unionByName(near.select(F.col("b").alias("unit"))).distinct()
    slot = f"cast(pmod(xxhash64({{}}), {PICK_SLOTS}) as int)"
    picked = np.zeros(PICK_SLOTS, bool)
    picked[wanted.select(F.expr(slot.format("unit")).alias("slot")).distinct().toPandas()["slot"].to_numpy(int)] = True
    picks = texts.sparkSession.sparkContext.broadcast(picked)
    sets = scratch.store(texts.withColumn("slot", F.expr(slot.format("doc_id")))
                  .mapInArrow(_whole_sets(picks, size), f"unit {id_type}, items array<bigint>")
                  .join(wanted, "unit", "left_semi"), "whole-sets")
    found = (near.join(sets.select(F.col("unit").alias("a"), F.col("items").alias("ia")), "a")
             .join(sets.select(F.col("unit").alias("b"), F.col("items").alias("ib")), "b")
             .withColumn("both", F.size(F.array_intersect("ia", "ib")))
             .where(f"100 * both >= {percent} * (na + nb - both)")
             .select("a", "b"))
    found = scratch.store(found, "links-found")
    scratch.drop("near-pairs", "whole-sets")
    return found


def _may_link(percent: int) -> str:
    """Condition that the sizes and sketches of ``l`` and ``r`` allow the threshold."""
    return f"100 * l.n >= {percent} * r.n and 100 * r.n >= {percent} * l.n and {_may_reach(percent, 'l.sketch', 'r.sketch', 'l.n', 'r.n')}"


def _lists_apart(lists: DataFrame, groups: DataFrame, units: DataFrame, parts: DataFrame, scratch: Scratch) -> DataFrame:
    """The units under each shared n-gram, and of each group, that are not all in one component yet.

    ``part`` is a unit's component, ``main`` the largest under the n-gram (``token``).
    """
    member = (units.join(parts, units["unit"] == parts["node"], "left")
              .select("unit", "group_key", "n", "sketch", F.coalesce("component", "unit").alias("part")))
    rows = (lists.where("units > 2").select("token", "group_key").join(member, "group_key")
            .unionByName(groups.where("members > 2").select(F.col("group_key").alias("token"), "group_key")
                         .join(member, "group_key"), allowMissingColumns=True))
    sizes = rows.groupBy("token", "part").agg(F.count("*").alias("c"))
    main = sizes.groupBy("token").agg(F.max_by("part", "c").alias("main"), F.count("*").alias("parts")).where("parts > 1")
    return scratch.store(rows.join(main, "token").select("token", "unit", "n", "sketch", "part", "main"), "lists-apart")


def _pairs_with_hubs(rows: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs (a, b) of the units outside a list's main component with a few random members of it."""
    draws = [F.min(F.struct(F.xxhash64("unit", F.lit(HUBS * turn + k)).alias("draw"), F.struct("unit", "n", "sketch").alias("unit")))["unit"]
             for k in range(HUBS)]
    hubs = rows.where("part = main").groupBy("token").agg(F.array_distinct(F.array(*draws)).alias("hubs"))
    pairs = rows.where("part <> main").alias("l").join(hubs.select("token", F.explode("hubs").alias("r")), "token")
    return pairs.where(_may_link(percent)).select(F.greatest("l.unit", "r.unit").alias("a"), F.least("l.unit", "r.unit").alias("b"))


def _joined(parts: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """The components that further links make of the known ones."""
    return connected_components(parts.toDF("a", "b").unionByName(links), scratch)


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              size: int = 3, percent: int = 90) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    A document's set holds its distinct runs of ``size`` words (ASCII letters lower-cased, words
    split at ASCII white space); a shorter text is one run. Returns a row per input row: the id,
    ``n_shingles`` and ``component_id``, the smallest id that links lead to. Nulls and texts without
    words have empty sets and stand alone. Ids must be unique; rows without an id form no links.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    scratch = Scratch(spark)
    ranks = spark.sparkContext.broadcast(frequency_classes(texts, size))
    signed = scratch.store(texts.mapInArrow(_signatures(ranks, size, percent),
                                     f"doc_id {id_type}, n bigint, set_key binary, prefix array<bigint>, "
                                     "sketch array<bigint>, wide array<bigint>"), "signatures")
    units = scratch.store(signed.where("n > 0 and doc_id is not null").groupBy("set_key")
                   .agg(F.min("doc_id").alias("unit"), F.first("n").alias("n"), F.first("prefix").alias("prefix"),
                        F.first("sketch").alias("sketch"), F.first("wide").alias("wide"))
                   .withColumn("group_key", F.xxhash64("n", "prefix")), "units")
    sets = scratch.store(signed.select("doc_id", "n", "set_key"), "documents")
    scratch.drop("signatures")
    groups = units.groupBy("group_key").agg(F.min("unit").alias("g"), F.first("n").alias("n"),
                                            F.first("prefix").alias("prefix"), F.count("*").alias("members"))
    lists = groups.select("g", "group_key", "n", "members", F.explode("prefix").alias("token"))
    own_size = _size_bit(percent)
    shared = lists.groupBy("token").agg(
        F.min(F.struct("n", "g")).alias("pivot"), F.count("*").alias("groups"), F.sum("members").alias("units"),
        F.expr(f"bit_or({own_size})").alias("sizes"), F.expr(f"bit_xor({own_size})").alias("odd_sizes"))
    lists = scratch.store(lists.join(shared.where("groups > 1"), "token").where(_has_partner(own_size))
                   .select("token", "g", "group_key", lists["n"], "pivot", "units"), "shared-prefixes")

    stars = lists.where(f"g <> pivot.g and 100 * pivot.n >= {percent} * n").select(F.col("g").alias("a"), F.col("pivot.g").alias("b"))
    inner = (units.join(groups.where("members > 1").select("group_key", "g"), "group_key")
             .where("unit <> g").select(F.col("unit").alias("a"), F.col("g").alias("b")))
    links = _linked(stars.unionByName(inner), units, texts, id_type, size, percent, scratch)
    parts = connected_components(links, scratch)

    # A few members of a list's largest component, drawn anew each round, find most of the links that
    # its other members have. Only what is still apart then is compared with the whole list.
    rows = _lists_apart(lists, groups, units, parts, scratch)
    for turn in range(HUB_ROUNDS):
        if rows.isEmpty():
            break
        near = _pairs_with_hubs(rows, turn, percent)
        late = _linked(near, units, texts, id_type, size, percent, scratch)
        if late.isEmpty():
            break
        parts = _joined(parts, late, scratch)
        rows = _lists_apart(lists, groups, units, parts, scratch)
    left, right = rows.where("part <> main").alias("l"), rows.alias("r")
    rest = (left.join(right, F.expr(f"l.token = r.token and l.part <> r.part and (r.part = r.main or l.unit < r.unit) "
                                    f"and {_may_link(percent)}"))
            .select(F.greatest("l.unit", "r.unit").alias("a"), F.least("l.unit", "r.unit").alias("b")))
    if not rows.isEmpty():
        late = _linked(rest, units, texts, id_type, size, percent, scratch)
        if not late.isEmpty():
            parts = _joined(parts, late, scratch)

    label = (units.join(parts, units["unit"] == parts["node"], "left")
             .select("set_key", F.coalesce("component", "unit").alias("part")))
    found = scratch.store(sets.join(label, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("part", "doc_id").alias("component_id")), "near-duplicates")
    scratch.keep_only("near-duplicates")
    return found
