"""Find benchmark items in training texts, also when the copies were edited.

An item's rare runs of three words seed the search, so a copy is found wherever edits left such words in
a row; phrases that many items share are no seeds. Around the seeds, a Smith-Waterman alignment on words scores the passage against the
whole item; passages that hold too few of the item's words to reach the score are not aligned.

The items are the query set. They are sent to the tasks in blocks of bounded size and the
documents are scanned in place, so no text is shuffled and a hot passage cannot pile up anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sporeline.llm.stages import id_and_text
from sporeline.llm.words import shingle_hashes, span_hashes, text_slices, word_spans

SEED_WORDS = 3
#: A run in more items than this is no seed, unless it takes away more than a third of an item's runs.
COMMON_ITEMS, LEAST_SEEDS = 20, 2 / 3
BLOCK_BYTES = 8 << 20
MISMATCH, GAP = 0.5, 0.5
_SPLIT = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_FILTER_BITS = 22


def _split_characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Make each Chinese or Japanese character a word of its own, as these texts have no spaces."""
    lead = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    if not len(lead):
        return starts, ends
    cuts = np.unique(np.concatenate([starts, lead, lead + 3]))
    word = np.searchsorted(starts, cuts, "right") - 1
    inside = cuts < ends[word]
    cuts, word = cuts[inside], word[inside]
    return cuts, np.minimum(np.append(cuts[1:], len(data)), ends[word])


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: first row, bytes, word starts, ends, hashes, and the rows' bounds among the words."""
    for row, data, offsets in text_slices(pc.utf8_lower(column)):
        starts, ends = _split_characters(data, *word_spans(data, offsets, _SPLIT)[:2])
        yield row, data, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _is_seed(grams: list[np.ndarray]) -> list[np.ndarray]:
    """Per item, which of its n-grams are rare among the items; all, if too few are."""
    found, items = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, grams)]), return_counts=True)
    common = found[items > COMMON_ITEMS]
    rare = [~np.isin(g, common) for g in grams]
    return [r if r.sum() >= LEAST_SEEDS * len(r) else np.ones(len(r), bool) for r in rare]


class SeedIndex:
    """The rare n-grams of a block of items, looked up by hash."""

    def __init__(self, texts: list[str], ids: list):
        hashes, first = [], [0]
        for _, _, _, _, own, bounds in _words(pa.array(texts, pa.string())):
            hashes += [own[a:b] for a, b in zip(bounds, bounds[1:])]
        self.ids, self.items = ids, hashes
        grams = [shingle_hashes(h, SEED_WORDS) for h in hashes]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        self.place = np.concatenate([np.zeros(0, np.int64)] + [np.arange(len(g)) for g in grams])
        flat, seed = np.concatenate([np.zeros(0, np.uint64), *grams]), np.concatenate([np.zeros(0, bool), *_is_seed(grams)])
        flat, self.item, self.place = flat[seed], self.item[seed], self.place[seed]
        order = np.argsort(flat, kind="stable")
        self.item, self.place = self.item[order], self.place[order]
        self.grams, self.first = np.unique(flat[order], return_index=True)
        self.first = np.append(self.first, len(flat))
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        self.present[(self.grams >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold an indexed n-gram, and which one."""
        if not len(self.grams):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.present[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
        slot = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        same = self.grams[slot] == hashes[at]
        return at[same], slot[same]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman on words: best local score, and where the aligned part starts and ends in ``passage``.

    A match counts 1; each replaced, missing or added word costs a half.
    """
    def best(a: np.ndarray, b: np.ndarray) -> tuple[float, int]:
        steps = GAP * np.arange(len(b) + 1)
        row, top, end = np.zeros(len(b) + 1), 0.0, 0
        for word in a:
            new = np.maximum(row - GAP, 0)
            new[1:] = np.maximum(new[1:], row[:-1] + np.where(b == word, 1.0, -MISMATCH))
            row = np.maximum.accumulate(new + steps) - steps
            k = int(np.argmax(row))
            if row[k] > top:
                top, end = float(row[k]), k
        return top, end

    score, end = best(item, passage)
    _, length = best(item[::-1], passage[:end][::-1])
    return score, end - length, end


def _passages(seeds: SeedIndex, words: np.ndarray, at: np.ndarray, slot: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Item, first and last word of each stretch of one document that a seed makes worth aligning."""
    size = seeds.first[slot + 1] - seeds.first[slot]
    entry = np.repeat(seeds.first[slot] - np.cumsum(size) + size, size) + np.arange(size.sum())
    item, begin = seeds.item[entry], np.repeat(at, size) - seeds.place[entry]
    order = np.lexsort((begin, item))
    open_item, start, end = -1, 0, 0
    for i, b in zip(item[order].tolist(), begin[order].tolist()):
        length = len(seeds.items[i])
        low, high = max(0, b - length // 2), min(len(words), b + length + length // 2)
        if i == open_item and low <= end:
            end = max(end, high)
            continue
        if open_item >= 0:
            yield open_item, start, end
        open_item, start, end = i, low, high
    if open_item >= 0:
        yield open_item, start, end


def _aligned(index, min_score: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = index.value
        for batch in batches:
            rows, items, scores, texts = [], [], [], []
            for row, data, starts, ends, words, first in _words(batch.column(1)):
                at, slot = seeds.find(shingle_hashes(words, SEED_WORDS))
                doc = np.searchsorted(first, at, "right") - 1
                inside = at + SEED_WORDS <= first[doc + 1]
                at, slot, doc = at[inside], slot[inside], doc[inside]
                cuts = np.flatnonzero(np.diff(doc, prepend=-1))
                for a, b in zip(cuts, np.append(cuts[1:], len(doc))):
                    base = first[doc[a]]
                    own = words[base:first[doc[a] + 1]]
                    best: dict[int, tuple[float, int, int]] = {}
                    for i, low, high in _passages(seeds, own, at[a:b] - base, slot[a:b]):
                        # No alignment scores more than the item's words that occur in the passage.
                        if np.isin(seeds.items[i], own[low:high]).sum() / len(seeds.items[i]) < min_score:
                            continue
                        score, start, end = align(seeds.items[i], own[low:high])
                        score /= len(seeds.items[i])
                        if score >= min_score and score > best.get(i, (0,))[0]:
                            best[i] = (score, low + start, low + end)
                    for i, (score, start, end) in best.items():
                        rows.append(row + int(doc[a]))
                        items.append(seeds.ids[i])
                        scores.append(score)
                        texts.append(data[starts[base + start]:ends[base + end - 1]].tobytes().decode())
            yield pa.record_batch({
                "doc_id": batch.column(0).take(pa.array(rows, pa.int64())), "item": pa.array(items, pa.int64()),
                "score": pa.array(scores, pa.float64()), "passage": pa.array(texts, pa.string())})
    return scan


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", min_score: float = 0.5) -> DataFrame:
    """Passages of documents that copy a benchmark item, exactly or with edits.

    One row per document and item: both ids, ``score`` (aligned words less the edits, as a share of
    the item's words; 1 for a whole copy) and the ``passage`` found, in lower case. Case and
    punctuation are ignored. A copy needs three unchanged words in a row that few other items have.
    Chinese and Japanese characters count as words. Null texts and items of
    fewer than three words match nothing; items with equal texts are each reported.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    items = benchmark.select(benchmark[item_col].alias("item_id"), benchmark[item_text_col].alias("item_text"))
    items = items.where("item_text is not null")
    size = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = None
    for block in range(blocks):
        by_text: dict[str, list] = {}
        for item in items.where(F.pmod(F.xxhash64("item_text"), F.lit(blocks)) == block).collect():
            by_text.setdefault(item["item_text"], []).append(item["item_id"])
        seeds = SeedIndex(list(by_text), list(range(len(by_text))))
        index = spark.sparkContext.broadcast(seeds)
        # From an Arrow table; for rows of Python objects, Spark would start Python workers of a second kind.
        names = pa.table({"item": [k for k, same in enumerate(by_text.values()) for _ in same],
                          "item_id": [i for same in by_text.values() for i in same]})
        names = spark.createDataFrame(names, f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = (texts.mapInArrow(_aligned(index, min_score), f"doc_id {id_type}, item bigint, score double, passage string")
                .join(F.broadcast(names), "item").select("doc_id", "item_id", "score", "passage"))
        found = part if found is None else found.unionByName(part)
    return found
