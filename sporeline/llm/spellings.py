"""Group the spellings of a word: which frequent word lies one letter away from each rarer one.

An inserted, deleted or replaced letter changes a word's letter counts by at most two in all. So each
word is a point with its letter counts as coordinates, and k-d trees find the points within that
distance: a range search leaves out every box of points that lies farther away. Words found this way
are compared letter by letter.

The words of each length are cut into cells by the first levels of such a tree, and a word is sent
to every cell that an edit of it may lie in. Each cell is then searched in one task, with a finer tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sporeline.llm.stages import bound_text_batches
from sporeline.session import stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
#: A form must be this many times as frequent as the spellings that lead to it.
RATIO = 10
#: About how many words a cell holds. Cells are cut by a sample of at most SAMPLE_WORDS words, but hold all.
CELL_WORDS = 20_000
SAMPLE_WORDS = 200_000
#: Points in a leaf of the tree, and searches that run at once.
LEAF_POINTS = 8
BLOCK = 4096

#: a to z have an axis each; letters with accents share six.
_AXIS = np.zeros(256, np.int64)
_AXIS[ord("a"):ord("z") + 1] = np.arange(26)
_AXIS[0xC0:] = 26 + np.arange(64) % 6
AXES = 32


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Every run of at least ``min_length`` Latin letters as (``doc_id``, ``word``), with A to Z as small letters."""
    found = docs.select(docs[id_col].alias("doc_id"), F.explode(F.regexp_extract_all(
        docs[text_col], F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))).alias("word"))
    capitals = "".join(map(chr, range(65, 91)))
    small = F.translate("word", capitals, capitals.lower())
    return found.withColumn("word", F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(small))


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """Per word of one length (rows of Latin-1 codes) how often it has each letter, up to 255."""
    rows, length = codes.shape
    at = _AXIS[codes] + AXES * np.arange(rows)[:, None]
    return np.minimum(np.bincount(at.ravel(), minlength=rows * AXES), 255).reshape(rows, AXES).astype(np.int16)


def _by_counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct letter counts of some words, the words in their order, and where those of each begin."""
    points = letter_counts(codes)
    packed = points.astype(np.uint8).view(np.uint64)
    order = np.lexsort(packed.T)
    packed = packed[order]
    first = np.flatnonzero(np.append(True, (packed[1:] != packed[:-1]).any(axis=1)))
    return points[order[first]], order, np.append(first, len(order))


def _codes(words: list[str]) -> np.ndarray:
    """Words of one length as rows of Latin-1 codes."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


class Cells:
    """The first levels of one k-d tree per word length: planes that cut the words into cells."""

    def __init__(self, sample: list[str], sizes: dict[int, int]):
        self.trees, self.first, self.count = {}, {}, 0
        by_length: dict[int, list[str]] = {}
        for word in sample:
            by_length.setdefault(len(word), []).append(word)
        for length, size in sorted(sizes.items()):
            levels = max(0, int(np.ceil(np.log2(size / CELL_WORDS))))
            planes = []
            if levels and length in by_length:
                self._cut(letter_counts(_codes(by_length[length])), levels, 1, planes)
            self.trees[length], self.first[length] = dict(planes), self.count
            self.count += 1 << levels

    def _cut(self, points: np.ndarray, levels: int, node: int, planes: list) -> None:
        """Cut at the count of one letter that divides the points best."""
        if not levels or not len(points):
            return
        counts = [np.bincount(points[:, k]) for k in range(AXES)]
        even = [int(np.argmin(np.abs(2 * np.cumsum(c)[:-1] - len(points)))) if len(c) > 1 else -1 for c in counts]
        miss = [abs(2 * int(c[:e + 1].sum()) - len(points)) if e >= 0 else len(points) + 1 for c, e in zip(counts, even)]
        axis = int(np.argmin(miss))
        if even[axis] < 0:
            return
        planes.append((node, (axis, even[axis])))
        low = points[:, axis] <= even[axis]
        self._cut(points[low], levels - 1, 2 * node, planes)
        self._cut(points[~low], levels - 1, 2 * node + 1, planes)

    def route(self, points: np.ndarray, length: int, up: int, down: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, cell) for all cells of a length that ``up`` more and ``down`` fewer letters can lead to."""
        rows, found_rows, found = np.arange(len(points)), [], []
        open_nodes = [(1, rows, np.full(len(rows), up), np.full(len(rows), down))]
        while open_nodes:
            node, rows, ups, downs = open_nodes.pop()
            plane = self.trees[length].get(node)
            if plane is None:
                found_rows.append(rows)
                found.append(np.full(len(rows), node))
                continue
            axis, cut = plane
            beyond = points[rows, axis] - cut
            left, right = downs >= np.maximum(beyond, 0), ups >= np.maximum(1 - beyond, 0)
            open_nodes.append((2 * node, rows[left], ups[left], (downs - np.maximum(beyond, 0))[left]))
            open_nodes.append((2 * node + 1, rows[right], (ups - np.maximum(1 - beyond, 0))[right], downs[right]))
        return np.concatenate(found_rows), np.concatenate(found)


class Tree:
    """A k-d tree over distinct points. Nodes are numbered by level; each has the box around its points."""

    def __init__(self, points: np.ndarray):
        self.levels = max(0, int(np.ceil(np.log2(max(1, len(points)) / LEAF_POINTS))))
        self.order, bounds = np.arange(len(points)), np.array([0, len(points)])
        self.boxes = []
        for level in range(self.levels + 1):
            starts = np.minimum(bounds[:-1], len(points) - 1)
            own = points[self.order]
            low, high = np.minimum.reduceat(own, starts), np.maximum.reduceat(own, starts)
            self.boxes.append((low, high))
            if level < self.levels:
                axis = np.argmax(high - low, axis=1)
                node = np.repeat(np.arange(len(starts)), np.diff(bounds))
                self.order = self.order[np.lexsort((own[np.arange(len(own)), axis[node]], node))]
                bounds = np.sort(np.concatenate([bounds, (bounds[:-1] + bounds[1:]) // 2]))
        self.bounds, self.points = bounds, points[self.order]

    def within(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, point) whose coordinates differ by at most ``distance`` in sum."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        for level, (low, high) in enumerate(self.boxes):
            if level:
                query, node = np.repeat(query, 2), np.repeat(2 * node, 2)
                node[1::2] += 1
            own = queries[query]
            outside = np.maximum(own - high[node], 0) + np.maximum(low[node] - own, 0)
            near = outside.sum(axis=1) <= distance
            query, node = query[near], node[near]
        query, point = _spread(query, self.bounds[node], self.bounds[node + 1])
        near = np.abs(queries[query] - self.points[point]).sum(axis=1) <= distance
        return query[near], self.order[point[near]]


def _spread(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row once for every number from its start up to its end."""
    sizes = ends - starts
    return np.repeat(rows, sizes), np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters become each other by one edit; those of ``b`` are as long or one letter longer."""
    length = a.shape[1]
    same = a == b[:, :length]
    if b.shape[1] == length:
        return same.sum(axis=1) == length - 1
    shifted = a == b[:, 1:]
    head = np.where(same.all(axis=1), length, np.argmin(same, axis=1))
    tail = np.where(shifted.all(axis=1), length, np.argmin(shifted[:, ::-1], axis=1))
    return head + tail >= length


def _near_pairs(words: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of pairs (row of ``others``, row of ``words``) that are one edit apart; a pair within ``words`` comes twice."""
    points, by_point, first = _by_counts(words)
    tree = Tree(points)
    searched, by_search, first_ask = _by_counts(others)
    for at in range(0, len(searched), BLOCK):
        query, point = tree.within(searched[at:at + BLOCK], 2)
        pair, word = _spread(np.arange(len(point)), first[point], first[point + 1])
        query = query[pair] + at
        pair, other = _spread(np.arange(len(query)), first_ask[query], first_ask[query + 1])
        word, other = by_point[word[pair]], by_search[other]
        near = one_edit(words[word], others[other])
        yield other[near], word[near]


def _search(cell: pa.Table) -> pa.Table:
    """Per word of a cell and of those sent to it: its near words and the best of them."""
    # In the order of preference: the most frequent word first, then by letters.
    cell = cell.take(pc.sort_indices(cell, sort_keys=[("n", "descending"), ("word", "ascending")]))
    words, counts = np.array(cell["word"].to_pylist(), object), cell["n"].to_numpy()
    home, lengths = cell["home"].to_numpy(), cell["letters"].to_numpy()
    own = np.flatnonzero(home)
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    codes = _codes(list(words[own])) if len(own) else None
    for length in np.unique(lengths) if len(own) else ():
        others = np.flatnonzero(lengths == length)
        for other, word in _near_pairs(codes, _codes(list(words[others]))):
            other, word = others[other], own[word]
            near += np.bincount(other, minlength=len(words))
            np.minimum.at(best, other, word)
            if length > codes.shape[1]:
                near += np.bincount(word, minlength=len(words))
                np.minimum.at(best, word, other)
    found = np.flatnonzero(near)
    return pa.table({"word": pa.array(words[found], pa.string()), "n_near": near[found],
                     "form": pa.array(words[best[found]], pa.string()), "form_n": counts[best[found]]})


def _sent(cells: Cells):
    """Send each word to its own cell, to those of its length that a replacement leads to, and of one letter less."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                points = letter_counts(_codes(batch.column(0).take(pa.array(rows)).to_pylist()))
                sent = [(*cells.route(points, length, 0, 0), length, True), (*cells.route(points, length, 1, 1), length, False)]
                if length - 1 in cells.trees:
                    sent.append((*cells.route(points, length - 1, 0, 1), length - 1, False))
                own = np.zeros(len(rows), np.int64)
                own[sent[0][0]] = sent[0][1]
                for row, node, size, home in sent:
                    if not home and size == length:
                        away = node != own[row]
                        row, node = row[away], node[away]
                    part = batch.take(pa.array(rows[row]))
                    yield pa.record_batch([*part.columns, pa.array(np.full(len(row), size, np.int32)), pa.array(node.astype(np.int64)),
                                           pa.array(np.full(len(row), home))], ["word", "n", "letters", "tree", "node", "home"])
    return send


def near_words(words: DataFrame) -> DataFrame:
    """For each ``word`` with others one edit away: ``n_near``, and ``form`` and ``form_n``, the most frequent of them.

    Takes distinct words of Latin letters with their count ``n``; on ties, the first by code points is the form.
    """
    spark = words.sparkSession
    words = words.select("word", "n", F.length("word").alias("letters"))
    sizes = {r["letters"]: r["count"] for r in words.groupBy("letters").count().collect()}
    share = min(1.0, SAMPLE_WORDS / max(1, sum(sizes.values())))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share * (1 << 20)).select("word")
    cells = Cells([r["word"] for r in sample.collect()], sizes)
    sent = words.mapInArrow(_sent(cells), "word string, n bigint, letters int, tree int, node bigint, home boolean")
    found = sent.groupBy("tree", "node").applyInArrow(_search, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one. Counts grow tenfold at each step, so few rounds suffice."""
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")), "forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.drop("moved")


def group_spellings(words: DataFrame, word_col: str = "word", min_length: int = MIN_LENGTH, least: int = 2,
                    ratio: int = RATIO) -> DataFrame:
    """Lead rare spellings to the words they probably stand for.

    ``words`` has a row per occurrence (see ``words_of``); words of at least ``min_length`` letters and
    ``least`` occurrences count. Returns per word: ``n``, ``n_near`` (words one inserted, deleted or
    replaced letter away), ``form`` (the most frequent of those, if it is at least ``ratio`` times as
    frequent; the first by code points on ties), ``form_n``, and ``root``, the last in the chain of
    forms, or the word itself. Nulls are left out; without words the result is empty.
    """
    counted = words.select(words[word_col].alias("word")).where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where(F.col("n") >= least), "words")
    found = stored(counted.join(near_words(counted), "word", "left"), "near-words")
    leads = F.col("form_n") >= ratio * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("form")).alias("form"),
                         F.when(leads, F.col("form_n")).alias("form_n"))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``group_spellings`` over all words of whole texts."""
    bound_text_batches(docs.sparkSession)
    return group_spellings(words_of(docs, id_col, text_col))
