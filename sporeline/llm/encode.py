"""Token ids of whole text columns from a ``tokenizers`` file, each distinct word encoded once.

The split patterns of the supported vocabularies never put the end of a word and the white space
after it into one piece, and merges stay inside a piece. So a text's ids are the ids of its
segments in order, where a segment is a run of white space with the word after it. The library
encodes every distinct segment once per worker; the rest are table look-ups.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sporeline.llm.words import SPACE, span_hashes, text_slices

#: A worker forgets its segments once it holds this many, or this many of their ids.
MAX_SEGMENTS = 700_000
MAX_SEGMENT_IDS = 6_000_000
#: New segments that go to the library in one text.
JOINED = 50
_WIDE_LEAD = np.zeros(256, bool)
_WIDE_LEAD[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a Unicode white space character."""
    found = SPACE[data]
    at = np.flatnonzero(_WIDE_LEAD[data])
    if len(at):
        after = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
        a, b, c = after[at], after[at + 1], after[at + 2]
        two = (a == 0xC2) & ((b == 0x85) | (b == 0xA0))
        code = ((a & 0x0F) << 12) | ((b & 0x3F) << 6) | (c & 0x3F)
        three = (a > 0xC2) & ((code == 0x1680) | ((code >= 0x2000) & (code <= 0x200A)) | (code == 0x2028)
                              | (code == 0x2029) | (code == 0x202F) | (code == 0x205F) | (code == 0x3000))
        for k, which in ((0, two | three), (1, two | three), (2, three)):
            found[at[which] + k] = True
    return found


class SegmentEncoder:
    """Encodes text columns; keeps the ids of the segments it has seen in a hash table of arrays."""

    def __init__(self, path: str):
        # Spark runs a worker on each core; threads of the library's own would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        parts = json.loads(self.tokenizer.to_str())
        byte_level = parts["normalizer"] is None and parts["pre_tokenizer"]["type"] == "ByteLevel"
        self.widths = None
        if byte_level and not parts["pre_tokenizer"]["add_prefix_space"]:
            self.widths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
            for piece, i in self.tokenizer.get_vocab().items():
                self.widths[i] = len(piece)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.slots = np.zeros(1 << 16, np.uint64), np.zeros(1 << 16, np.int32)
        self.starts, self.ids = np.zeros((1 << 15) + 1, np.int64), np.zeros(1 << 17, self.dtype)
        self.known = 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        place = (hashes & mask).astype(np.int64)
        held = self.keys[place]
        found = np.where(held == hashes, self.slots[place], -1)
        left = np.flatnonzero((held != hashes) & (held != 0))
        while len(left):
            place[left] = (place[left] + 1) & int(mask)
            held = self.keys[place[left]]
            same = held == hashes[left]
            found[left[same]] = self.slots[place[left[same]]]
            left = left[~same & (held != 0)]
        return found

    def _insert(self, hashes: np.ndarray, slots: np.ndarray) -> None:
        mask = len(self.keys) - 1
        place = (hashes & np.uint64(mask)).astype(np.int64)
        while len(hashes):
            free = self.keys[place] == 0
            self.keys[place[free]] = hashes[free]
            won = self.keys[place] == hashes
            self.slots[place[won]] = slots[won]
            hashes, slots, place = hashes[~won], slots[~won], (place[~won] + 1) & mask

    def _encode_each(self, words: list[str], joinable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has.

        Segments that begin with white space and end with a word can be encoded in one text; the
        widths of the ids in bytes then tell where each ends.
        """
        if self.widths is None or not joinable.all():
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(encoded), self.dtype), np.array([len(x) for x in encoded], np.int64)
        texts = ["".join(words[i:i + JOINED]) for i in range(0, len(words), JOINED)]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), self.dtype)
        ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum([len(w.encode()) for w in words])) + 1
        return ids, np.diff(ends, prepend=0)

    def _learn(self, hashes: np.ndarray, words: list[str], joinable: np.ndarray) -> None:
        """Encode new segments with the library and add them to the table."""
        if not joinable.all() and joinable.any():
            self._learn(hashes[~joinable], [w for w, j in zip(words, joinable) if not j], joinable[~joinable])
            words, hashes, joinable = [w for w, j in zip(words, joinable) if j], hashes[joinable], joinable[joinable]
        ids, sizes = self._encode_each(words, joinable)
        ends = np.cumsum(sizes) + self.starts[self.known]
        first, total = self.known, self.known + len(words)
        if total >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(total, np.int64)])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(int(ends[-1]), self.dtype)])
        self.ids[self.starts[first]:ends[-1]] = ids
        self.starts[first + 1:total + 1] = ends
        self.known = total
        if 2 * total > len(self.keys):
            held = self.keys != 0
            keys, slots = self.keys[held], self.slots[held]
            size = 1 << (2 * total).bit_length()
            self.keys, self.slots = np.zeros(size, np.uint64), np.zeros(size, np.int32)
            self._insert(keys, slots)
        self._insert(hashes, np.arange(first, total, dtype=np.int32))

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the rows of one slice, and how many each row has."""
        space = white_space(data)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        starts, ends = cuts[:-1], cuts[1:]
        hashes = np.maximum(span_hashes(data, starts, ends), np.uint64(1))
        slots = self._find(hashes)
        new = np.flatnonzero(slots < 0)
        if len(new):
            fresh, at = np.unique(hashes[new], return_index=True)
            raw = data.tobytes()
            at = new[at]
            self._learn(fresh, [raw[starts[i]:ends[i]].decode() for i in at], space[starts[at]] & ~space[ends[at] - 1])
            slots[new] = self._find(hashes[new])
        sizes = self.starts[slots + 1] - self.starts[slots]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[slots] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, np.diff(before[np.searchsorted(starts, offsets)])

    def _with_added(self, row: str) -> np.ndarray:
        """Ids of a text that holds the string of an added token."""
        return np.array(self.tokenizer.encode(row, add_special_tokens=False).ids, self.dtype)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column in row order, and the number of ids of each row (null: none)."""
        ids, counts = [np.zeros(0, self.dtype)], [np.zeros(0, np.int64)]
        for _, data, offsets in text_slices(column):
            if self.known > MAX_SEGMENTS or self.starts[self.known] > MAX_SEGMENT_IDS:
                self._forget()
            raw = data.tobytes() if self.added else b""
            if any(t in raw for t in self.added):
                rows = [raw[a:b] for a, b in zip(offsets, offsets[1:])]
                for row in rows:
                    if any(t in row for t in self.added):
                        own = self._with_added(row.decode())
                        size = np.array([len(own)])
                    else:
                        own, size = self._slice(np.frombuffer(row, np.uint8), np.array([0, len(row)]))
                    ids.append(own)
                    counts.append(size)
                continue
            own, sizes = self._slice(data, offsets)
            ids.append(own)
            counts.append(sizes)
        return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=2)
def encoder(path: str) -> SegmentEncoder:
    """One encoder per worker process and file, kept from task to task."""
    return SegmentEncoder(path)
