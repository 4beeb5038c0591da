"""Exact token counts of every prefix of every text, so a text can be cut to a budget without encoding it again.

For a word, dynamic programming finds the last token of each prefix: among the tokens that end
there, the one that stays apart from the last token before it when the two are merged alone. The
count of a prefix follows from that of the shorter one. Words repeat, so a worker does this once
per distinct word; a text's table is one small number per character, the change of the count.
"""

from __future__ import annotations

import json
import os
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from sporeline.llm.encode import SegmentEncoder
from sporeline.llm.stages import id_and_text

#: The pieces that the supported vocabulary cuts lower-cased text into; contractions only where a piece starts.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|\s+")
END = "</w>"
#: Pairs of tokens whose merging a worker remembers.
MAX_PAIRS = 400_000
NEVER = 1 << 30


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def _normal(text: str) -> str:
    """The form that the vocabulary's normaliser gives a text: composed, then lower case letter by letter."""
    return "".join([c.lower() for c in unicodedata.normalize("NFC", text)])


class PrefixCounter(SegmentEncoder):
    """Holds, instead of a segment's ids, the change of the token count at each of its characters."""

    def __init__(self, path: str):
        super().__init__(path)
        model = json.loads(self.tokenizer.to_str())["model"]
        if model["end_of_word_suffix"] != END:
            raise ValueError("Prefix counts need a vocabulary with word ends")
        self.dtype, self.widths = np.int8, None
        self.inner = {t for t in model["vocab"] if not t.endswith(END)}
        self.final = {t.removesuffix(END) for t in model["vocab"] if t.endswith(END)}
        self.longest = max(map(len, self.inner | self.final))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {tuple(m): rank for rank, m in enumerate(pairs)}
        self.halves = {"".join(pair): (pair, rank) for pair, rank in self.merges.items()}
        self.edges: dict[tuple[str, bool], list[tuple[str, int]]] = {}
        self.letters = _byte_letters()
        self.apart: dict[str, bool] = {}
        self.latest = "", [""], [0], []
        self.pieces: dict[str, list[int]] = {}
        self._forget()

    def _edge(self, token: str, right: bool) -> list[tuple[str, int]]:
        """What stands at the right or left end of a token while it is merged, and when each part is taken up."""
        known = self.edges.get((token, right))
        if known is None:
            known, part, until = [], token, NEVER
            while part:
                known.append((part, until))
                halves, until = self.halves.get(part, (None, NEVER))
                part = halves and halves[right]
            known.reverse()
            self.edges[token, right] = known
        return known

    def _meet(self, left: str, right: str, limit: int = NEVER) -> bool:
        """Whether merging both tokens' letters joins parts across the seam before ``limit``."""
        a, b, i, j = self._edge(left, True), self._edge(right, False), 0, 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self.merges.get((x, y), NEVER)
            if rank < min(x_until, limit) and rank <= y_until:
                return True
            if x_until == y_until == NEVER:
                return False
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _is_whole(self, token: str) -> bool:
        """Whether the token's own letters merge into it."""
        halves, rank = self.halves.get(token, (None, NEVER))
        return halves is None or not self._meet(*halves, rank) and all(map(self._is_whole, halves))

    def _stays_apart(self, pair: str) -> bool:
        """Whether two tokens, written with a space between, are also the tokens of their joined letters."""
        left, _, right = pair.partition(" ")
        if len(self.apart) > MAX_PAIRS:
            self.apart.clear()
        self.apart[pair] = apart = not self._meet(left, right) if left else self._is_whole(right)
        return apart

    def _piece(self, piece: str) -> list[int]:
        """Token counts of the first one, two, ... characters of a piece.

        Goes on from the prefix shared with the piece before, so pieces should come in order.
        """
        text = self._lettered(piece)
        before, last, count, whole = self.latest
        at = len(before) if text.startswith(before) else len(os.path.commonprefix((text, before)))
        del last[at + 1:], count[at + 1:], whole[at:]
        self._extend(text, at, last, count, whole)
        self.latest = text, last, count, whole
        if len(text) == len(piece):
            return whole[:]
        return [whole[k - 1] for k in accumulate(len(c.encode()) for c in piece)]

    def _lettered(self, piece: str) -> str:
        return piece if piece.isascii() else "".join(self.letters[b] for b in piece.encode())

    def _extend(self, text: str, at: int, last: list[str], count: list[int], whole: list[int]) -> None:
        """Carry the tables of a text's first ``at`` letters on to its end."""
        inner, final, apart = self.inner, self.final, self.apart
        for at in range(at + 1, len(text) + 1):
            closing = n = 0
            low = max(0, at - self.longest)
            for j in range(at - 1, low - 1, -1):
                token = text[j:at]
                if not closing and token in final:
                    key = f"{last[j]} {token}{END}"
                    if apart[key] if key in apart else self._stays_apart(key):
                        closing = count[j] + 1
                        if n:
                            break
                if not n and token in inner:
                    key = f"{last[j]} {token}"
                    if apart[key] if key in apart else self._stays_apart(key):
                        n, new = count[j] + 1, token
                        if closing:
                            break
            last.append(new)
            count.append(n)
            whole.append(closing)

    def _ending(self, tables: tuple[str, list[str], list[int]], letters: int, tail: str) -> int:
        """Token count of a piece's first letters with another tail, from the piece's tables."""
        text, last, count = tables
        low, tail, whole = max(0, letters - self.longest), self._lettered(tail), []
        self._extend(text[low:letters] + tail, letters - low, last[low:letters + 1], count[low:letters + 1], whole)
        return whole[-1]

    def _word(self, word: str) -> list[int]:
        """Token counts of all prefixes of one segment."""
        plain = word.lower() if word.isascii() else _normal(word)
        if word.isascii() or len(plain) == len(word) and unicodedata.is_normalized("NFC", word) and unicodedata.is_normalized("NFC", plain):
            return self._counts(plain)
        return self._composed(word)

    def _composed(self, word: str) -> list[int]:
        """Token counts of the prefixes of a segment whose characters combine to others, such as a letter and its accent.

        Only a prefix that ends inside such a character differs from the whole, and only since the start of its last piece.
        """
        units = regex.findall(r"\X", word)
        plain = "".join(map(_normal, units))
        whole, pieces = [0, *self._counts(plain)], PIECE.finditer(plain)
        counts, at, start, end, tables = [], 0, 0, 0, None
        for unit in units:
            own = _normal(unit)
            while end < at:
                start, end = next(pieces).span()
                tables, letters, done = None, 0, start
            for k in range(1, len(unit) + 1):
                part = _normal(unit[:k])
                if own.startswith(part):
                    counts.append(whole[at + len(part)])
                elif at - start <= 3:
                    counts.append(whole[start] + self._counts(plain[start:at] + part)[-1])
                else:
                    # A piece this long has letters alone or signs alone; the part may go on with it.
                    joined = 0 if plain[at - 1] == "'" else PIECE.match(plain[at - 1] + part).end() - 1
                    n = whole[at]
                    if joined:
                        if not tables:
                            self._piece(plain[start:end])
                            tables = self.latest[0], self.latest[1][:], self.latest[2][:]
                        letters, done = letters + len(self._lettered(plain[done:at])), at
                        n = whole[start] + self._ending(tables, letters, part[:joined])
                    counts.append(n + (self._counts(part[joined:])[-1] if part[joined:] else 0))
            at += len(own)
        return counts

    def _counts(self, plain: str) -> list[int]:
        """Token counts of all prefixes of a segment in normal form."""
        counts, before = [], 0
        for piece in PIECE.findall(plain):
            if piece.isspace():
                counts += [before] * len(piece)
                continue
            own = self.pieces.get(piece)
            if own is None:
                own = self._piece(piece)
                if piece[0] == "'" and len(piece) > 2 and piece[1].isalpha():
                    own[1] = own[0] + self._piece(piece[1])[0]
                if len(piece) < 4:
                    self.pieces[piece] = own
            counts += [before + n for n in own]
            before = counts[-1]
        return counts

    def _encode_each(self, words: list[str], joinable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts: list[list[int]] = [[]] * len(words)
        for i in sorted(range(len(words)), key=lambda i: words[i].lower().lstrip()):
            counts[i] = self._word(words[i])
        flat, sizes = np.array([n for own in counts for n in own], np.int64), np.array([len(own) for own in counts], np.int64)
        steps = np.diff(flat, prepend=0)
        first = np.cumsum(sizes) - sizes
        steps[first] = flat[first]
        return steps.astype(np.int8), sizes

    def _with_added(self, row: str) -> np.ndarray:
        """Steps of a text that holds added tokens: each is one token once it is complete."""
        added = regex.compile("|".join(regex.escape(t.decode()) for t in sorted(self.added, key=len, reverse=True)))
        steps, at = [], 0
        for m in added.finditer(row):
            part = (row[at:m.end() - 1]).encode()
            own, _ = self._slice(np.frombuffer(part, np.uint8), np.array([0, len(part)]))
            own = own.astype(np.int64)
            steps += [own, [own[:m.start() - at].sum() + 1 - own.sum()]]
            at = m.end()
        part = row[at:].encode()
        steps.append(self._slice(np.frombuffer(part, np.uint8), np.array([0, len(part)]))[0] if part else [])
        return np.concatenate(steps).astype(np.int8)


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def tokens_before(steps: bytes, characters: int) -> int:
    """Tokens of the first ``characters`` characters of a text, from its table."""
    return int(np.frombuffer(steps, np.int8)[:characters].sum(dtype=np.int64))


def characters_within(steps: np.ndarray, budget: int) -> int:
    """Length of the longest prefix that has at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(steps, dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def _count(path: str, budget: int, keep: bool):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(1).fill_null("")
                steps, sizes = counter.encode(texts)
                ends = np.cumsum(sizes)
                rows = [steps[a:b] for a, b in zip(ends - sizes, ends)]
                tokens = [int(r.sum(dtype=np.int64)) for r in rows]
                out = {"doc_id": part.column(0),
                       "n_bytes": pa.array([len(t.as_buffer()) for t in texts], pa.int64()),
                       "n_tokens": pa.array(tokens, pa.int64()),
                       "n_chars_within": pa.array([len(r) if n <= budget else characters_within(r, budget)
                                                   for r, n in zip(rows, tokens)], pa.int64())}
                if keep:
                    out["steps"] = pa.array([r.tobytes() for r in rows], pa.binary())
                yield pa.record_batch(out)
    return count


def count_tokens(docs: DataFrame, tokenizer: str, budget: int = 2048, keep_steps: bool = True,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts of every text and of all its prefixes.

    One row per document: id, ``n_bytes`` (UTF-8), ``n_tokens``, ``n_chars_within`` (length of the
    longest prefix of at most ``budget`` tokens) and, with ``keep_steps``, ``steps``: one signed
    byte per character, whose running sum is the token count of each prefix. Null texts are empty.
    """
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, n_bytes bigint, n_tokens bigint, n_chars_within bigint"
    return texts.mapInArrow(_count(tokenizer, budget, keep_steps), columns + ", steps binary" * keep_steps)
