"""Find credentials in texts: known forms by pattern, unknown ones by the entropy of sliding windows."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sporeline.llm.stages import bound_text_batches, id_and_text

KINDS = ("assign", "access", "hex", "entropy")
ASSIGNED = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Every match of ASSIGNED needs one of these in the lower-cased text.
ASSIGNED_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")

#: A candidate for the entropy test is a run of key characters of this length or more, with a digit in it or of letters alone.
WINDOW = 20
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?:(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}|[A-Za-z]{20,}(?![A-Za-z0-9+/_-]))")
#: Letters alone need this many bits per character, and at least this share of capitals and of small
#: letters: joined words such as NamesInCode have fewer capitals than random keys.
LETTER_BITS, LEAST_CASE_SHARE = 3.6, 0.3
#: Character classes, the narrowest first, with the bits per character that a window needs.
CLASSES = ((re.compile(r"[0-9]+"), math.inf), (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
           (re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 3.6), (re.compile(r"[0-9A-Za-z]+"), 3.8), (re.compile(r".+"), 3.9))
#: High-entropy strings that are not secrets: UUIDs, dates and times, paths and words joined by signs, keys made for documentation.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T_-]?[0-9]+)*Z?",
           r"(/?[A-Za-z]+|/?[0-9]+)([/_+-]([A-Za-z]+|[0-9]+))+/?", r"[A-Z0-9+/]*(?-i:EXAMPLE(KEY)?)")
_C_LOG_C = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def dense_windows(text: str, bits: float) -> Iterator[tuple[int, int]]:
    """Stretches of ``text`` covered by windows of WINDOW characters with at least ``bits`` of entropy each.

    Moving a window by one character changes two counts, so each step takes constant time.
    """
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for i, char in enumerate(text):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += _C_LOG_C[c + 1] - _C_LOG_C[c] if c < WINDOW else 0
        if i >= WINDOW - 1:
            if math.log2(WINDOW) - total / WINDOW >= bits:
                if start < 0 or i - WINDOW + 1 > end:
                    if start >= 0:
                        yield start, end
                    start = i - WINDOW + 1
                end = i + 1
            old = text[i - WINDOW + 1]
            c = counts[old]
            counts[old] = c - 1
            total += _C_LOG_C[c - 1] - _C_LOG_C[c]
    if start >= 0:
        yield start, end


def find_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """All secrets of a text as (start, index of the kind, end), in order; positions in code points."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGNED_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end() - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_ID.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    # The furthest end of the spans so far, by start: a later part is free if it lies beyond those that start before its end.
    known = sorted((start, end) for start, _, end in found)
    starts, ends = [start for start, _ in known], list(accumulate((end for _, end in known), max))
    for m in CANDIDATE.finditer(text):
        run = m.group()
        if allowed.fullmatch(run):
            continue
        if run.isalpha():
            capitals = sum(map(str.isupper, run)) / len(run)
            if not LEAST_CASE_SHARE <= capitals <= 1 - LEAST_CASE_SHARE:
                continue
            bits = LETTER_BITS
        else:
            bits = next(bits for form, bits in CLASSES if form.fullmatch(run))
        for a, b in dense_windows(run, bits):
            a, b = a + m.start(), b + m.start()
            before = bisect_left(starts, b)
            if not before or ends[before - 1] <= a:
                found.append((a, 3, b))
    return sorted(found)


def _any_of(patterns: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(f"(?:{p})" for p in patterns) or r"(?!)", re.IGNORECASE)


def _scan(allow: tuple[str, ...]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = _any_of(allow)
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(text or "", allowed)]
                     for text in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "spans": pa.array(spans, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))})
    return scan


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The secrets of every text: the id and ``spans``, a list of (kind, start, end) in order of start.

    ``assign`` is a key word with a value of 12 or more characters, ``access`` an access key id,
    ``hex`` a run of 16 or more hexadecimal digits. ``entropy`` marks the random-looking part of
    other strings, unless the whole string matches a pattern of ``allow`` (in any case); it never
    hides or overlaps the others. Positions are in code points, the end exclusive. A null or
    empty text has an empty list; every input row gives one row.
    """
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_scan(allow), f"doc_id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts per known kind, a digest of the known spans, and all spans as text, one row per document."""
    text = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = "cast(size(filter(spans, s -> s.kind = '{}')) as bigint)"
    return found.select(
        "doc_id", *[F.expr(count.format(kind)).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(F.expr(text.format("filter(spans, s -> s.kind <> 'entropy')")), 256).alias("base_sha256"),
        F.expr(text.format("spans")).alias("spans"), F.expr(count.format("entropy")).alias("n_entropy"))


def _masked(allow: tuple[str, ...], mask: str):
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = _any_of(allow)
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                parts, at = [], 0
                for start, _, end in find_spans(text, allowed) if text else ():
                    if start >= at:
                        parts += [text[at:start], mask]
                    at = max(at, end)
                out.append("".join(parts) + text[at:] if parts else text)
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(out, pa.string()))
    return redact


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]",
                   allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """The same rows and columns with every secret of the text column replaced by ``mask``.

    Overlapping secrets become one mask. Texts without secrets, nulls included, stay as they are.
    """
    bound_text_batches(docs.sparkSession)
    columns = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text_col)
    columns[at] = "text"
    plain = docs.toDF(*columns)
    return plain.mapInArrow(_masked(allow, mask), plain.schema).toDF(*docs.columns)
