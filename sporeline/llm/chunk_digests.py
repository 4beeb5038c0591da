"""Fingerprints that survive insertions: digests of chunks whose borders follow the content.

A gear hash of the last 32 bytes decides where a chunk may end, so an edit moves only the borders
near it. Borders are rarer before the usual chunk size and more frequent after it, which keeps
lengths close together. A text's fingerprint is the set of its chunks' digests, weighted by length.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sporeline.llm.stages import id_and_text
from sporeline.llm.words import span_hashes, text_slices

LEAST, USUAL, MOST = 32, 64, 256
_GEAR = np.random.default_rng(20240707).integers(1 << 32, size=256, dtype=np.uint32)
#: Bits of the gear hash that must be zero at a border before and after the usual size.
_RARE, _FREQUENT = np.uint32(0xFE000000), np.uint32(0xF8000000)
_LENGTH = np.uint64(0xFFFF)


def _gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear values of the last 32 bytes, each shifted by its age."""
    h = _GEAR[data]
    for span in (1, 2, 4, 8, 16):
        older = h[:-span] << np.uint32(span)
        h = h.copy()
        h[span:] += older
    return h


def fingerprints(column: pa.Array) -> list[np.ndarray]:
    """Per text, the sorted distinct chunks: 48 bits of digest and 16 of length each."""
    out = []
    for _, data, offsets in text_slices(column):
        h = _gear_hash(data) if len(data) else np.zeros(0, np.uint32)
        often = np.flatnonzero((h & _FREQUENT) == 0)
        rare = often[(h[often] & _RARE) == 0].tolist()
        often = often.tolist()
        starts, ends, first = [], [], [0]
        for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
            while a < b:
                k = bisect_left(rare, a + LEAST)
                end = rare[k] + 1 if k < len(rare) else b
                if end > a + USUAL:
                    k = bisect_left(often, a + USUAL)
                    end = min(often[k] + 1 if k < len(often) else b, a + MOST)
                end = min(end, b)
                starts.append(a)
                ends.append(end)
                a = end
            first.append(len(starts))
        starts, ends = np.array(starts, np.int64), np.array(ends, np.int64)
        chunks = (span_hashes(data, starts, ends) & ~_LENGTH) | (ends - starts).astype(np.uint64)
        out += [np.unique(chunks[a:b]) for a, b in zip(first, first[1:])]
    return out


def containment(own: np.ndarray, other: np.ndarray) -> float:
    """The share of a text, by length, whose chunks the other text has too; 1 for two empty texts."""
    if not len(own):
        return float(not len(other))
    shared = np.intersect1d(own, other, assume_unique=True)
    return float((shared & _LENGTH).sum() / (own & _LENGTH).sum())


def as_text(fingerprint: np.ndarray) -> str:
    return base64.b64encode(fingerprint.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def _print(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"doc_id": batch.column(0),
                               "fingerprint": pa.array(map(as_text, fingerprints(batch.column(1))), pa.string())})


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``fingerprint`` of every text; equal texts have equal ones, null and empty texts an empty one."""
    texts = id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(_print, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order of range and id; the last of each range is a copy of the next range's first."""
    held = None
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = pa.Table.from_batches([batch.slice(at, 500)])
            part = part if held is None else pa.concat_tables([held, part])
            held = part.slice(part.num_rows - 1)
            texts = part["text"].combine_chunks().fill_null("")
            plain = texts.to_pylist()
            edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(plain, plain[1:])]
            own, other = fingerprints(texts), fingerprints(pa.array(edited, pa.string()))
            keep = [i for i, extra in enumerate(part["extra"].to_pylist()[:-1]) if not extra]
            yield pa.record_batch({
                "doc_id": part["doc_id"].combine_chunks().take(pa.array(keep, pa.int64())),
                "n_chars": pa.array([len(plain[i]) for i in keep], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(edited[i].encode()).hexdigest() for i in keep], pa.string()),
                "fingerprint": pa.array([as_text(own[i]) for i in keep], pa.string()),
                "edited_fingerprint": pa.array([as_text(other[i]) for i in keep], pa.string()),
                "near_edited": pa.array([containment(own[i], other[i]) for i in keep], pa.float64()),
                "near_next": pa.array([containment(own[i], own[i + 1]) for i in keep], pa.float64())})


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints hold up when the second half of each text is overwritten by the next document's start.

    Documents follow each other by their integer id, the first after the last; a missing id counts as
    the smallest. Per row: id, ``n_chars``, ``edited_sha256``, both fingerprints, and the share of the
    text that its edited form (``near_edited``) and the next document (``near_next``) still hold.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col).withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)))
    ids = texts.select("place")
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = ids.agg(F.percentile_approx("place", [k / ranges for k in range(1, ranges)], 50 * ranges)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place.to_numpy(), "right").astype(np.int32))

    heads = ids.groupBy(range_of("place").alias("range")).agg(F.min("place").alias("first")).orderBy("range").collect()
    before = [(h["first"], heads[k - 1]["range"]) for k, h in enumerate(heads)]
    before = spark.createDataFrame(before, "place long, earlier int")
    rows = (texts.withColumn("range", range_of("place")).join(F.broadcast(before), "place", "left")
            .select("doc_id", "place", "text", F.explode(F.expr(
                "filter(array(struct(range, false as extra), struct(earlier as range, true as extra)), x -> x.range is not null)"))
                .alias("to"))
            .select("to.range", "to.extra", "place", "doc_id", "text"))
    return (rows.repartition(ranges // 4, "range").sortWithinPartitions("range", "extra", "place")
            .mapInArrow(_compare, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_chars bigint, edited_sha256 string, "
                                  "fingerprint string, edited_fingerprint string, near_edited double, near_next double"))
