"""Pack documents into training sequences of fixed length, by best fit in bulk steps.

Pieces and gaps are kept in order of size. A step takes all pieces of one length, the longest
first, and gives each the smallest gap that still holds it; pieces that want the same gap are told
apart by their rank, the gaps shrink, and the next length follows. Lengths are bounded by the
sequence length, so the sweep over sizes works on runs of equal gaps, at most a few thousand,
while ranking the pieces and placing them is spread over all tasks.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sporeline.llm.encode import encoder
from sporeline.llm.stages import id_and_text
from sporeline.session import stored

#: Pieces of one length are ranked in buckets of about this size.
RANK_BUCKET = 500_000


def _pieces(path: str, end_id: int, limit: int):
    """Encode, append the end id, and cut what is longer than ``limit``; the first piece takes the rest."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids, counts = known.encode(part.column(1))
                ids, ends = ids.astype("<u4"), np.cumsum(counts)
                row, piece, start, length, crc = [], [], [], [], []
                for k, (a, b) in enumerate(zip(ends - counts, ends)):
                    own = np.append(ids[a:b], np.uint32(end_id))
                    first = len(own) % limit or limit
                    bounds = [0, *range(first, len(own) + 1, limit)]
                    for p, (x, y) in enumerate(zip(bounds, bounds[1:])):
                        row.append(k)
                        piece.append(p)
                        start.append(x)
                        length.append(y - x)
                        crc.append(zlib.crc32(own[x:y]))
                yield pa.record_batch({
                    "doc_id": part.column(0).take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64())})
    return cut


def fit_lengths(counts: dict[int, int], limit: int) -> pd.DataFrame:
    """Best fit, longest first, for ``counts[length]`` pieces of each length.

    Returns runs: pieces of ``length`` with rank ``low`` to ``high`` (exclusive) go to the
    sequences from ``sequence`` on, ``each`` to a sequence, the first at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    runs, opened = [], 0

    def free(size: int, first: int, count: int) -> None:
        if size and count:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            k = bisect_left(sizes, length)
            if k < len(sizes):
                size = sizes[k]
                first, count = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[k]
                used = min(count, total - rank)
                runs.append((length, rank, rank + used, first, 1, limit - size))
                free(size, first + used, count - used)
                free(size - length, first, used)
                rank += used
            else:
                each = limit // length
                full, rest = divmod(total - rank, each)
                runs.append((length, rank, total, opened, each, 0))
                free(limit - each * length, opened, full)
                free(limit - rest * length if rest else 0, opened + full, 1)
                opened += full + (rest > 0)
                rank = total
    return pd.DataFrame(runs, columns=["length", "low", "high", "sequence", "each", "offset"], dtype="int64")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, limit: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``limit`` token ids.

    ``tokenizer`` is the path of a vocabulary file; each document ends with ``end_id``, so null and
    empty texts have one id. One row per piece: id, ``piece``, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``sequence_id`` and
    ``offset``. Only documents longer than ``limit`` are cut. Sequences have no gaps between pieces.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    pieces = stored(texts.mapInArrow(_pieces(tokenizer, end_id, limit), f"doc_id {id_type}, piece int, start bigint, "
                                                                        "length bigint, ids_crc32 bigint"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # Small tables come from Arrow; for rows of Python objects, Spark would start Python workers of a second kind.
    split = spark.createDataFrame(pa.table({"length": list(counts), "buckets": [1 + c // RANK_BUCKET for c in counts.values()]}),
                                  "length bigint, buckets bigint")
    bucketed = (pieces.join(F.broadcast(split), "length")
                .withColumn("bucket", F.expr("pmod(xxhash64(doc_id, piece, start, ids_crc32), buckets)")))
    before = (bucketed.groupBy("length", "bucket").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")))
    order = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (bucketed.withColumn("place", F.row_number().over(order) - 1)
              .join(F.broadcast(before.drop("count")), ["length", "bucket"])
              .withColumn("rank", F.col("place") + F.col("before")))
    runs = spark.createDataFrame(pa.Table.from_pandas(fit_lengths(counts, limit), preserve_index=False),
                                 "length bigint, low bigint, high bigint, sequence bigint, each bigint, offset bigint")
    runs = runs.withColumnRenamed("length", "run")
    return (ranked.join(F.broadcast(runs), F.expr("length = run and rank >= low and rank < high"))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    F.expr("sequence + (rank - low) div each").alias("sequence_id"),
                    F.expr("offset + (rank - low) % each * length").alias("offset")))
