"""Token ids as length-delimited binary records, with an offset index for reads in any order.

A record is an 8-byte length, its masked checksum, the ids, and their masked checksum, all little
endian. Files hold the documents in order of id. The index, a Parquet table, is what makes a file
part of a data set: a file that a lost or repeated task left behind has no entries and is ignored.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.llm.encode import encoder
from sporeline.llm.stages import id_and_text

_HEAD, _SUM = struct.Struct("<QI"), struct.Struct("<I")


def masked_checksum(data: bytes) -> int:
    """CRC-32, rotated and shifted, so that a checksum over data that holds checksums stays meaningful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, _SUM.pack(masked_checksum(length)), data, _SUM.pack(masked_checksum(data))))


def read_frame(file, position: int) -> bytes:
    """The data of the record at ``position``; raises ValueError if it is damaged."""
    file.seek(position)
    head = file.read(_HEAD.size)
    if len(head) < _HEAD.size or masked_checksum(head[:8]) != _HEAD.unpack(head)[1]:
        raise ValueError(f"Damaged record length at {position}")
    data = file.read(_HEAD.unpack(head)[0])
    end = file.read(_SUM.size)
    if len(end) < _SUM.size or masked_checksum(data) != _SUM.unpack(end)[0]:
        raise ValueError(f"Damaged record at {position}")
    return data


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")


def _write(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, out, position, before = encoder(tokenizer), None, 0, 0
        name = f"ids-{uuid.uuid4().hex}.records"
        kind = np.dtype(known.dtype).newbyteorder("<") if end_id <= np.iinfo(known.dtype).max else np.dtype("<u4")
        try:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    if out is None:
                        system, path = file_system(os.path.join(folder, name))
                        out = system.open_output_stream(path)
                    ids, counts = known.encode(part.column(1))
                    ends = np.cumsum(counts)
                    positions, starts = [], []
                    for a, b in zip(ends - counts, ends):
                        record = frame(np.append(ids[a:b].astype(kind), kind.type(end_id)).tobytes())
                        out.write(record)
                        positions.append(position)
                        starts.append(before)
                        position += len(record)
                        before += int(b - a) + 1
                    yield pa.record_batch({
                        "doc_id": part.column(0), "file": pa.array([name] * len(positions)),
                        "position": pa.array(positions, pa.int64()), "width": pa.array([kind.itemsize] * len(positions), pa.int32()),
                        "before": pa.array(starts, pa.int64()), "n_tokens": pa.array(counts + 1, pa.int64())})
        finally:
            if out is not None:
                out.close()
    return write


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
                        id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids below ``folder`` in ascending order of id.

    ``folder`` must be new and on storage that all executors share. Null and empty texts have the
    end id alone; rows without an id come first.
    """
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    system, path = file_system(os.path.join(folder, "data"))
    system.create_dir(path, recursive=True)
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_write(os.path.join(folder, "data"), tokenizer, end_id),
                 f"doc_id {id_type}, file string, position bigint, width int, before bigint, n_tokens bigint")
     .write.parquet(os.path.join(folder, "index")))


def _read(folder: str, with_ids: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            ids, sizes, sums = [], [], []
            for own, position, width in zip(*(batch.column(c).to_pylist() for c in ("file", "position", "width"))):
                if own != name:
                    system, path = file_system(os.path.join(folder, "data", own))
                    name, file = own, system.open_input_file(path)
                data = np.frombuffer(read_frame(file, position), f"<u{width}").astype("<u4")
                sizes.append(len(data))
                sums.append(zlib.crc32(data))
                if with_ids:
                    ids.append(data)
            out = {"doc_id": batch.column("doc_id"), "start": batch.column("start"),
                   "n_tokens": pa.array(sizes, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
            if with_ids:
                out["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.record_batch(out)
    return read


def read_token_records(spark: SparkSession, folder: str, with_ids: bool = True, seed: int | None = None) -> DataFrame:
    """Read the records back through the index: id, ``start`` (ids of all documents before), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, unless switched off, ``ids``.

    With ``seed`` the documents come in a random order, otherwise file by file. Damaged records raise an error.
    """
    index = spark.read.parquet(os.path.join(folder, "index"))
    files = index.groupBy("file").agg(F.max(F.struct("before", "n_tokens")).alias("last"), F.min("doc_id").alias("first"))
    totals = {r["file"]: r["last"]["before"] + r["last"]["n_tokens"] for r in files.orderBy(F.asc_nulls_first("first")).collect()}
    starts = np.cumsum([0, *totals.values()]).tolist()
    bases = spark.createDataFrame(list(zip(totals, starts)), "file string, base bigint")
    rows = (index.join(F.broadcast(bases), "file").withColumn("start", F.col("base") + F.col("before"))
            .select("doc_id", "file", "position", "width", "start"))
    if seed is None:
        rows = rows.repartitionByRange("file", "position").sortWithinPartitions("file", "position")
    else:
        draw = F.xxhash64(F.lit(seed), "file", "position")
        rows = rows.withColumn("draw", draw).repartitionByRange("draw").sortWithinPartitions("draw").drop("draw")
    id_type = index.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_read(folder, with_ids), f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint"
                                                    + ", ids array<int>" * with_ids)
