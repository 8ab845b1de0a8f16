"""Token ids stored as length-delimited binary records, with an offset index for random access.

A dataset is a folder containing ``records/``, with one file per range of documents, and ``index/``, a Parquet table
with each record's ``doc_id``, ``part``, ``file``, ``offset`` and ``length`` in bytes, and ``n_tokens``. The record
layout is little-endian::

    uint64 length of the payload | uint32 masked CRC-32 of that length | payload | uint32 masked CRC-32 of the payload

The payload layout is::

    uint8 1 if there is a doc_id | uint8 bytes per token id, 2 or 4 | int64 doc_id | unsigned token ids

The framing matches TFRecord, but uses zlib's CRC-32 instead of CRC-32C. Checksums are masked because a CRC over data
with embedded CRCs is weak.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crosstide.llm.batches import split_batches_by_size
from crosstide.llm.text import null_to_empty
from crosstide.llm.tokenizing import CachingEncoder
from crosstide.session import get_shuffle_partitions
from crosstide.sinks.files import qualify_path

# The constant that TFRecord and LevelDB add to a rotated checksum.
_CRC_MASK_DELTA = 0xA282EAD8
_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<?Bq"
_FRAME_OVERHEAD_BYTES = sum(
    map(struct.calcsize, (_LENGTH, _CHECKSUM, _HEADER, _CHECKSUM))
)
_MAX_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20

_LOCATION_FIELDS = {
    "doc_id": pa.int64(),
    "part": pa.int32(),
    "offset": pa.int64(),
    "n_tokens": pa.int64(),
}
_INDEX_SCHEMA = pa.schema(
    {**_LOCATION_FIELDS, "file": pa.string(), "length": pa.int64()}
)
_SEQUENCE_SCHEMA = pa.schema({**_LOCATION_FIELDS, "ids": pa.binary()})


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each full text, append ``end_id``, and write a new dataset sorted by ascending ``doc_id``.

    The folder must be accessible to all executors through PyArrow. Each task attempt writes a uniquely named file, and
    only files listed in the index, which Spark commits last, belong to the dataset. A lost executor therefore leaves
    at worst an orphaned file. The write fails if the folder already has an index.

    A null or empty text is encoded as just ``end_id``. Null ids sort last, rows with the same id are ordered by text
    hash, and duplicate rows each get a record. Empty input yields an empty dataset, and extra columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    uri = _records_uri(docs.sparkSession, folder)
    # Workers keep broadcast values between tasks, so the encoder's piece cache is reused too.
    encoder_broadcast = sc.broadcast(
        (Path(tokenizer_file).read_text(encoding="utf-8"), {})
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = CachingEncoder(*encoder_broadcast.value)
        partition_id = TaskContext.get().partitionId()
        id_dtype = np.dtype("<u2" if max(encoder.max_id, end_id) < 1 << 16 else "<u4")
        fs, records_dir = FileSystem.from_uri(uri)
        fs.create_dir(records_dir)
        filename = f"part-{partition_id:06d}-{uuid.uuid4().hex}.rec"
        with fs.open_output_stream(
            f"{records_dir}/{filename}", buffer_size=_BUFFER_BYTES
        ) as stream:
            for batch in split_batches_by_size(
                chain([first_batch], batches), _MAX_BATCH_BYTES
            ):
                entries = []
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
                ):
                    record = serialize_record(
                        doc_id, np.append(ids, end_id).astype(id_dtype)
                    )
                    entries.append(
                        (
                            doc_id,
                            partition_id,
                            stream.tell(),
                            len(ids) + 1,
                            filename,
                            len(record),
                        )
                    )
                    stream.write(record)
                yield pa.record_batch(list(zip(*entries)), _INDEX_SCHEMA)

    normalized = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(null_to_empty("text")).alias("text")
    )
    with_tiebreakers = normalized.withColumns(
        {"content": xxhash64("text"), "origin": spark_partition_id()}
    )
    ordered = with_tiebreakers.orderBy(
        asc_nulls_last("doc_id"), "content", "origin"
    ).select("doc_id", "text")
    ordered.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    encoder_broadcast.destroy()


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset's offset index."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scan a dataset's files sequentially. Any corruption raises :class:`CorruptRecordError`.

    Returns, per record: ``doc_id``; ``part`` and ``offset``, which give the write order; ``n_tokens``; and ``ids``,
    packed as little-endian unsigned 32-bit integers.
    """
    uri = _records_uri(spark, folder)

    def scan_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        fs, records_dir = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_stream(
                f"{records_dir}/{entry['file']}", buffer_size=_BUFFER_BYTES
            ) as stream:
                offset = 0
                while offset < entry["end"]:
                    doc_id, ids = read_record(stream)
                    yield doc_id, entry["part"], offset, ids
                    offset += _FRAME_OVERHEAD_BYTES + ids.nbytes

    files = (
        read_index(spark, folder)
        .groupBy("part", "file")
        .agg(F.max(col("offset") + col("length")).alias("end"))
    )
    repartitioned = files.repartitionById(get_shuffle_partitions(spark), "part")
    return repartitioned.mapInArrow(
        lambda batches: _to_batches(scan_files(batches)),
        from_arrow_schema(_SEQUENCE_SCHEMA),
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Return the rows of :func:`read_token_records` in a seeded pseudorandom order. Only the index is sorted."""
    uri = _records_uri(spark, folder)

    def fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        fs, records_dir = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{records_dir}/{entry['file']}") as file:
                doc_id, ids = read_record(
                    pa.BufferReader(file.read_at(entry["length"], entry["offset"]))
                )
            yield doc_id, entry["part"], entry["offset"], ids

    with_sort_key = read_index(spark, folder).withColumn(
        "draw", xxhash64(lit(seed), "part", "offset")
    )
    shuffled = with_sort_key.repartitionByRange(
        get_shuffle_partitions(spark), "draw"
    ).sortWithinPartitions("draw")
    return shuffled.mapInArrow(
        lambda batches: _to_batches(fetch_records(batches)),
        from_arrow_schema(_SEQUENCE_SCHEMA),
    )


def serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one document as a framed record."""
    payload = (
        struct.pack(_HEADER, doc_id is not None, ids.itemsize, doc_id or 0)
        + ids.tobytes()
    )
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def read_record(stream: BinaryIO) -> tuple[int | None, np.ndarray]:
    """Read the next record from a stream and return its ``doc_id`` and token ids."""
    (length,) = struct.unpack(
        _LENGTH, _read_and_verify(stream, struct.calcsize(_LENGTH))
    )
    payload = _read_and_verify(stream, length)
    has_id, bytes_per_id, doc_id = struct.unpack_from(_HEADER, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(_HEADER)
    )


def _read_and_verify(stream: BinaryIO, length: int) -> bytes:
    data = stream.read(length)
    if len(data) < length or stream.read(
        struct.calcsize(_CHECKSUM)
    ) != _masked_checksum(data):
        raise CorruptRecordError("a record is cut short or doesn't match its checksum")
    return data


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM, ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF
    )


def _to_batches(records: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for *location, ids in records:
        rows.append((*location, len(ids), ids.astype("<u4").tobytes()))
        if (
            buffered_bytes := buffered_bytes + _FRAME_OVERHEAD_BYTES + 4 * len(ids)
        ) >= _BUFFER_BYTES:
            yield pa.record_batch(list(zip(*rows)), _SEQUENCE_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _SEQUENCE_SCHEMA)


def _records_uri(spark: SparkSession, folder: str) -> str:
    """Return the records URI for PyArrow, which treats bare paths as executor-local and doesn't support ``s3a``."""
    return re.sub("^s3a:", "s3:", qualify_path(spark, f"{folder}/records"))
