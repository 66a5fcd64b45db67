"""Batch many small integer records into a single row for shuffling.

With one row per word or byte, Spark's per-row overhead would exceed the useful work. Each task therefore
sends all its records for a bucket as a single *message*, which the receiver decodes into a matrix with one
row per field and one column per record. Bytes that are constant across all records are sent only once.
"""

import struct
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfcast.llm.arrays import is_run_start, sizes_to_offsets, argsort_columns

MESSAGE_SCHEMA = "target BIGINT, source BIGINT, records BINARY"
SHAPE_HEADER = struct.Struct("<BI")


def pack(records: np.ndarray) -> bytes:
    """Serialise a record matrix to bytes."""
    header, planes = _compress_records(records)
    return SHAPE_HEADER.pack(*records.shape) + header + planes.tobytes()


def unpack_records(*payloads: bytes) -> np.ndarray:
    """Deserialise and concatenate one or more payloads from ``pack``, which must have the same fields."""
    num_fields = SHAPE_HEADER.unpack_from(payloads[0])[0]
    records = np.empty((num_fields, _record_counts(payloads).sum()), np.int64)
    planes = _byte_planes(records)
    body_offset = SHAPE_HEADER.size + 9 * num_fields
    # Consecutive payloads usually share a header and can then be decoded together.
    start = 0
    for header, group in groupby(
        payloads, lambda payload: payload[SHAPE_HEADER.size : body_offset]
    ):
        is_varying = (
            np.unpackbits(np.frombuffer(header, np.uint8, offset=8 * num_fields))
            .view(bool)
            .reshape(num_fields, 8)
        )
        num_planes = int(is_varying.sum())
        parts = [
            np.ndarray(
                (num_planes, SHAPE_HEADER.unpack_from(part)[1]),
                np.uint8,
                part,
                body_offset,
            )
            for part in group
        ]
        varying_bytes = np.hstack(parts) if len(parts) > 1 else parts[0]
        end = start + varying_bytes.shape[1]
        records[:, start:end] = np.frombuffer(header, np.int64, num_fields)[:, None]
        planes[:, :, start:end][is_varying], start = varying_bytes, end
    return records


def build_message(records: np.ndarray, target: int, source: int) -> pa.RecordBatch:
    """Build a single message containing all the records."""
    return _to_record_batch([target], source, pa.array([pack(records)], pa.binary()))


def scatter_records(
    records: np.ndarray, targets: np.ndarray, source: int
) -> pa.RecordBatch:
    """Partition the records into one message per target, preserving their order."""
    header, planes = _compress_records(records)
    if (targets[1:] < targets[:-1]).any():
        order = argsort_columns(targets)
        targets = targets[order]
        planes = planes.take(order, axis=1, mode="clip")
    starts = np.flatnonzero(is_run_start(targets))
    body_offset = SHAPE_HEADER.size + len(header)
    sizes = np.diff(starts, append=len(targets))
    offsets = sizes_to_offsets(body_offset + sizes * len(planes))
    # Write the payloads directly into the column's buffer so that their bytes are copied only once.
    data = np.empty(offsets[-1], np.uint8)
    for offset, start, size in zip(offsets.tolist(), starts.tolist(), sizes.tolist()):
        data.data[offset : offset + body_offset] = (
            SHAPE_HEADER.pack(len(records), size) + header
        )
        np.ndarray((len(planes), size), np.uint8, data, offset + body_offset)[:] = (
            planes[:, start : start + size]
        )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return _to_record_batch(targets[starts], source, payloads.cast(pa.binary()))


def group_by_target(messages: DataFrame, num_buckets: int) -> GroupedData:
    """Group messages by target, giving each of ``num_buckets`` consecutive targets its own partition.

    Hash partitioning would make some of them collide. Negative targets are hashed over the same partitions.
    """
    partition_key = F.when(F.col("target") < 0, F.xxhash64("target")).otherwise(
        F.col("target")
    )
    with_partition_id = messages.withColumn(
        "task", F.pmod(partition_key, F.lit(num_buckets)).cast("int")
    )
    return with_partition_id.repartitionById(num_buckets, "task").groupBy(
        "task", "target"
    )


def gather_records(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the records from one or more messages, and the source of each record.

    Messages are sorted by source so that a retried task sees exactly the same input.
    """
    sources, payloads = zip(
        *sorted(zip(messages["source"].to_pylist(), messages["records"].to_pylist()))
    )
    return unpack_records(*payloads), np.repeat(sources, _record_counts(payloads))


def _compress_records(records: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Return a header encoding the constant bytes, and one row per byte that varies across records."""
    records = np.ascontiguousarray(records)
    common_bits = np.bitwise_and.reduce(records, axis=1)
    is_varying = (np.bitwise_or.reduce(records, axis=1) ^ common_bits).view(
        np.uint8
    ).reshape(-1, 8) != 0
    common_bits.view(np.uint8)[is_varying.ravel()] = 0
    return (
        common_bits.tobytes() + np.packbits(is_varying).tobytes(),
        _byte_planes(records)[is_varying],
    )


def _byte_planes(records: np.ndarray) -> np.ndarray:
    """Return a byte view of the records, indexed by (field, byte, record)."""
    return records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)


def _record_counts(payloads: Sequence[bytes]) -> np.ndarray:
    return np.array([SHAPE_HEADER.unpack_from(payload)[1] for payload in payloads])


def _to_record_batch(
    targets: Sequence[int], source: int, payloads: pa.Array
) -> pa.RecordBatch:
    columns = [pa.array(targets, pa.int64()), np.full(len(targets), source), payloads]
    return pa.record_batch(columns, ["target", "source", "records"])
