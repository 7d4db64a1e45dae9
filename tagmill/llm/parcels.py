"""Utilities for shuffling many small records as a few compressed rows.

One Spark row per word or window would take several times the space of the text. Instead, each task
serializes its records for a bucket into a *parcel*, a small Parquet file in a binary column, and
Spark shuffles and groups the parcels.
"""

import math
from collections.abc import Collection, Iterable, Iterator
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession

from tagmill.llm.texts import mix64, run_starts
from tagmill.operators.distribution import shuffle_partitions

PARCEL_SCHEMA = "bucket int, parcel binary"

BUCKET_BYTES_SETTING = "spark.tagmill.bucketBytes"
FAN_OUT_SETTING = "spark.tagmill.fanOut"
_BUCKET_BYTES = 16 * 2**20
_FAN_OUT = 1024

_MIN_BUCKET_BYTES = 2**16
_MAX_PARTITIONS = 2**17


def bucket_bytes(spark: SparkSession) -> int:
    """Return the target size, in bytes, of the records a Python worker holds in memory at once."""
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(_BUCKET_BYTES)))


def pack(records: pa.Table, rising: Collection[str] = ()) -> bytes:
    """Serialize records to compressed Parquet bytes, delta-encoding the ``rising`` columns."""
    encodings = {}
    for name, dtype in zip(records.column_names, records.schema.types):
        if pa.types.is_binary(dtype):
            encodings[name] = (
                "DELTA_BYTE_ARRAY" if name in rising else "DELTA_LENGTH_BYTE_ARRAY"
            )
        elif pa.types.is_integer(dtype) or pa.types.is_floating(dtype):
            encodings[name] = (
                "DELTA_BINARY_PACKED" if name in rising else "BYTE_STREAM_SPLIT"
            )
    sink = pa.BufferOutputStream()
    pq.write_table(
        records,
        sink,
        compression="zstd",
        compression_level=2,
        column_encoding=encodings,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def unpack(parcels: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more parcels into a single table."""
    files = (pq.ParquetFile(pa.BufferReader(parcel.as_buffer())) for parcel in parcels)
    return pa.concat_tables(
        file.read(use_threads=False) for file in files
    ).combine_chunks()


class Buckets:
    """Partitions records into numbered buckets. ``pack`` delta-encodes the ``rising`` columns.

    Only large parcels compress well, so each task's fan-out is capped. If the bucket count exceeds
    the cap, records are first routed to coarser groups of buckets, which costs one extra shuffle
    for each additional power of the fan-out.
    """

    def __init__(self, spark: SparkSession, count: int, rising: Iterable[str] = ()):
        self.size = bucket_bytes(spark)
        self.count = max(count, 1)
        self._rising = tuple(rising)
        fan_out = int(spark.conf.get(FAN_OUT_SETTING, str(_FAN_OUT)))
        # Number of buckets per group at each shuffle stage.
        self._strides = [1]
        while self._strides[0] * fan_out < self.count:
            self._strides.insert(0, self._strides[0] * fan_out)

    @classmethod
    def holding(
        cls, spark: SparkSession, total_bytes: float, rising: Iterable[str] = ()
    ) -> Self:
        """Create enough buckets for each to fit in a Python worker and to keep the cluster busy."""
        parallelism = min(
            shuffle_partitions(spark), int(total_bytes // _MIN_BUCKET_BYTES)
        )
        return cls(
            spark,
            max(parallelism, math.ceil(total_bytes / bucket_bytes(spark))),
            rising,
        )

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Hash each 64-bit key to a bucket id."""
        return (mix64(keys) % np.uint64(self.count)).astype(np.int32)

    def deal(self, records: pa.Table, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Serialize records by bucket into ``PARCEL_SCHEMA`` rows. Runs inside a task."""
        return self._deal(records, bucket_ids, self._strides[0])

    def gather(self, parcels: DataFrame) -> GroupedData:
        """Shuffle the parcels produced by ``deal`` and group them by bucket."""
        for stride in self._strides[1:]:
            parcels = self._forward(parcels, stride)
        return self.partition(parcels).groupBy("bucket")

    def partition(self, df: DataFrame) -> DataFrame:
        """Repartition rows evenly by ``bucket``."""
        return df.repartitionById(min(self.count, _MAX_PARTITIONS), "bucket")

    def portions(self, parcels: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Yield a bucket's records, chunked only if the bucket is oversized. Runs inside a task."""
        buffered, buffered_bytes = [], 0
        for parcel in (parcel for batch in parcels for parcel in batch["parcel"]):
            buffered.append(unpack([parcel]))
            buffered_bytes += buffered[-1].get_total_buffer_size()
            if buffered_bytes >= 2 * self.size:
                yield pa.concat_tables(buffered)
                buffered, buffered_bytes = [], 0
        if buffered:
            yield pa.concat_tables(buffered)

    def _forward(self, parcels: DataFrame, stride: int) -> DataFrame:
        def rebucket(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in self.portions(group):
                yield self._deal(
                    records.drop("bucket"), records["bucket"].to_numpy(), stride
                )

        return (
            self.partition(parcels)
            .groupBy("bucket")
            .applyInArrow(rebucket, PARCEL_SCHEMA)
        )

    def _deal(
        self, records: pa.Table, bucket_ids: np.ndarray, stride: int
    ) -> pa.RecordBatch:
        if stride > 1:
            # Assign map tasks round-robin to the buckets in each group to balance the load.
            records = records.append_column("bucket", pa.array(bucket_ids, pa.int32()))
            group_starts = bucket_ids - bucket_ids % stride
            group_sizes = np.minimum(stride, self.count - group_starts)
            bucket_ids = group_starts + TaskContext.get().partitionId() % group_sizes
        order = np.argsort(bucket_ids, kind="stable")
        records, bucket_ids = records.take(order), bucket_ids[order]
        starts = np.flatnonzero(run_starts(bucket_ids))
        bounds = pairwise([*starts.tolist(), len(records)])
        parcels = [pack(records[start:end], self._rising) for start, end in bounds]
        columns = [
            pa.array(bucket_ids[starts], pa.int32()),
            pa.array(parcels, pa.binary()),
        ]
        return pa.record_batch(columns, ["bucket", "parcel"])
