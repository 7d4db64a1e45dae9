"""Join, partitioning and caching helpers for skewed data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmill.session import session_settings

BROADCAST_BYTES_SETTING = "spark.tagmill.broadcastBytes"
_BROADCAST_BYTES = 128 * 2**20

# Hot key detection: the fraction of rows to sample, and a hot key's minimum count in the sample.
KEY_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_COUNT = 8
# Spark creates at most one input split per this many bytes of a file scan.
_SPLIT_BYTES = 4 * 2**20

# Without this, a small cached batch keeps all its shuffle partitions, and writes a file for each.
_CACHING_CONF = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning; an aggregation on the same keys on
    either side would disable that. A null-safe join avoids this by having its own partitioning.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    predicates = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), predicates, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: Column,
    how: str = "left",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup`` as a salted shuffle join, so that no hot key overloads a task.

    A key that would fill more than half a partition is split into salt buckets of at most that
    size by hashing ``salt_by``, and its lookup rows are replicated once per salt. There are at
    most two such keys per partition. They are detected in a ``sample`` of the rows, which callers
    may supply if they can get one more cheaply. The sample affects the plan, never the result.
    """
    spark = rows.sparkSession
    max_hot_keys = 2 * shuffle_partitions(spark)
    sample = rows.sample(KEY_SAMPLE_FRACTION, seed=0) if sample is None else sample
    counts = sample.select(F.xxhash64(join_key).alias("hash")).rollup("hash").count()
    frequent_keys = counts.filter(F.col("count") >= _MIN_SAMPLE_COUNT).orderBy(
        F.desc("count")
    )
    key_counts = dict(frequent_keys.limit(max_hot_keys + 1).collect())
    sample_size = key_counts.pop(None, 1)
    salt_counts = {
        key_hash: 1 + n * max_hot_keys // sample_size
        for key_hash, n in key_counts.items()
    }
    salt_counts = {key_hash: n for key_hash, n in salt_counts.items() if n > 1}
    if not salt_counts:
        return lookup(rows, lookup_df, [join_key], how)

    hot_keys = spark.createDataFrame(
        pa.table({"_hot": list(salt_counts), "_salts": list(salt_counts.values())})
    )
    is_hot = F.xxhash64(join_key) == F.col("_hot")
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), is_hot, "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_salts")

    rows = add_salt(rows, F.pmod(F.xxhash64(salt_by), num_salts))
    lookup_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return lookup(rows, lookup_df, [join_key, "_salt"], how).drop("_salt")


def repartition_small_scan(scan: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan by key across all cores if it is too small for one split per core."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = scan._jdf.queryExecution().analyzed().stats().sizeInBytes()
    return (
        scan.repartition(parallelism, partition_key)
        if size_bytes < parallelism * _SPLIT_BYTES
        else scan
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores. Large inputs aren't shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost blocks are recomputed from lineage."""
    with session_settings(rows.sparkSession, _CACHING_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
