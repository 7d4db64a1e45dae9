"""Input datasets, each stored in a data directory as a ``<name>.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Approximate input size in bytes of each micro-batch when a stream processes a backlog.
BATCH_BYTES = 2**38
# By default, a file stream ignores files that are over a week older than its newest file.
ANY_FILE_AGE = {"maxFileAge": "100000d"}


@dataclass(frozen=True)
class Dataset:
    """A named input with a declared schema. Schemas are never inferred."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full dataset as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset as a stream that picks up new files."""
        # A file stream requires a directory or a glob. This glob also matches a single file.
        pattern = f"{data_dir}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", BATCH_BYTES
        )
        return reader.options(**ANY_FILE_AGE).parquet(pattern)


BUS_MESSAGES = Dataset(
    "bus_messages",
    "message_id bigint, publish_time timestamp, publisher string, payload string,"
    " attributes array<struct<key:string,value:string>>",
)
LEGACY_MESSAGES = Dataset(
    "legacy_messages",
    "message_id bigint, publish_time timestamp, publisher string, payload string",
)
ARCHIVE_FILES = Dataset(
    "archive_files", "file_id bigint, file_name string, content binary"
)
OUTBOX_READINGS = Dataset(
    "outbox_readings",
    "reading_id bigint, batch_id bigint, tag_name string, q int, v double, ts string",
)
TAG_CACHE = Dataset("tag_cache", "tag_name string, record string")
TAG_CACHE_CHANGES = Dataset(
    "tag_cache_changes",
    "change_id bigint, changed_at timestamp, op string, tag_name string, record string",
)
FACT_HISTORY = Dataset(
    "fact_history",
    "tag_id bigint, asset_id bigint, alarm boolean, tag_name string, value decimal(38,9),"
    " quality int, payload_timestamp timestamp, created_timestamp timestamp",
)
ERROR_HISTORY = Dataset(
    "error_history",
    "tag_name string, reason string, value decimal(38,9), quality int,"
    " payload_timestamp timestamp, created_timestamp timestamp",
)
DEAD_LETTERS = Dataset(
    "dead_letters", "payload string, timestamp string, reason string"
)
ASSET_REGISTER = Dataset(
    "asset_register",
    "asset_id bigint, parent_id bigint, asset_name string, kind string",
)
