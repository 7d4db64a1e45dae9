"""Output targets owned and read by external systems, written only with native Spark writers."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tagmill.sources.files import Location, as_pattern
from tagmill.sources.schema_documents import SchemaError
from tagmill.sources.tables import Table


@dataclass(frozen=True)
class NamedTable:
    """A table in the session catalog, with any format and layout."""

    name: str

    def schema(self, spark: SparkSession) -> StructType | None:
        """Return the table's schema, or None if the table doesn't exist yet."""
        return (
            spark.table(self.name).schema
            if spark.catalog.tableExists(self.name)
            else None
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table with the DataFrame's schema if it doesn't exist."""
        if df.sparkSession.catalog.tableExists(self.name):
            df.write.insertInto(self.name)
        else:
            df.write.saveAsTable(self.name)

    def refresh(self, spark: SparkSession) -> None:
        """Invalidate the session's cache of the table so other sessions' writes are visible."""
        spark.catalog.refreshTable(self.name)


@dataclass(frozen=True)
class ParquetFolder:
    """An unpartitioned directory of Parquet files."""

    path: str

    def schema(self, spark: SparkSession) -> StructType | None:
        """Return the Parquet schema, or None if the directory has no data files yet."""
        entries = Location(spark, self.path).glob("[^._]*")
        if any("=" in entry for entry in entries):
            raise SchemaError(
                f"{self.path} is partitioned; register it in the catalog instead"
            )
        return spark.read.parquet(self.path).schema if entries else None

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the directory if it doesn't exist."""
        df.write.mode("append").parquet(self.path)

    def refresh(self, spark: SparkSession) -> None:
        """Invalidate the session's cache of the path so other sessions' writes are visible."""
        spark.catalog.refreshByPath(self.path)


Target = NamedTable | ParquetFolder


@dataclass(frozen=True)
class Sink:
    """A Spark output defined by a format, such as ``json`` or ``kafka``, and writer options."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def send(
        self, df: DataFrame, checkpoint: str | None = None, interval: str | None = None
    ) -> StreamingQuery | None:
        """Append a batch DataFrame, or start a streaming write, which requires a ``checkpoint``.

        A restarted stream resumes from its checkpoint. File sinks receive each row exactly once;
        other sinks provide their own delivery guarantees.
        """
        if not df.isStreaming:
            return (
                df.write.format(self.format)
                .options(**self.options)
                .mode("append")
                .save()
            )
        if checkpoint is None:
            raise ValueError("a stream needs a checkpoint folder")
        writer = df.writeStream.format(self.format).options(**self.options)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def open_targets(
    spark: SparkSession, locations: Mapping[str, str], schemas: Mapping[str, StructType]
) -> dict[str, Target]:
    """Open one target per schema: a directory if its location has a slash, else a catalog table.

    All existing targets are validated against their schemas before any missing ones are created.
    """
    targets = {
        name: (
            ParquetFolder(locations[name])
            if "/" in locations[name]
            else NamedTable(locations[name])
        )
        for name in schemas
    }
    existing = {name: target.schema(spark) for name, target in targets.items()}
    for name, schema in schemas.items():
        if (
            existing[name] is not None
            and existing[name].simpleString() != schema.simpleString()
        ):
            actual = existing[name].simpleString()
            expected = schema.simpleString()
            raise SchemaError(f"{locations[name]} holds {actual}, not {expected}")
    for name, schema in schemas.items():
        if existing[name] is None:
            targets[name].append(spark.createDataFrame([], schema).limit(0))
    return targets


def publish_view(table: Table, view_name: str) -> None:
    """Create a catalog view of a table's current snapshot for readers without this library.

    The view is plain SQL over the live data directories. Republish it after the table changes.
    """
    columns = [f"`{column.replace('`', '``')}`" for column in table.schema.names]
    if table.read().inputFiles():
        live_dirs = (
            folder for folders in table.live_folders().values() for folder in folders
        )
        pattern = f"{as_pattern(table.path)}/{{{','.join(map(as_pattern, live_dirs))}}}"
        query = f"SELECT {', '.join(columns)} FROM parquet.`{pattern}`"
    else:
        dtypes = (column.dataType.simpleString() for column in table.schema)
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in zip(columns, dtypes)
        )
        query = f"SELECT {', '.join(null_exprs)} LIMIT 0"
    table.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
