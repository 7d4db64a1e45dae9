"""Incremental batch loads that process each input file exactly once across reruns."""

import hashlib
import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tagmill.sources.datasets import BATCH_BYTES, Dataset
from tagmill.sources.files import Location, as_pattern
from tagmill.sources.tables import Table
from tagmill.sources.workspace import passing_scratch

LOAD_BYTES_SETTING = "spark.tagmill.loadBytes"


class ChangedInputError(ValueError):
    """Raised when a previously loaded file has changed, so its new rows cannot be identified."""


def load_new_rows(
    dataset: Dataset,
    data_dir: str,
    target: Table,
    write_batch: Callable[[DataFrame, str], object] | None = None,
    together: bool = False,
) -> None:
    """Call ``write_batch(df, load_id)`` for the dataset files not yet loaded into ``target``.

    By default, rows are appended to ``target``. Load ids are prefixed with the dataset name.
    """
    spark, write_batch = target.spark, write_batch or target.append

    def load_files(paths: list[str], load_id: str) -> None:
        write_batch(
            spark.read.schema(dataset.schema).parquet(*paths),
            f"{dataset.name}-{load_id}",
        )

    folder = f"{data_dir}/{dataset.name}.parquet"
    ledger = f"{target.path}/_inputs/{dataset.name}"
    load_new_files(spark, folder, ledger, load_files, together)


def load_new_files(
    spark: SparkSession,
    folder: str,
    ledger_path: str,
    write_batch: Callable[[list[str], str], object],
    together: bool = False,
) -> None:
    """Call ``write_batch(paths, load_id)`` for the files under ``folder`` not yet in the ledger.

    Files are loaded in size-limited batches, or in one batch if ``together`` is set. Each batch's
    manifest is recorded before its data is written, so an interrupted batch is retried with the
    same load id, which tables use to keep writes idempotent.
    """
    ledger, loaded = Location(spark, ledger_path), {}

    def process_batch(load_id: str, files: dict[str, int]) -> None:
        with passing_scratch(spark):
            write_batch([as_pattern(path) for path in files], load_id)
        ledger.rename(f"{load_id}.pending", f"{load_id}.done")

    for name in ledger.glob("[^.]*"):
        files = json.loads(ledger.read_text(name))
        loaded |= files
        if name.endswith(".pending"):
            process_batch(name.removesuffix(".pending"), files)

    # Spark returns fully qualified paths however the folder was specified. No content is read.
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    file_sizes = dict(sorted(listing.select("path", "length").collect()))
    if changed := [
        path for path, size in file_sizes.items() if loaded.get(path, size) != size
    ]:
        raise ChangedInputError(f"{changed[0]} has changed since it was loaded")
    new_files = {path: size for path, size in file_sizes.items() if path not in loaded}
    max_bytes = int(spark.conf.get(LOAD_BYTES_SETTING, str(BATCH_BYTES)))
    for files in _group_files_by_size(
        new_files, sum(new_files.values()) if together else max_bytes
    ):
        manifest = json.dumps(files)
        load_id = hashlib.sha256(manifest.encode()).hexdigest()[:16]
        ledger.write_text(f"{load_id}.pending", manifest)
        process_batch(load_id, files)


def _group_files_by_size(
    file_sizes: dict[str, int], max_bytes: int
) -> Iterator[dict[str, int]]:
    batch, batch_bytes = {}, 0
    for path, size in file_sizes.items():
        if batch and batch_bytes + size > max_bytes:
            yield batch
            batch, batch_bytes = {}, 0
        batch[path], batch_bytes = size, batch_bytes + size
    if batch:
        yield batch
