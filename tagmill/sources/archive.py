"""Archives: folders of text files with one payload per line."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmill.operators.distribution import spread
from tagmill.sources.files import Location
from tagmill.sources.topics import decode_messages


def restore_archive(files: DataFrame, parent_dir: str, name: str) -> str:
    """Write each binary ``content`` value as a text file in a new folder and return its path.

    Bytes are preserved even if they are not valid UTF-8, and a trailing newline is added. Files
    are staged so the folder appears only when complete. An existing folder is left unchanged.
    """
    location = Location(files.sparkSession, parent_dir)
    if not location.exists(name):
        staging_dir = f"_restoring-{uuid.uuid4().hex}"
        contents = spread(files.select(F.col("content").cast("string")))
        contents.write.option("maxRecordsPerFile", 1).text(
            f"{location.path}/{staging_dir}"
        )
        location.rename(staging_dir, name)
    return f"{location.path}/{name}"


def read_archive(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each non-empty line of the files as a ``payload``.

    Lines end at LF, CRLF or CR, and a file's byte order mark is dropped. Large files are split
    across tasks and small ones share a task.
    """
    return decode_messages(spark.read.text(paths).filter(F.col("value") != ""))
