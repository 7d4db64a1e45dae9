"""Apply a user-defined Python function to every payload before validation."""

from collections.abc import Callable, Iterator
from types import ModuleType

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmill.operators.payloads import Decoder, decode_payloads
from tagmill.sources.files import Location


def transforming_decoder(
    spark: SparkSession,
    path: str,
    function_name: str,
    decode: Decoder = decode_payloads,
) -> Decoder:
    """Build a decoder that first applies ``function_name`` from the Python file at ``path``.

    The function takes a payload and returns the string to validate. If it raises or returns another
    type, the message is invalid and the error becomes its rejection reason. Invalid messages always
    keep their original payload. A missing file or function raises here, before the job starts.
    The file runs with the job's privileges, so it must be trusted.
    """
    source = Location(spark, path).read_text()
    _load_function(source, path, function_name)

    @F.arrow_udf("text string, rejection string")
    def transform(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = _load_function(source, path, function_name)
        result_type = pa.struct([("text", pa.string()), ("rejection", pa.string())])
        for payloads in batches:
            yield pa.array(
                [_try_transform(func, payload) for payload in payloads.to_pylist()],
                result_type,
            )

    def decode_transformed(messages: DataFrame) -> DataFrame:
        transformed = messages.withColumn("_outcome", transform("payload"))
        decoder_input = transformed.withColumns(
            {"_received": F.col("payload"), "payload": F.col("_outcome.text")}
        )
        output_cols = {
            "payload": F.col("_received"),
            "rejection": F.col("_outcome.rejection"),
        }
        return (
            decode(decoder_input).withColumns(output_cols).drop("_outcome", "_received")
        )

    return decode_transformed


def _load_function(source: str, path: str, name: str) -> Callable[[str], str]:
    module = ModuleType("__main_transform__")
    exec(compile(source, path, "exec"), module.__dict__)
    func = getattr(module, name, None)
    if not callable(func):
        raise ValueError(f"{path} defines no function {name!r}")
    return func


def _try_transform(
    func: Callable[[str], str], payload: str | None
) -> tuple[bytes | None, str | None]:
    if payload is None:
        return None, None
    try:
        text = func(payload)
        if not isinstance(text, str):
            raise TypeError(f"returned {type(text).__name__}, not text")
        return text.encode("utf-8"), None
    except Exception as error:
        error_message = f"Transform failed: {type(error).__name__}: {error}"
        return None, error_message.encode("utf-8", "replace").decode("utf-8")
