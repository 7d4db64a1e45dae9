"""Enrich readings from the tag dimension and route each one to its destination table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmill.operators.dimension import requires_shuffle, look_up_tags
from tagmill.operators.distribution import KEY_SAMPLE_FRACTION
from tagmill.operators.payloads import (
    Decoder,
    check_timestamps,
    decode_payloads,
    explode_all_messages,
    explode_readings,
)
from tagmill.sources.workspace import materialize

# Warehouse table names, and the rejection reasons stored in those tables.
FACT_MAIN = "fact_main"
ERROR_CACHE = "error_cache"
INVALID_SCHEMA = "invalid_schema"
NOT_FOUND = "Not Found in cache"
INVALID_TIMESTAMP = "Invalid timestamp"
MALFORMED = "error"


def has_both_ids() -> Column:
    """Check that ``tag_id`` and ``asset_id`` are both non-null, as required for a fact row."""
    return F.col("tag_id").isNotNull() & F.col("asset_id").isNotNull()


def enrich_readings(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join the dimension on exact ``tag_name``. Unmatched rows get null ids and ``alarm=False``."""
    return look_up_tags(readings, dimension).fillna({"alarm": False})


def look_up_readings(
    messages: DataFrame, dimension: DataFrame, how: str = "left"
) -> DataFrame:
    """Explode readings and join them to the dimension. Hot tag detection parses only a sample."""
    use_sample = requires_shuffle(dimension) and not messages.isStreaming
    sample = (
        explode_readings(messages.sample(KEY_SAMPLE_FRACTION, seed=0))
        if use_sample
        else None
    )
    joined = look_up_tags(explode_readings(messages), dimension, how, sample)
    return joined.fillna({"alarm": False}) if how == "left" else joined


def route_readings(enriched: DataFrame) -> DataFrame:
    """Add each reading's rejection ``reason``, which is empty when both ids were found."""
    return enriched.withColumn(
        "reason", F.when(has_both_ids(), "").otherwise(NOT_FOUND)
    )


def reject_invalid_timestamps(routed: DataFrame) -> DataFrame:
    """Add ``payload_timestamp`` and reject matched readings whose timestamp format isn't strict.

    An already rejected reading keeps its reason, and its timestamp if that is strict or loose.
    """
    has_invalid_ts = (F.col("reason") == "") & (F.col("form") != "strict")
    error_message = F.concat_ws(": ", F.lit(INVALID_TIMESTAMP), "ts")
    return check_timestamps(routed).withColumns(
        {
            "reason": F.when(has_invalid_ts, error_message).otherwise(F.col("reason")),
            "payload_timestamp": F.when(~has_invalid_ts, F.col("payload_timestamp")),
        }
    )


def split_readings(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into accepted and rejected by ``reason``. Every row is in exactly one."""
    return routed.filter(F.col("reason") == ""), routed.filter(F.col("reason") != "")


def fact_readings(messages: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the readings for the fact table: those with a known tag and a strict timestamp."""
    matched = look_up_readings(messages, dimension, "inner")
    return check_timestamps(matched.filter(has_both_ids())).filter(
        F.col("form") == "strict"
    )


def parked_readings(messages: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the readings rejected from the fact table, each with its ``reason``."""
    routed = route_readings(look_up_readings(messages, dimension))
    _, rejected = split_readings(reject_invalid_timestamps(routed))
    return rejected


def route_messages(
    messages: DataFrame, dimension: DataFrame, decode: Decoder = decode_payloads
) -> DataFrame:
    """Return one row per reading and per invalid message, with its ``destination`` and ``reason``.

    Only invalid messages keep their ``payload``.
    """
    is_invalid = ~F.col("is_valid")
    invalid_payload = F.when(F.col("envelope").isNull(), F.col("payload"))
    decoded = decode(messages).withColumn("payload", invalid_payload)
    df = explode_all_messages(decoded).filter(
        is_invalid | F.col("tag_name").isNotNull()
    )
    if requires_shuffle(dimension) and not df.isStreaming:
        # Invalid messages bypass the shuffle. Materialize first so payloads are parsed only once.
        df = materialize(df)
        valid_df = enrich_readings(df.filter(~is_invalid).drop("payload"), dimension)
        invalid_df = df.filter(is_invalid).withColumn("alarm", F.lit(False))
        enriched = valid_df.unionByName(invalid_df, allowMissingColumns=True)
    else:
        enriched = enrich_readings(df, dimension)
    df = reject_invalid_timestamps(route_readings(enriched))

    rejection = F.col("rejection") if "rejection" in decoded.columns else F.lit(None)
    reason = F.when(is_invalid, F.coalesce(rejection, F.lit(MALFORMED))).otherwise(
        F.col("reason")
    )
    destination = (
        F.when(is_invalid, INVALID_SCHEMA)
        .when(F.col("reason") == "", FACT_MAIN)
        .otherwise(ERROR_CACHE)
    )
    return df.withColumns({"destination": destination, "reason": reason})
