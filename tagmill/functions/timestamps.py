"""Parse and classify the timestamp strings of readings.

The *strict* format is a date, alone or with ``THH:mm:ss``, an optional fraction and an optional
``Z`` or ``+HH:mm`` offset. The *loose* format uses a space for ``T``, `` UTC`` as the zone, or both.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept "now", a time without a date, or just a year.
_STRICT_OR_LOOSE_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d| UTC)?)?\z"
)


def matches_timestamp_format(text: Column) -> Column:
    """Return whether the text matches the strict or loose format, without validating its values."""
    return text.rlike(_STRICT_OR_LOOSE_PATTERN)


def parse_time(text: Column) -> Column:
    """Parse a strict or loose timestamp, returning null if invalid. The zone defaults to UTC."""
    has_zone = (
        text.endswith("Z")
        | text.endswith("UTC")
        | F.substring(text, -6, 1).isin("+", "-")
    )
    text_with_zone = (
        F.when(
            F.octet_length(text) == len("yyyy-MM-dd"),
            F.concat(text, F.lit("T00:00:00Z")),
        )
        .when(has_zone, text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(matches_timestamp_format(text), text_with_zone.try_cast("timestamp"))


def classify_timestamp_format(text: Column, parsed: Column) -> Column:
    """Classify text as ``strict``, ``loose``, ``invalid`` or ``missing``.

    ``parsed`` is the result of ``parse_time(text)``.
    """
    return (
        F.when(text.isNull(), "missing")
        .when(parsed.isNull(), "invalid")
        .when(text.contains(" "), "loose")
        .otherwise("strict")
    )
