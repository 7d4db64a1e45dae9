"""Quality codes. A null quality is neither good nor low."""

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD_QUALITY = 192


def is_low_quality(threshold: int = GOOD_QUALITY) -> Column:
    """Return whether a row's ``quality`` is below the threshold, making its value unreliable."""
    return F.col("quality") < threshold
