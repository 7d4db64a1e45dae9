"""Normalize tag names for comparison."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.trim(name), string.ascii_lowercase, string.ascii_uppercase)
