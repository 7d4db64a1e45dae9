"""Fixtures that force small inputs through the large-corpus code paths."""

from collections.abc import Iterator

import pytest

from tagmill.llm.parcels import BUCKET_BYTES_SETTING, FAN_OUT_SETTING
from tagmill.session import session_settings


@pytest.fixture
def tiny_buckets(spark, as_if_huge) -> Iterator[None]:
    """Force many batches, chunks and tiles, multi-stage shuffles, and no broadcasts."""
    with session_settings(spark, {BUCKET_BYTES_SETTING: "16000", FAN_OUT_SETTING: "3"}):
        yield


@pytest.fixture(params=["default", "tiny_buckets"])
def any_scale(request) -> None:
    """Run a test with the default settings, then with ``tiny_buckets``."""
    if request.param != "default":
        request.getfixturevalue(request.param)
