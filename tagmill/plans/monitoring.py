"""Streaming monitoring views. Each job processes the available messages and returns its view."""

from pyspark.sql import DataFrame, SparkSession

from tagmill.plans.common import output_folder
from tagmill.sources.datasets import BUS_MESSAGES, TAG_CACHE, TAG_CACHE_CHANGES
from tagmill.streaming.alarms import AlarmTransitions
from tagmill.streaming.current_state import LatestValues
from tagmill.streaming.heavy_tags import HeavyTags
from tagmill.streaming.registration import PendingRegistrationBuffer
from tagmill.streaming.sessions import PublisherSessions
from tagmill.streaming.timeliness import TimelinessRouter
from tagmill.streaming.windows import ErrorRateMonitor, WindowRollup


def stream_latest_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest value for each tag."""
    return _refresh_view(
        LatestValues, spark, data_dir, out_dir, TAG_CACHE.read(spark, data_dir)
    )


def stream_window_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate readings per tag and 15-minute event-time window, including late arrivals."""
    return _refresh_view(
        WindowRollup, spark, data_dir, out_dir, TAG_CACHE.read(spark, data_dir)
    )


def stream_error_rate_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the malformed message rate over a one-hour sliding window and flag high rates."""
    return _refresh_view(ErrorRateMonitor, spark, data_dir, out_dir)


def stream_publisher_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each publisher's messages, splitting on inactivity gaps longer than one hour."""
    return _refresh_view(PublisherSessions, spark, data_dir, out_dir)


def stream_late_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route facts to the on-time, late or future-dated table and return the combined rows."""
    return _refresh_view(
        TimelinessRouter, spark, data_dir, out_dir, TAG_CACHE.read(spark, data_dir)
    )


def stream_await_registration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Buffer unknown-tag readings; release them if the change stream registers the tag in time."""
    changes = TAG_CACHE_CHANGES.stream(spark, data_dir)
    cache = TAG_CACHE.read(spark, data_dir)
    return _refresh_view(
        PendingRegistrationBuffer, spark, data_dir, out_dir, changes, cache
    )


def stream_alarm_transitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an event whenever an alarm tag transitions between good and low quality."""
    return _refresh_view(
        AlarmTransitions, spark, data_dir, out_dir, TAG_CACHE.read(spark, data_dir)
    )


def approx_heavy_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the most frequent tags (heavy hitters) using a fixed-size sketch."""
    return _refresh_view(HeavyTags, spark, data_dir, out_dir)


def _refresh_view(
    view_type: type,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    *inputs: DataFrame,
) -> DataFrame:
    folder = output_folder(spark, out_dir)
    view = view_type(spark, f"{folder}/view")
    messages = BUS_MESSAGES.stream(spark, data_dir)
    view.start(messages, *inputs, f"{folder}/progress").awaitTermination()
    return view.read()
