"""Asset hierarchy resolution and per-asset fact aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmill.functions.calendar import utc_date
from tagmill.functions.quality import is_low_quality
from tagmill.operators.distribution import lookup
from tagmill.operators.graphs import resolve_roots, roll_up
from tagmill.sources.workspace import materialize


def asset_daily_summary(facts: DataFrame, assets: DataFrame) -> DataFrame:
    """Summarize traffic and data quality per asset and day, per asset, per day and overall."""
    conditions = {
        "alarm_count": F.col("alarm"),
        "low_quality_count": is_low_quality(),
        "no_value_count": F.col("value").isNull(),
    }
    day = utc_date("payload_timestamp").alias("reading_day")
    per_tag = facts.groupBy("asset_id", day, "tag_id").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    level = F.get(
        F.lit(["asset_day", "asset", "day", "all"]), F.grouping_id().cast("int")
    )
    summary = per_tag.cube("asset_id", "reading_day").agg(
        level.alias("level"),
        F.countDistinct("tag_id").alias("tag_count"),
        *(F.sum(name).alias(name) for name in ["row_count", *conditions]),
    )
    return lookup(
        summary, assets.select("asset_id", "asset_name"), ["asset_id"]
    ).select(
        "level",
        "asset_id",
        "reading_day",
        "asset_name",
        "row_count",
        "tag_count",
        *conditions,
    )


def resolve_asset_roots(assets: DataFrame) -> DataFrame:
    """Resolve each asset's root site and depth, or flag it as orphaned or cyclic."""
    return resolve_roots(_parent_edges(assets)).select(
        F.col("node").alias("asset_id"),
        "status",
        F.col("root").alias("root_id"),
        F.col("depth").cast("int"),
    )


def asset_tree_rollup(assets: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each registered asset's subtree size and the fact metrics of that subtree."""
    per_tag = materialize(
        facts.groupBy(F.col("asset_id").cast("bigint").alias("node"), "tag_id").agg(
            F.count("*").alias("row_count"),
            F.count_if("alarm").alias("alarm_count"),
            F.max("created_timestamp").alias("last_written"),
        )
    )
    # Single-asset tags are additive. Roll up moved tags by their own id to avoid double counting.
    moved = per_tag.groupBy("tag_id").count().filter(F.col("count") > 1)
    moved = moved.select("tag_id", F.col("tag_id").alias("moved_tag"))
    traffic = (
        lookup(per_tag, moved, ["tag_id"])
        .drop("tag_id")
        .withColumn("tag_count", F.lit(1))
    )
    nodes = assets.select(
        F.col("asset_id").alias("node"), F.lit(1).alias("subtree_size")
    )

    sum_aggs = dict.fromkeys(
        ["subtree_size", "row_count", "tag_count", "alarm_count"], F.sum
    )
    rolled_up = roll_up(
        _parent_edges(assets),
        nodes.unionByName(traffic, allowMissingColumns=True),
        {**sum_aggs, "last_written": F.max},
        apart=["moved_tag"],
    )
    tag_count = F.when(F.col("moved_tag").isNull(), F.col("tag_count")).otherwise(1)
    return (
        rolled_up.withColumn("tag_count", tag_count)
        .groupBy(F.col("node").alias("asset_id"))
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in sum_aggs),
            F.max("last_written").alias("last_written"),
        )
        .join(assets, "asset_id", "left_semi")
    )


def _parent_edges(assets: DataFrame) -> DataFrame:
    return assets.select(
        F.col("asset_id").alias("node"), F.col("parent_id").alias("parent")
    )
