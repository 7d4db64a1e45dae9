"""Expected results of the reports, as DuckDB SQL queries."""

from tagmill.plans.common_sql import (
    HAS_BOTH_IDS,
    with_tag_attributes,
    floor_timestamp,
    normalize_name,
    exploded_readings,
    routed_readings,
    utc_date,
    with_validation,
)

_MESSAGES = (
    "(SELECT DISTINCT message_id, publish_time, publisher, payload FROM bus_messages)"
)
_PUTS = """(
    SELECT tag_name, record FROM tag_cache
    UNION ALL SELECT tag_name, record FROM tag_cache_changes WHERE op = 'put')"""

HOURLY_RECONCILIATION = f"""
WITH deliveries AS (
    SELECT {floor_timestamp("publish_time")} AS publish_hour, count(*) AS delivery_count,
           count(DISTINCT message_id) AS message_count,
           count(*) FILTER (NOT is_valid) AS invalid_count,
           count(*) FILTER (is_valid AND len(flatten(lists)) = 0) AS empty_count
    FROM {with_validation()} GROUP BY ALL
), outcomes AS (
    SELECT {floor_timestamp("publish_time")} AS publish_hour, reason FROM {routed_readings()}
)
SELECT deliveries.*, count(reason) AS reading_count,
       count(*) FILTER (reason = 'Not Found in cache') AS miss_count,
       count(*) FILTER (reason LIKE 'Invalid%') AS bad_time_count,
       count(*) FILTER (reason = '') AS fact_count
FROM deliveries LEFT JOIN outcomes USING (publish_hour) GROUP BY ALL
"""

_WITH_FIRMWARE = """(
    SELECT *, [a FOR a IN attributes IF a.key = 'firmware'][1].value AS firmware
    FROM bus_messages)"""

OUTCOMES_BY_PUBLISHER = f"""
WITH both_levels AS (
    SELECT publisher, firmware, message_id, is_valid, len(flatten(lists)) AS size
    FROM {with_validation(_WITH_FIRMWARE)}
    UNION ALL BY NAME
    SELECT publisher, firmware, reason FROM {routed_readings(_WITH_FIRMWARE)}
)
SELECT publisher, firmware, count(message_id) AS delivery_count,
       count(DISTINCT message_id) AS message_count,
       count(*) FILTER (NOT is_valid) AS invalid_count,
       count(*) FILTER (is_valid AND size = 0) AS empty_count, count(reason) AS reading_count,
       count(*) FILTER (reason = 'Not Found in cache') AS miss_count,
       count(*) FILTER (reason LIKE 'Invalid%') AS bad_time_count,
       count(*) FILTER (reason = '') AS fact_count
FROM both_levels GROUP BY ALL
"""

DEAD_LETTER_CAUSES = rf"""
SELECT payload, "timestamp",
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'blank'
            WHEN is_valid THEN 'now_valid'
            WHEN NOT regexp_matches(payload, '^[ \t\r\n]*[{{]') THEN 'not_object'
            ELSE defect END AS cause
FROM {with_validation("dead_letters")}
"""

FIELD_TYPES = f"""
WITH fields AS (
    SELECT message_id, tag_name, position, publisher, publish_time,
           unnest(json_keys(reading)) AS field_name, unnest(json_extract(reading, '$.*')) AS field,
           generate_subscripts(json_keys(reading), 1) AS place
    FROM {exploded_readings(_MESSAGES)}
), counted AS (
    FROM fields
    QUALIFY place = max(place) OVER (PARTITION BY message_id, tag_name, position, field_name)
)
SELECT field_name,
       CASE WHEN field::VARCHAR LIKE '"s%' THEN 'string'
            WHEN field::VARCHAR LIKE '"n%' THEN 'number'
            ELSE lower(json_type(field)) END AS json_type,
       count(*) AS reading_count, count(DISTINCT publisher) AS publisher_count,
       min(publish_time) AS first_seen, max(publish_time) AS last_seen,
       field_name IN ('q', 'v', 'ts') AS in_schema
FROM counted GROUP BY ALL
"""

CLOCK_OFFSETS = f"""
WITH offsets AS (
    SELECT publisher, list_sort(list(epoch_us(instant) - epoch_us(publish_time))) AS sorted
    FROM {exploded_readings(_MESSAGES)} WHERE publisher IS NOT NULL AND instant IS NOT NULL GROUP BY ALL
), medians AS (
    SELECT *, sorted[(len(sorted) + 1) // 2] AS middle FROM offsets
)
SELECT publisher, len(sorted) AS reading_count, middle / 1e6 AS median_offset,
       round(middle / 900e6)::BIGINT * 15 AS shift_minutes,
       len([x FOR x IN sorted IF abs(x - middle) > 86400e6]) AS stray_count
FROM medians
"""

CORRECTED_TIMES = f"""
WITH shifted AS (
    SELECT publisher, shift_minutes AS minutes FROM ({CLOCK_OFFSETS})
    WHERE reading_count >= 10 AND abs(minutes) <= 840 AND abs(median_offset - 60 * minutes) <= 120
)
SELECT message_id, publisher, tag_name, position, quality, value, ts,
       coalesce(minutes, 0) AS shift_minutes,
       instant - to_minutes(shift_minutes) AS corrected_timestamp
FROM {exploded_readings()} LEFT JOIN shifted USING (publisher) WHERE instant IS NOT NULL
"""

HOURLY_LAGS = f"""
WITH hours AS (
    SELECT {floor_timestamp("created_timestamp")} AS write_hour, count(*) AS n,
           list_sort(list((epoch_us(created_timestamp) - epoch_us(payload_timestamp)) / 1e6))
               AS lags
    FROM fact_history GROUP BY ALL
)
SELECT write_hour, n AS row_count, lags[(50 * n + 99) // 100] AS lag_p50,
       lags[(95 * n + 99) // 100] AS lag_p95, lags[(99 * n + 99) // 100] AS lag_p99,
       lags[-1] AS lag_max, len([x FOR x IN lags IF x > 3600]) AS late_count,
       len([x FOR x IN lags IF x < 0]) AS negative_count
FROM hours
"""

REPEATED_TRAFFIC = """
WITH messages AS (
    SELECT publisher, payload, publish_time, message_id, count(*) AS deliveries
    FROM bus_messages GROUP BY ALL
), marked AS (
    SELECT *, payload IS NOT NULL AND publish_time - INTERVAL 10 MINUTES <= lag(publish_time) OVER (
        PARTITION BY publisher, payload ORDER BY publish_time, message_id) AS is_retry
    FROM messages
)
SELECT publisher, sum(deliveries)::BIGINT AS delivery_count, count(*) AS message_count,
       delivery_count - message_count AS redelivered_count,
       count(*) FILTER (is_retry) AS retry_count
FROM marked GROUP BY publisher
"""

UNKNOWN_TAGS = f"""
WITH misses AS (
    SELECT tag_name, count(*) AS miss_count, min(created_timestamp) AS first_seen,
           max(created_timestamp) AS last_seen
    FROM error_history WHERE reason = 'Not Found in cache' GROUP BY ALL
)
SELECT misses.*,
       CASE WHEN alarm IS NULL THEN 'absent' WHEN {HAS_BOTH_IDS} THEN 'registered'
            ELSE 'incomplete' END AS cache_state,
       rank() OVER (ORDER BY miss_count DESC) AS miss_rank,
       miss_count / sum(miss_count) OVER () AS miss_share
FROM misses LEFT JOIN {with_tag_attributes()} USING (tag_name)
"""

CACHE_PROBLEMS = f"""
WITH checked AS (
    SELECT *, [
        if(tag_id IS NULL, 'no_tag_id', NULL),
        if(asset_id IS NULL, 'no_asset_id', NULL),
        if(count(tag_id) OVER (PARTITION BY tag_id) > 1, 'shared_tag_id', NULL),
        if(asset_id IS NOT NULL AND asset_id NOT IN (SELECT asset_id FROM asset_register),
           'unknown_asset', NULL),
        if(count(*) OVER (PARTITION BY {normalize_name("tag_name")}) > 1, 'lookalike_name', NULL)
    ] AS problems
    FROM {with_tag_attributes()}
)
SELECT tag_name, unnest(list_distinct(problems)) AS problem, tag_id, asset_id FROM checked
"""

SILENT_TAGS = f"""
WITH activity AS (
    SELECT tag_name, max(created_timestamp) AS last_seen, count(*) AS facts
    FROM fact_history GROUP BY ALL
)
SELECT tag_name, tag_id, asset_id, alarm, if(facts IS NULL, 'never', 'stopped') AS status,
       last_seen, coalesce(facts, 0) AS row_count
FROM {with_tag_attributes()} LEFT JOIN activity USING (tag_name)
WHERE {HAS_BOTH_IDS}
  AND (facts IS NULL OR last_seen + INTERVAL 12 HOURS < (SELECT max(last_seen) FROM activity))
"""

LINEAGES = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT tag_name, tag_id FROM {with_tag_attributes(_PUTS)}
), reach (tag_name, other) AS (
    SELECT tag_name, tag_name FROM held
    UNION
    SELECT reach.tag_name, b.tag_name
    FROM reach JOIN held a ON a.tag_name = reach.other JOIN held b ON b.tag_id = a.tag_id
), members AS (
    SELECT tag_name, min(other) AS lineage_name FROM reach GROUP BY ALL
), sizes AS (
    SELECT lineage_name, count(DISTINCT tag_name) AS name_count, count(DISTINCT tag_id) AS id_count
    FROM members JOIN held USING (tag_name) GROUP BY ALL
)
SELECT tag_name, lineage_name, name_count, id_count FROM members JOIN sizes USING (lineage_name)
"""

ASSET_DAYS_WITH_SUBTOTALS = f"""
WITH summary AS (
    SELECT ['asset_day', 'asset', 'day', 'all'][grouping(asset_id, reading_day) + 1] AS level,
           asset_id, reading_day, count(*) AS row_count, count(DISTINCT tag_id) AS tag_count,
           count(*) FILTER (alarm) AS alarm_count,
           count(*) FILTER (quality < 192) AS low_quality_count,
           count(*) FILTER (value IS NULL) AS no_value_count
    FROM (SELECT *, {utc_date("payload_timestamp")} AS reading_day FROM fact_history)
    GROUP BY CUBE (asset_id, reading_day) HAVING count(*) > 0
)
SELECT level, asset_id, reading_day, asset_name, row_count, tag_count, alarm_count,
       low_quality_count, no_value_count
FROM summary LEFT JOIN asset_register USING (asset_id)
"""

ASSET_ROOTS = """
WITH RECURSIVE settled AS (
    SELECT asset_id, parent_id IS NULL AS is_rooted, asset_id AS top, 0 AS depth
    FROM asset_register a
    WHERE NOT EXISTS (FROM asset_register p WHERE p.asset_id = a.parent_id)
    UNION ALL
    SELECT a.asset_id, is_rooted, top, depth + 1
    FROM settled JOIN asset_register a ON a.parent_id = settled.asset_id
)
SELECT asset_id,
       CASE is_rooted WHEN true THEN 'rooted' WHEN false THEN 'orphaned'
            ELSE 'looping' END AS status,
       if(is_rooted, top, NULL) AS root_id, if(is_rooted, depth, NULL) AS depth
FROM asset_register LEFT JOIN settled USING (asset_id)
"""

SUBTREE_TOTALS = """
WITH RECURSIVE subtree (top, member) AS (
    SELECT asset_id, asset_id FROM asset_register
    UNION
    SELECT top, asset_id FROM subtree JOIN asset_register ON parent_id = member
)
SELECT top AS asset_id, count(DISTINCT member) AS subtree_size, count(tag_id) AS row_count,
       count(DISTINCT tag_id) AS tag_count, count(*) FILTER (alarm) AS alarm_count,
       max(created_timestamp) AS last_written
FROM subtree LEFT JOIN fact_history f ON f.asset_id = member GROUP BY top
"""
