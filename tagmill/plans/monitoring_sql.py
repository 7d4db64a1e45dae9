"""DuckDB SQL for the expected contents of the streaming views after all messages are processed."""

from tagmill.plans.common_sql import (
    HAS_BOTH_IDS,
    NEW_FACTS,
    with_tag_attributes,
    floor_timestamp,
    routed_readings,
    with_validation,
)

LATEST_VALUES = f"""
SELECT tag_name, tag_id, asset_id, alarm, amount AS value, quality, instant AS payload_timestamp,
       message_id
FROM {NEW_FACTS}
WHERE amount IS NOT NULL AND instant <= publish_time + INTERVAL 24 HOURS
QUALIFY row_number() OVER (
    PARTITION BY tag_name ORDER BY instant DESC, message_id DESC, position DESC) = 1
"""

QUARTER_HOUR_STATISTICS = f"""
SELECT tag_id, {floor_timestamp("instant", 15)} AS window_start, count(*) AS reading_count,
       count(*) FILTER (quality < 192) AS low_quality_count, min(amount) AS min_value,
       max(amount) AS max_value, avg(amount::DOUBLE) AS mean_value
FROM {NEW_FACTS} GROUP BY ALL
"""

SLIDING_ERROR_RATES = f"""
WITH windows AS (
    SELECT {floor_timestamp("publish_time", 10)} - to_minutes(unnest(range(0, 60, 10))) AS window_start,
           is_valid
    FROM {with_validation()}
)
SELECT window_start, window_start + INTERVAL 60 MINUTES AS window_end, count(*) AS delivery_count,
       count(*) FILTER (NOT is_valid) AS invalid_count,
       invalid_count / delivery_count AS invalid_share,
       delivery_count >= 10 AND 10 * invalid_count > delivery_count AS alert
FROM windows GROUP BY window_start
"""

PUBLISHER_SESSIONS = """
WITH marked AS (
    SELECT *, publish_time > lag(publish_time) OVER (PARTITION BY publisher ORDER BY publish_time)
                             + INTERVAL 60 MINUTES AS opens
    FROM (SELECT DISTINCT publisher, message_id, publish_time FROM bus_messages)
    WHERE publisher IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY publisher ORDER BY publish_time) AS session
    FROM marked
)
SELECT publisher, min(publish_time) AS session_start, max(publish_time) AS session_end,
       count(*) AS message_count
FROM numbered GROUP BY publisher, session
"""

FACTS_BY_TIMELINESS = f"""
WITH delayed AS (
    SELECT message_id, tag_id, amount AS value, quality, instant AS payload_timestamp,
           (epoch_us(publish_time) - epoch_us(instant)) / 1e6 AS delay_seconds
    FROM {NEW_FACTS}
)
SELECT CASE WHEN delay_seconds > 3600 THEN 'late' WHEN delay_seconds < -300 THEN 'ahead'
            ELSE 'on_time' END AS timeliness, *
FROM delayed
"""

HELD_READINGS = f"""
WITH registrations AS (
    FROM {with_tag_attributes("tag_cache_changes")} WHERE op = 'put' AND {HAS_BOTH_IDS}
    QUALIFY row_number() OVER (PARTITION BY tag_name ORDER BY changed_at, change_id) = 1
)
SELECT message_id, m.tag_name, position, quality, value, ts,
       if(r.tag_id IS NULL, 'unresolved', 'released') AS status, r.tag_id, r.asset_id,
       if(r.tag_id IS NULL, NULL, greatest(publish_time, changed_at)) AS released_at
FROM {routed_readings()} m
LEFT JOIN registrations r
  ON r.tag_name = m.tag_name AND changed_at <= publish_time + INTERVAL 6 HOURS
WHERE reason = 'Not Found in cache'
"""

ALARM_TRANSITIONS = f"""
WITH points AS (
    SELECT tag_id, instant, min(quality) AS quality
    FROM {NEW_FACTS} WHERE alarm AND quality IS NOT NULL GROUP BY ALL
)
SELECT tag_id, instant AS payload_timestamp, if(quality < 192, 'raised', 'cleared') AS transition,
       quality
FROM points
QUALIFY (quality < 192) <> lag(quality < 192, 1, false) OVER (PARTITION BY tag_id ORDER BY instant)
"""
