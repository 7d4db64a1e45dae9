"""DuckDB SQL for the publishing jobs' expected output. Payload text is tested by decoding it."""

from tagmill.plans.common_sql import (
    HAS_BOTH_IDS,
    CLOCK,
    with_tag_attributes,
    to_numeric,
    with_parsed_timestamp,
)

_SENDABLE = (
    "(FROM outbox_readings WHERE tag_name IS NOT NULL AND coalesce(isfinite(v), true))"
)

PUBLISHED_READINGS = f"""
SELECT batch_id, if(batch_id % 2 = 0, 'key1', 'key2') AS attribute_key,
       if(batch_id % 2 = 0, 'v1', 'v2') AS attribute_value, tag_name,
       (row_number() OVER (PARTITION BY batch_id, tag_name ORDER BY reading_id) - 1)::INTEGER
           AS position,
       q, v, ts
FROM {_SENDABLE}
"""

READINGS_IN_BOTH_SINKS = f"""
WITH cut AS (
    SELECT *, (row_number() OVER (PARTITION BY batch_id ORDER BY reading_id) - 1) // 100 AS part
    FROM {_SENDABLE}
)
SELECT unnest(['json', 'parquet']) AS sink_format, batch_id, part::INTEGER AS part_no,
       if(batch_id % 2 = 0, 'key1', 'key2') AS attribute_key,
       if(batch_id % 2 = 0, 'v1', 'v2') AS attribute_value, tag_name,
       (row_number() OVER (PARTITION BY batch_id, part, tag_name ORDER BY reading_id) - 1)::INTEGER
           AS position,
       q, v, ts
FROM cut
"""

INGESTED_OUTBOX = f"""
WITH judged AS (
    SELECT *, {HAS_BOTH_IDS} AS is_known, is_known AND form = 'strict' AS is_fact
    FROM {with_parsed_timestamp(_SENDABLE)} LEFT JOIN {with_tag_attributes()} USING (tag_name)
)
SELECT if(is_fact, 'fact_main', 'error_cache') AS destination,
       if(is_fact, tag_id, NULL)::DECIMAL(38, 9) AS tag_id,
       if(is_fact, asset_id, NULL)::DECIMAL(38, 9) AS asset_id,
       if(is_fact, alarm, NULL) AS alarm, tag_name, {to_numeric("v")} AS value,
       q::DECIMAL(38, 9) AS quality,
       if(is_fact OR NOT is_known, instant, NULL) AS payload_timestamp,
       {CLOCK} AS created_timestamp,
       CASE WHEN NOT is_known THEN 'Not Found in cache'
            WHEN NOT is_fact THEN 'Invalid timestamp' || coalesce(': ' || ts, '') END AS reason
FROM judged
"""

ROUTED_DELIVERIES = """
SELECT coalesce(nullif([a FOR a IN attributes IF a.key = 'lane'][1].value, ''), 'unrouted')
           AS route,
       message_id, publish_time, payload
FROM bus_messages
"""
