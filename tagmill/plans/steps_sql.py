"""Expected results of each ingestion step, as DuckDB SQL queries."""

from tagmill.plans.common_sql import (
    HAS_BOTH_IDS,
    CLOCK,
    CLOCK_TEXT,
    with_tag_attributes,
    to_numeric,
    exploded_readings,
    routed_readings,
    with_parsed_timestamp,
    with_validation,
)

_MESSAGES = "(SELECT DISTINCT message_id, payload FROM bus_messages)"

PAYLOAD_VALIDITY = f"SELECT message_id, payload, is_valid FROM {with_validation()}"

ENVELOPES = f"""
WITH valid AS (
    SELECT message_id, tags FROM {with_validation(_MESSAGES)} WHERE is_valid
), lists AS (
    SELECT message_id, tag_name,
           list({{'q': quality, 'v': value, 'ts': ts}} ORDER BY position) AS readings
    FROM {exploded_readings(_MESSAGES)} GROUP BY ALL
), envelopes AS (
    SELECT message_id, sum(len(readings)) AS reading_count,
           list({{'tag_name': tag_name, 'readings': coalesce(readings, [])}} ORDER BY tag_name)
               AS envelope
    FROM (SELECT message_id, unnest(tags) AS tag_name FROM valid)
    LEFT JOIN lists USING (message_id, tag_name) GROUP BY ALL
)
SELECT message_id, len(tags)::INTEGER AS tag_count,
       coalesce(reading_count, 0)::INTEGER AS reading_count, coalesce(envelope, []) AS envelope
FROM bus_messages JOIN valid USING (message_id) LEFT JOIN envelopes USING (message_id)
"""

WIRE_READINGS = f"""
SELECT message_id, tag_name, position, quality AS q, value AS v, ts FROM {exploded_readings()}
"""

READINGS = f"SELECT message_id, tag_name, position, quality, value, ts FROM {exploded_readings()}"

TIME_FORMS = f"""
SELECT message_id, tag_name, position, ts, form, instant AS payload_timestamp FROM {exploded_readings()}
"""

TAG_DIMENSION = f"SELECT tag_name, tag_id, asset_id, alarm FROM {with_tag_attributes()}"

ENRICHED_READINGS = f"""
SELECT message_id, tag_name, position, quality, value, ts, tag_id, asset_id, alarm,
       if({HAS_BOTH_IDS}, '', 'Not Found in cache') AS reason
FROM {routed_readings()}
"""

DESTINATIONS = f"""
SELECT message_id, tag_name, position, if(reason = '', 'fact_main', 'error_cache') AS destination,
       reason
FROM {routed_readings()}
UNION ALL
SELECT message_id, NULL, NULL, 'invalid_schema', 'error' FROM {with_validation()} WHERE NOT is_valid
"""

STAMPED_DELIVERIES = f"""
SELECT message_id, publish_time, {CLOCK} AS created_timestamp, '{CLOCK_TEXT}' AS "timestamp"
FROM bus_messages
"""

CONFORMED_OUTBOX = f"""
SELECT reading_id::DECIMAL(38, 9) AS reading_key, tag_name AS tag, {to_numeric("v")} AS value,
       q::DECIMAL(38, 9) AS quality, instant AS payload_timestamp
FROM {with_parsed_timestamp("outbox_readings")}
"""
