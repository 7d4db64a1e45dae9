"""DuckDB SQL for the expected output of the ingestion jobs."""

from tagmill.plans.common_sql import (
    CLOCK_TEXT,
    routed_readings,
    utc_date,
    with_validation,
)


def warehouse_rows(
    source: str = "bus_messages", cache: str = "tag_cache", clock: str = CLOCK_TEXT
) -> str:
    """Return a subquery for the union of the warehouse table rows derived from ``source``."""
    return f"""(
    SELECT if(reason = '', 'fact_main', 'error_cache') AS destination,
           if(reason = '', tag_id, NULL)::DECIMAL(38, 9) AS tag_id,
           if(reason = '', asset_id, NULL)::DECIMAL(38, 9) AS asset_id,
           if(reason = '', alarm, NULL) AS alarm,
           tag_name, amount AS value, quality::DECIMAL(38, 9) AS quality,
           if(reason LIKE 'Invalid%', NULL, instant) AS payload_timestamp,
           TIMESTAMPTZ '{clock}' AS created_timestamp, nullif(reason, '') AS reason
    FROM {routed_readings(source, cache)}
    UNION ALL BY NAME
    SELECT 'invalid_schema' AS destination, payload, '{clock}' AS "timestamp", 'error' AS reason
    FROM {with_validation(source)} WHERE NOT is_valid)"""


UNIONED_TABLES = f"FROM {warehouse_rows()}"

DEDUPLICATED_UNIONED_TABLES = (
    f"FROM {warehouse_rows('(SELECT DISTINCT message_id, payload FROM bus_messages)')}"
)

FACT_ROWS = f"""
SELECT tag_id, asset_id, alarm, tag_name, value, quality, payload_timestamp, created_timestamp
FROM {warehouse_rows()} WHERE destination = 'fact_main'
"""

LOOKUP_ERROR_ROWS = f"""
SELECT tag_name, reason, value, quality, payload_timestamp, created_timestamp
FROM {warehouse_rows()} WHERE destination = 'error_cache'
"""

INVALID_PAYLOAD_ROWS = f"""
SELECT payload, '{CLOCK_TEXT}' AS "timestamp", 'error' AS reason
FROM {with_validation()} WHERE NOT is_valid
"""

TABLE_STATS_AFTER_APPEND = f"""
WITH stored AS (
    FROM {warehouse_rows()}
    UNION ALL BY NAME SELECT 'fact_main' AS destination, * FROM fact_history
    UNION ALL BY NAME SELECT 'error_cache' AS destination, * FROM error_history
    UNION ALL BY NAME SELECT 'invalid_schema' AS destination, * FROM dead_letters
)
SELECT destination,
       if(destination = 'invalid_schema', "timestamp"[:10],
          {utc_date("created_timestamp")}::VARCHAR) AS write_day,
       count(*) AS row_count, count(DISTINCT tag_name) AS tag_count,
       min(payload_timestamp) AS first_reading, max(payload_timestamp) AS last_reading
FROM stored GROUP BY ALL
"""
