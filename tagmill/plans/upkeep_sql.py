"""Expected results of the maintenance jobs, as DuckDB SQL queries."""

from tagmill.plans.common_sql import (
    HAS_BOTH_IDS,
    CLOCK,
    NEW_FACTS,
    with_tag_attributes,
    finite_number,
    last_field,
    to_numeric,
    exploded_readings,
    utc_date,
    with_validation,
)
from tagmill.plans.ingestion_sql import warehouse_rows

_KNOWN_TAGS = f"(FROM {with_tag_attributes()} WHERE {HAS_BOTH_IDS})"

_EDITS = with_tag_attributes(
    """(
    SELECT tag_name, record, 'put' AS op, TIMESTAMPTZ '-infinity' AS changed_at FROM tag_cache
    UNION ALL
    SELECT tag_name, record, op, changed_at FROM tag_cache_changes WHERE op IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY tag_name, changed_at ORDER BY change_id DESC) = 1)"""
)


def cache_after(changes: str) -> str:
    """Build a subquery that applies ``changes`` to the cache, with each entry's latest change."""
    return f"""(
    WITH deciding AS (
        FROM {changes} WHERE op IN ('put', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY tag_name ORDER BY changed_at DESC, change_id DESC) = 1
    )
    SELECT tag_name, record, change_id, changed_at FROM deciding WHERE op = 'put'
    UNION ALL
    SELECT tag_name, record, NULL, NULL FROM tag_cache ANTI JOIN deciding USING (tag_name))"""


CURRENT_CACHE = f"FROM {cache_after('tag_cache_changes')}"

TAG_PERIODS = f"""
WITH states AS (
    SELECT *, if(op = 'put', [tag_id, asset_id, alarm::BIGINT]::VARCHAR, 'absent') AS state
    FROM {_EDITS}
), starts AS (
    FROM states QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY tag_name ORDER BY changed_at)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY tag_name ORDER BY changed_at) AS valid_to
    FROM starts
)
SELECT tag_name, row_number() OVER (PARTITION BY tag_name ORDER BY changed_at)::INTEGER AS version,
       tag_id, asset_id, alarm, if(isfinite(changed_at), changed_at, NULL) AS valid_from, valid_to
FROM periods WHERE op = 'put'
"""

READINGS_ENRICHED_AS_OF_PUBLISH = f"""
WITH found AS (
    SELECT message_id, r.tag_name, position, quality, value, ts,
           if(op = 'put', tag_id, NULL) AS tag_id, if(op = 'put', asset_id, NULL) AS asset_id,
           coalesce(op = 'put' AND alarm, false) AS alarm
    FROM {exploded_readings()} r
    ASOF LEFT JOIN {_EDITS} e ON r.tag_name = e.tag_name AND r.publish_time >= e.changed_at
)
SELECT *, if({HAS_BOTH_IDS}, '', 'Not Found in cache') AS reason FROM found
"""

TABLES_AFTER_REPLAY = f"""
SELECT if(tag_id IS NULL, 'error_cache', 'fact_main') AS destination, tag_id, asset_id, alarm,
       e.tag_name, value, quality, payload_timestamp,
       if(tag_id IS NULL, created_timestamp, {CLOCK}) AS created_timestamp,
       if(tag_id IS NULL, reason, NULL) AS reason
FROM error_history e
LEFT JOIN {_KNOWN_TAGS} k
  ON k.tag_name = if(reason = 'Not Found in cache' AND payload_timestamp IS NOT NULL,
                     e.tag_name, NULL)
"""

_REPAIRED_DEAD_LETTERS = """(
    SELECT letter, regexp_replace(payload, '[^}]*$', '') || ']}' AS payload
    FROM letters WHERE contains(payload, '}'))"""

_CLASSIFIED_DEAD_LETTERS = f"""
WITH letters AS MATERIALIZED (
    SELECT row_number() OVER () AS letter, payload, "timestamp" AS rejected_at FROM dead_letters
), judged AS MATERIALIZED (
    SELECT letter, rejected_at,
           CASE WHEN a.is_valid THEN 'valid' WHEN b.is_valid THEN 'repaired' ELSE 'lost' END
               AS outcome,
           if(a.is_valid, a.payload, b.payload) AS payload
    FROM {with_validation("letters")} a LEFT JOIN {with_validation(_REPAIRED_DEAD_LETTERS)} b USING (letter)
)"""

RECOVERED_READINGS = f"""{_CLASSIFIED_DEAD_LETTERS}
SELECT j.rejected_at, j.outcome, tag_name, position, quality, value, ts
FROM judged j LEFT JOIN {exploded_readings("judged")} USING (letter)
"""

REINGESTED_ROWS = f"""{_CLASSIFIED_DEAD_LETTERS}
FROM {warehouse_rows("(FROM judged WHERE outcome <> 'lost')")}
"""

MERGED_FACTS = f"""
SELECT *, false AS inserted FROM fact_history
UNION ALL
SELECT DISTINCT tag_id, asset_id, alarm, tag_name, amount, quality, instant, {CLOCK}, true
FROM {NEW_FACTS} n
ANTI JOIN fact_history h
  ON h.tag_name = n.tag_name AND h.payload_timestamp = n.instant
 AND h.value IS NOT DISTINCT FROM n.amount AND h.quality IS NOT DISTINCT FROM n.quality
"""

RESTATED_FACTS = f"""
SELECT coalesce(k.tag_id, f.tag_id) AS tag_id, coalesce(k.asset_id, f.asset_id) AS asset_id,
       coalesce(k.alarm, f.alarm) AS alarm, tag_name, value, quality, payload_timestamp,
       created_timestamp,
       CASE WHEN k.tag_id IS NULL THEN 'unmatched'
            WHEN k.tag_id = f.tag_id AND k.asset_id = f.asset_id AND k.alarm = f.alarm
            THEN 'unchanged' ELSE 'updated' END AS status
FROM fact_history f LEFT JOIN {_KNOWN_TAGS} k USING (tag_name)
"""

COMPACTED_FACTS = f"""
SELECT *, {utc_date("payload_timestamp")} AS reading_day, count(*) OVER reading AS copies
FROM fact_history
WINDOW reading AS (PARTITION BY tag_name, payload_timestamp, value, quality)
QUALIFY row_number() OVER (reading ORDER BY created_timestamp, tag_id, asset_id, alarm) = 1
"""

TAG_DAYS_BY_TIER = f"""
SELECT tag_id, {utc_date("payload_timestamp")} AS reading_day,
       if(payload_timestamp < TIMESTAMPTZ '2024-01-28 00:00:00+00', 'summary', 'full') AS tier,
       count(*) AS row_count, count(value) AS value_count, min(value) AS min_value,
       max(value) AS max_value, sum(value) AS sum_value
FROM fact_history GROUP BY ALL
"""

LIVE_TAG_DAYS_BY_STAGE = f"""
SELECT unnest(['published', 'vacuumed']) AS stage, * FROM (
    SELECT tag_id, asset_id, alarm, {utc_date("payload_timestamp")} AS reading_day,
           count(*) AS row_count, min(value) AS min_value, max(value) AS max_value
    FROM ({RESTATED_FACTS})
    WHERE payload_timestamp >= TIMESTAMPTZ '2024-01-28 00:00:00+00' GROUP BY ALL)
"""

FACTS_WITH_ORIGIN = f"""
WITH new AS (
    SELECT *, {last_field("reading", "seq")} AS s, {finite_number("s")} AS number,
           {last_field("reading", "src")} AS source
    FROM {NEW_FACTS}
)
SELECT tag_id::DECIMAL(38, 9) AS tag_id, asset_id::DECIMAL(38, 9) AS asset_id, alarm, tag_name,
       amount AS value, quality::DECIMAL(38, 9) AS quality, instant AS payload_timestamp,
       {CLOCK} AS created_timestamp, {to_numeric("number")} AS seq,
       if(source LIKE 's%', source[2:], NULL) AS src
FROM new UNION ALL BY NAME FROM fact_history
"""
