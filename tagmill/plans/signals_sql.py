"""Expected results of the signal analyses, as DuckDB SQL queries."""

from tagmill.plans.common_sql import floor_timestamp

_DEDUPLICATED_POINTS = """(
    SELECT tag_id, payload_timestamp, epoch_us(payload_timestamp) AS t, max(value) AS value
    FROM fact_history WHERE value IS NOT NULL GROUP BY ALL)"""

_SPANS = f"""(
    SELECT *, lead(t) OVER series AS next_t, lead(value) OVER series AS next_value,
           least(next_t, t + 10800000000) AS held_to
    FROM {_DEDUPLICATED_POINTS} WINDOW series AS (PARTITION BY tag_id ORDER BY t))"""

HOURLY_STATISTICS = f"""
SELECT tag_id, {floor_timestamp("payload_timestamp")} AS hour_start, count(*) AS reading_count,
       count(*) FILTER (quality >= 192) AS good_count, min(value) AS min_value,
       max(value) AS max_value, avg(value::DOUBLE) AS mean_value,
       first(value ORDER BY payload_timestamp, value) FILTER (value IS NOT NULL) AS first_value,
       last(value ORDER BY payload_timestamp, value) FILTER (value IS NOT NULL) AS last_value
FROM (SELECT DISTINCT tag_id, payload_timestamp, value, quality FROM fact_history)
GROUP BY ALL
"""

CONFLICTS = """
SELECT tag_id, payload_timestamp, count(value) AS value_count, min(value) AS min_value,
       max(value) AS max_value
FROM fact_history GROUP BY ALL HAVING count(DISTINCT value) > 1
"""

TIME_WEIGHTED_MEANS = f"""
WITH hours AS (
    SELECT *, unnest(range(epoch_us({floor_timestamp("payload_timestamp")}), held_to, 3600000000)) AS h
    FROM {_SPANS}
), weighted AS (
    SELECT *, least(held_to, h + 3600000000) - greatest(t, h) AS weight FROM hours
)
SELECT tag_id, make_timestamptz(h) AS hour_start, sum(weight) / 1e6 AS covered_seconds,
       sum(value::DOUBLE * weight) / sum(weight) AS weighted_mean
FROM weighted GROUP BY ALL
"""

HALF_HOURLY_GRID = f"""
WITH ticks AS (
    SELECT *, unnest(range(epoch_us({floor_timestamp("payload_timestamp", 30)}), held_to, 1800000000)) AS g
    FROM {_SPANS}
)
SELECT tag_id, make_timestamptz(g) AS grid_time, value AS held_value,
       payload_timestamp AS held_since,
       CASE WHEN g = t THEN value::DOUBLE
            WHEN next_t - t <= 10800000000
            THEN value::DOUBLE + (next_value - value)::DOUBLE * (g - t) / (next_t - t)
       END AS interpolated_value
FROM ticks WHERE g >= t
"""

OUTAGES = """
WITH intervals AS (
    SELECT tag_id, payload_timestamp AS gap_start,
           lead(payload_timestamp) OVER (PARTITION BY tag_id ORDER BY payload_timestamp) AS gap_end,
           epoch_us(gap_end) - epoch_us(gap_start) AS gap
    FROM (SELECT DISTINCT tag_id, payload_timestamp FROM fact_history)
), usual AS (
    SELECT tag_id, list_sort(list(gap))[(count(*) + 1) // 2] AS usual
    FROM intervals WHERE gap IS NOT NULL GROUP BY ALL
)
SELECT tag_id, gap_start, gap_end, gap / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM intervals JOIN usual USING (tag_id) WHERE gap > 3 * usual AND gap > 300000000
"""

STUCK_RUNS = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY tag_id ORDER BY t)
              - row_number() OVER (PARTITION BY tag_id, value ORDER BY t) AS island
    FROM {_DEDUPLICATED_POINTS}
)
SELECT tag_id, min(payload_timestamp) AS started_at, max(payload_timestamp) AS ended_at, value,
       count(*) AS point_count
FROM islands GROUP BY tag_id, value, island
HAVING count(*) >= 4 AND max(t) - min(t) >= 7200000000
"""

LOW_QUALITY_EPISODES = """
WITH points AS (
    SELECT tag_id, payload_timestamp AS t, min(quality) AS quality
    FROM fact_history WHERE quality IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, count(*) FILTER (quality >= 192) OVER series AS island, lead(t) OVER series AS next_t
    FROM points WINDOW series AS (PARTITION BY tag_id ORDER BY t)
)
SELECT tag_id, min(t) AS started_at, max(t) AS last_low_at, last(next_t ORDER BY t) AS recovered_at,
       count(*) AS point_count, min(quality) AS worst_quality
FROM islands WHERE quality < 192 GROUP BY tag_id, island
"""

SPIKES = f"""
WITH centred AS (
    SELECT *, quantile_disc(value, 0.5) OVER (PARTITION BY tag_id) AS middle,
           (value - middle)::DOUBLE AS x
    FROM {_DEDUPLICATED_POINTS}
), judged AS (
    SELECT tag_id, payload_timestamp, value, count(*) OVER day_before AS baseline_count,
           middle::DOUBLE + avg(x) OVER day_before AS baseline_mean,
           stddev_samp(x) OVER day_before AS baseline_stddev,
           (x - avg(x) OVER day_before) / nullif(baseline_stddev, 0) AS z_score
    FROM centred
    WINDOW day_before AS (
        PARTITION BY tag_id ORDER BY t RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
    QUALIFY baseline_count >= 10 AND min(value) OVER day_before < max(value) OVER day_before
)
FROM judged WHERE round(abs(z_score), 6) > 4
"""

SIBLING_VALUES_AT_TRIGGERS = """
WITH triggers AS (
    SELECT DISTINCT asset_id, tag_id, payload_timestamp AS trigger_time
    FROM fact_history WHERE alarm AND quality < 192
)
SELECT t.*, f.tag_id AS sibling_id, max(payload_timestamp) AS sibling_time,
       last(value ORDER BY payload_timestamp, value) AS sibling_value
FROM triggers t JOIN fact_history f
  ON f.asset_id = t.asset_id AND f.tag_id <> t.tag_id AND value IS NOT NULL
 AND payload_timestamp BETWEEN trigger_time - INTERVAL 3 HOURS AND trigger_time
GROUP BY ALL
"""

SIBLING_CORRELATIONS = f"""
WITH centred AS (
    SELECT *, value - quantile_disc(value, 0.5) OVER (PARTITION BY asset_id, tag_id) AS x
    FROM fact_history WHERE value IS NOT NULL
), means AS (
    SELECT asset_id, tag_id, {floor_timestamp("payload_timestamp")} AS hour_start,
           if(min(x) = max(x), min(x)::DOUBLE, avg(x)) AS mean
    FROM centred GROUP BY ALL
)
SELECT a.asset_id, a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS shared_hours,
       if(min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean), corr(a.mean, b.mean), NULL)
           AS correlation
FROM means a JOIN means b
  ON a.asset_id = b.asset_id AND a.hour_start = b.hour_start AND a.tag_id < b.tag_id
GROUP BY ALL HAVING count(*) >= 24
"""

TRENDS = """
WITH centred AS (
    SELECT tag_id, min(value) OVER tag AS low, (value - low)::DOUBLE AS y,
           (epoch_us(payload_timestamp) - min(epoch_us(payload_timestamp)) OVER tag) / 86400e6 AS x
    FROM fact_history
    WHERE value IS NOT NULL
      AND abs(epoch_us(payload_timestamp) - epoch_us(created_timestamp)) <= 604800000000
    WINDOW tag AS (PARTITION BY tag_id)
)
SELECT tag_id, count(*) AS row_count, regr_slope(y, x) AS slope_per_day,
       min(low)::DOUBLE + regr_intercept(y, x) AS start_level,
       if(max(y) > 0, regr_r2(y, x), NULL) AS r_squared
FROM centred GROUP BY tag_id HAVING max(x) > 0
"""
