"""DuckDB reference SQL for the batch queries on the log."""

from tidemark.plans.shared_sql import (
    COMPLETE_CENSUS_CTE,
    FIELDS,
    IS_SCORING_TOPIC,
    LOG_WITH_RECORDS_CTE,
    MEASURES,
    TIMED_LOG_CTE,
    TRIAGED_LOG_CTE,
    WINDOW_BOUNDS,
    unpivot_categories,
    decode_utf8,
    render_each,
)

_COMPLETE_ENTRIES = f"""{COMPLETE_CENSUS_CTE},
{LOG_WITH_RECORDS_CTE},
entries AS (
    SELECT DISTINCT partition_no, log_offset, msg_key, event_time, event_time::DATE AS event_day, {render_each("@", FIELDS)}
    FROM records WHERE {IS_SCORING_TOPIC} AND event_time IS NOT NULL AND is_complete
)"""

LOG_DECODE = f"""
WITH {TIMED_LOG_CTE}
SELECT topic, partition_no, log_offset, log_time, msg_key, msg_value, envelope IS NOT NULL AS is_object, event_time,
    epoch_ms(date_trunc('millisecond', log_time)) - epoch_ms(event_time) AS lag_ms
FROM timed
"""

ENVELOPE_FLATTEN = f"""
WITH {LOG_WITH_RECORDS_CTE}
SELECT DISTINCT partition_no, log_offset, event_time,
    CASE WHEN age = floor(age) THEN try_cast(age AS INTEGER) END AS age, {render_each("@", FIELDS[1:])}
FROM records WHERE {IS_SCORING_TOPIC} AND json_type(body) = 'OBJECT'
"""

LOG_PARTITION_POSITIONS = """
WITH entries AS (
    SELECT topic, partition_no, log_offset, count(*) AS deliveries, make_timestamp(max(epoch_us(log_time))) AS log_time,
        log_offset - lag(log_offset) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) - 1 AS skipped
    FROM log_records GROUP BY topic, partition_no, log_offset
)
SELECT topic, partition_no, min(log_offset) AS earliest_offset, max(log_offset) AS latest_offset, count(*) AS entries,
    sum(deliveries - 1)::BIGINT AS redeliveries, count(*) FILTER (skipped > 0) AS gaps,
    coalesce(max(skipped), 0) AS largest_gap, max(log_time) AS last_log_time
FROM entries GROUP BY topic, partition_no
"""

LOG_REPEATED_MESSAGES = f"""
SELECT *, deliveries - entries AS redelivered, entries - messages AS retried
FROM (
    SELECT topic, {decode_utf8("msg_key")} AS msg_key, count(*) AS deliveries,
        count(DISTINCT (partition_no, log_offset)) AS entries, count(DISTINCT [msg_value]) AS messages
    FROM log_records GROUP BY ALL
)
"""

LOG_EXPIRE_COMPACT = f"""
WITH entries AS (
    SELECT DISTINCT *, log_time < TIMESTAMPTZ '2025-03-31 00:00:00+00' AS is_old,
        log_offset = max(log_offset) OVER (PARTITION BY topic, partition_no, msg_key) AS is_latest
    FROM log_records
)
SELECT topic, partition_no, log_offset, log_time, time_type, {decode_utf8("msg_key")} AS msg_key,
    {decode_utf8("msg_value")} AS msg_value
FROM entries
WHERE if({IS_SCORING_TOPIC}, NOT is_old, msg_key IS NULL OR is_latest AND NOT (is_old AND msg_value IS NULL))
"""

WINDOW_COUNTS_BACKFILL = f"""
WITH {LOG_WITH_RECORDS_CTE}
SELECT topic, msg_key, {WINDOW_BOUNDS}, count(*) AS n, count(*) FILTER (is_complete) AS n_complete,
    count(*) FILTER (is_complete AND label = 'high') AS n_high
FROM records WHERE event_time IS NOT NULL GROUP BY ALL
"""

DEAD_LETTER_SUMMARY = f"""
WITH {TRIAGED_LOG_CTE}
SELECT topic, log_time::DATE AS log_day, count(*) AS n,
    {render_each("count(*) FILTER (reason = '@') AS @", ("bad_json", "bad_time", "incomplete", "unseen_category"))},
    count(*) - count(reason) AS scorable, count(reason) / count(*) AS dead_share
FROM triaged GROUP BY ALL
"""

UNSEEN_CATEGORIES = f"""
WITH {_COMPLETE_ENTRIES}
SELECT field_name, category, count(*) AS n, count(DISTINCT msg_key) AS distinct_keys,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ({unpivot_categories("entries", "msg_key, event_time")})
ANTI JOIN ({unpivot_categories("complete")}) USING (field_name, category)
GROUP BY field_name, category
"""

CATEGORY_DRIFT_DAILY = f"""
WITH {_COMPLETE_ENTRIES},
days AS (SELECT event_day, count(*) AS n FROM entries GROUP BY event_day),
live AS (
    SELECT event_day, field_name, category, count(*) AS k FROM ({unpivot_categories("entries", "event_day")}) GROUP BY ALL
),
trained AS (
    SELECT field_name, category, count(*) / (SELECT count(*) FROM complete) AS share
    FROM ({unpivot_categories("complete")}) GROUP BY field_name, category
)
SELECT event_day, field_name, n, sum(abs(coalesce(k / n, 0) - coalesce(share, 0))) / 2 AS distance,
    coalesce(sum(k) FILTER (share IS NULL), 0) / n AS unseen_share
FROM live
FULL JOIN (SELECT event_day, trained.* FROM days, trained) USING (event_day, field_name, category)
JOIN days USING (event_day)
GROUP BY event_day, field_name, n
"""

_MEASURE_MOMENTS = """
    SELECT event_day, '@' AS field_name, count(*) AS n, avg(@) AS day_mean, stddev_pop(@) AS day_stddev,
    (SELECT avg(@) FROM complete) AS census_mean, (SELECT stddev_pop(@) FROM complete) AS census_stddev
    FROM entries GROUP BY event_day"""

MEASURE_DRIFT_DAILY = f"""
WITH {_COMPLETE_ENTRIES}
SELECT *, (day_mean - census_mean) / nullif(census_stddev, 0) AS shift
FROM ({render_each(_MEASURE_MOMENTS, MEASURES, " UNION ALL ")})
"""
