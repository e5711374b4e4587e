"""DuckDB SQL queries that reproduce the final results of the streaming queries."""

from tidemark.plans.shared_sql import (
    DECODED_LOG_CTE,
    IS_SCORING_TOPIC,
    TIMED_LOG_CTE,
    TRIAGED_LOG_CTE,
    WINDOW_BOUNDS,
    parse_timestamp,
    prepared,
)

_SCORABLE = f"{TRIAGED_LOG_CTE}, scorable AS (SELECT * FROM triaged WHERE {IS_SCORING_TOPIC} AND reason IS NULL)"

STREAM_LOG_TAIL = f"""
WITH {DECODED_LOG_CTE}
SELECT topic, partition_no, log_offset, msg_key, msg_value FROM decoded
WHERE partition_no = 0 AND ({IS_SCORING_TOPIC} OR topic = '67e0aa00c0ffee0000000001')
"""

STREAM_DISTINCT_RECORDS = f"""
WITH {TIMED_LOG_CTE}
SELECT DISTINCT msg_key, time_text, msg_value, log_offset, log_time,
    {parse_timestamp("time_text", r"(\.\d{1,6})?")} AS parsed_time
FROM timed WHERE {IS_SCORING_TOPIC}
"""

STREAM_DEAD_LETTERS = f"""
WITH {TRIAGED_LOG_CTE}
SELECT partition_no, log_offset, msg_key, msg_value, reason FROM triaged WHERE {IS_SCORING_TOPIC} AND reason IS NOT NULL
"""

STREAM_FEATURE_VECTORS = f"""
WITH {_SCORABLE}, {prepared("complete", "scorable")}
SELECT partition_no, log_offset, event_time, label, norm_features FROM prepared
"""

STREAM_BASELINE_UPSERT = f"""
WITH {_SCORABLE},
commoner AS (SELECT label FROM complete GROUP BY label ORDER BY count(*) DESC, label LIMIT 1),
baseline AS (
    SELECT education, avg((label <> (SELECT label FROM commoner))::INTEGER) > 0.5 AS says
    FROM complete GROUP BY education
),
scored AS (SELECT *, label <> (SELECT label FROM commoner) AS positive FROM scorable JOIN baseline USING (education))
SELECT msg_key, {WINDOW_BOUNDS}, sum(says::INTEGER)::DOUBLE AS sum_inferred,
    sum((says = positive)::INTEGER)::DOUBLE AS sum_matched, count(*) AS n
FROM scored GROUP BY ALL
"""

STREAM_NEWEST_WINDOWS = f"""
WITH {_SCORABLE},
counts AS (
    SELECT msg_key, {WINDOW_BOUNDS}, count(*) AS n, count(*) FILTER (label = 'high') AS n_high
    FROM scorable GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY window_start DESC, msg_key NULLS FIRST))::INTEGER AS list_position, *
FROM counts QUALIFY list_position <= 30
"""

STREAM_START_POSITION = f"""
SELECT start_position, partition_no, count(*) AS n, min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM (
    SELECT 'earliest' AS start_position, * FROM log_records
    UNION ALL
    SELECT 'latest', * FROM log_records WHERE epoch_us(log_time) >= epoch_us(TIMESTAMP '2025-03-30')
)
WHERE {IS_SCORING_TOPIC} GROUP BY start_position, partition_no
"""
