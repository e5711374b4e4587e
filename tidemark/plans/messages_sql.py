"""DuckDB reference SQL for the queries on posts, the message store and topics."""

from tidemark.plans.shared_sql import (
    DECODED_LOG_CTE,
    parse_timestamp,
    is_blank,
    is_json,
    sanitize,
    trim,
)

_CHECKED_POSTS = f"""checked AS (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        CASE WHEN len(blanks) > 0 THEN blanks WHEN {is_json("message")} THEN [] ELSE ['Invalid JSON'] END AS errors
    FROM (
        SELECT *, [error FOR error IN [
            if({is_blank("topic")}, 'Topic required', NULL),
            if({is_blank("msg_key")}, 'Message key required', NULL),
            if({is_blank("message")}, 'Message name required', NULL)
        ] IF error IS NOT NULL] AS blanks
        FROM message_posts
    )
)"""

_ACCEPTED_POSTS = rf"""{_CHECKED_POSTS},
accepted AS (
    SELECT post_id, {sanitize("topic")} AS topic, {sanitize("msg_key")} AS msg_key,
        date_trunc('millisecond', received_at) AS sent_at,
        regexp_replace({trim("message")}, '("(?:[^"\\]|\\.)*")|\s+', '\1', 'g') AS body
    FROM checked WHERE len(errors) = 0
)"""

_CARRIED_BODIES = f"""{DECODED_LOG_CTE},
cut AS (
    SELECT DISTINCT topic, partition_no, log_offset, msg_key,
        regexp_extract(msg_value, '(?s)^[{{]"action":(.*),"time":"([^"]*)"[}}]$', ['body', 'time_text']) AS parts
    FROM decoded
),
carried AS (
    SELECT * FROM (SELECT topic, msg_key, parts.body AS message, {parse_timestamp("parts.time_text")} AS sent_at FROM cut)
    WHERE sent_at IS NOT NULL AND {is_json("message")}
)"""

MESSAGE_INGEST = f"""
WITH {_ACCEPTED_POSTS}
SELECT post_id, topic, msg_key, time_text, body AS stored_message,
    '{{"action":' || body || ',"time":"' || time_text || '"}}' AS log_value
FROM (SELECT *, strftime(sent_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS time_text FROM accepted)
"""

MESSAGE_INGEST_STREAM = f"""
WITH {_ACCEPTED_POSTS}
SELECT topic, msg_key, count(*) AS published, count(*) AS stored, min(sent_at) AS first_time, max(sent_at) AS last_time
FROM accepted GROUP BY topic, msg_key
"""

MESSAGE_REJECTS = f"""
WITH {_CHECKED_POSTS}
SELECT post_id, topic, msg_key, message, errors FROM checked WHERE len(errors) > 0
"""

INGEST_OUTCOMES_DAILY = f"""
WITH {_CHECKED_POSTS}
SELECT post_day, topic, topic_name, count(*) AS posts, count(*) FILTER (len(errors) = 0) AS accepted,
    count(*) FILTER (len(blanks) > 0) AS missing_field, count(*) FILTER (errors = ['Invalid JSON']) AS invalid_json
FROM (SELECT received_at::DATE AS post_day, nullif({trim("topic")}, '') AS topic, errors, blanks FROM checked)
LEFT JOIN topics ON topic = topic_id
GROUP BY post_day, topic, topic_name
"""

MESSAGES_ORDERED_BY_TOPIC = """
SELECT row_number() OVER (ORDER BY topic NULLS LAST, message_id) AS list_position, message_id, topic, msg_key, message
FROM stored_messages
"""

MESSAGES_OF_TOPIC = """
SELECT message_id, topic, msg_key, message FROM stored_messages WHERE topic = '67e0aa00c0ffee0000000001'
"""

MESSAGE_TOPIC_NAMES = """
SELECT message_id, topic, msg_key, topic_name, topic_id IS NOT NULL AS listed
FROM stored_messages LEFT JOIN topics ON topic = topic_id
"""

MESSAGE_FIELD_NAMES = f"""
WITH objects AS MATERIALIZED (
    SELECT message_id, topic, {trim("message")} AS body FROM stored_messages
    WHERE {is_json("message")} AND {trim("message")} LIKE '{{%'
),
members AS (
    SELECT message_id, topic, field_name, arg_max(kind, place) AS kind
    FROM (
        SELECT message_id, topic, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind,
            unnest(range(len(json_keys(body)))) AS place
        FROM objects
    )
    GROUP BY message_id, topic, field_name
),
counts AS (
    SELECT topic, field_name, [piece FOR piece IN string_split(field_name, '_') IF piece <> ''] AS pieces,
        count(*) AS messages, count(*) FILTER (kind = 'NULL') AS null_values
    FROM members GROUP BY topic, field_name
)
SELECT topic, field_name,
    coalesce(array_to_string([
        CASE WHEN ascii(piece) > 127 THEN piece[1] WHEN place = 1 THEN lower(piece[1]) ELSE upper(piece[1]) END
            || piece[2:]
        FOR piece, place IN pieces
    ], ''), '') AS camel_name,
    messages, null_values
FROM counts
"""

TOPIC_ACTIVITY = """
SELECT topic_id, topic_name, count(message_id) AS messages, count(message_id) - count(msg_key) AS plain_messages,
    count(DISTINCT msg_key) AS distinct_keys, max(message_id) AS newest_message_id
FROM topics LEFT JOIN stored_messages ON topic = topic_id
GROUP BY topic_id, topic_name
"""

LOG_STORE_RECONCILE = f"""
WITH {_CARRIED_BODIES},
per_body AS (
    SELECT topic, msg_key, message, sum(on_log) AS on_log, sum(1 - on_log) AS in_store
    FROM (
        SELECT topic, msg_key, message, 1 AS on_log FROM carried
        UNION ALL
        SELECT topic, msg_key, message, 0 FROM stored_messages
    )
    GROUP BY topic, msg_key, message
),
per_key AS (
    SELECT topic, msg_key, sum(on_log)::BIGINT AS logged, sum(in_store)::BIGINT AS stored,
        sum(least(on_log, in_store))::BIGINT AS paired
    FROM per_body GROUP BY topic, msg_key
)
SELECT *, logged - paired AS only_in_log, stored - paired AS only_in_store FROM per_key
"""

STORE_REPAIR_FROM_LOG = f"""
WITH {_CARRIED_BODIES}
SELECT c.topic, c.msg_key, c.message, min(sent_at) AS first_time
FROM carried AS c
ANTI JOIN stored_messages AS s
    ON c.topic = s.topic AND c.msg_key IS NOT DISTINCT FROM s.msg_key AND c.message = s.message
GROUP BY ALL
"""
