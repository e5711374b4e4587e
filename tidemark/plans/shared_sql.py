"""SQL fragments and common table expressions (CTEs) shared by the DuckDB reference queries."""

MEASURES = ("age", "education_num", "capital_gain", "capital_loss", "hours_per_week")
CATEGORIES = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
)
FIELDS = (
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "education_num",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capital_gain",
    "capital_loss",
    "hours_per_week",
    "native_country",
    "label",
)
NUMBERS = tuple(name for name in FIELDS if name in (*MEASURES, "fnlwgt"))

IS_SCORING_TOPIC = "topic = '67e0aa00c0ffee0000000002'"


def render_each(template: str, names: tuple[str, ...], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing ASCII whitespace."""
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def is_blank(expr: str) -> str:
    """Return SQL that checks whether a string is null, empty or only whitespace."""
    return f"(coalesce({trim(expr)}, '') = '')"


def sanitize(expr: str) -> str:
    """Return SQL that trims and HTML-escapes a string."""
    return (
        f"replace(replace(replace(replace(replace(replace({trim(expr)}, '&', '&amp;'), '<', '&lt;'), "
        "'>', '&gt;'), '\"', '&quot;'), '''', '&#x27;'), '/', '&#x2F;')"
    )


def is_json(expr: str) -> str:
    """Return SQL that checks for strict JSON. DuckDB's own check accepts NaN, Infinity and trailing commas."""
    outside_strings = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    )
    return f"coalesce(json_valid({trim(expr)}) AND NOT {has_nonstandard_syntax}, false)"


def decode_utf8(expr: str) -> str:
    """Return SQL that decodes bytes. It fails on invalid UTF-8, so it can only verify queries on valid UTF-8 logs."""
    return f"decode({expr})"


def parse_timestamp(expr: str, fraction_pattern: str = r"\.\d{3}") -> str:
    """Return SQL that parses a UTC timestamp in the envelope format, yielding null if it is invalid."""
    pattern = rf"\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d{fraction_pattern}Z"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%' "
        f"THEN try_cast(rtrim({expr}, 'Z') AS TIMESTAMP) END"
    )


def census_field(record: str, name: str) -> str:
    """Return SQL that extracts a field from a JSON record, yielding null unless it has the expected JSON type."""
    path = f"""'$."{name.replace("_", "-")}"'"""
    value = f"json_extract_string({record}, {path})"
    if name in NUMBERS:
        is_number = f"json_type({record}, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
        return f"CASE WHEN {is_number} THEN try_cast({value} AS DOUBLE) END"
    return f"CASE WHEN json_type({record}, {path}) = 'VARCHAR' THEN nullif({trim(value)}, '') END"


IS_COMPLETE = f"""coalesce({render_each("isfinite(@::DOUBLE)", MEASURES, " AND ")}
    AND {render_each("@ <> ''", CATEGORIES, " AND ")} AND label IN ('low', 'high'), false)"""

STABLE_BUCKET = "(('0x' || md5(record_id::VARCHAR)[1:8])::BIGINT % 100)::INTEGER"
STABLE_SPLIT = (
    f"CASE WHEN {STABLE_BUCKET} < 64 THEN 1 WHEN {STABLE_BUCKET} < 80 THEN 2 ELSE 3 END"
)

WINDOW_BOUNDS = """time_bucket(INTERVAL 4 MINUTE, event_time, TIMESTAMP '1970-01-01') AS window_start,
    time_bucket(INTERVAL 4 MINUTE, event_time, TIMESTAMP '1970-01-01') + INTERVAL 4 MINUTE AS window_end"""

COMPLETE_CENSUS_CTE = f"""complete AS (
    SELECT * FROM (SELECT * REPLACE ({render_each(trim("@") + " AS @", (*CATEGORIES, "label"))}) FROM census)
    WHERE {IS_COMPLETE}
)"""

DECODED_LOG_CTE = f"""decoded AS (
    SELECT topic, partition_no, log_offset, make_timestamp(epoch_us(log_time)) AS log_time,
        {decode_utf8("msg_key")} AS msg_key, {decode_utf8("msg_value")} AS msg_value
    FROM log_records
)"""

TIMED_LOG_CTE = f"""{DECODED_LOG_CTE},
objects AS MATERIALIZED (
    SELECT *, CASE
        WHEN {is_json("msg_value")} AND {trim("msg_value")} LIKE '{{%' THEN {trim("msg_value")}
    END AS envelope
    FROM decoded
),
timed AS (
    SELECT *, {parse_timestamp("time_text")} AS event_time
    FROM (SELECT *, json_extract_string(envelope, '$.time') AS time_text FROM objects)
)"""

LOG_WITH_RECORDS_CTE = f"""{TIMED_LOG_CTE},
records AS (
    SELECT *, {IS_COMPLETE} AS is_complete
    FROM (
        SELECT *, {", ".join(f"{census_field('body', name)} AS {name}" for name in FIELDS)}
        FROM (SELECT *, json_extract(envelope, '$.action') AS body FROM timed)
    )
)"""

_IS_UNSEEN_LEVEL = "((SELECT count(DISTINCT @) FROM complete) <= 4 AND @ NOT IN (SELECT @ FROM complete))"

TRIAGED_LOG_CTE = f"""{COMPLETE_CENSUS_CTE},
{LOG_WITH_RECORDS_CTE},
triaged AS (
    SELECT *, CASE
        WHEN envelope IS NULL THEN 'bad_json'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN NOT is_complete THEN 'incomplete'
        WHEN {render_each("@ NOT IN (SELECT @ FROM complete)", CATEGORIES, " OR ")}
            OR {render_each(_IS_UNSEEN_LEVEL, MEASURES, " OR ")}
            THEN 'unseen_category'
    END AS reason
    FROM records
)"""


def unpivot_categories(source: str, id_columns: str = "label") -> str:
    """Return a query that unpivots the categorical columns into one row per source row and column."""
    return render_each(
        f"SELECT {id_columns}, '@' AS field_name, @ AS category FROM {source}",
        CATEGORIES,
        " UNION ALL ",
    )


def prepared(training_table: str, source: str) -> str:
    """Return CTEs, ending in ``prepared``, that fit preprocessing on ``training_table`` and apply it to ``source``."""
    value_counts = f"(SELECT @ AS v, count(*) AS n FROM {training_table} GROUP BY @)"
    values_by_frequency = (
        f"(SELECT list(v ORDER BY n DESC, v) FROM {value_counts}) AS @_values"
    )
    numeric_levels = f"(SELECT list(v::DOUBLE ORDER BY v <> 0, v)[1:5] FROM {value_counts}) AS @_values"
    indexed_measure = "CASE WHEN len(@_values) > 4 THEN @::DOUBLE ELSE list_position(@_values, @::DOUBLE) - 1 END"
    one_hot_columns = render_each("@_vec", CATEGORIES)
    return f"""fit AS (SELECT {render_each(values_by_frequency, (*CATEGORIES, "label"))}, {render_each(numeric_levels, MEASURES)}),
encoded AS (
    SELECT s.*, (list_position(label_values, label) - 1)::DOUBLE AS indexed_label,
        [{render_each(indexed_measure, MEASURES)}] AS recoded,
        {render_each("list_contains(@_values, @)", (*CATEGORIES, "label"), " AND ")} AS texts_seen,
        {render_each("[(v = @)::INTEGER::DOUBLE FOR v IN @_values[1:len(@_values) - 1]] AS @_vec", CATEGORIES)}
    FROM {source} AS s, fit
),
assembled AS (
    SELECT *, flatten([[{render_each("@::DOUBLE", MEASURES)}], {one_hot_columns}]) AS features,
        flatten([recoded, {one_hot_columns}]) AS indexed_features
    FROM encoded
),
prepared AS (
    SELECT *, [CASE WHEN l1_norm = 0 THEN v ELSE v / l1_norm END FOR v IN indexed_features] AS norm_features
    FROM (SELECT *, list_sum([abs(v) FOR v IN indexed_features]) AS l1_norm FROM assembled)
)"""
