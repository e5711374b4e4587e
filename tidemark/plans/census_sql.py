"""DuckDB SQL reference implementations of the census queries."""

from tidemark.plans.shared_sql import (
    CATEGORIES,
    COMPLETE_CENSUS_CTE,
    FIELDS,
    MEASURES,
    NUMBERS,
    STABLE_BUCKET,
    STABLE_SPLIT,
    unpivot_categories,
    render_each,
    is_blank,
    prepared,
    trim,
)

_INTEGER = "'[+-]?[0-9]+'"
_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_TYPES = {
    name: "int" if name == "age" else "double" if name in NUMBERS else "string"
    for name in FIELDS
}

_CHECKED_LINES = f"""data_lines AS (
    SELECT *, [nullif({trim("piece")}, '') FOR piece IN string_split(line_text, ',')] AS fields
    FROM census_lines WHERE line_no <> 1 AND NOT {is_blank("line_text")}
),
named AS (
    SELECT *, len(fields)::INTEGER AS field_count,
        {", ".join(f"fields[{position}] AS {name}" for position, name in enumerate(FIELDS, start=1))}
    FROM data_lines
),
checked AS (
    SELECT *, CASE
        WHEN field_count <> 15 THEN NULL
        WHEN age IS NOT NULL AND (NOT regexp_full_match(age, {_INTEGER}) OR try_cast(age AS INTEGER) IS NULL) THEN 'age'
        {render_each(f"WHEN NOT regexp_full_match(@, {_DECIMAL}) THEN replace('@', '_', '-')", NUMBERS[1:], " ")}
    END AS bad_field
    FROM named
)"""

_CATEGORY_NUMBERS = f"""{COMPLETE_CENSUS_CTE},
numbered AS (
    SELECT field_name, category,
        (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, category) - 1)::INTEGER AS category_no,
        count(*) AS n
    FROM ({unpivot_categories("complete")}) GROUP BY field_name, category
)"""

WELL_FORMED_LINES = f"""
WITH {_CHECKED_LINES}
SELECT file_id, line_no, {", ".join(f"try_cast({name} AS {_TYPES[name]}) AS {name}" for name in FIELDS)}
FROM checked WHERE field_count = 15 AND bad_field IS NULL
"""

CENSUS_CSV_LOAD = f"SELECT * EXCLUDE (file_id, line_no) FROM ({WELL_FORMED_LINES})"

CENSUS_CSV_REJECTS = f"""
WITH {_CHECKED_LINES}
SELECT file_id, line_no, line_text, field_count,
    CASE WHEN field_count <> 15 THEN 'field_count' ELSE 'bad_number' END AS reason, bad_field
FROM checked WHERE field_count <> 15 OR bad_field IS NOT NULL
"""

CENSUS_CSV_INFER_TYPES = f"""
WITH {_CHECKED_LINES},
cells AS (SELECT file_id, unnest(range(1, 16)) AS field_no, unnest(fields) AS text FROM named WHERE field_count = 15),
wanted AS (SELECT file_id, unnest(range(1, 16)) AS field_no FROM (SELECT DISTINCT file_id FROM census_lines))
SELECT file_id, field_no::INTEGER AS field_no, replace([{render_each("'@'", FIELDS)}][field_no], '_', '-') AS field_name,
    CASE
        WHEN count(text) = 0 OR NOT bool_and(regexp_full_match(text, {_DECIMAL})) THEN 'string'
        WHEN NOT bool_and(regexp_full_match(text, {_INTEGER})) THEN 'double'
        WHEN count(try_cast(text AS INTEGER)) = count(text) THEN 'int'
        WHEN count(try_cast(text AS BIGINT)) = count(text) THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    count(text) AS filled
FROM wanted LEFT JOIN cells USING (file_id, field_no)
GROUP BY file_id, wanted.field_no
"""


def _field_profile_sql(name: str) -> str:
    if name in NUMBERS:
        value_sql = f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"
        min_max_sql = "min(v), max(v)"
    else:
        value_sql = f"nullif({trim(name)}, '')"
        min_max_sql = "NULL, NULL"
    return f"""SELECT '{name}', '{_TYPES[name]}', count(*), count(*) - count(v), count(DISTINCT v), {min_max_sql}
    FROM (SELECT {value_sql} AS v FROM census)"""


CENSUS_PROFILE = f"""
SELECT * FROM ({" UNION ALL ".join(map(_field_profile_sql, FIELDS))})
    AS profile (field_name, field_type, total, missing, distinct_values, min_value, max_value)
"""

LABEL_INDEX = f"""
SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::DOUBLE AS indexed_label, count(*) AS n
FROM (SELECT {trim("label")} AS label FROM census) WHERE label <> '' GROUP BY label
"""

CATEGORY_INDEX = f"WITH {_CATEGORY_NUMBERS} SELECT * FROM numbered"

CATEGORY_ONE_HOT = f"""
WITH {COMPLETE_CENSUS_CTE}, {prepared("complete", "complete")}
SELECT record_id, {render_each("@_vec", CATEGORIES)} FROM prepared
"""

FEATURE_ASSEMBLE = f"""
WITH {COMPLETE_CENSUS_CTE}, {prepared("complete", "complete")}
SELECT record_id, features FROM prepared
"""

FEATURE_CATEGORY_MAPS = f"""
WITH {COMPLETE_CENSUS_CTE}, {prepared("complete", "complete")},
slot_values AS (
    SELECT slot, slot_value, count(*) AS n
    FROM (SELECT unnest(range(len(features))) AS slot, unnest(features) AS slot_value FROM prepared)
    GROUP BY ALL
),
meanings AS (
    SELECT flatten([
        [{render_each("['@', NULL]", MEASURES)}],
        {render_each("[['@', v] FOR v IN @_values[1:len(@_values) - 1]]", CATEGORIES)}
    ]) AS meaning
    FROM fit
)
SELECT slot::INTEGER AS slot, slot_value, meaning[slot + 1][1] AS field_name, meaning[slot + 1][2] AS category,
    (row_number() OVER (PARTITION BY slot ORDER BY slot_value <> 0, slot_value) - 1)::INTEGER AS code, n
FROM slot_values, meanings
QUALIFY count(*) OVER (PARTITION BY slot) <= 4
"""

FEATURE_NORMALIZE = f"""
WITH {COMPLETE_CENSUS_CTE}, {prepared("complete", "complete")}
SELECT record_id, indexed_label, l1_norm, norm_features FROM prepared
"""

FEATURES_FIT_ON_TRAIN = f"""
WITH {COMPLETE_CENSUS_CTE},
in_splits AS (SELECT *, {STABLE_SPLIT} AS split_key FROM complete),
training AS (SELECT * FROM in_splits WHERE split_key = 1),
{prepared("training", "in_splits")}
SELECT record_id, split_key, NOT seen AS unseen,
    CASE WHEN seen THEN indexed_label END AS indexed_label, CASE WHEN seen THEN norm_features END AS norm_features
FROM (SELECT *, coalesce(texts_seen AND list_count(recoded) = 5, false) AS seen FROM prepared)
"""

SPLIT_STABLE = f"SELECT record_id, {STABLE_BUCKET} AS bucket, {STABLE_SPLIT} AS split_key FROM census"

SPLIT_FOLDERS_BALANCE = f"""
WITH {COMPLETE_CENSUS_CTE},
counts AS (SELECT {STABLE_SPLIT} AS split_key, label, count(*) AS n FROM complete GROUP BY ALL)
SELECT *, n / split_rows AS label_share
FROM (SELECT *, (sum(n) OVER (PARTITION BY split_key))::BIGINT AS split_rows FROM counts)
"""
