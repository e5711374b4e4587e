"""Parse census CSV lines into typed columns, detect malformed lines and infer column types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import IntegerType

from tidemark.frames import with_columns_evaluated_once
from tidemark.functions.literals import array_literal
from tidemark.functions.text import is_blank, trimmed
from tidemark.schemas import CENSUS, FIELDS, NUMERIC_FIELDS, wire_name

INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?\d+(?:\.\d+)?\z"

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
WIDENING_TYPES = ("int", "bigint", "double", "string")


def _is_data_line() -> Column:
    return (col("line_no") != 1) & ~is_blank("line_text")


def get_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header and blank lines, and split the remaining lines into raw ``fields``."""
    return lines.filter(_is_data_line()).withColumn("fields", split("line_text", ","))


def with_typed_fields(lines: DataFrame) -> DataFrame:
    """Parse the ``fields`` array into the 15 typed census columns, trimming values and converting empty ones to null.

    ``reason`` is null for a well-formed line. Otherwise it is ``field_count``, or ``bad_number`` with the
    name of the first invalid field in ``bad_field``.
    """
    strings_df = _with_field_texts(lines.withColumn("field_count", size("fields")))
    typed_columns = {
        name: when(col(name) != "", col(name)).try_cast(CENSUS[name].dataType)
        for name in FIELDS
    }
    has_valid_field_count = col("field_count") == len(FIELDS)
    first_bad_field = coalesce(
        *(when(_is_invalid_number(name), wire_name(name)) for name in NUMERIC_FIELDS)
    )
    reason = when(~has_valid_field_count, "field_count").when(
        col("bad_field").isNotNull(), "bad_number"
    )
    return with_columns_evaluated_once(
        strings_df, {"bad_field": when(has_valid_field_count, first_bad_field)}
    ).withColumns({**typed_columns, "reason": reason})


def get_valid_records(typed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the census records from well-formed lines."""
    return typed_df.filter(col("reason").isNull()).select(*passthrough_cols, *FIELDS)


def get_malformed_lines(typed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the malformed lines with their rejection reasons."""
    return typed_df.filter(col("reason").isNotNull()).select(
        *passthrough_cols, "line_text", "field_count", "reason", "bad_field"
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per file and field, using only data lines with 15 fields."""
    fields = split("line_text", ",")
    eligible_fields = when(_is_data_line() & (size(fields) == len(FIELDS)), fields)
    strings_df = _with_field_texts(
        lines.select("file_id", eligible_fields.alias("fields"))
    )
    type_indices_df = strings_df.select(
        "file_id", *(_narrowest_type_index(col(name)).alias(name) for name in FIELDS)
    )
    field_stats = [
        struct(
            lit(field_no).alias("field_no"),
            lit(wire_name(name)).alias("field_name"),
            F.max(name).alias("width"),
            count(name).alias("filled"),
        )
        for field_no, name in enumerate(FIELDS, start=1)
    ]
    stats_df = (
        type_indices_df.groupBy("file_id")
        .agg(array(*field_stats).alias("fields"))
        .select("file_id", inline("fields"))
    )
    inferred_type = coalesce(
        get(array_literal(WIDENING_TYPES, "string"), "width"), lit("string")
    )
    return stats_df.select(
        "file_id",
        "field_no",
        "field_name",
        inferred_type.alias("inferred_type"),
        "filled",
    )


def _with_field_texts(lines: DataFrame) -> DataFrame:
    trimmed_columns = {
        name: trimmed(get("fields", position)) for position, name in enumerate(FIELDS)
    }
    return with_columns_evaluated_once(lines, trimmed_columns).drop("fields")


def _is_invalid_number(name: str) -> Column:
    text = col(name)
    if CENSUS[name].dataType == IntegerType():
        return (text != "") & (
            ~text.rlike(INTEGER_PATTERN) | text.try_cast("int").isNull()
        )
    return (text != "") & ~text.rlike(DECIMAL_PATTERN)


def _narrowest_type_index(text: Column) -> Column:
    """Return the index in ``WIDENING_TYPES`` of the narrowest type for a string, or null if it is empty."""
    integer_type_idx = (
        when(text.try_cast("int").isNotNull(), 0)
        .when(text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return when(
        text != "",
        when(text.rlike(INTEGER_PATTERN), integer_type_idx)
        .when(text.rlike(DECIMAL_PATTERN), 2)
        .otherwise(3),
    )
