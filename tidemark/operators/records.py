"""Cleaning, completeness checks and column profiling for census records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from tidemark.frames import with_columns_evaluated_once, coalesce_scan, create_small_df
from tidemark.functions.literals import all_of, array_literal
from tidemark.functions.text import trimmed, trim_to_null
from tidemark.operators.numbering import with_row_numbers
from tidemark.schemas import (
    CATEGORIES,
    CENSUS,
    CLASSES,
    FIELDS,
    MEASURES,
    NUMERIC_FIELDS,
)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def is_finite(name: str) -> Column:
    """Check that a numeric column is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(col(name).cast("double")) < float("inf")


def has_valid_features() -> Column:
    """Check that numeric features are finite and categorical features are non-empty. Expects trimmed strings."""
    return coalesce(
        all_of([*map(is_finite, MEASURES), *(col(name) != "" for name in CATEGORIES)]),
        lit(False),
    )


def is_complete(classes: Sequence[str] = CLASSES) -> Column:
    """Check that a record satisfies :func:`has_valid_features` and has a label in ``classes``."""
    return has_valid_features() & coalesce(col("label").isin(*classes), lit(False))


def get_complete_records(
    records_df: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Trim the categorical features and label, and return the records usable for training."""
    trimmed_df = with_columns_evaluated_once(
        records_df, {name: trimmed(name) for name in (*CATEGORIES, "label")}
    )
    return trimmed_df.filter(is_complete(classes))


def unpivot_fields(
    records_df: DataFrame, fields: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot to one row per record and ``field_name``, with strings in ``category`` and numbers in ``number``."""

    def to_field_struct(name: str) -> Column:
        category, number = (
            (lit(None), col(name)) if name in NUMERIC_FIELDS else (col(name), lit(None))
        )
        return struct(
            lit(name).alias("field_name"),
            category.cast("string").alias("category"),
            number.cast("double").alias("number"),
        )

    return records_df.select(
        *passthrough_cols, inline(array(*map(to_field_struct, fields)))
    )


def count_categories(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the records for each value of each categorical feature, as column ``n``."""
    return (
        unpivot_fields(df, CATEGORIES, *group_cols)
        .groupBy(*group_cols, "field_name", "category")
        .agg(count("*").alias("n"))
    )


def index_labels(records_df: DataFrame) -> DataFrame:
    """Index all trimmed labels, including unexpected ones, from 0 by descending frequency, then code point."""
    labels_df = records_df.select(trim_to_null("label").alias("label")).dropna()
    counts_df = labels_df.groupBy("label").agg(count("*").alias("n"))
    ranked_df = with_row_numbers(counts_df, "position", desc("n"), asc("label"))
    return ranked_df.select(
        "label", (col("position") - 1).cast("double").alias("indexed_label"), "n"
    )


def index_categories(complete_df: DataFrame) -> DataFrame:
    """Index each categorical feature's values from 0 by descending frequency, then code point."""
    ranked_df = with_row_numbers(
        count_categories(complete_df),
        "position",
        asc("field_name"),
        desc("n"),
        asc("category"),
    )
    offsets_df = ranked_df.groupBy("field_name").agg(F.min("position").alias("first"))
    index = (col("position") - col("first")).cast("int")
    return ranked_df.join(offsets_df, "field_name").select(
        "field_name", "category", index.alias("category_no"), "n"
    )


def profile(records_df: DataFrame) -> DataFrame:
    """Profile all 15 fields in a single scan: type, missing count, exact distinct count and min/max."""
    cleaned_df = records_df.select(
        *(
            (
                when(is_finite(name), col(name))
                if name in NUMERIC_FIELDS
                else trim_to_null(name)
            ).alias(name)
            for name in FIELDS
        )
    )
    value_counts_df = (
        unpivot_fields(cleaned_df, FIELDS)
        .groupBy("field_name", "category", "number")
        .count()
    )
    is_missing = col("category").isNull() & col("number").isNull()
    stats_df = value_counts_df.groupBy("field_name").agg(
        F.sum("count").alias("total"),
        F.sum(when(is_missing, col("count"))).alias("missing"),
        count_if(~is_missing).alias("distinct_values"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    field_types = [(field.name, field.dataType.simpleString()) for field in CENSUS]
    fields_df = create_small_df(
        records_df.sparkSession, field_types, "field_name string, field_type string"
    )
    return fields_df.join(stats_df, "field_name", "left").fillna(
        0, ["total", "missing", "distinct_values"]
    )


def compute_bin_edges(complete_df: DataFrame, num_bins: int) -> DataFrame:
    """Compute the approximate inner edges of equal-frequency bins for each numeric feature."""
    quantiles = array_literal((i / num_bins for i in range(1, num_bins)), "double")
    quantiles_df = (
        unpivot_fields(coalesce_scan(complete_df), MEASURES)
        .groupBy("field_name")
        .agg(
            percentile_approx("number", quantiles, QUANTILE_ACCURACY).alias("edges"),
            count("*").alias("n"),
        )
    )
    edges_df = quantiles_df.select(
        "field_name", posexplode("edges").alias("position", "edge"), "n"
    )
    return edges_df.select(
        "field_name", (col("position") + 1).alias("edge_no"), "edge", "n"
    )
