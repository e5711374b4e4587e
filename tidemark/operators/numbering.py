"""Assign row numbers and ids without moving all rows to a single partition."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    get,
    lit,
    lower,
    lpad,
    regexp_extract,
    spark_partition_id,
)

from tidemark.frames import row_index_in_partition
from tidemark.functions.literals import array_literal
from tidemark.sources.workspace import materialize

_MAX_ID_PREFIX = 0xFFFFFFFF


def with_row_numbers(df: DataFrame, output_col: str, *order_by: Column) -> DataFrame:
    """Add consecutive row numbers starting at 1. The sort order must have no ties.

    Rows are range partitioned and numbered within each partition, then offset by the sizes of the
    preceding partitions. A skewed leading sort key is split across partitions by the remaining sort columns.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_range": spark_partition_id(), "_row": row_index_in_partition()}
    )
    sorted_df = materialize(sorted_df, "ranges")
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = itertools.accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number = get(array_literal(offsets, "bigint"), "_range") + col("_row")
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def find_unused_id_prefix(df: DataFrame, id_col: str) -> str:
    """Return an eight-digit hex prefix that no id in the column starts with.

    Increments the highest prefix in use, so that new ids sort after existing ones. Falls back to a
    lower unused prefix only when the maximum possible prefix is taken.
    """
    prefix = regexp_extract(id_col, r"\A[0-9a-f]{8}", 0)
    used_df = df.filter(prefix != "").select(
        conv(prefix, 16, 10).cast("bigint").alias("series")
    )
    max_used = used_df.agg(F.max("series")).first()[0] or 0
    if max_used < _MAX_ID_PREFIX:
        return f"{max_used + 1:08x}"
    unused_df = (
        used_df.select((col("series") - 1).alias("series"))
        .distinct()
        .subtract(used_df.distinct())
    )
    return f"{unused_df.agg(F.max('series')).first()[0]:08x}"


def new_id(prefix: str, number: Column) -> Column:
    """Build a 24-digit hex id from a prefix and a 64-bit number, preserving uniqueness and numeric order."""
    unsigned = number.cast("bigint").bitwiseXOR(-(2**63))
    return concat(lit(prefix), lpad(lower(F.hex(unsigned)), 16, "0"))
