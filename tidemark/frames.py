"""General DataFrame helpers."""

import functools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    concat_ws,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33

MAX_BROADCAST_BYTES = 64 * 2**20

# Per-row overhead in a broadcast table, excluding string data.
_ROW_OVERHEAD_BYTES = 64


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate expensive expressions such as parsing only once.

    Predicate pushdown moves a filter below a projection by inlining the projected expression at
    every reference. The optimiser cannot inline columns produced by a generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(dict(columns)).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return functools.reduce(DataFrame.unionByName, dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Partitions are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame of string columns if it is small. Estimating its size takes a full scan.

    Larger DataFrames get a sort-merge join hint, so Spark can split skewed partitions in the shuffle.
    """
    row_bytes = octet_length(concat_ws("", *df.columns)) + _ROW_OVERHEAD_BYTES
    total_bytes = df.select(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df.hint("merge")


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if most cores would be idle; otherwise return the input unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def coalesce_scan(rows: DataFrame) -> DataFrame:
    """Cap scan partitions at the larger of 1024 or four per core, to limit the sketches an aggregate must merge."""
    return rows.coalesce(
        max(1024, 4 * rows.sparkSession.sparkContext.defaultParallelism)
    )


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model settings. Reading it starts no Python workers."""
    schema = StructType.fromDDL(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty, so it can eliminate joins against it."""
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )
