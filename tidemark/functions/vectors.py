"""Column expressions that build Spark ML vectors in the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, struct, to_json, when
from pyspark.sql.types import StructField, StructType

# The value of a vector's ``type`` field that marks it as sparse.
_SPARSE = 0


def sparse_fields(
    size: int, indices: Column, values: Column, is_populated: Column
) -> Column:
    """Build a sparse vector struct with ``values`` at ascending ``indices``, or all zeros unless ``is_populated``.

    The struct has the same Parquet layout as a vector, so it can be read back as one using :func:`with_vector_types`.
    """
    return struct(
        lit(_SPARSE).cast("tinyint").alias("type"),
        lit(size).alias("size"),
        when(is_populated, indices).otherwise(array()).alias("indices"),
        when(is_populated, values).otherwise(array()).alias("values"),
    )


def sparse_vector(
    size: int, indices: Column, values: Column, is_populated: Column
) -> Column:
    """Build a ``VectorUDT`` column from :func:`sparse_fields`.

    Spark has no built-in for this and cannot cast a struct to a vector, but its JSON reader accepts a vector's fields.
    The JSON round trip is slow, so prefer :func:`sparse_fields` when writing to a file.
    """
    fields = sparse_fields(size, indices, values, is_populated)
    return from_json(
        to_json(struct(fields.alias("vector"))), StructType().add("vector", VectorUDT())
    ).vector


def with_vector_types(schema: StructType) -> StructType:
    """Return a schema that reads :func:`sparse_fields` columns from Parquet as vectors."""
    storage_type = VectorUDT.sqlType().simpleString()
    return StructType(
        [
            (
                StructField(field.name, VectorUDT())
                if field.dataType.simpleString() == storage_type
                else field
            )
            for field in schema
        ]
    )
