"""Read and write census CSV files: a header line followed by comma-separated fields, with no quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, split, when

from tidemark.frames import row_index_in_partition
from tidemark.functions.text import is_blank
from tidemark.operators import lines as census_lines
from tidemark.schemas import FIELDS, wire_name

HEADER = ",".join(map(wire_name, FIELDS))

# Use Spark's CSV reader only to get the raw lines after the header. Its parser would fail on a line with very many
# fields and accept ``NaN`` and ``1e3`` as numbers. The separator and quote therefore contain a newline, which cannot
# occur within a line.
_WHOLE_LINE_OPTIONS = {"header": "true", "lineSep": "\n", "sep": "\n,", "quote": "\n"}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV data lines and validate them against the 15-field schema with :func:`lines.with_typed_fields`.

    ``source_file`` and ``line_text`` help trace malformed lines to their source.
    """
    lines_df = (
        spark.read.schema("line_text string")
        .options(**_WHOLE_LINE_OPTIONS)
        .csv(path)
        .filter(~is_blank("line_text"))
    )
    source_file = col("_metadata.file_path").alias("source_file")
    fields = split("line_text", ",").alias("fields")
    return census_lines.with_typed_fields(
        lines_df.select(source_file, "line_text", fields)
    )


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read arbitrary CSV files, taking column names from the header and inferring types in an extra pass."""
    trim_options = {
        "ignoreLeadingWhiteSpace": "true",
        "ignoreTrailingWhiteSpace": "true",
    }
    return spark.read.options(header="true", inferSchema="true", **trim_options).csv(
        path
    )


def write_csv(lines_df: DataFrame, folder: str) -> None:
    """Write a DataFrame of raw census lines as CSV files.

    Each task writes its partition's data lines with their own header. This avoids a shuffle and keeps a
    large delivery from going through a single task.
    """
    data_df = census_lines.get_data_lines(lines_df).select(
        "line_text", (row_index_in_partition() == 0).alias("opens_file")
    )
    text = concat(when(col("opens_file"), HEADER + "\n").otherwise(""), "line_text")
    data_df.select(text).write.option("maxRecordsPerFile", 0).text(folder)
