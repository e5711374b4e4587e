"""Helpers that write small tables to the ``tidemark`` logger for job monitoring."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, lit

logger = logging.getLogger("tidemark")


def take_as_strings(df: DataFrame, limit: int) -> list[Row]:
    """Return the first ``limit`` rows with every value cast to a string."""
    string_columns = [
        coalesce(df[name].cast("string"), lit("null")).alias(name)
        for name in df.columns
    ]
    return df.select(string_columns).take(limit)


def log_table(title: str, header: Sequence[str], rows: Sequence[Sequence[str]]) -> None:
    """Log rows of strings as an aligned table with a title."""
    lines = [header, *rows]
    widths = [max(map(len, cells)) for cells in zip(*lines)]
    logger.info(
        "%s\n%s",
        title,
        "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines),
    )


def show(title: str, df: DataFrame, limit: int = 20) -> None:
    """Log the first ``limit`` rows as a table with a title."""
    log_table(title, df.columns, take_as_strings(df, limit))
