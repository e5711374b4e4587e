"""Log health checks: offset ranges and gaps, duplicates, key cardinality, and event lag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    bit_count,
    bit_or,
    btrim,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lag,
    length,
    lit,
    percentile_approx,
    pmod,
    shiftleft,
    shiftright,
    size,
    split,
    to_date,
    when,
    xxhash64,
)

from tidemark.frames import coalesce_scan
from tidemark.functions.text import decoded, digest
from tidemark.operators.envelopes import with_event_time
from tidemark.operators.records import QUANTILE_ACCURACY

# Offsets that differ only in this many low bits fit into one 64-bit mask.
_MASK_BITS = 6

# Low offset bits dropped to form the block key at each merge level. A block holds at most 2**20 spans.
_BLOCK_BITS = (26, 46)

# 2**15 HyperLogLog registers: a standard error of 0.6% at no more than 16 KB per sketch.
_SKETCH_BITS = 15

LATE_AFTER_MS = 600_000


def summarize_partition_offsets(log_df: DataFrame) -> DataFrame:
    """Return the offset range and the entry, redelivery and gap counts for each log partition.

    Gap detection compares adjacent offsets, but a log partition may be too large to sort in one task.
    Offsets are therefore merged hierarchically: into short spans, then blocks, then larger blocks.
    """
    spans_df = _aggregate_offset_spans(log_df)
    for bits in _BLOCK_BITS:
        spans_df = _merge_spans(
            spans_df.withColumn("block", shiftright("earliest_offset", bits)), "block"
        )
    return _merge_spans(spans_df)


def _aggregate_offset_spans(log_df: DataFrame) -> DataFrame:
    """Compute statistics per span of 64 offsets. Each span is shuffled as one bitmask instead of up to 64 rows."""
    bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        pmod("log_offset", lit(2**_MASK_BITS)).cast("int"),
    )
    masks_df = log_df.groupBy(
        "topic", "partition_no", shiftright("log_offset", _MASK_BITS).alias("run")
    ).agg(
        bit_or(bit).alias("mask"),
        count("*").alias("deliveries"),
        F.max("log_time").alias("last_log_time"),
    )
    # The highest set bit of a mask is its latest offset, and runs of zeros between set bits are gaps.
    latest_offset = shiftleft("run", _MASK_BITS) + (length(F.bin("mask")) - 1)
    trimmed_bits = btrim(F.bin("mask"), lit("0"))
    gaps = array_remove(split(trimmed_bits, "1"), "")
    return masks_df.select(
        "topic",
        "partition_no",
        (latest_offset - (length(trimmed_bits) - 1)).alias("earliest_offset"),
        latest_offset.alias("latest_offset"),
        bit_count("mask").alias("entries"),
        (col("deliveries") - bit_count("mask")).alias("redeliveries"),
        size(gaps).alias("gaps"),
        coalesce(length(array_max(gaps)), lit(0)).alias("largest_gap"),
        "last_log_time",
    )


def _merge_spans(spans_df: DataFrame, *extra_group_cols: str) -> DataFrame:
    group_cols = ["topic", "partition_no", *extra_group_cols]
    previous_end = lag("latest_offset").over(
        Window.partitionBy(group_cols).orderBy("earliest_offset")
    )
    with_gap_df = spans_df.withColumn(
        "skipped", col("earliest_offset") - (previous_end + 1)
    )
    return with_gap_df.groupBy(group_cols).agg(
        F.min("earliest_offset").alias("earliest_offset"),
        F.max("latest_offset").alias("latest_offset"),
        F.sum("entries").alias("entries"),
        F.sum("redeliveries").alias("redeliveries"),
        (F.sum("gaps") + count_if(col("skipped") > 0)).alias("gaps"),
        F.max(greatest("largest_gap", "skipped")).alias("largest_gap"),
        F.max("last_log_time").alias("last_log_time"),
    )


def count_duplicate_messages(log_df: DataFrame) -> DataFrame:
    """Count deliveries, entries, distinct values, redeliveries and retries per topic and key."""
    hashed_df = log_df.withColumns(
        {"msg_key": decoded(col("msg_key")), "msg_value": digest("msg_value")}
    )
    per_entry_df = hashed_df.groupBy(
        "topic", "msg_key", "msg_value", "partition_no", "log_offset"
    ).count()
    per_value_df = per_entry_df.groupBy("topic", "msg_key", "msg_value").agg(
        F.sum("count").alias("deliveries"), count("*").alias("entries")
    )
    per_key_df = per_value_df.groupBy("topic", "msg_key").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("entries").alias("entries"),
        count("*").alias("messages"),
    )
    entries = col("entries")
    return per_key_df.withColumns(
        {
            "redelivered": col("deliveries") - entries,
            "retried": entries - col("messages"),
        }
    )


def approx_distinct_per_day(log_df: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct key and value counts per topic and day."""

    def approx_distinct(col_name: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(col_name, _SKETCH_BITS))

    # Hash the values first, because the HLL sketch ignores empty ones.
    hashes = {
        name: when(col(name).isNotNull(), xxhash64(name))
        for name in ("msg_key", "msg_value")
    }
    return (
        coalesce_scan(log_df.withColumns(hashes))
        .groupBy("topic", to_date("log_time").alias("log_day"))
        .agg(
            count("*").alias("n"),
            approx_distinct("msg_key").alias("approx_keys"),
            approx_distinct("msg_value").alias("approx_messages"),
        )
    )


def summarize_event_lag(log_df: DataFrame) -> DataFrame:
    """Summarize the lag from event time to log time per topic, with exact min/max and approximate quantiles."""
    lags_df = with_event_time(coalesce_scan(log_df)).filter(
        col("event_time").isNotNull()
    )
    quantiles = percentile_approx("lag_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return lags_df.groupBy("topic").agg(
        count("*").alias("n"),
        F.min("lag_ms").alias("min_lag_ms"),
        quantiles[0].alias("p50_ms"),
        quantiles[1].alias("p95_ms"),
        quantiles[2].alias("p99_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        count_if(col("lag_ms") > LATE_AFTER_MS).alias("over_ten_minutes"),
    )
