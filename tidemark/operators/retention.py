"""Log retention: time-based expiry and key-based compaction."""

import datetime
from collections.abc import Mapping
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from tidemark.schemas import LOG


class RetentionPolicy(StrEnum):
    """Policy that determines which entries a topic retains."""

    # Retain entries at or after the cutoff.
    EXPIRE = "expire"
    # Retain the latest entry per key and partition, and all entries with a null key. A null value is a tombstone:
    # it marks its key as deleted and is itself removed once it is older than the cutoff.
    COMPACT = "compact"


def surviving_entries(
    log_df: DataFrame,
    policies: Mapping[str, RetentionPolicy],
    default: RetentionPolicy,
    cutoff: datetime.datetime,
) -> DataFrame:
    """Return the entries retained by each topic's policy, deduplicated and otherwise unchanged. This is idempotent.

    One aggregation handles both policies. Hot keys and redeliveries are partially aggregated before the shuffle.
    """
    has_override = (
        col("topic")
        .isin([topic for topic, policy in policies.items() if policy != default])
        .eqNullSafe(True)
    )
    is_compacted = has_override != (default == RetentionPolicy.COMPACT)
    compact_by_key = is_compacted & col("msg_key").isNotNull()
    is_expired = col("log_time") < lit(cutoff)
    dedup_keys = [
        when(compact_by_key, col("msg_key")),
        when(~compact_by_key, col("log_offset")),
    ]
    grouped = log_df.filter(is_compacted | ~is_expired).groupBy(
        "topic", "partition_no", *dedup_keys
    )
    latest_df = grouped.agg(
        max_by(struct(LOG.names), "log_offset").alias("entry")
    ).select("entry.*")
    return latest_df.filter(~(compact_by_key & is_expired & col("msg_value").isNull()))
