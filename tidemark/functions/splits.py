"""Assignment of records to training, validation and test splits, and to cross-validation folds.

Assignments are based on a hash of the record ID, so they are deterministic across task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import conv, lit, md5, pmod, substring, when, xxhash64

TRAIN, VALIDATE, TEST = SPLITS = (1, 2, 3)

# Percentage of records in the training and validation splits; the rest go to the test split.
TRAIN_PERCENT, VALIDATE_PERCENT = 64, 16

DEFAULT_SEED = 7


def bucket_to_split(bucket: Column) -> Column:
    """Map a bucket in the range [0, 100) to its split."""
    return (
        when(bucket < TRAIN_PERCENT, TRAIN)
        .when(bucket < TRAIN_PERCENT + VALIDATE_PERCENT, VALIDATE)
        .otherwise(TEST)
    )


def stable_bucket(record_id: Column) -> Column:
    """Hash a record ID to a bucket from 0 to 99, reproducible in any system that supports MD5."""
    hash_prefix = substring(md5(record_id.cast("string")), 1, 8)
    return (conv(hash_prefix, 16, 10).cast("bigint") % 100).cast("int")


def stable_split(record_id: Column) -> Column:
    """Assign a split using :func:`stable_bucket`."""
    return bucket_to_split(stable_bucket(record_id))


def random_split(record_id: Column, seed: int = DEFAULT_SEED) -> Column:
    """Assign a pseudorandom split determined by the record ID and seed."""
    return bucket_to_split(_seeded_bucket(record_id, "split", seed, outcomes=100))


def random_fold(record_id: Column, folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign a pseudorandom fold from 1 to ``folds``, independently of the split."""
    return _seeded_bucket(record_id, "fold", seed, outcomes=folds) + 1


def _seeded_bucket(record_id: Column, salt: str, seed: int, outcomes: int) -> Column:
    return pmod(xxhash64(lit(f"{salt}-{seed}"), record_id), lit(outcomes)).cast("int")
