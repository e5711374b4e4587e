"""Schemas for census records, log records, posts, stored messages and topics."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The 15 fields of a census record, in CSV column order.
CENSUS = _schema(
    age=IntegerType(),
    workclass=StringType(),
    fnlwgt=DoubleType(),
    education=StringType(),
    education_num=DoubleType(),
    marital_status=StringType(),
    occupation=StringType(),
    relationship=StringType(),
    race=StringType(),
    sex=StringType(),
    capital_gain=DoubleType(),
    capital_loss=DoubleType(),
    hours_per_week=DoubleType(),
    native_country=StringType(),
    label=StringType(),
)
FIELDS = tuple(CENSUS.names)
NUMERIC_FIELDS = tuple(field.name for field in CENSUS if field.dataType != StringType())

# The classifier's numeric and categorical features, in feature vector order.
MEASURES = ("age", "education_num", "capital_gain", "capital_loss", "hours_per_week")
CATEGORIES = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
)
MODEL_FIELDS = (*MEASURES, *CATEGORIES, "label")

# The two income class labels. Jobs accept another pair for datasets that use different labels.
CLASSES = ("low", "high")

LOG = _schema(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    topic=StringType(),
    partition_no=IntegerType(),
    log_offset=LongType(),
    log_time=TimestampType(),
    time_type=IntegerType(),
)
# The key of a log entry. Rows with the same key are redeliveries and are identical in every column.
LOG_ENTRY = ("topic", "partition_no", "log_offset")

POSTS = _schema(
    post_id=LongType(),
    received_at=TimestampType(),
    topic=StringType(),
    msg_key=StringType(),
    message=StringType(),
)

# post_id and sent_at record a message's lineage; both are null for imported messages.
STORE = _schema(
    message_id=StringType(),
    topic=StringType(),
    msg_key=StringType(),
    message=StringType(),
    post_id=LongType(),
    sent_at=TimestampType(),
)

# request_id is null for imported topics.
TOPICS = _schema(topic_id=StringType(), topic_name=StringType(), request_id=LongType())

DEAD_LETTERS = _schema(
    topic=StringType(),
    partition_no=IntegerType(),
    log_offset=LongType(),
    msg_key=StringType(),
    msg_value=StringType(),
    event_time=TimestampType(),
    reason=StringType(),
)

# Scoring service aggregates per key and window, with the first and last model versions that contributed.
WINDOW_HITS = _schema(
    msg_key=StringType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    sum_inferred=DoubleType(),
    sum_matched=DoubleType(),
    n=LongType(),
    first_version=IntegerType(),
    last_version=IntegerType(),
)

# Backfill aggregates per topic, key and window, partitioned by the date of the window start.
WINDOW_COUNTS = _schema(
    topic=StringType(),
    msg_key=StringType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    n=LongType(),
    n_complete=LongType(),
    n_high=LongType(),
    window_day=DateType(),
)

# Schemas of the input tables that the named queries read from a data folder.
TABLES = {
    "census": StructType([StructField("record_id", LongType()), *CENSUS]),
    "census_lines": _schema(
        file_id=LongType(), line_no=LongType(), line_text=StringType()
    ),
    "message_posts": POSTS,
    "log_records": LOG,
    "stored_messages": StructType(
        [STORE[name] for name in ("message_id", "topic", "msg_key", "message")]
    ),
    "topics": StructType([TOPICS["topic_id"], TOPICS["topic_name"]]),
    "topic_requests": StructType([TOPICS["request_id"], TOPICS["topic_name"]]),
}


def wire_name(field: str) -> str:
    """Return the name used for a census field in CSV headers and JSON."""
    return field.replace("_", "-")
