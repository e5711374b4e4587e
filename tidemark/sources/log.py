"""The message log, backed by Kafka or a folder. Both backends expose the same seven-column schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, when

from tidemark.functions.text import digest_columns
from tidemark.schemas import LOG, LOG_ENTRY
from tidemark.session import configure
from tidemark.sources import files
from tidemark.sources.segments import AppendTable
from tidemark.sources.tables import read_folders

EARLIEST, LATEST = START_POSITIONS = ("earliest", "latest")

_KAFKA_SCHEME = "kafka://"

# The columns of Spark's Kafka source, in the order of the log schema.
KAFKA_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)


def _validate_start_position(start: str) -> None:
    if start not in START_POSITIONS:
        raise ValueError(
            f"The start position must be one of {START_POSITIONS}, not {start!r}"
        )


class FolderLog(AppendTable):
    """A log stored as Parquet files. Set ``maxBytesPerTrigger`` to limit the batch size when reading a backlog."""

    def __init__(self, spark: SparkSession, folder: str, **options: str):
        super().__init__(spark, folder, LOG)
        self.options = options

    def publish_missing(self, records: DataFrame) -> None:
        """Append records not yet in the log. Fail without writing if an offset already holds a different message."""
        content_hash = digest_columns("msg_key", "msg_value")
        existing_df = (
            self.read().select(*LOG_ENTRY, content_hash.alias("held")).distinct()
        )
        conflict_message = format_string(
            "Topic %s has another message in partition %d at offset %d", *LOG_ENTRY
        )
        is_new = when(
            col("held") != content_hash, raise_error(conflict_message)
        ).otherwise(col("held").isNull())
        self.append(
            records.join(existing_df, list(LOG_ENTRY), "left")
            .filter(is_new)
            .select(records.columns)
        )

    def subscribe(
        self, topics: Sequence[str] | None, job_folder: str, start: str = LATEST
    ) -> DataFrame:
        """Return a stream of the given topics, or of all topics if None.

        ``start`` applies only to the first run. Later runs use the position saved in the job's folder.
        """
        _validate_start_position(start)
        saved_position = files.read_or_initialize(
            self.spark,
            f"{job_folder}/start-position",
            lambda: str(self.position() if start == LATEST else 0),
        )
        records = self.follow(after=int(saved_position), **self.options)
        return records if topics is None else records.filter(col("topic").isin(*topics))


class KafkaLog:
    """A log backed by Kafka. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Spark's Kafka sink is at-least-once: a repeated append creates duplicates at new offsets, like producer retries.
    """

    def __init__(self, spark: SparkSession, servers: str, **options: str):
        self.spark = configure(spark)
        self.options = {"kafka.bootstrap.servers": servers, **options}

    def append(self, records: DataFrame, name: str | None = None) -> None:
        """Publish each record's key and value to its topic. Kafka assigns the partition and offset."""
        to_kafka(records).write.format("kafka").options(**self.options).save()

    def publish_missing(self, records: DataFrame) -> None:
        """Publish all records, since a broker cannot detect which ones it already has."""
        self.append(records)

    def read(self) -> DataFrame:
        """Read all records retained by the brokers."""
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self.subscription(None, EARLIEST))
            .load()
        )

    def subscribe(
        self, topics: Sequence[str] | None, job_folder: str, start: str = LATEST
    ) -> DataFrame:
        """Return a stream of the given topics, or of all topics if None. Checkpointed offsets override ``start``."""
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.subscription(topics, start))
            .load()
        )

    def subscription(self, topics: Sequence[str] | None, start: str) -> dict[str, str]:
        """Build the options for Spark's Kafka source."""
        _validate_start_position(start)
        topic_options = (
            {"subscribePattern": ".*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        return {**self.options, **topic_options, "startingOffsets": start}


Log = FolderLog | KafkaLog


def open_log(spark: SparkSession, location: str, **options: str) -> Log:
    """Open a Kafka log for ``kafka://host:port,...``, otherwise a folder log. Options are passed to Spark's source."""
    servers = location.removeprefix(_KAFKA_SCHEME)
    return (
        FolderLog(spark, location, **options)
        if servers == location
        else KafkaLog(spark, servers, **options)
    )


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """Read all records from a log or its Parquet archive. A missing folder is an error, not an empty log."""
    return (
        open_log(spark, location).read()
        if location.startswith(_KAFKA_SCHEME)
        else read_folders(spark, [location], LOG)
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match the log schema."""
    return records.select(*KAFKA_COLUMNS).toDF(*LOG.names)


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert log records to the schema expected by Spark's Kafka sink."""
    return records.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )
