"""Starting, awaiting and stopping streaming jobs."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.sources import files
from tidemark.sources.tables import read_folder
from tidemark.streaming import lifecycle

# Session config key for the trigger interval. Longer intervals produce fewer, larger files.
INTERVAL_SETTING = "spark.tidemark.batchInterval"

# How long to wait for Spark to deliver the termination event of a stopped job.
_LAST_EVENT_TIMEOUT_SECONDS = 60

_POLL_SECONDS = 1


@dataclass
class StreamJob:
    """A named streaming query that resumes from its checkpoint when restarted.

    ``folder`` stores the checkpoint and lifecycle events, and must be shared by all executors.
    ``result`` reads the job's output so far. ``on_input`` is called after each non-empty batch.
    """

    spark: SparkSession
    name: str
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    on_input: Callable[[], None] | None = None
    query: StreamingQuery | None = field(default=None, init=False)
    _recorder: lifecycle.EventRecorder | None = field(default=None, init=False)

    def start(self) -> None:
        """Start the job in the background."""
        writer = self.writer.trigger(
            processingTime=self.spark.conf.get(INTERVAL_SETTING, "0 seconds")
        )
        self._recorder = lifecycle.EventRecorder(
            self.spark, self.name, f"{self.folder}/events", self.on_input
        )
        self.spark.streams.addListener(self._recorder)
        try:
            self.query = writer.start(
                queryName=self.name, checkpointLocation=_checkpoint_folder(self.folder)
            )
        except BaseException:
            self.spark.streams.removeListener(self._recorder)
            raise

    def catch_up(self) -> None:
        """Block until all available input is processed. Raises the query's exception if it fails."""
        self.query.processAllAvailable()

    def wait(self, timeout_seconds: int) -> bool:
        """Wait up to the timeout and return whether the job terminated. Raises the query's exception if it failed."""
        return self.query.awaitTermination(timeout_seconds)

    def stop(self) -> None:
        """Stop the job, if it was started, and wait for its termination event to be recorded."""
        if self.query is None:
            return
        try:
            self.query.stop()
            self._recorder.ended.wait(_LAST_EVENT_TIMEOUT_SECONDS)
        finally:
            self.spark.streams.removeListener(self._recorder)
            self.query = None

    def events(self) -> DataFrame:
        """Read the lifecycle events from all runs of this job."""
        return lifecycle.read_events(self.spark, f"{self.folder}/events")


def _checkpoint_folder(job_folder: str) -> str:
    return f"{job_folder}/checkpoint"


def make_batch_namer(spark: SparkSession, job_folder: str) -> Callable[[int], str]:
    """Return a function that maps a batch ID to a name that repeats only when Spark retries that batch.

    Batch IDs reset with a new checkpoint, so they are prefixed with a writer ID stored in the checkpoint.
    """
    writer_id = files.read_or_initialize(
        spark, f"{_checkpoint_folder(job_folder)}/writer-id", lambda: uuid.uuid4().hex
    )
    return lambda batch_id: f"{writer_id}-{batch_id}"


def append_job(stream_df: DataFrame, name: str, folder: str) -> StreamJob:
    """Create a job that appends a stream to the Parquet table ``<folder>/rows`` with exactly-once semantics."""
    spark = stream_df.sparkSession
    output_path = f"{folder}/rows"
    writer = stream_df.writeStream.format("parquet").option("path", output_path)
    return StreamJob(
        spark,
        name,
        folder,
        writer,
        lambda: read_folder(spark, output_path, stream_df.schema),
    )


@contextmanager
def running(*jobs: StreamJob) -> Iterator[None]:
    """Start the jobs on entering the context and stop them on exit, even after an exception."""
    with ExitStack() as stack:
        for job in jobs:
            job.start()
            stack.callback(job.stop)
        yield


def run(*jobs: StreamJob, until: Callable[[], bool] = lambda: False) -> None:
    """Run the jobs until one fails or is stopped, or ``until`` returns true. Runs indefinitely by default."""
    with running(*jobs):
        while not until():
            if any(job.wait(_POLL_SECONDS) for job in jobs):
                return
