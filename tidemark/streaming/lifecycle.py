"""Lifecycle event logging for streaming jobs: start, progress and termination."""

import datetime
import json
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from tidemark.frames import create_small_df
from tidemark.reporting import logger
from tidemark.sources import files

STARTED, PROGRESS, TERMINATED = EVENT_KINDS = ("started", "progress", "terminated")
EVENT_SCHEMA = (
    "event_kind string, job_name string, job_id string, run_id string, recorded_at timestamp, "
    "batch_id bigint, input_rows bigint, error string"
)

EVENTS_PER_FILE = 1000


class EventRecorder(StreamingQueryListener):
    """Listener that logs the events of one run of a named job and immediately writes each to a JSON file.

    Empty batches are skipped, and ``on_input`` is called after each non-empty batch. Every :data:`EVENTS_PER_FILE`
    events are compacted into one file, so long-running jobs do not accumulate small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        folder: str,
        on_input: Callable[[], None] | None = None,
    ):
        self._session = spark
        self._job_name = job_name
        self._folder = folder
        self._on_input = on_input
        self._job_id = self._run_id = None
        self._loose_events: dict[str, str] = {}
        self.ended = threading.Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._job_name and self._run_id is None:
            self._job_id, self._run_id = event.id, event.runId
            self._record(STARTED)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId == self._run_id and progress.numInputRows > 0:
            self._record(
                PROGRESS, batch_id=progress.batchId, input_rows=progress.numInputRows
            )
            if self._on_input:
                self._on_input()

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            try:
                self._record(TERMINATED, error=event.exception)
            finally:
                self.ended.set()

    def _record(self, kind: str, **details) -> None:
        details_text = "".join(
            f" {name}={value}" for name, value in details.items() if value is not None
        )
        logger.info(
            "Job %s (%s) %s%s", self._job_name, self._job_id, kind, details_text
        )
        event = {
            "event_kind": kind,
            "job_name": self._job_name,
            "job_id": str(self._job_id),
            "run_id": str(self._run_id),
            "recorded_at": datetime.datetime.now(datetime.UTC).isoformat(),
            **details,
        }
        path = f"{self._folder}/{files.process_unique_name(uuid.uuid4().hex)}"
        line = json.dumps(event) + "\n"
        if len(self._loose_events) + 1 < EVENTS_PER_FILE:
            files.write_text(self._session, path, line)
            self._loose_events[path] = line
        else:
            files.write_text(
                self._session, path, "".join([*self._loose_events.values(), line])
            )
            while self._loose_events:
                files.remove_if_owned(self._session, self._loose_events.popitem()[0])


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the recorded events, deduplicating retried batches."""
    dedup_key = coalesce(col("batch_id").cast("string"), "run_id")
    events_df = (
        spark.read.schema(EVENT_SCHEMA).json(folder).withColumn("subject", dedup_key)
    )
    return events_df.dropDuplicates(["event_kind", "job_id", "subject"]).drop("subject")


def summarize(events_df: DataFrame) -> DataFrame:
    """Return the event count, total input rows and failure count for each event kind."""
    totals_df = events_df.groupBy("event_kind").agg(
        count("*").alias("event_count"),
        F.sum("input_rows").alias("input_rows"),
        count("error").alias("failures"),
    )
    kinds_df = create_small_df(
        events_df.sparkSession, zip(EVENT_KINDS), "event_kind string"
    )
    return kinds_df.join(totals_df, "event_kind", "left").fillna(0)
