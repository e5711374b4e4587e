"""Fault injection for testing recovery in the ``message_ingest_stream`` query."""

import dataclasses

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tidemark.jobs.ingest import IngestSinks
from tidemark.sources.segments import AppendTable
from tidemark.streaming.ingest import ingest_job
from tidemark.streaming.job import running


class _UnreachableStore(AppendTable):
    was_needed = False

    def append(self, df: DataFrame, name: str | None = None) -> None:
        self.was_needed = True
        raise ConnectionError("Recovery drill: the store refuses this write on purpose")


def simulate_store_outage(
    posts_df: DataFrame, sinks: IngestSinks, job_dir: str
) -> None:
    """Run the ingest job against a store that rejects writes, until a failed write stops the job.

    This leaves the worst case for a restart: a batch written to the log but not to the store.
    """
    failing_store = _UnreachableStore(
        sinks.store.spark, sinks.store.folder, sinks.store.schema
    )
    job = ingest_job(posts_df, dataclasses.replace(sinks, store=failing_store), job_dir)
    with running(job):
        try:
            job.catch_up()
        except StreamingQueryException:
            if not failing_store.was_needed:
                raise
