"""Replaying an archived table through streaming jobs, for backtesting and recovery testing."""

from collections import deque
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, unix_micros

from tidemark.frames import row_index_in_partition
from tidemark.session import overridden
from tidemark.sources import files
from tidemark.sources.segments import AppendTable
from tidemark.streaming.job import StreamJob, running

NUM_WAVES = 3

# Concurrent file writers per task. With a single writer, each task would first sort all its rows by wave.
_MAX_OPEN_FILES = 5

# Each row group is read by one task. A wave of a sorted table spans few files, so large groups would leave cores idle.
_ROW_GROUP_BYTES = 2 * 2**20


class Replay:
    """Replays a table into a streaming source table in batches, called waves.

    All waves are written to a hidden staging folder in one parallel pass. Each is published with a single rename,
    so a stream receives it atomically as one multi-file batch.
    """

    def __init__(self, rows: DataFrame, wave_col: Column, target: AppendTable):
        self._target = target
        self._held_back = files.hidden_path(target.folder)
        with overridden(
            rows.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_MAX_OPEN_FILES),
        ):
            writer = rows.withColumn("wave", wave_col).write.option(
                "parquet.block.size", _ROW_GROUP_BYTES
            )
            writer.partitionBy("wave").parquet(self._held_back)
        partition_names = files.names(target.spark, self._held_back)
        self._waiting = deque(
            sorted(int(name.removeprefix("wave=")) for name in partition_names)
        )

    @classmethod
    def cut_at(
        cls, rows: DataFrame, order_col: Column, bounds: Sequence, target: AppendTable
    ) -> Self:
        """Range-partition rows into waves by ``order_col``. ``bounds[i]`` is the exclusive upper bound of wave i."""
        return cls(
            rows,
            sum(((order_col >= lit(bound)).cast("int") for bound in bounds), lit(0)),
            target,
        )

    @classmethod
    def in_time_order(
        cls,
        rows: DataFrame,
        time_column: str,
        target: AppendTable,
        waves: int = NUM_WAVES,
    ) -> Self:
        """Split rows into waves of roughly equal size with consecutive, non-overlapping time ranges."""
        micros = unix_micros(time_column)
        probabilities = [wave / waves for wave in range(waves)]
        quantiles = rows.select(micros.alias("micros")).approxQuantile(
            "micros", probabilities, 0.01
        )
        # Keep all rows tied for the earliest timestamp in the first wave.
        return cls.cut_at(
            rows,
            micros,
            [int(max(quantile, quantiles[0] + 1)) for quantile in quantiles[1:]],
            target,
        )

    @classmethod
    def dealt(
        cls, rows: DataFrame, target: AppendTable, waves: int = NUM_WAVES
    ) -> Self:
        """Assign rows to waves round-robin, so no wave is empty if there are enough rows."""
        # Cap the partition count so at least one partition has a row for every wave. Large tables keep their partitions.
        return cls(
            rows.coalesce(max(1, min(rows.count() // waves, 2**30))),
            row_index_in_partition() % waves,
            target,
        )

    def release(self, up_to: int | None = None) -> None:
        """Publish the next pending wave, if any, or all waves up to and including ``up_to``."""
        count = 1 if up_to is None else sum(wave <= up_to for wave in self._waiting)
        for _ in range(min(count, len(self._waiting))):
            wave = self._waiting.popleft()
            self._target.attach(f"{self._held_back}/wave={wave}", f"wave-{wave}")

    def feed(self, *jobs: StreamJob, hold_back: int = 0) -> None:
        """Run the jobs on the available input, then on each pending wave except the last ``hold_back`` waves."""
        with running(*jobs):
            while True:
                for job in jobs:
                    job.catch_up()
                if len(self._waiting) <= hold_back:
                    return
                self.release()

    def feed_with_restart(self, *jobs: StreamJob) -> None:
        """Like :meth:`feed`, but publish the last wave while the jobs are stopped, then resume from checkpoints."""
        self.feed(*jobs, hold_back=1)
        self.release()
        self.feed(*jobs)
