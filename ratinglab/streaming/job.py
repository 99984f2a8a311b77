"""Shared streaming infrastructure: checkpointing, exactly-once writes and event deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from math import ceil
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratinglab.functions.scale import is_valid_row
from ratinglab.session import session_settings, get_shuffle_partitions
from ratinglab.sources.replay import replay_log
from ratinglab.sources.scratch import scratch_scope

# State never expires, so keep it in RocksDB rather than on the heap and checkpoint only changelogs.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_ROWS_PER_STATE_PARTITION = 2_000_000
_START_LOCK = Lock()


def deduplicate_valid_events(feed_df: DataFrame) -> DataFrame:
    """Filter an at-least-once feed to valid events and keep the first delivery of each."""
    return deduplicate_within_batches(feed_df.where(is_valid_row())).dropDuplicates(
        ["event_id"]
    )


def deduplicate_within_batches(events_df: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id`` within each Arrow batch, without a shuffle.

    Streaming deduplication has no map-side step, so a burst of redeliveries of one event would
    otherwise be shuffled to a single task and cause skew.
    """

    def drop_duplicate_events(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["event_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return events_df.mapInArrow(drop_duplicate_events, events_df.schema)


class StreamJob(ABC):
    """Base class for resumable streaming jobs that keep their tables and checkpoint in ``job_dir``.

    On restart, Spark retries the unfinished micro-batch with the same batch ID. The tables commit
    each batch ID only once, so no input is lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply any stateful transformations, producing the rows that ``store`` receives."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch to the job's tables as version ``batch_id``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(
        self, *streams: DataFrame, partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query. Extra keywords set the trigger, such as ``processingTime="1 minute"``.

        The number of state ``partitions`` is fixed permanently on the first start. It defaults to
        the session's number of shuffle partitions.
        """
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle_batch)
        )
        settings = {
            name: self.spark.conf.get(name, default)
            for name, default in STATE_DEFAULTS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        # A query copies the session config on start, so serialize starts across jobs.
        with _START_LOCK, session_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all currently available input, stop, and return the result."""
        self.start(
            *streams, partitions=partitions, availableNow=True
        ).awaitTermination()
        return self.read()

    def replay(self, *logs: DataFrame) -> DataFrame:
        """Replay stored logs as streams, sizing the state partition count from their row counts.

        Each state partition costs a state store and a commit per batch, however few rows it gets.
        """
        row_counts = [log.count() for log in logs]
        required_partitions = ceil(sum(row_counts) / _ROWS_PER_STATE_PARTITION)
        cores = self.spark.sparkContext.defaultParallelism
        partitions = min(
            max(required_partitions, cores), get_shuffle_partitions(self.spark)
        )
        streams = [
            replay_log(log, self.folder, f"log_{index}", n_rows=row_count)
            for index, (log, row_count) in enumerate(zip(logs, row_counts))
        ]
        return self.catch_up(*streams, partitions=partitions)

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Persist and count to fully evaluate the batch exactly once, so that its state commits.
        batch_df.persist()
        try:
            if batch_df.count():
                with scratch_scope(self.spark):
                    self.store(batch_df, batch_id)
        finally:
            batch_df.unpersist()
