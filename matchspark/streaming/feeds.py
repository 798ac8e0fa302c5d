"""Parquet file sources and shared sinks for the streaming jobs."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from matchspark.errors import InputError
from matchspark.sources import files
from matchspark.sources.keyed_table import KeyedTable
from matchspark.sources.schemas import TableSchema
from matchspark.sources.tables import read_table, write_table
from matchspark.sources.workspace import new_scratch_path, temporary_tables

REPLAY_BATCHES = 3

_MIN_FILE_BYTES = 512 * 1024

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State never expires, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a folder of incoming Parquet files.

    Attributes:
        feed_path: The input folder.
        files_per_batch: The maximum number of files per micro-batch. If None, all new files are read.
        poll_seconds: The trigger interval. If None, the job stops after processing all available data.
        state_stores: The number of state store partitions. It cannot change after the job's first run, so
            size it for future state growth. If None, it is the session's number of shuffle partitions.
    """

    feed_path: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None
    state_stores: int | None = None

    @classmethod
    def replaying(
        cls,
        spark: SparkSession,
        path: str,
        schema: TableSchema,
        num_batches: int = REPLAY_BATCHES,
    ) -> Feed:
        """Create a feed that replays a static table in about ``num_batches`` micro-batches, for backfills.

        A folder with enough files is read in place; other inputs are first repartitioned into scratch files. A replay
        runs to completion on one cluster, so it uses one state store per core unless shuffle partitions are configured.
        """
        df = read_table(spark, path, schema)
        if _count_feed_files(spark, path) < num_batches:
            num_tasks = min(
                spark.sparkContext.defaultParallelism,
                1 + files.size_in_bytes(spark, path) // _MIN_FILE_BYTES,
            )
            path = new_scratch_path(spark, "feed")
            df.repartition(num_batches * num_tasks).write.parquet(path)
        num_stores = int(
            spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        )
        return cls(
            path,
            math.ceil(_count_feed_files(spark, path) / num_batches),
            state_stores=num_stores,
        )

    def read(self, spark: SparkSession, schema: TableSchema) -> DataFrame:
        """Read the feed as a streaming DataFrame with the given schema."""
        if not files.exists(spark, self.feed_path):
            raise InputError(
                f"The feed of {schema.name} was not found at {self.feed_path}."
            )
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            spark.readStream.schema(schema.struct)
            .options(**options)
            .parquet(self.feed_path)
        )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_dir: str,
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID. The last batch may be replayed after a restart."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables(batch_df.sparkSession):
                handler(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            process_with_cleanup
        )
        spark = stream_df.sparkSession
        with _settings_lock:
            settings = {
                name: value
                for name, value in _STATE_STORE_SETTINGS.items()
                if spark.conf.get(name, None) is None
            }
            if self.state_stores:
                settings[_SHUFFLE_PARTITIONS_KEY] = str(self.state_stores)
            with _override_settings(spark, settings):
                return self._start(writer, f"{output_dir}/progress")

    def upsert_into(
        self, stream_df: DataFrame, table: KeyedTable, output_dir: str
    ) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation into a table."""
        return self.for_each_batch(
            stream_df, lambda batch_df, _: table.upsert(batch_df), output_dir
        )

    def append_answers(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        output_dir: str,
    ) -> RunningJob:
        """Append the output of ``transform`` for each micro-batch, which it may measure and reread like any table.

        Each batch is written to its own partition, which is overwritten if the batch is replayed.
        """
        spark = stream_df.sparkSession
        path = f"{output_dir}/table"

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_table(transform(batch_df), f"{path}/batch={batch_id}")

        def read_output() -> DataFrame:
            if not files.exists(spark, path):
                return transform(spark.createDataFrame([], stream_df.schema))
            return spark.read.parquet(path).drop("batch")

        return RunningJob(
            (self.for_each_batch(stream_df, write_batch, output_dir),), read_output
        )

    def append_to(self, stream_df: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a Parquet folder with exactly-once semantics."""
        return self._start(
            stream_df.writeStream.format("parquet").option("path", path),
            f"{path}_progress",
        )

    def _start(self, writer: DataStreamWriter, checkpoint_path: str) -> StreamingQuery:
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def _count_feed_files(spark: SparkSession, path: str) -> int:
    return files.count_files(spark, f"{path}/*.parquet")


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings for queries started in this block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class RunningJob:
    """A started job's streaming queries and a function that reads its output table at any time."""

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the output table. If one fails, the others are stopped."""
        try:
            active_queries = self.queries
            while active_queries:
                active_queries = tuple(
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                )
        finally:
            for query in self.queries:
                query.stop()
        return self.read()
