"""Read landing folders as streams and run streaming queries with the ``availableNow`` trigger.

A run ends once it has processed all files available at its start. The next run resumes from the
checkpoint, which is stored in the warehouse alongside the query's tables.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from touchline.runtime import checkpoint, transfer_to_session, temporary_settings
from touchline.sources.feeds import RESPONSE_SCHEMA
from touchline.sources.files import Folder
from touchline.sources.landing import JSON_LINES_OPTIONS, require_poll_metadata
from touchline.warehouse.catalog import Warehouse

_STREAMING = "org.apache.spark.sql.execution.streaming"

# State is unbounded without a watermark, so store it in RocksDB rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local filesystem, the default checkpoint file manager spawns several processes per rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def read_arrivals(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in ``folder`` and its partition folders as a stream."""
    return _file_stream(spark, schema, files_per_batch).parquet(folder)


def read_response_stream(
    spark: SparkSession, landing_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream JSON Lines responses stored in the layout written by ``land_responses``."""
    reader = _file_stream(spark, RESPONSE_SCHEMA, files_per_batch).options(
        **JSON_LINES_OPTIONS
    )
    return require_poll_metadata(reader.json(landing_path))


def _file_stream(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate by ``payload_id``, regardless of how late duplicates arrive.

    Streaming ``dropDuplicates`` has no map-side step and would shuffle all copies of a payload to one
    task, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["payload_id"], return_index=True)[1])

    return payloads.mapInArrow(deduplicate_batches, payloads.schema).dropDuplicates(
        ["payload_id"]
    )


@dataclass(frozen=True)
class CatchUpRun:
    """A run of the streaming query ``name`` that processes all available input and then stops.

    ``state_partitions`` defaults to the session's shuffle partitions. The first run fixes it for the
    lifetime of the checkpoint, and every partition commits files in every micro-batch.
    """

    warehouse: Warehouse
    name: str
    state_partitions: int | None = None

    def each_batch(
        self, stream_df: DataFrame, write: Callable[[DataFrame, int], object]
    ) -> None:
        """Pass each micro-batch of ``stream_df`` and its batch ID to ``write``, which must be idempotent."""
        spark = self.warehouse.spark
        self._run(
            stream_df.writeStream.foreachBatch(
                lambda df, batch_id: write(transfer_to_session(df, spark), batch_id)
            )
        )

    def each_update(
        self, aggregates: DataFrame, write: Callable[[DataFrame], object]
    ) -> None:
        """Pass the ``aggregates`` updated by each micro-batch to ``write``, which must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A stateful query's session disables adaptive query execution and recomputes state updates on
            # every action, so materialize the batch once and transfer it to the warehouse's session.
            write(transfer_to_session(checkpoint(batch_df), self.warehouse.spark))

        self._run(
            aggregates.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def into_files(self, stream_df: DataFrame) -> DataFrame:
        """Append new rows exactly once to a Parquet sink in the warehouse, and return its full contents."""
        output_path = self.warehouse.path(self.name)
        self._run(stream_df.writeStream.format("parquet").option("path", output_path))
        return self.warehouse.spark.read.schema(stream_df.schema).parquet(output_path)

    def _run(self, writer: DataStreamWriter) -> None:
        spark = self.warehouse.spark
        checkpoint_path = self.warehouse.path(f"_checkpoints/{self.name}")
        defaults = _STATE_DEFAULTS | (
            _LOCAL_DISK_DEFAULTS if Folder(spark, checkpoint_path).is_local() else {}
        )
        settings = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query copies the session configuration at startup.
        with temporary_settings(spark, settings):
            query = (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()
