"""Replay stored tables through a streaming job for backfills or testing."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.runtime import scratch_folder
from touchline.sources.files import Folder
from touchline.streaming.runner import read_arrivals
from touchline.warehouse.catalog import Warehouse


def replay(
    job: Callable[..., DataFrame],
    warehouse: Warehouse,
    *tables: DataFrame,
    deliveries: int = 3,
) -> DataFrame:
    """Replay ``tables`` in ``deliveries`` batches, running ``job(warehouse, *streams)`` after each one lands.

    Rows are assigned to batches at random, so polls arrive out of order and duplicates can span batches.
    The job stops between batches and resumes from its checkpoint. Returns the result of its last run.
    """
    with scratch_folder(warehouse.spark, "replay") as temp_dir:
        sources = [
            _StagedBatches(table, deliveries, f"{temp_dir}/{index}")
            for index, table in enumerate(tables)
        ]
        for batch_index in range(deliveries):
            result = job(warehouse, *(source.land(batch_index) for source in sources))
    return result


class _StagedBatches:
    """A table staged once as Parquet files, then moved into a landing folder one batch at a time."""

    def __init__(self, table: DataFrame, deliveries: int, work_dir: str):
        spark = table.sparkSession
        batched_df = table.withColumn("delivery", F.floor(F.rand(seed=0) * deliveries))
        batched_df.write.partitionBy("delivery").parquet(f"{work_dir}/waiting")
        self._waiting = Folder(spark, f"{work_dir}/waiting")
        self._landed = Folder(spark, f"{work_dir}/landed")
        self._landed.create()
        self._read = partial(
            read_arrivals, spark, f"{work_dir}/landed", batched_df.schema
        )

    def land(self, batch_index: int) -> DataFrame:
        """Move one batch into the landing folder and return a streaming DataFrame over that folder."""
        if (partition_dir := f"delivery={batch_index}") in self._waiting.entries():
            self._waiting.move_entry(partition_dir, self._landed)
        return self._read().drop("delivery")
