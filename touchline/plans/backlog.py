"""Process a multi-day backlog of landed responses, resuming after an interruption.

A task loads the responses for one feed and date, and is logged after its table is written. If a run fails
between the two steps, the next run repeats the task, which is safe because loads are idempotent. A logged
task is rerun only if more responses have landed for it. Fetch order determines what is stored, so a
late-arriving response produces the same tables as one that arrived on time.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import groupby
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.ingest.loader import EARLIEST_WINS, LATEST_WINS, LoadBatch, Loader
from touchline.operators.keyed import last_per_key
from touchline.plans.lock import run_lock
from touchline.runtime import (
    transfer_to_session,
    scratch_folder,
    clone_session,
    run_concurrently,
)
from touchline.sources.feeds import FEEDS_BY_ENTITY
from touchline.warehouse.catalog import Warehouse
from touchline.warehouse.layout import TableSpec

log = logging.getLogger(__name__)

RUN_LOG = TableSpec(
    "run_log",
    "run_date date, entity string, responses bigint, rejected bigint, table_rows bigint",
)
_TASK_KEY = ("run_date", "entity")

# A megabyte of compressed bodies takes about a second to decode, and Spark cannot split a row group across cores.
_ROW_GROUP_BYTES = 256 * 1024
_DECODING_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "2m",
    "spark.sql.files.openCostInBytes": _ROW_GROUP_BYTES,
}

# After a series of short error bodies, Parquet would otherwise not recheck the row group size for thousands of rows.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": _ROW_GROUP_BYTES,
    "parquet.page.size.row.check.max": 100,
}


@dataclass(frozen=True)
class Task:
    """A load of the responses for one feed and date."""

    run_date: date
    entity: str


class Backlog:
    """The tasks in ``responses`` that the warehouse's run log does not yet record as fully processed."""

    def __init__(
        self,
        warehouse: Warehouse,
        responses: DataFrame,
        retries: int = 3,
        retry_delay: timedelta = timedelta(minutes=5),
    ):
        self.warehouse = warehouse
        self.retries = retries
        self.retry_delay = retry_delay
        supported_df = responses.filter(F.col("entity").isin(*FEEDS_BY_ENTITY))
        self.responses = supported_df.withColumn("run_date", F.to_date("fetched_at"))
        self.run_log = warehouse.table(RUN_LOG)
        self._one_log_writer = Lock()

    def finished(self) -> DataFrame:
        """Return the latest run log entry for each task."""
        return last_per_key(self.run_log.read(), _TASK_KEY, ["responses"])

    def pending(self) -> list[Task]:
        """Return the pending tasks, oldest first, with at most one per date and feed."""
        landed_counts = (
            self.responses.groupBy(*_TASK_KEY)
            .agg(F.count_distinct("payload_id"))
            .collect()
        )
        logged_counts = {
            entry[:2]: entry.responses for entry in self.finished().collect()
        }
        return [
            Task(*row[:2])
            for row in sorted(landed_counts)
            if row[2] > logged_counts.get(row[:2], 0)
        ]

    def run(self, after_write: Callable[[Task], None] = lambda task: None) -> DataFrame:
        """Run the pending tasks in date order, loading each date's feeds concurrently, and return the full run log.

        ``after_write`` is called after a task writes its table and before it is logged.
        """
        spark = self.warehouse.spark
        with run_lock(self.warehouse), scratch_folder(spark, "backlog") as scratch_dir:
            if pending_tasks := self.pending():
                pending_df = self.responses.filter(
                    F.col("run_date").isin(*{task.run_date for task in pending_tasks})
                )
                pending_df = _partition_by_task(pending_df, f"{scratch_dir}/responses")
                for _, tasks in groupby(pending_tasks, key=lambda task: task.run_date):
                    run_concurrently(
                        spark,
                        [
                            partial(self._run_task, task, pending_df, after_write)
                            for task in tasks
                        ],
                    )
        return self.finished()

    def _run_task(
        self, task: Task, pending_df: DataFrame, after_write: Callable[[Task], None]
    ) -> None:
        feed = FEEDS_BY_ENTITY[task.entity]
        loader = Loader(
            self.warehouse, feed, LATEST_WINS if feed.snapshot else EARLIEST_WINS
        )
        responses = pending_df.filter(F.col("run_date") == task.run_date)
        batch = self._with_retries(task, lambda: loader.load_responses(responses))
        after_write(task)
        log_entry_df = loader.table.read().agg(
            F.lit(task.run_date).alias("run_date"),
            F.lit(task.entity).alias("entity"),
            F.lit(batch.payloads).alias("responses"),
            F.lit(batch.rejected).alias("rejected"),
            F.count("*").alias("table_rows"),
        )
        with self._one_log_writer:
            self.run_log.append(log_entry_df)

    def _with_retries(self, task: Task, load_fn: Callable[[], LoadBatch]) -> LoadBatch:
        for _ in range(self.retries):
            try:
                return load_fn()
            except Exception:
                log.exception("%s failed; trying again in %s", task, self.retry_delay)
                time.sleep(self.retry_delay.total_seconds())
        return load_fn()


def _partition_by_task(responses: DataFrame, path: str) -> DataFrame:
    """Write ``responses`` partitioned by task for pruning, and read them back in small splits to use all cores."""
    spark = responses.sparkSession
    responses.write.options(**_SMALL_ROW_GROUPS).partitionBy(*_TASK_KEY).parquet(path)
    return transfer_to_session(
        clone_session(spark, _DECODING_SPLITS)
        .read.schema(responses.schema)
        .parquet(path),
        spark,
    )
