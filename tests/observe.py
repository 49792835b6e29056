"""Helpers for capturing the physical plans and shuffle metrics of work that a job executes eagerly."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import get_physical_plan


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Record the physical plan of every checkpoint and write executed inside the block."""
    plans: list[str] = []

    def with_plan_recording(method, get_df):
        def wrapper(instance, *args, **kwargs):
            plans.append(get_physical_plan(get_df(instance)))
            return method(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "checkpoint",
            with_plan_recording(DataFrame.checkpoint, lambda df: df),
        )
        for name in ("insertInto", "parquet", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                name,
                with_plan_recording(
                    getattr(DataFrameWriter, name), lambda writer: writer._df
                ),
            )
        yield plans


def measure_shuffle_write(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[int, int]:
    """Run ``job`` and return its total shuffle write records and bytes."""
    sc = spark.sparkContext
    scheduler = sc._jsc.sc().dagScheduler()
    status_store = sc._jsc.sc().statusStore()
    first_job_id = scheduler.numTotalJobs()
    job()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in range(first_job_id, scheduler.numTotalJobs())
    ]
    stages = []
    for stage_id in {stage for info in jobs for stage in info.stageIds}:
        # In a long session, the status store evicts skipped stages first. They wrote no shuffle data.
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    assert stages, "the job ran nothing"
    return sum(stage.shuffleWriteRecords() for stage in stages), sum(
        stage.shuffleWriteBytes() for stage in stages
    )
