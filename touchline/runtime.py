"""Spark session setup, shared working directory, checkpointing and concurrent job execution."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import RLock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from touchline.sources.files import Folder

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_settings_lock = RLock()
_shipping_lock = RLock()
_shipped_to: set[str] = set()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. Master, memory and partition counts are left to the deployment."""
    builder = SparkSession.builder.appName("touchline")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session and restore the previous values on exit."""
    with _settings_lock:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the config of ``spark``, overridden by ``settings``. Jobs in ``spark`` are unaffected."""
    session = spark.newSession()
    for key, value in (
        dict(spark.conf.getAll.items() - session.conf.getAll.items()) | dict(settings)
    ).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="touchline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_run_path(spark: SparkSession, job: str) -> str:
    """Return a unique path in the shared directory for one run of ``job``."""
    return f"{shared_folder(spark)}/touchline/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    parent, name = unique_run_path(spark, job).rsplit("/", 1)
    folder = Folder(spark, parent)
    try:
        yield folder.create_subfolder(name)
    finally:
        folder.remove_own_entries()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    package_dir = Path(__file__).parent
    with _shipping_lock:
        # If the package is not a directory, it was loaded from an archive that Spark has already distributed.
        if spark.sparkContext.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, unique_run_path(spark, "library"))
        spark.sparkContext.addPyFile(
            folder.write_file("touchline-modules.zip", buffer.getvalue())
        )
        _shipped_to.add(spark.sparkContext.applicationId)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_measuring(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate small ``aggregates`` over them in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(rows.observe(observation, *metrics)), observation.get


def materialize_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet to the new directory ``path`` and read them back.

    Unlike a checkpoint, files support pruning and have accurate size statistics. A checkpoint inherits its
    plan's size estimate; in iterative self-joins, these estimates compound until planning takes minutes.
    """
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def transfer_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``rows`` to another session in the same application, whose config applies downstream."""
    view_name = f"touchline_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(f"global_temp.{view_name}")
    finally:
        session.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Every job runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
