"""Compact the small files that daily appends and streaming micro-batches create in the raw tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.keyed import union_all
from touchline.plans.lock import run_lock
from touchline.runtime import checkpoint, checkpoint_measuring, run_concurrently
from touchline.warehouse.catalog import Warehouse
from touchline.warehouse.layout import RAW_TABLES
from touchline.warehouse.table import PARTITION, Table

SMALL_FILE_BYTES = 4 << 20


def compact_raw_tables(
    warehouse: Warehouse, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Rewrite only the partitions that have more than one file smaller than ``small_file_bytes``.

    The data is unchanged. Returns every partition with its ``row_count``, ``files_before`` and ``files_after``.
    """
    tables = [warehouse.existing_table(spec) for spec in RAW_TABLES.values()]
    with run_lock(warehouse):
        jobs = [partial(_compact, table, small_file_bytes) for table in tables]
        return union_all(run_concurrently(warehouse.spark, jobs))


def _compact(table: Table, small_file_bytes: int) -> DataFrame:
    needs_compaction = (F.count_if(F.col("file_size") < small_file_bytes) > 1).alias(
        "compacted"
    )
    before_df, metrics = checkpoint_measuring(
        _files(table)
        .groupBy(PARTITION)
        .agg(needs_compaction, F.count("*").alias("files_before")),
        partitions=F.collect_set(F.when(F.col("compacted"), F.col(PARTITION))),
    )
    table.rewrite(metrics["partitions"])
    after_df = (
        _files(table)
        .groupBy(PARTITION)
        .agg(F.count("*").alias("files_after"), F.sum("count").alias("row_count"))
    )
    report_df = before_df.join(after_df, PARTITION).withColumnRenamed(
        PARTITION, "partition"
    )
    return checkpoint(report_df.select(F.lit(table.spec.name).alias("relation"), "*"))


def _files(table: Table) -> DataFrame:
    """Return each file's size and row ``count`` without reading any data columns."""
    files_df = table.scan().select(
        PARTITION, "_metadata.file_name", "_metadata.file_size"
    )
    return files_df.groupBy(*files_df.columns).count()
