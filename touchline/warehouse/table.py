"""Read and write a partitioned Parquet table.

Parquet tables do not support MERGE, so updates rewrite the affected partitions using Spark's dynamic
partition overwrite. Spark stages the new files and commits them only after the job succeeds, so a
failed job leaves the table unchanged. Concurrent writes to the same table are not supported.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.literals import sql_string
from touchline.operators.key_set import KeySet
from touchline.operators.merge import (
    INSERTED,
    UPDATED,
    find_changes,
    replace_keys,
    stored,
)
from touchline.operators.skew import total_bytes
from touchline.runtime import checkpoint_measuring, transfer_to_session, clone_session
from touchline.sources.files import Folder
from touchline.warehouse.layout import TableSpec

PARTITION = "part"

# Number of buckets per partition for a new table. Defaults to one bucket per four cores.
BUCKETS_SETTING = "spark.touchline.table.buckets"
_MAX_DEFAULT_BUCKETS = 256
_BUCKETS_MARKER = "_buckets-"

# Shuffle a bulk load only if files would average under SMALL_FILE_ROWS or a task would sort over LARGE_TASK_ROWS.
SMALL_FILE_ROWS = 4_000
LARGE_TASK_ROWS = 3_000_000
_SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "128k",
}


def partition_label(value: Column) -> Column:
    """Return a path-safe partition label for ``value``.

    Partition directories cannot distinguish empty strings from null or represent every value, so the value
    stays in a regular column. Simple values are used as labels directly; others are sanitized and hashed.
    """
    text = value.cast("string")
    sanitized = F.substring(F.regexp_replace(text, "[^0-9a-z]+", "-"), 1, 20)
    label = F.when(text.rlike(r"\A[0-9a-z-]{1,20}\z"), text)
    return F.coalesce(
        label, F.concat(sanitized, F.lit("_"), F.hex(F.xxhash64(text))), F.lit("_none")
    )


def partition_filter(labels: Collection[str]) -> Column:
    """Build a partition pruning predicate on ``part`` that matches ``labels``, ignoring bucket suffixes."""
    return F.substring_index(PARTITION, ".", 1).isin(
        sorted({label.split(".")[0] for label in labels})
    )


def read_for_copying(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run ``read_fn`` with small input splits, because each task in a partitioned write sorts its entire input."""
    return transfer_to_session(read_fn(clone_session(spark, _SMALL_SPLITS)), spark)


@dataclass(frozen=True)
class Changes:
    """The inserts and updates of a planned merge. ``rows`` is checkpointed and includes an ``action`` column."""

    rows: DataFrame
    keys: KeySet
    partitions: frozenset[str]
    inserted: int
    updated: int

    def __bool__(self) -> bool:
        return self.inserted + self.updated > 0


class Table:
    """A catalog table whose schema and partitioning are defined by a :class:`TableSpec`."""

    def __init__(self, spark: SparkSession, name: str, path: str, spec: TableSpec):
        self.spark = spark
        self.name = name
        self.path = path
        self.spec = spec
        self._schema = ", ".join(filter(None, (spec.schema, spec.bookkeeping)))
        self.columns = StructType.fromDDL(self._schema).fieldNames()

    def open(self) -> None:
        """Create the table if it does not exist, and sync the catalog with data written by other runs."""
        folder = Folder(self.spark, self.path)
        if not self.spark.catalog.tableExists(self.name):
            folder.create()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({self._schema}, {PARTITION} string) USING parquet "
                f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({PARTITION}) "
                f"LOCATION {sql_string(self.path)}"
            )
        if partitions_on_disk := _labels(folder.entries()):
            if partitions_on_disk - self.partitions():
                self.spark.catalog.recoverPartitions(self.name)
            self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """Read all rows, selecting the declared columns in schema order."""
        return self._declared(self.scan())

    def read_partition(self, value: object) -> DataFrame:
        """Read the partition for ``value``, such as one season. Other partitions are pruned."""
        return self._declared(
            self.scan().filter(
                F.substring_index(PARTITION, ".", 1) == self._label_of(F.lit(value))
            )
        )

    def read_since(self, start_date: str) -> DataFrame:
        """Read the period containing the ISO ``start_date`` and all later periods. Other partitions are pruned."""
        return self._declared(
            self.scan().filter(F.col(PARTITION) >= self._label_of(F.lit(start_date)))
        )

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the metadata columns and partition label."""
        df = self.spark.table(self.name)
        return (
            df
            if partitions is None
            else df.filter(F.col(PARTITION).isin(sorted(partitions)))
        )

    def partitions(self) -> set[str]:
        """Return the partition labels registered in the catalog."""
        return _labels(
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the labels of the partitions that ``df`` would be written to."""
        partition_values_df = df.select(
            *filter(None, (self.spec.split_by, self.spec.bucket_by))
        ).distinct()
        return set(partition_values_df.agg(F.collect_set(self._label)).first()[0])

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self._arranged(df).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def append_bulk(self, df: DataFrame) -> None:
        """Append ``df``, skipping the shuffle if file and task sizes allow. ``df`` should be cheap to read twice."""
        layout_cols = filter(None, (self.spec.split_by, self.spec.bucket_by))
        counts_df = (
            df.withColumn("_task", F.spark_partition_id())
            .groupBy("_task", *layout_cols)
            .count()
        )
        tasks = counts_df.groupBy("_task").agg(
            F.sum("count").alias("size"), F.collect_set(self._label).alias("files")
        )
        avg_file_rows, max_task_rows = tasks.agg(
            F.sum("size") / F.sum(F.array_size("files")), F.max("size")
        ).first()
        skip_shuffle = (
            max_task_rows
            and avg_file_rows >= SMALL_FILE_ROWS
            and max_task_rows <= LARGE_TASK_ROWS
        )
        output_df = self._labelled(df) if skip_shuffle else self._arranged(df)
        output_df.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def append_unseen(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows of ``df`` whose keys are not already in the table."""
        self.append(df.join(self.scan(), list(keys), "left_anti"))

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace_partitions(self.partitions(), df)

    def replace_partitions(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, along with any other partitions that ``df`` has rows for."""
        self._overwrite(partitions, self._arranged(df))

    def rewrite(self, partitions: Collection[str]) -> None:
        """Compact ``partitions`` into as few files as their size allows."""
        if partitions:
            self.replace_partitions(partitions, self.scan(partitions))

    def replace_groups(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the existing rows that match ``keys_df`` on all its columns, and insert ``df``."""
        df, metrics = checkpoint_measuring(df, partitions=F.collect_set(self._label))
        affected_df = (
            keys_df
            if self._locates(keys_df.columns)
            else self.scan().join(keys_df, keys_df.columns)
        )
        partitions = {
            *metrics["partitions"],
            *affected_df.agg(F.collect_set(self._label)).first()[0],
        }
        if partitions:
            self.replace_partitions(
                partitions,
                replace_keys(self.scan(partitions), keys_df, self._labelled(df)),
            )

    def compare(
        self, batch_df: DataFrame, keys: Sequence[str], replace_when: Column
    ) -> DataFrame:
        """Return the inserts and updates in ``batch_df``, with ``action`` and the ``stored`` columns.

        ``batch_df`` must have one row per key. It needs only ``keys`` and the columns ``replace_when`` references.
        """
        partition_aggs = (
            {"partitions": F.collect_set(self._label)} if self._locates(keys) else {}
        )
        batch_df, metrics = checkpoint_measuring(
            batch_df,
            size=F.count("*"),
            key_bytes=total_bytes(keys),
            lowest=F.min(keys[0]),
            highest=F.max(keys[0]),
            **partition_aggs,
        )
        # Prune partitions when the key determines the partition. The key range also enables Parquet data skipping.
        candidates_df = self.scan(metrics.get("partitions"))
        candidates_df = candidates_df.filter(
            F.col(keys[0]).between(metrics["lowest"], metrics["highest"])
        )
        batch_keys = self._key_set(
            batch_df, keys, metrics["size"], metrics["key_bytes"]
        )
        candidates_df = (
            batch_keys.candidates(candidates_df)
            if self.partitions()
            else candidates_df.limit(0)
        )
        return find_changes(candidates_df, batch_df, keys, replace_when)

    def plan_merge(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        replace_when: Column,
        remember: Sequence[str] = (),
    ) -> Changes:
        """Compute the inserts and updates for ``batch_df`` (one row per key) without writing them.

        ``replace_when`` compares a batch row with the ``stored`` columns for its key. The stored columns
        listed in ``remember`` are retained in the result.
        """
        diff_df = self.compare(batch_df, keys, replace_when)
        changes_df, metrics = checkpoint_measuring(
            diff_df.select(
                *batch_df.columns, "action", *map(stored, [PARTITION, *remember])
            ),
            inserted=F.count_if(F.col("action") == INSERTED),
            updated=F.count_if(F.col("action") == UPDATED),
            entered=F.collect_set(self._label),
            left=F.collect_set(stored(PARTITION)),
            key_bytes=total_bytes(keys),
        )
        changed_keys = self._key_set(
            changes_df,
            keys,
            metrics["inserted"] + metrics["updated"],
            metrics["key_bytes"],
        )
        partitions = frozenset([*metrics["entered"], *metrics["left"]])
        return Changes(
            changes_df,
            changed_keys,
            partitions,
            metrics["inserted"],
            metrics["updated"],
        )

    def preview(self, changes: Changes, touched_only: bool = False) -> DataFrame:
        """Return the table, or only the affected partitions, with ``changes`` applied. Nothing is written."""
        unchanged_df, merged_df = self._after(
            changes, self.scan(changes.partitions if touched_only else None)
        )
        return unchanged_df.unionByName(merged_df)

    def apply(self, changes: Changes) -> None:
        """Write ``changes``, if any. Insert-only changes are appended without rewriting existing files."""
        if changes.updated:
            # Existing rows are read partition by partition, so unchanged rows are written back without a shuffle.
            df = read_for_copying(self.spark, lambda session: session.table(self.name))
            unchanged_df, merged_df = self._after(
                changes, df.filter(F.col(PARTITION).isin(sorted(changes.partitions)))
            )
            self._overwrite(
                changes.partitions, unchanged_df.unionByName(self._arranged(merged_df))
            )
        elif changes.inserted:
            self.append(changes.rows)

    def merge(
        self, batch_df: DataFrame, keys: Sequence[str], replace_when: Column
    ) -> Changes:
        """Upsert ``batch_df``: insert new keys, and replace all existing rows for a key if ``replace_when`` is true."""
        changes = self.plan_merge(batch_df, keys, replace_when)
        self.apply(changes)
        return changes

    @cached_property
    def _buckets(self) -> int:
        """The bucket count, fixed by a marker file before the first write. Legacy unbucketed tables use one bucket."""
        if not self.spec.bucket_by:
            return 1
        folder = Folder(self.spark, self.path)
        if markers := folder.names_like(f"{_BUCKETS_MARKER}*"):
            return int(markers[0].removeprefix(_BUCKETS_MARKER))
        default_count = min(
            _MAX_DEFAULT_BUCKETS,
            max(2, self.spark.sparkContext.defaultParallelism // 4),
        )
        bucket_count = (
            1
            if _labels(folder.entries())
            else int(self.spark.conf.get(BUCKETS_SETTING, str(default_count)))
        )
        folder.create_marker(f"{_BUCKETS_MARKER}{bucket_count}")
        return bucket_count

    @cached_property
    def _label(self) -> Column:
        label = (
            self._label_of(F.col(self.spec.split_by))
            if self.spec.split_by
            else F.lit("all")
        )
        if self._buckets == 1:
            return label
        return F.concat_ws(
            ".", label, F.pmod(F.xxhash64(self.spec.bucket_by), F.lit(self._buckets))
        )

    def _locates(self, columns: Collection[str]) -> bool:
        return self.spec.split_by in columns and self.spec.bucket_by in (None, *columns)

    def _label_of(self, value: Column) -> Column:
        return partition_label(
            F.trunc(F.to_date(value), self.spec.period) if self.spec.period else value
        )

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(*StructType.fromDDL(self.spec.schema).fieldNames())

    def _key_set(
        self, df: DataFrame, keys: Sequence[str], key_count: int, key_bytes: int
    ) -> KeySet:
        schema = StructType.fromDDL(self._schema)
        return KeySet(
            df.select(*(F.col(key).cast(schema[key].dataType) for key in keys)),
            key_count,
            key_bytes,
        )

    def _after(
        self, changes: Changes, existing_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the existing rows ruled out by the key filter, and its false positives unioned with ``changes``."""
        merged_df = changes.keys.false_candidates(existing_df).unionByName(
            self._labelled(changes.rows)
        )
        return changes.keys.others(existing_df), merged_df

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns, self._label.alias(PARTITION))

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Label and rebalance ``df`` so a small partition becomes one file and a large one is split across tasks."""
        return self._labelled(df).hint("rebalance", PARTITION)

    def _overwrite(self, partitions: Collection[str], labelled_df: DataFrame) -> None:
        """Overwrite the partitions present in ``labelled_df``, and drop any of ``partitions`` that receive no rows."""
        folders = {
            label: Folder(self.spark, f"{self.path}/{PARTITION}={label}")
            for label in partitions
        }
        old_files = {label: folder.any_file() for label, folder in folders.items()}
        labelled_df.write.insertInto(self.name, overwrite=True)
        for label, old_file in old_files.items():
            # A partition received no rows if it still contains an old file or is still empty.
            unchanged = (
                Folder(self.spark, old_file).exists()
                if old_file
                else not folders[label].any_file()
            )
            if unchanged:
                self._empty(label)
        self.spark.catalog.refreshTable(self.name)

    def _empty(self, label: str) -> None:
        partition_clause = f"PARTITION ({PARTITION} = {sql_string(label)})"
        empty_query = f"SELECT {', '.join('NULL' for _ in self.columns)} WHERE false"
        self.spark.sql(f"INSERT OVERWRITE {self.name} {partition_clause} {empty_query}")
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_clause}")


def _labels(names: Iterable[str]) -> set[str]:
    return {
        name.removeprefix(f"{PARTITION}=")
        for name in names
        if name.startswith(f"{PARTITION}=")
    }
