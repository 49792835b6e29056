"""Skew handling and broadcast sizing for joins and groups whose size is not known in advance."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.keyed import duplicate_keys, count_by_key
from touchline.runtime import checkpoint_measuring, shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Below this row count, splitting a group costs more than processing it in a single task.
SMALL_GROUP_ROWS = 5_000

# Approximate number of rows a task can sort or aggregate in a few hundred megabytes of memory.
ROWS_PER_TASK = 1_000_000

_FIELD_OVERHEAD_BYTES = 24


def total_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for an upper bound on the broadcast size of ``columns``, in bytes."""
    concatenated = F.concat_ws(
        "", *(F.col(column).cast("string") for column in columns)
    )
    return F.coalesce(
        F.sum(F.octet_length(concatenated) + _FIELD_OVERHEAD_BYTES * len(columns)),
        F.lit(0),
    )


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast limit."""
    return size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``rows`` fit within the broadcast limit, and a sort-merge join otherwise."""
    return F.broadcast(rows) if fits_broadcast(size_bytes) else rows.hint("merge")


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Checkpoint and measure ``rows`` for reuse across joins, with a broadcast hint if they are small enough."""
    rows, metrics = checkpoint_measuring(rows, size=total_bytes(rows.columns))
    # Re-aliasing assigns new expression ids, without which a join back to the source view can fail.
    return broadcast_if_small(rows.toDF(*rows.columns), metrics["size"])


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, allowing Spark to split skewed keys.

    Adaptive query execution does not split a skewed join that shares its partitioning with an upstream or
    downstream aggregation, even one on finer-grained keys. Adding a hash of the keys as an extra join key gives
    the join its own partitioning, and costs nothing if ``table`` is small enough to broadcast.
    """
    key_schema = rows.select(*keys).schema.toNullable()
    key_hash = F.hash(
        *(F.col(field.name).try_cast(field.dataType) for field in key_schema)
    ).alias("_route")
    return (
        rows.select("*", key_hash)
        .join(table.select("*", key_hash), [*keys, "_route"], how)
        .drop("_route")
    )


def deduplicate_wide_rows(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``rows`` by a non-null ``key``. Intended for rows that are expensive to shuffle.

    A scan of the key column finds the duplicate keys. If those fit within the broadcast limit, only their
    rows are shuffled.
    """
    dup_keys, metrics = checkpoint_measuring(
        duplicate_keys(rows, [key]).select(key), size=total_bytes([key])
    )
    if not metrics["size"]:
        return rows
    if metrics["size"] > BROADCAST_LIMIT_BYTES:
        return rows.dropDuplicates([key])
    unique, duplicates = (
        rows.join(F.broadcast(dup_keys.toDF(key)), key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(duplicates.dropDuplicates([key])).select(*rows.columns)


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one shuffle partition, or None if there are none.

    Each has more rows than the average partition, so there are fewer skewed keys than shuffle partitions
    and the result is safe to broadcast.
    """
    key_counts = count_by_key(rows, keys)
    max_count, total_count = key_counts.agg(
        F.max("row_count"), F.sum("row_count")
    ).first()
    threshold = max(
        SMALL_GROUP_ROWS, (total_count or 0) // shuffle_partitions(rows.sparkSession)
    )
    if (max_count or 0) <= threshold:
        return None
    return key_counts.filter(F.col("row_count") > threshold).select(*keys)


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
    fan_out: int = 1,
) -> DataFrame:
    """Apply ``small`` to the rows of all small groups and ``large`` to the rest. Keys must not be null.

    Small groups are repartitioned once, so later aggregations and windows that include ``keys`` need no shuffle.
    The task count scales with the row count times ``fan_out`` (output rows per input row) to keep task size
    bounded. Large groups are not repartitioned and stay distributed across many tasks.
    """
    is_large = F.col("row_count") > SMALL_GROUP_ROWS
    key_counts, metrics = checkpoint_measuring(
        count_by_key(rows, keys),
        large_groups=F.count_if(is_large),
        rows=F.sum(F.when(~is_large, F.col("row_count"))),
    )
    num_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        (metrics["rows"] or 0) * fan_out // ROWS_PER_TASK,
    )
    if not metrics["large_groups"]:
        return small(rows.repartition(num_tasks, *keys))
    large_keys = prepare_join_side(key_counts.filter(is_large).select(*keys))
    small_groups = rows.join(large_keys, list(keys), "left_anti").repartition(
        num_tasks, *keys
    )
    return small(small_groups).unionByName(
        large(rows.join(large_keys, list(keys), "left_semi"))
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small scan to use every core before expensive per-row work. Large scans are not shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )
