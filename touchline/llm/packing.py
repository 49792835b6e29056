"""Bin packing of document pieces into fixed-size sequences, with lower bounds on the optimal sequence count.

Pieces are hashed into partitions of bounded size, and each partition is packed by best-fit decreasing. Lower
bounds from dual feasible functions (Fekete and Schepers, 2001) certify a partition as optimal when its
sequence count meets them. A partition with an optimality gap releases all its underfilled sequences; an
optimal one releases only its emptiest. Released sequences are repartitioned and repacked, and the new packing
is accepted only where it uses fewer sequences. Repacking shuffles only lengths, never tokens.

Pieces of equal length are placed in row order, and duplicate rows are packed like any others.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import SMALL_BATCH_CONF
from touchline.llm.columns import unique_column_name
from touchline.runtime import (
    unique_run_path,
    ship_library,
    materialize_parquet,
    temporary_settings,
)

PIECES_PER_PARTITION = 16_384
MAX_EXCHANGES = 3

_DUAL_FEASIBLE_FUNCTIONS = 20
_PLACEMENT_SCHEMA = "item long, length long, sequence_id long, offset long, open boolean, partition long, bound long"


@dataclass(frozen=True)
class Packing:
    """Packed ``pieces`` with their ``sequence_id`` and ``offset``, and the per-partition ``certificates``.

    Each certificate has the ``exchange`` round (0 for the initial packing), the ``partition``, its number of
    ``sequences``, and a lower ``bound`` on that number for any packing of its pieces.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Assemble each sequence's ``ids``, ``doc_ids`` and ``lengths`` from ``tokenize_into_chunks`` pieces."""
        parts = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        ).alias("parts")
        token_ids = F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids")
        grouped = self.pieces.groupBy("sequence_id").agg(parts)
        metadata_cols = F.col("parts.doc_id").alias("doc_ids"), F.col(
            "parts.length"
        ).alias("lengths")
        return grouped.select("sequence_id", token_ids, *metadata_cols)


def pack(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = PIECES_PER_PARTITION,
    max_exchanges: int = MAX_EXCHANGES,
) -> Packing:
    """Pack ``pieces`` into sequences, preserving their columns. Each ``length`` must be from 1 to ``capacity``."""
    ship_library(pieces.sparkSession)
    run_dir = unique_run_path(pieces.sparkSession, "packing")
    item_col = unique_column_name(pieces, "item")
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        item_col, F.monotonically_increasing_id()
    )
    with temporary_settings(pieces.sparkSession, SMALL_BATCH_CONF):
        indexed = materialize_parquet(indexed, f"{run_dir}/pieces")
    pending = indexed.selectExpr(
        f"{item_col} AS item",
        "CAST(length AS long) AS length",
        f"{item_col} AS sequence_id",
    )
    num_pending_pieces = num_pending_sequences = indexed.count()

    def repack(partition: pa.Table) -> pa.Table:
        return _repack(partition, capacity)

    rounds = []
    for exchange in range(max_exchanges + 1):
        num_partitions = max(1, -(-num_pending_pieces // partition_size))
        partitioned = pending.withColumn(
            "partition",
            F.pmod(F.xxhash64("sequence_id", F.lit(exchange)), F.lit(num_partitions)),
        )
        repacked = partitioned.groupBy("partition").applyInArrow(
            repack, _PLACEMENT_SCHEMA
        )
        rounds.append(materialize_parquet(repacked, f"{run_dir}/{exchange}"))
        stats = (
            rounds[-1]
            .selectExpr(
                "count_if(offset = 0) AS sequences",
                "count_if(open AND offset = 0) AS open_sequences",
                "count_if(open) AS open_pieces",
                "coalesce(sum(length) FILTER (WHERE open), 0) AS open_tokens",
            )
            .first()
        )
        can_improve = stats.open_tokens <= (stats.open_sequences - 1) * capacity
        if (
            num_partitions == 1
            or stats.sequences == num_pending_sequences
            or not can_improve
        ):
            break
        pending = rounds[-1].filter("open").select("item", "length", "sequence_id")
        num_pending_pieces = stats.open_pieces
        num_pending_sequences = stats.open_sequences

    finalized = reduce(
        DataFrame.unionByName, (df.filter("NOT open") for df in rounds[:-1]), rounds[-1]
    )
    placements = finalized.select(
        F.col("item").alias(item_col), "sequence_id", "offset"
    )
    history = reduce(
        DataFrame.unionByName,
        (df.withColumn("exchange", F.lit(i)) for i, df in enumerate(rounds)),
    )
    certificates = history.groupBy("exchange", "partition", "bound").agg(
        F.expr("count_if(offset = 0) AS sequences")
    )
    return Packing(indexed.join(placements, item_col).drop(item_col), certificates)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a bin id for each of ``lengths``, assigning items longest first to the bin with the tightest fit."""
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    residual_capacities: list[int] = []
    bins_by_residual = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(residual_capacities, length)
        if best_fit_idx == len(residual_capacities):
            residual = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            residual = residual_capacities[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residual_capacities[best_fit_idx]
        if not bins_by_residual[residual - length]:
            insort(residual_capacities, residual - length)
        bins_by_residual[residual - length].append(bin_id)
        bins[item] = bin_id
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function maps lengths that fit in one bin to lengths that still do, so the mapped total also
    bounds the bin count. One family drops lengths below a threshold and rounds those above ``capacity`` minus
    the threshold up to a full bin; another rounds lengths with a step function. All their compositions are tried.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.append(0, sizes[2 * sizes <= capacity])
    start = np.searchsorted(sizes, thresholds)
    end = np.searchsorted(sizes, capacity - thresholds, side="right")
    cum_counts = np.append(0, np.cumsum(counts))
    mappings = [(sizes, capacity)]
    for steps in range(1, _DUAL_FEASIBLE_FUNCTIONS + 1):
        level, remainder = np.divmod(sizes * (steps + 1), capacity)
        mappings.append(
            (
                np.where(remainder == 0, sizes * steps, level * capacity),
                steps * capacity,
            )
        )

    def compute_bound(mapped_sizes: np.ndarray, mapped_capacity: int) -> int:
        cum_sizes = np.append(0, np.cumsum(mapped_sizes * counts))
        return int(
            np.max(
                len(lengths)
                - cum_counts[end]
                - (cum_sizes[start] - cum_sizes[end]) // mapped_capacity
            )
        )

    return max(compute_bound(*mapping) for mapping in mappings)


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition if that reduces its sequence count. Each sequence takes the id of its first item."""
    partition = partition.sort_by("item")
    items = partition["item"].to_numpy()
    lengths = partition["length"].to_numpy()
    if not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    current_bins = np.unique(partition["sequence_id"].to_numpy(), return_inverse=True)[
        1
    ]
    bins = min(current_bins, best_fit_decreasing(lengths, capacity), key=np.max)
    bound = lower_bound(lengths, capacity)

    order = np.argsort(bins, kind="stable")
    items = items[order]
    lengths = lengths[order]
    bins = bins[order]
    bin_starts = np.searchsorted(bins, bins)
    offsets = np.cumsum(lengths) - lengths
    bin_loads = np.bincount(bins, lengths)
    is_open = (bin_loads < capacity) & (
        (len(bin_loads) > bound) | (np.arange(len(bin_loads)) == bin_loads.argmin())
    )
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": items[bin_starts],
            "offset": offsets - offsets[bin_starts],
            "open": is_open[bins],
            "partition": partition["partition"],
            "bound": np.full(len(items), bound),
        }
    )
