"""Exact score-at-a-time top-k search by integer inner product over an impact-ordered index (Anh and Moffat, 2006).

Rows are partitioned into shards of bounded size. Within a shard, each dimension's postings are grouped into
segments of equal quantised impact. A search accumulates segments in descending impact order. By the
Cauchy-Schwarz inequality, a row's remaining score is at most the query norm times the norm of the row's
residual. A query terminates early once this bound puts all but a few rows below its k-th best score, and
the remaining candidates are rescored exactly.

Rows with a null id, vector or component are ignored. Shorter vectors, including empty ones, are zero-padded.
Ties are broken by ``vec_id``. Duplicate rows are separate candidates; queries are deduplicated by id,
keeping the greatest vector. A score that overflows 64 bits raises an error.
"""

from dataclasses import dataclass, fields
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.batches import sizes_to_offsets, to_list_array, concat_ranges
from touchline.runtime import unique_run_path, ship_library, materialize_parquet

SHARD_COMPONENTS = 1 << 18

# Per-task limits: the maximum number of shards and the approximate number of components in a query block.
SHARDS_PER_TASK = 16
BLOCK_COMPONENTS = 1 << 20

_IMPACT_LEVELS = 32
_QUERY_BATCH_SIZE = 64
_RESCORE_FRACTION = 1 / 32

# Check for early termination only when the unread part of the shard has shrunk by this factor.
_EARLY_STOP_CHECK_INTERVAL = 3


def quantise(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component. Non-finite components become null."""

    def quantise_component(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale))

    return F.transform(embedding, quantise_component)


@dataclass(frozen=True)
class ImpactIndex:
    """An impact-ordered index of ``shard_count`` shards, each stored as one row of ``shards``."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        folder: str | None = None,
        shard_components: int = SHARD_COMPONENTS,
    ) -> Self:
        """Index rows of ``vec_id`` and integer ``vector`` in a new ``folder``, by default under the shared folder."""
        spark = vectors.sparkSession
        vectors = _filter_valid_vectors(vectors)
        ship_library(spark)
        shard_count = _parts(vectors, shard_components)
        sharded_vectors = vectors.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(shard_count))
        )
        schema = ", ".join(
            ["shard long", *(f"{field.name} array<long>" for field in fields(Shard))]
        )
        shards = sharded_vectors.groupBy("shard").applyInArrow(_index_shard, schema)
        return cls(
            materialize_parquet(
                shards, folder or unique_run_path(spark, "impact-index")
            ),
            shard_count,
        )

    def search(
        self, queries: DataFrame, k: int, block_components: int = BLOCK_COMPONENTS
    ) -> DataFrame:
        """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` has the same schema as the indexed rows. Self-matches are excluded. Each combination of
        query block and shard group (``lane``) is searched in one task.
        """
        queries = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
        )
        num_blocks = _parts(queries, block_components)
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_groups = max(
            -(-self.shard_count // SHARDS_PER_TASK),
            min(self.shard_count, parallelism // num_blocks),
        )
        query_blocks = queries.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
            f"explode(sequence(0L, {num_groups - 1})) AS lane",
        )
        shard_groups = self.shards.selectExpr(
            "*",
            f"shard % {num_groups} AS lane",
            f"explode(sequence(0L, {num_blocks - 1})) AS block",
        )
        cogrouped = query_blocks.groupBy("block", "lane").cogroup(
            shard_groups.groupBy("block", "lane")
        )
        matches = cogrouped.applyInArrow(
            partial(_search_shard_group, k), "query_id long, vec_id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )


@dataclass(frozen=True)
class Shard:
    """An index shard: rows sorted by ``ids``, their exact ``components``, and segments by descending impact.

    Segment ``s`` represents the value ``impacts[s]`` in ``dimensions[s]``. Its rows are the next ``sizes[s]``
    entries of ``postings``.
    """

    ids: np.ndarray
    components: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    sizes: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, matrix: np.ndarray) -> Self:
        """Index the rows of ``matrix``. Components that quantise to zero need no posting."""
        step = max(1, -(-int(np.abs(matrix).max(initial=0)) // _IMPACT_LEVELS))
        levels = np.rint(matrix / step).astype(np.int64)
        rows, dimensions = np.nonzero(levels)
        levels = levels[rows, dimensions]
        order = np.lexsort((levels, dimensions, -np.abs(levels)))
        rows = rows[order]
        dimensions = dimensions[order]
        levels = levels[order]
        segment_starts = np.flatnonzero(
            (np.diff(dimensions, prepend=-1) != 0) | (np.diff(levels, prepend=0) != 0)
        )
        sizes = np.diff(np.append(segment_starts, len(rows)))
        return cls(
            ids,
            matrix.ravel(),
            dimensions[segment_starts],
            levels[segment_starts] * step,
            sizes,
            rows,
        )

    @property
    def matrix(self) -> np.ndarray:
        """The exact vectors, one per row."""
        return self.components.reshape(len(self.ids), -1)

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return each query's candidate rows, those that cannot be pruned from its top ``k``.

        ``thresholds`` holds, per query, a score already reached by ``k`` rows in other shards.
        """
        weights = queries.astype(np.float64)
        residual = self.matrix.astype(np.float64)
        query_norms = np.linalg.norm(weights, axis=1)
        row_norms = np.linalg.norm(residual, axis=1)
        if query_norms.max() * row_norms.max() >= 2**62:
            raise OverflowError("These vectors are too large for scores of 64 bits.")
        candidates: dict[int, np.ndarray] = {}
        active = np.arange(len(queries))
        partial_scores = np.zeros((len(self.ids), len(queries)))
        offsets = sizes_to_offsets(self.sizes)
        processed = 0

        for stop in self._proof_points():
            weights_by_dimension = np.ascontiguousarray(weights[active].T)
            for segment in range(processed, stop):
                rows = self.postings[offsets[segment] : offsets[segment + 1]]
                dimension = self.dimensions[segment]
                partial_scores[rows] += (
                    self.impacts[segment] * weights_by_dimension[dimension]
                )
                residual[rows, dimension] -= self.impacts[segment]
            processed = stop

            # Add a small fraction of the full row norm to allow for floating-point error.
            max_remaining = np.outer(
                query_norms[active], np.linalg.norm(residual, axis=1) + 1e-9 * row_norms
            )
            eligible = query_ids[active, None] != self.ids
            threshold = np.maximum(
                thresholds[active],
                self._floor(
                    np.where(eligible, partial_scores.T, -np.inf), queries[active], k
                ),
            )
            is_candidate = eligible & (
                partial_scores.T + max_remaining >= threshold[:, None]
            )
            done = (
                is_candidate.sum(axis=1) <= k + _RESCORE_FRACTION * len(self.ids)
            ) | (processed == len(self.sizes))
            candidates |= zip(active[done], map(np.flatnonzero, is_candidate[done]))
            active = active[~done]
            partial_scores = np.ascontiguousarray(partial_scores[:, ~done])
            if not len(active):
                break
        return [candidates[query_idx] for query_idx in range(len(queries))]

    def _floor(
        self, partial_scores: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's pruning threshold: the lowest exact score of its top ``k`` rows by partial score."""
        if len(self.ids) < k:
            return np.full(len(queries), -np.inf)
        top_rows = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
        scores = np.einsum("qkd,qd->qk", self.matrix[top_rows], queries)
        return np.where(
            np.take_along_axis(partial_scores, top_rows, axis=1) > -np.inf,
            scores,
            -np.inf,
        ).min(axis=1)

    def _proof_points(self) -> list[int]:
        """Return the segment counts at which to check for early termination, ending with the total count."""
        unread = np.cumsum((self.sizes * self.impacts.astype(np.float64) ** 2)[::-1])
        cutoffs = unread[-1:, None] / _EARLY_STOP_CHECK_INTERVAL ** np.arange(2, 7)
        return sorted(
            {
                *(len(unread) - np.searchsorted(unread, cutoffs.ravel())).tolist(),
                len(unread),
            }
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_vectors.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _parts(vectors: DataFrame, target_components: int) -> int:
    """Return the partition count for about ``target_components`` each, with vectors padded to the longest."""
    num_rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, -(-num_rows * max(width or 0, _IMPACT_LEVELS) // target_components))


def _to_padded_matrix(rows: pa.Table, min_width: int = 0) -> np.ndarray:
    """Convert the vectors in ``rows`` to a zero-padded matrix with at least ``min_width`` columns."""
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(min_width, lengths.max(initial=1))), np.int64)
    matrix.ravel()[
        concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    ] = vectors.flatten().to_numpy()
    return matrix


def _index_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    shard = Shard.of(rows["vec_id"].to_numpy(), _to_padded_matrix(rows))
    arrays = {
        name: to_list_array(values, sizes_to_offsets([len(values)]))
        for name, values in vars(shard).items()
    }
    return pa.table({"shard": rows["shard"][:1], **arrays})


def _search_shard_group(k: int, asked: pa.Table, held: pa.Table) -> pa.Table:
    """Run the queries in ``asked`` on each shard in ``held``, using the running top ``k`` to prune later shards."""
    query_ids = asked["vec_id"].to_numpy()
    top_k = [np.empty((2, 0), np.int64)] * len(query_ids)
    for shard_idx in range(len(held)):
        shard = Shard(
            *(held[field.name][shard_idx].values.to_numpy() for field in fields(Shard))
        )
        matrix = shard.matrix
        queries = _to_padded_matrix(asked, matrix.shape[1])[:, : matrix.shape[1]]
        thresholds = np.array(
            [scores[-1] if len(scores) == k else -np.inf for _, scores in top_k],
            np.float64,
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            candidates = shard.possible_members(
                query_ids[batch], queries[batch], thresholds[batch], k
            )
            for query_idx, rows in enumerate(candidates, start):
                matches = np.hstack(
                    [
                        top_k[query_idx],
                        [shard.ids[rows], matrix[rows] @ queries[query_idx]],
                    ]
                )
                top_k[query_idx] = matches[:, np.lexsort((matches[0], -matches[1]))[:k]]
    ids, scores = np.hstack([np.empty((2, 0), np.int64), *top_k])
    match_query_ids = np.repeat(query_ids, [matches.shape[1] for matches in top_k])
    return pa.table({"query_id": match_query_ids, "vec_id": ids, "score": scores})
