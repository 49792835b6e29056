"""Exact Jaccard similarity self-join on documents' word shingles, using count-vector R-trees.

A corpus does not fit in one tree, so the shingle sets are split into partitions, each with its own tree:

1. Identical sets are deduplicated into one node, so duplicates add no further cost.
2. Nodes that share a prefix shingle form a block. A node's primary block (``home``) is its largest, which
   usually holds its near-duplicates too. Nodes that share too few prefix shingles cannot match.
3. Each primary block is one partition (``district``). If the block is oversized, each group already known
   to be connected gets its own partition.
4. A node probes its own partition's tree and those of partitions that share enough of its prefix.
5. Large partitions are split into tiles, each with a bounded share of the indexed and probing nodes.

Text is split on ASCII whitespace, with A to Z lowercased. Null text and text without words have an empty
set and match nothing. The similarity threshold is inclusive. Every row gets a result, including duplicates.
Null ids are processed like any other, but never label a group that has a non-null id.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.columns import row_key, unique_column_name, text_or_empty
from touchline.llm.shingles import COUNTER_BITS, Similarity, build_shingle_profiles
from touchline.llm.tile_search import search_tiles
from touchline.operators.components import connected_components
from touchline.operators.skew import prepare_join_side, lookup
from touchline.runtime import unique_run_path, scratch_folder, materialize_parquet

# Approximate number of shingles per tree, including a fixed overhead for each set.
TREE_SHINGLES = 1 << 19
_SET_OVERHEAD = 256
_SEARCH_SHARE = 4
_PIVOTS = 32
_NO_CORE = -1


@dataclass(frozen=True)
class _Candidates:
    """The ``nodes`` that may have a match, their ``texts``, and their ``blocks`` with per-block shingle counts."""

    nodes: DataFrame
    texts: DataFrame
    blocks: DataFrame
    scratch: str

    def with_texts(self, members: DataFrame) -> DataFrame:
        return self.texts.join(prepare_join_side(members), "copy")


@dataclass(frozen=True)
class JaccardJoin:
    """A configurable Jaccard self-join. Only the ``similarity`` setting affects results."""

    similarity: Similarity = Similarity()
    tree_shingles: int = TREE_SHINGLES
    counter_bits: int = COUNTER_BITS

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's lowest id)."""
        grouped = self._grouped(docs)
        return grouped.selectExpr(
            "row.doc_id", "bigint(size) AS n_shingles", "first.doc_id AS component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, along with any identical rows."""
        key_col = unique_column_name(docs, "row")
        duplicates = prepare_join_side(
            self._grouped(docs)
            .filter("row != first")
            .select(F.col("row").alias(key_col))
        )
        return docs.join(duplicates, row_key() == F.col(key_col), "left_anti")

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, ``(a, b, similarity)``, and a ``(doc_id, set_id)`` mapping.

        Pairs have ``a <= b``. A set's id is the smallest ``doc_id`` with that set, or null for the empty set.
        """
        sets = self._sets(docs)
        with self._candidates(docs, sets) as candidates:
            members = self._tiles(
                candidates, candidates.nodes.withColumn("core", F.lit(_NO_CORE))
            )
            edges = search_tiles(
                candidates.with_texts(members), self.similarity, every_pair=True
            )
            edges = materialize_parquet(
                edges, unique_run_path(docs.sparkSession, "similar-pairs")
            )
        set_ids = _deduplicate_sets(sets).selectExpr(
            "digest", "node", "earliest.row.doc_id AS set_id"
        )
        edges = edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "similarity"
        ).distinct()
        for side in "ab":
            edges = lookup(
                edges,
                set_ids.selectExpr(f"node AS {side}", f"set_id AS {side}_id"),
                [side],
            )
        membership = lookup(
            sets.select("digest", "row.doc_id"), set_ids, ["digest"], "left"
        ).select("doc_id", "set_id")
        return (
            edges.selectExpr(
                "least(a_id, b_id) AS a", "greatest(a_id, b_id) AS b", "similarity"
            ),
            membership,
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` with its set's ``size`` and its component's representative row, ``first``."""
        sets = self._sets(docs)
        with self._candidates(docs, sets) as candidates:
            cores = self._cores(candidates)
            members = self._tiles(
                candidates,
                candidates.nodes.join(cores, "node", "left").fillna(_NO_CORE, ["core"]),
            )
            edges = search_tiles(
                candidates.with_texts(members), self.similarity, every_pair=False
            )
            labels = connected_components(edges.select("a", "b").union(cores))

        labelled = _deduplicate_sets(sets).join(labels, "node", "left")
        labelled = labelled.select(
            "digest", "earliest", F.coalesce("component", "node").alias("component")
        )
        labelled = materialize_parquet(
            labelled, unique_run_path(docs.sparkSession, "components")
        )
        representatives = labelled.groupBy("component").agg(
            F.min("earliest")["row"].alias("first")
        )
        set_representatives = lookup(labelled, representatives, ["component"]).select(
            "digest", "first"
        )
        rows = lookup(
            sets.select("digest", "row", "size"),
            set_representatives,
            ["digest"],
            "left",
        )
        return rows.select("row", "size", F.coalesce("first", "row").alias("first"))

    def _sets(self, docs: DataFrame) -> DataFrame:
        """Materialize each row's shingle profile with a unique ``node`` id. A set is identified by its smallest."""
        sets = build_shingle_profiles(
            docs, self.similarity, self.counter_bits
        ).withColumn("node", F.monotonically_increasing_id())
        return materialize_parquet(
            sets, unique_run_path(docs.sparkSession, "shingle-sets")
        )

    @contextmanager
    def _candidates(self, docs: DataFrame, sets: DataFrame) -> Iterator[_Candidates]:
        with scratch_folder(docs.sparkSession, "jaccard") as scratch:
            postings = _block_by_rare_shingles(sets).unionByName(
                self._common_blocks(sets)
            )
            postings = materialize_parquet(
                postings.join(_deduplicate_sets(sets), "node", "left_semi"),
                f"{scratch}/shared",
            )
            block_sizes = (
                postings.groupBy("block")
                .agg(F.count("*").alias("holders"))
                .filter("holders > 1")
            )
            blocks = lookup(postings, block_sizes, ["block"])

            primary_block = F.max(F.struct("holders", "block")).alias("home")
            node_stats = blocks.groupBy("node").agg(
                primary_block, F.sum("shingles").alias("shingles")
            )
            eligible = node_stats.join(
                sets.select("node", "row", "size", "needed"), "node"
            ).filter("shingles >= needed")
            eligible = eligible.selectExpr(
                "row", "node", "home", "needed", f"size + {_SET_OVERHEAD}L AS weight"
            )
            texts = docs.select(
                row_key().alias("row"), text_or_empty().cast("binary").alias("text")
            )
            texts = texts.join(prepare_join_side(eligible), "row").drop("row")
            texts = materialize_parquet(
                texts.withColumn("copy", F.monotonically_increasing_id()),
                f"{scratch}/texts",
            )
            # Duplicate rows repeat a node's text, so keep one copy per node.
            nodes = texts.groupBy("node", "home", "needed", "weight").agg(
                F.min("copy").alias("copy")
            )
            yield _Candidates(
                materialize_parquet(nodes, f"{scratch}/nodes"),
                texts.select("copy", "text"),
                postings,
                scratch,
            )

    def _common_blocks(self, sets: DataFrame) -> DataFrame:
        """Build a block for each common shingle without collecting its rows in one task.

        A positional filter drops nodes with too few shingles left to match even the block's smallest set.
        """
        numer, denom = self.similarity.threshold.as_integer_ratio()
        postings = sets.selectExpr(
            "*", "posexplode(common) AS (place, block)"
        ).selectExpr(
            "block",
            "node",
            "size",
            f"(size * {numer}L + {denom - 1}) div {denom} + size(common) - place - 1 AS reach",
        )
        with_min_size = lookup(
            postings,
            postings.groupBy("block").agg(F.min("size").alias("smallest")),
            ["block"],
        )
        eligible = with_min_size.filter(
            f"reach * {numer + denom} >= {numer} * (bigint(size) + smallest)"
        )
        return eligible.selectExpr("block", "node", "1L AS shingles")

    def _cores(self, candidates: _Candidates) -> DataFrame:
        """Return ``(node, core)`` for nodes in oversized primary blocks that are connected to a pivot (``core``).

        The pivots are the block's first few nodes. They are replicated to every tile of the block, so this
        runs in linear time. Nodes with the same core are never compared again, which avoids nearly all
        pairwise comparisons in a large cluster of near-duplicates.
        """
        nodes = candidates.nodes
        oversized = prepare_join_side(
            nodes.groupBy("home")
            .agg(self._parts(F.col("weight")).alias("lanes"))
            .filter("lanes > 1")
        )
        if oversized.isEmpty():
            return nodes.selectExpr("node", "node AS core").filter("false")
        block_nodes = candidates.blocks.join(
            oversized, F.col("block") == F.col("home.block")
        ).join(nodes.drop("home"), "node")
        rank = (
            F.row_number()
            .over(Window.partitionBy("home").orderBy("node"))
            .alias("place")
        )
        pivots = prepare_join_side(
            block_nodes.select("node", "copy", "home", "lanes", rank).filter(
                F.col("place") <= _PIVOTS
            )
        )
        non_pivots = nodes.join(oversized, "home").join(
            pivots, ["node", "home"], "left_anti"
        )
        members = non_pivots.selectExpr(
            "home", "pmod(xxhash64(node), lanes) AS lane", "node", "copy"
        ).union(
            pivots.selectExpr(
                "home", "explode(sequence(0L, lanes - 1))", "node", "copy"
            )
        )
        members = members.selectExpr(
            "struct(home, lane) AS tile",
            "node",
            "copy",
            "true AS indexed",
            "true AS probes",
        )
        edges = search_tiles(
            candidates.with_texts(members), self.similarity, every_pair=False
        )
        pivot_edges = edges.join(
            pivots.select(F.col("node").alias("b")), "b", "left_semi"
        )
        cores = pivot_edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("core")
        )
        return materialize_parquet(cores, f"{candidates.scratch}/cores")

    def _tiles(self, candidates: _Candidates, nodes: DataFrame) -> DataFrame:
        """Assign nodes to tiles. For each pair of partitions, only the one with the lower key probes the other."""
        partition_expr = "struct(home, bigint(core) AS core) AS district"
        local_nodes = nodes.selectExpr(
            "node", "copy", partition_expr, "needed", "weight"
        )
        postings = materialize_parquet(
            candidates.blocks.join(local_nodes, "node"), f"{candidates.scratch}/located"
        )
        targets = lookup(
            postings,
            postings.selectExpr("block", "district AS target").distinct(),
            ["block"],
        )
        has_no_core = F.col("district.core") == _NO_CORE
        targets = targets.filter("district < target").filter(
            has_no_core | F.expr("district.core != target.core")
        )
        overlaps = targets.groupBy("node", "copy", "target", "needed", "weight").agg(
            F.sum("shingles").alias("shingles")
        )
        remote_probes = (
            overlaps.filter("shingles >= needed")
            .drop("shingles")
            .withColumn("resident", F.lit(False))
        )
        members = local_nodes.withColumn("resident", F.lit(True)).union(remote_probes)
        members = materialize_parquet(
            members.withColumn("searches", ~F.col("resident") | has_no_core),
            f"{candidates.scratch}/present",
        )

        grid_sizes = members.groupBy("district").agg(
            self._parts(F.when(F.col("resident"), F.col("weight"))).alias("lanes"),
            self._parts(
                F.when(F.col("searches"), F.col("weight") / _SEARCH_SHARE)
            ).alias("shifts"),
        )
        salted = lookup(
            members, grid_sizes.filter("shifts > 0"), ["district"]
        ).selectExpr(
            "*",
            "pmod(xxhash64(node), lanes) AS own_lane",
            "pmod(xxhash64(node, 1), shifts) AS own_shift",
        )
        index_tiles = "transform(sequence(0L, shifts - 1), shift -> struct(own_lane AS lane, shift AS shift))"
        probe_tiles = "transform(sequence(0L, lanes - 1), lane -> struct(lane AS lane, own_shift AS shift))"
        tiles_expr = f"inline(array_union(if(resident, {index_tiles}, array()), if(searches, {probe_tiles}, array())))"
        return salted.selectExpr("*", tiles_expr).selectExpr(
            "struct(district, lane, shift) AS tile",
            "node",
            "copy",
            "resident AND lane = own_lane AS indexed",
            "searches AND shift = own_shift AS probes",
        )

    def _parts(self, weight: Column) -> Column:
        return F.ceil(F.sum(weight) / self.tree_shingles)


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Return the ``digest``, ``node`` and ``earliest`` row (null ids last) of each distinct non-empty set."""
    earliest = F.min(F.struct(F.isnull("row.doc_id").alias("nameless"), "row")).alias(
        "earliest"
    )
    return (
        sets.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"), earliest)
    )


def _block_by_rare_shingles(sets: DataFrame) -> DataFrame:
    """Build blocks from rare shingles shared by multiple nodes. Shingles with the same nodes form one block."""
    # Nearly every shingle occurs in only one row, so map-side aggregation would just widen the shuffled rows.
    postings = sets.select(F.explode("rare").alias("shingle"), "node").repartition(
        "shingle"
    )
    posting_lists = postings.groupBy("shingle").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    shared = posting_lists.filter(F.size("nodes") > 1).selectExpr(
        "xxhash64(nodes) AS block", "explode(nodes) AS node"
    )
    return shared.groupBy("block", "node").agg(F.count("*").alias("shingles"))
