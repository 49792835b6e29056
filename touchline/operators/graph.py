"""A weighted graph for iterative message-passing algorithms."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.skew import lookup, find_skewed_keys
from touchline.runtime import (
    checkpoint,
    checkpoint_measuring,
    transfer_to_session,
    shuffle_partitions,
)

EDGES_PER_PARTITION = 100_000
_BUCKETS_PER_PARTITION = 256


class Graph:
    """A graph with co-partitioned nodes and edges, so that each iteration shuffles only messages.

    ``nodes`` are keyed by ``node``, and ``edges`` are ``(source, target, weight)``. Keys are mapped to
    numeric ids, and both inputs are partitioned once. The edges of a hub too large for one partition
    stay distributed and its value is broadcast to them; there are fewer such hubs than partitions.

    Nodes may have a ``home`` column, a locality key shared with most of their neighbours. Nodes with the same
    ``home`` are co-located in one partition, so messages between them need no shuffle. The key never affects
    results, and oversized groups are split. If ``both_ways`` is set, edges are treated as bidirectional.

    Use as a context manager. Cached edges are recovered from a checkpoint if an executor is lost.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame, both_ways: bool = False):
        caller_session = nodes.sparkSession
        self._home = ["home"] if "home" in nodes.columns else []
        keyed = nodes.withColumnRenamed("node", "key")
        indexed = checkpoint(
            keyed.withColumn("number", F.monotonically_increasing_id())
        )
        if self._home:
            indexed = _assign_buckets(indexed)
        self._keys = indexed.selectExpr("key", "number AS node")
        edges, metrics = checkpoint_measuring(
            self._numbered_edges(edges, indexed, both_ways), edges=F.count("*")
        )
        hubs = find_skewed_keys(edges, ["source"])

        # Checkpoints preserve partitioning only when adaptive query execution is disabled, so iterations
        # run in a dedicated session.
        session = caller_session.newSession()
        num_partitions = min(
            shuffle_partitions(caller_session),
            2 + metrics["edges"] // EDGES_PER_PARTITION,
        )
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.enabled", False)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", False)
        # Senders are not shuffled, so a runtime filter on them would only add jobs to each iteration.
        session.conf.set("spark.sql.optimizer.runtime.bloomFilter.enabled", False)

        edges = transfer_to_session(edges, session)
        self._hubs = self._hub_edges = None
        if hubs is not None:
            self._hubs = F.broadcast(transfer_to_session(checkpoint(hubs), session))
            self._hub_edges = checkpoint(
                edges.join(self._hubs, "source").repartition("target")
            )
            edges = edges.join(self._hubs, "source", "left_anti")
        self._edges = edges.repartition(
            *(self._home or ["source"])
        ).sortWithinPartitions(*self._home, "source")
        # Rename the id only after the session transfer, whose view would hide it from the first checkpoint.
        self.nodes = transfer_to_session(
            indexed.drop("key"), session
        ).withColumnRenamed("number", "node")
        if self._home:
            self.nodes = checkpoint(
                self.nodes.toDF(*self.nodes.columns).repartition("home")
            )

    def __enter__(self) -> Self:
        self._edges.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._edges.unpersist()

    def propagate(self, nodes: DataFrame, value: Column) -> DataFrame:
        """Set ``received`` on each node to the sum of ``weight * value`` over its incoming edges."""
        source_keys = [*self._home, "source"]
        node_keys = [*self._home, "node"]
        target = F.col("target").alias("node")
        total = F.expr("sum(weight * value)")
        senders = nodes.select(
            *self._home, F.col("node").alias("source"), value.alias("value")
        )
        messages = self._edges.join(senders, source_keys)
        shuffled = messages.filter("home != target_home") if self._home else messages
        if self._hubs is not None:
            hub_senders = F.broadcast(senders.join(self._hubs, "source"))
            shuffled = shuffled.unionByName(
                self._hub_edges.join(hub_senders, source_keys)
            )
        nodes = nodes.drop("received")
        if not self._home:
            message_sums = shuffled.groupBy(target).agg(total.alias("received"))
            return nodes.join(message_sums, node_keys, "left").fillna(0.0, ["received"])
        local_sums = (
            messages.filter("home = target_home")
            .groupBy("home", target)
            .agg(total.alias("_near"))
        )
        remote_sums = shuffled.groupBy(F.col("target_home").alias("home"), target).agg(
            total.alias("_far")
        )
        joined = nodes.join(local_sums, node_keys, "left").join(
            remote_sums.repartition("home"), node_keys, "left"
        )
        return joined.withColumn(
            "received", F.expr("coalesce(_near, 0D) + coalesce(_far, 0D)")
        ).drop("_near", "_far")

    def with_keys(self, nodes: DataFrame) -> DataFrame:
        """Restore the original keys of ``nodes`` and return them in the caller's session."""
        keyed = self._keys.join(
            transfer_to_session(nodes.drop(*self._home), self._keys.sparkSession),
            "node",
        )
        return keyed.drop("node").withColumnRenamed("key", "node")

    def _numbered_edges(
        self, edges: DataFrame, indexed_nodes: DataFrame, both_ways: bool
    ) -> DataFrame:
        for endpoint in ("source", "target"):
            id_lookup = indexed_nodes.select(
                "key", F.struct("number", *self._home).alias(endpoint)
            )
            edges = lookup(
                edges.withColumnRenamed(endpoint, "key"), id_lookup, ["key"]
            ).drop("key")
        if both_ways:
            edges = edges.selectExpr(
                "stack(2, source, target, target, source) AS (source, target)", "weight"
            )
        bucket_exprs = (
            ["source.home AS home", "target.home AS target_home"] if self._home else []
        )
        return edges.selectExpr(
            "source.number AS source",
            "target.number AS target",
            "weight",
            *bucket_exprs,
        )


def _assign_buckets(nodes: DataFrame) -> DataFrame:
    """Hash each ``home`` to a bucket id. Nodes in a skewed bucket are redistributed across all buckets."""
    num_buckets = _BUCKETS_PER_PARTITION * shuffle_partitions(nodes.sparkSession)
    nodes = nodes.withColumn("home", F.pmod(F.xxhash64("home"), F.lit(num_buckets)))
    skewed_buckets = find_skewed_keys(nodes, ["home"])
    if skewed_buckets is None:
        return nodes
    flagged = nodes.join(
        F.broadcast(checkpoint(skewed_buckets).withColumn("_crowded", F.lit(True))),
        "home",
        "left",
    )
    rehashed_bucket = F.when(
        F.col("_crowded"), F.pmod(F.xxhash64("number"), F.lit(num_buckets))
    )
    return flagged.withColumn("home", F.coalesce(rehashed_bucket, "home")).drop(
        "_crowded"
    )
