"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the member of its neighbourhood with the minimum hash. The graph
shrinks by a constant factor on average, regardless of topology, so even long chains need only O(log n)
iterations. A hub's edges are aggregated map-side and its skewed joins are split by adaptive query execution.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.skew import prepare_join_side
from touchline.runtime import checkpoint, scratch_folder, materialize_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected, non-null edges ``(a, b)``.

    Nodes may be of any orderable type, and each label is one of the component's nodes. A self-loop
    includes a node in the output without connecting it to any other node.
    """
    edges = checkpoint(_canonicalize_edges(input_edges))
    contractions = []
    with scratch_folder(input_edges.sparkSession, "components") as temp_dir:
        while not contractions or not edges.isEmpty():
            contractions.append(
                prepare_join_side(_min_neighbours(edges, seed=len(contractions)))
            )
            edges = materialize_parquet(
                _contract_edges(edges, contractions[-1]),
                f"{temp_dir}/{len(contractions)}",
            )
    return _compose_contractions(contractions)


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(F.xxhash64(F.lit(seed), col).alias("hash"), F.col(col).alias("node"))
        for col in "ab"
    )
    candidates = edges.select(
        F.least(*endpoints).alias("offer"), F.explode(F.array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, node_to_component: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(
            node_to_component.withColumnRenamed("node", endpoint), endpoint
        )
        edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
    return _canonicalize_edges(edges.filter("a != b"))


def _compose_contractions(contractions: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings into final labels, starting from the last (smallest) mapping."""
    labels = contractions[-1]
    for contraction in reversed(contractions[:-1]):
        final_labels = labels.toDF("component", "final")
        labels = contraction.join(final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels
