"""Graph metrics with teams as nodes and matches as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.games import is_result, explode_team_games
from touchline.operators.components import connected_components
from touchline.operators.graph import Graph
from touchline.operators.keyed import all_not_null
from touchline.operators.skew import lookup
from touchline.runtime import checkpoint, checkpoint_measuring


def team_networks(matches: DataFrame) -> DataFrame:
    """Return each team's connected component in the fixture graph, labeled with the team name that sorts first."""
    edges = matches.selectExpr(
        "coalesce(home_team, away_team) AS a", "coalesce(away_team, home_team) AS b"
    )
    members = checkpoint(connected_components(edges.filter(all_not_null("a"))))
    networks = members.groupBy("component").agg(
        F.min("node").alias("network"), F.count("*").alias("network_size")
    )
    return lookup(members, networks, ["component"]).selectExpr(
        "node AS team", "network", "network_size"
    )


def win_graph_rank(
    matches: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank, treating a loss as an edge to the winner and a draw as a half-weight edge each way.

    A team that has won all its games is a dangling node, so its score is distributed evenly across all teams.
    """
    games = explode_team_games(matches.filter(is_result())).selectExpr(
        "team AS source",
        "opponent AS target",
        "CASE result WHEN 'L' THEN 1D WHEN 'D' THEN 0.5D END AS ceded",
    )
    teams = games.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("games"), F.sum("ceded").alias("ceded")
    )
    edges = (
        games.filter(all_not_null("ceded"))
        .groupBy("source", "target")
        .agg(F.sum("ceded").alias("weight"))
    )
    is_dangling = F.isnull("ceded")
    dangling_inflow = F.coalesce(
        F.sum(F.when(is_dangling, F.col("received"))), F.lit(0.0)
    )
    with Graph(teams, edges) as graph:
        teams = graph.nodes
        num_nodes, num_dangling = teams.agg(
            F.greatest(F.count("*"), F.lit(1)), F.count_if(is_dangling)
        ).first()
        score, dangling_mass = F.lit(1 / num_nodes), num_dangling / num_nodes
        for _ in range(iterations):
            teams = graph.propagate(teams, score / F.col("ceded"))
            teams, metrics = checkpoint_measuring(teams, perfect=dangling_inflow)
            base = (1 - damping + damping * dangling_mass) / num_nodes
            score, dangling_mass = (
                base + damping * F.col("received"),
                base * num_dangling + damping * metrics["perfect"],
            )
        return graph.with_keys(teams).select(
            F.col("node").alias("team"), "games", score.alias("score")
        )
