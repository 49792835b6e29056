"""Ratings adjusted for strength of schedule (Colley, 2002).

Each team and season contributes one equation:

    (2 + games) * rating - sum of the opponents' ratings = 1 + (wins - losses) / 2

The system is sparse, symmetric and positive definite. All seasons are solved together by conjugate
gradients with a diagonal preconditioner, using the variant that needs one pass over the games per iteration
(Chronopoulos and Gear, 1989).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.games import (
    count_results,
    is_result,
    explode_team_games,
    with_pairing,
)
from touchline.operators.graph import Graph
from touchline.operators.keyed import all_not_null
from touchline.runtime import checkpoint_measuring

MAX_STEPS = 1_000

# Values below this magnitude use an absolute error bound instead of a relative one.
_EPSILON = 1e-8

# Mean opponent rating, derived by solving the team's equation for the sum of its opponents' ratings.
_OPPONENT_RATING = "((2 + games) * rating + residual - 1 - (wins - losses) / 2) / games"


def schedule_adjusted_ratings(matches: DataFrame, tolerance: float = 2e-4) -> DataFrame:
    """Compute each team's rating and mean opponent rating per season, to a relative error of ``tolerance``."""
    results = matches.filter(is_result() & all_not_null("season"))
    # Teams in the same league or group all play each other, so they share the same minimum hash.
    team_stats = (
        explode_team_games(results)
        .groupBy("season", "team", "competition")
        .agg(
            F.count("*").alias("games"),
            count_results("W").alias("wins"),
            count_results("L").alias("losses"),
            F.min(
                F.least(F.xxhash64("season", "team"), F.xxhash64("season", "opponent"))
            ).alias("circle"),
        )
    )
    teams = team_stats.groupBy(F.struct("season", "team").alias("node")).agg(
        F.max_by("circle", "games").alias("home"),
        *(F.sum(name).alias(name) for name in ("games", "wins", "losses")),
    )
    edges = (
        with_pairing(results)
        .groupBy("season", "team_a", "team_b")
        .agg(F.count("*").alias("weight"))
        .selectExpr(
            "struct(season, team_a AS team) AS source",
            "struct(season, team_b AS team) AS target",
            "weight",
        )
    )
    with Graph(teams, edges, both_ways=True) as graph:
        return graph.with_keys(_solve(graph, tolerance)).selectExpr(
            "node.*",
            "games",
            "wins",
            "losses",
            "rating",
            f"{_OPPONENT_RATING} AS opponent_rating",
        )


def _solve(graph: Graph, tolerance: float) -> DataFrame:
    teams = graph.nodes.selectExpr(
        "*",
        "0.5D AS rating",
        "(wins - losses) / 2 AS residual",
        "0D AS direction",
        "0D AS direction_effect",
    )
    # The diagonally preconditioned residual and its product with the system matrix.
    precond_residual = F.expr("residual / (2 + games)")
    matvec = F.expr("residual - received")
    metric_exprs = {
        "energy": F.sum(precond_residual * F.col("residual")),
        "curvature": F.sum(precond_residual * matvec),
        "largest_residual": F.max(F.abs("residual")),
        "smallest_value": F.min(F.expr(f"least(abs(rating), abs({_OPPONENT_RATING}))")),
    }
    residual_dot, step_size = float("inf"), 1.0
    for _ in range(MAX_STEPS):
        teams, metrics = checkpoint_measuring(
            graph.propagate(teams, precond_residual), **metric_exprs
        )
        # The matrix is diagonally dominant by 2, so the error is bounded by half the largest residual.
        if (metrics["largest_residual"] or 0) / 2 <= tolerance * max(
            metrics["smallest_value"] or 0, _EPSILON
        ):
            return teams
        beta = metrics["energy"] / residual_dot
        residual_dot = metrics["energy"]
        step_size = residual_dot / (
            metrics["curvature"] - beta * residual_dot / step_size
        )
        direction = precond_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_effect")
        teams = teams.withColumns(
            {
                "rating": F.col("rating") + step_size * direction,
                "residual": F.col("residual") - step_size * direction_matvec,
                "direction": direction,
                "direction_effect": direction_matvec,
            }
        )
    raise ArithmeticError(f"The ratings did not converge in {MAX_STEPS} steps.")
