"""Monte Carlo simulation of the rest of a season."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.forecasts.features import PRIOR_GOALS
from touchline.models.games import (
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    TEAM_SEASON_KEY,
    at_home,
    has_two_teams,
    is_undecided,
    is_upcoming,
    explode_team_games,
)
from touchline.models.seasons import latest_started_season
from touchline.models.staging import latest_standings
from touchline.operators.ranking import rank_within
from touchline.operators.skew import apply_by_group_size, lookup
from touchline.runtime import checkpoint, shuffle_partitions

_RNG_RANGE = 2**32
_DECIMALS = 12
_UNROLLED_GOALS = 6
_SIDES = ("home", "away")
_STANDING_COLUMNS = ("league", "teams", "line", "points", "goal_difference")


def simulate_seasons(
    standings: DataFrame,
    matches: DataFrame,
    expected_goals: DataFrame,
    runs: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Estimate each team's expected points and position, and its title and top-three probabilities.

    Every run starts from the current table and samples a score for each undecided match from its
    ``expected_goals`` (match_id, expected_home_goals, expected_away_goals); missing values default to
    ``PRIOR_GOALS``. Teams are ranked by final points, then goal difference, and tied teams share their
    positions evenly. Random values are a hash of match, side, run and seed, so both teams get the same
    score and task retries are deterministic.
    """
    table = _index_standings(standings)
    games = checkpoint(_join_remaining_games(table, matches, expected_goals))
    forecasts = apply_by_group_size(
        games,
        ["league"],
        small=lambda df: _aggregate_runs(
            _rank_by_sorting(_simulate_runs(df, runs, seed)), runs
        ),
        large=lambda df: _aggregate_runs(
            _rank_by_counting(_simulate_runs(_range_partition_games(df), runs, seed)),
            runs,
        ),
        fan_out=runs,
    )
    return (
        table.select("line", *TEAM_SEASON_KEY, "points")
        .join(forecasts, "line")
        .drop("line")
    )


def _rank_by_sorting(final_standings: DataFrame) -> DataFrame:
    """Add each team's ``best`` and ``worst`` tied position, for leagues that are each in a single partition."""
    rank_window = Window.partitionBy("league", "run").orderBy(
        F.desc("final_points"), F.desc("final_difference")
    )
    worst_rank = F.count("*").over(
        rank_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return final_standings.withColumns(
        {"best": F.rank().over(rank_window), "worst": worst_rank}
    )


def _rank_by_counting(final_standings: DataFrame) -> DataFrame:
    """Add each team's ``best`` and ``worst`` tied position, for leagues of any size."""
    final_standings = checkpoint(final_standings).selectExpr(
        "*", "-final_points AS fewer_points", "-final_difference AS deficit"
    )
    sort_keys = {
        "best": ["final_points", "final_difference"],
        "from_last": ["fewer_points", "deficit"],
    }
    return rank_within(final_standings, ["league", "run"], **sort_keys).withColumn(
        "worst", F.col("teams") + 1 - F.col("from_last")
    )


def _aggregate_runs(ranked_standings: DataFrame, runs: int) -> DataFrame:
    """Average each team's results over all simulation runs."""
    best, worst = F.col("best"), F.col("worst")

    def top_n_probability(n: int) -> Column:
        return (
            F.sum(
                F.greatest(F.least(worst, F.lit(n)) + 1 - best, F.lit(0))
                / (worst + 1 - best)
            )
            / runs
        )

    return ranked_standings.groupBy("line", "remaining").agg(
        (F.sum("final_points") / runs).alias("expected_points"),
        (F.sum(best + worst) / (2 * runs)).alias("expected_position"),
        F.round(top_n_probability(1), _DECIMALS).alias("title_chance"),
        F.round(top_n_probability(3), _DECIMALS).alias("top_three_chance"),
    )


def _index_standings(standings: DataFrame) -> DataFrame:
    """Return current standings with ``line`` and ``league`` surrogate keys, cheaper to replicate than names."""
    table = latest_standings(
        latest_started_season(standings), ["points", "goal_difference", "inserted_at"]
    )
    table = checkpoint(table.withColumn("line", F.monotonically_increasing_id()))
    leagues = table.groupBy("competition").agg(
        F.min("line").alias("league"),
        F.count("*").alias("teams"),
        F.max("inserted_at").alias("as_of"),
    )
    return lookup(table, leagues, ["competition"])


def _join_remaining_games(
    table: DataFrame, matches: DataFrame, expected_goals: DataFrame
) -> DataFrame:
    """Left join standings to undecided games; a team with none gets one row with null game columns.

    A match that is stored as upcoming, but kicked off before the standings were loaded, is assumed to be
    counted in them already, because the append-only load never stores its result.
    """
    fixtures = matches.filter(is_undecided() & has_two_teams()).join(
        expected_goals, "match_id", "left"
    )
    expected_goals_columns = [f"expected_{side}_goals" for side in _SIDES]
    games = explode_team_games(fixtures.fillna(PRIOR_GOALS, expected_goals_columns))
    join_conditions = [
        F.col(f"standing.{key}") == F.col(f"game.{key}") for key in TEAM_SEASON_KEY
    ]
    already_counted = (
        is_upcoming() & (F.col("match_date") < F.col("as_of"))
    ).eqNullSafe(True)
    remaining_games = table.alias("standing").join(
        games.alias("game"), [*join_conditions, ~already_counted], "left"
    )
    return remaining_games.select(
        *_STANDING_COLUMNS, "match_id", "venue", *expected_goals_columns
    )


def _range_partition_games(games: DataFrame) -> DataFrame:
    """Range-partition games to balance partitions while co-locating a team's games for map-side aggregation."""
    return games.repartitionByRange(
        shuffle_partitions(games.sparkSession), "line", "match_id"
    )


def _simulate_runs(games: DataFrame, runs: int, seed: int) -> DataFrame:
    """Simulate each team's final points and goal difference for every run."""
    home_margin = _sample_goals("home", seed) - _sample_goals("away", seed)
    margin = F.col("margin")
    points_earned = (
        F.when(margin > 0, POINTS_FOR_WIN)
        .when(margin == 0, POINTS_FOR_DRAW)
        .otherwise(0)
    )
    return (
        games.withColumns(
            {
                f"{side}_at_most": _poisson_cdf(F.col(f"expected_{side}_goals"))
                for side in _SIDES
            }
        )
        .withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(runs))))
        .withColumn("margin", F.when(at_home(), 1).otherwise(-1) * home_margin)
        .groupBy(*_STANDING_COLUMNS, "run")
        .agg(
            F.count("match_id").alias("remaining"),
            (F.col("points") + F.sum(points_earned)).alias("final_points"),
            (F.col("goal_difference") + F.coalesce(F.sum(margin), F.lit(0))).alias(
                "final_difference"
            ),
        )
    )


def _poisson_cdf(mean: Column) -> Column:
    """Return the Poisson CDF for 0, 1, 2, ... goals, truncated where the tail is below the RNG resolution."""
    goal_counts = F.sequence(F.lit(1), F.ceil(mean + 7 * F.sqrt(mean) + 12))

    def extend_cdf(acc: Column, goals: Column) -> Column:
        pmf = acc["exactly"] * mean / goals
        cdf = F.array_append(acc["at_most"], F.element_at(acc["at_most"], -1) + pmf)
        return F.struct(pmf.alias("exactly"), cdf.alias("at_most"))

    initial = F.struct(
        F.exp(-mean).alias("exactly"), F.array(F.exp(-mean)).alias("at_most")
    )
    return F.aggregate(goal_counts, initial, extend_cdf)["at_most"]


def _sample_goals(side: str, seed: int) -> Column:
    """Draw goals by inverse transform sampling. Common scores are unrolled, which is faster than an array filter."""
    uniform = (
        F.pmod(F.xxhash64("match_id", F.lit(side), "run", F.lit(seed)), _RNG_RANGE)
        / _RNG_RANGE
    )
    cdf = F.col(f"{side}_at_most")
    unrolled_cases = (
        F.when(uniform < cdf[goals], goals) for goals in range(_UNROLLED_GOALS)
    )
    return F.coalesce(
        *unrolled_cases, F.array_size(F.filter(cdf, lambda p: p <= uniform))
    )
