"""Elo ratings.

Updates are sequential, but only within a network (a connected component of the match graph). The work is
partitioned only as finely as needed, without approximation:

1. Each competition is replayed independently.
2. A skewed competition is split into its networks.
3. A network that is still too large, such as many groups linked by promotion, is replayed in half-year
   periods. Within such a short period it splits into small networks again.
4. If it is still too large, it is recursively bisected in kickoff order, recomputing networks for each half.

A replay streams its results in order and keeps one state entry per team. A strict dependency chain, such as
the results of a single team, is also split into short replays, but these must run sequentially.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.models.games import KICKOFF_ORDER, is_result
from touchline.operators.components import connected_components
from touchline.operators.keyed import all_not_null, count_by_key, union_all
from touchline.operators.skew import prepare_join_side, lookup, find_skewed_keys
from touchline.runtime import (
    checkpoint,
    scratch_folder,
    shuffle_partitions,
    materialize_parquet,
)

_NETWORK_KEY = ["competition", "network"]
_RATINGS_SCHEMA = (
    "competition string, team string, games bigint, rating double, peak_rating double"
)


@dataclass(frozen=True)
class EloRules:
    """Elo parameters: initial rating, K-factor (maximum change per match) and scale (rating gap for 10:1 odds)."""

    start: float = 1500.0
    k: float = 20.0
    scale: float = 400.0


STANDARD_RULES = EloRules()


def elo_ratings(
    matches: DataFrame,
    rules: EloRules = STANDARD_RULES,
    longest_replay: int = 2_000_000,
) -> DataFrame:
    """Compute each team's game count, final rating and peak rating per competition, across all seasons.

    A network with more results than an average shuffle partition is replayed by half-year, and by shorter
    periods where it still exceeds that size. Networks with at most ``longest_replay`` results are never split,
    because a single task processes them faster.
    """
    results = matches.where(
        is_result() & all_not_null("competition", "match_date")
    ).selectExpr(
        "competition",
        *KICKOFF_ORDER,
        "home_team",
        "away_team",
        "(sign(bigint(home_score) - away_score) + 1) / 2 AS outcome",
    )
    unsplit_df = results.withColumn("network", F.lit(""))
    skewed_keys = find_skewed_keys(results, ["competition"])
    if skewed_keys is None:
        return _replay(unsplit_df, rules)

    skewed_keys = prepare_join_side(skewed_keys)
    split_df = checkpoint(_with_network(results.join(skewed_keys, "competition")))
    max_rows = max(
        longest_replay, results.count() // shuffle_partitions(matches.sparkSession)
    )
    large_networks = prepare_join_side(
        count_by_key(split_df, _NETWORK_KEY).where(F.col("row_count") > max_rows)
    )
    single_pass_dfs = [
        unsplit_df.join(skewed_keys, "competition", "anti"),
        split_df.join(large_networks, _NETWORK_KEY, "anti"),
    ]
    ratings = _replay(union_all(single_pass_dfs), rules)
    if large_networks.isEmpty():
        return ratings
    return ratings.unionByName(
        _replay_by_half_year(
            split_df.join(large_networks, _NETWORK_KEY, "semi"), rules, max_rows
        )
    )


def _with_network(results: DataFrame) -> DataFrame:
    """Add a ``network`` column that labels each result's connected component with one of its teams."""
    edges = results.drop("network").selectExpr(
        "*",
        "struct(competition, home_team AS team) AS a",
        "struct(competition, away_team AS team) AS b",
    )
    networks = connected_components(edges).selectExpr(
        "node AS a", "component.team AS network"
    )
    return lookup(edges, networks, ["a"]).drop("a", "b")


def _replay_by_half_year(
    results: DataFrame, rules: EloRules, max_rows: int
) -> DataFrame:
    results = results.withColumn(
        "period", F.expr("year(match_date) * 2 + int(month(match_date) > 6)")
    )
    with scratch_folder(results.sparkSession, "elo") as scratch:
        results, ratings = (
            materialize_parquet(results, f"{scratch}/results", partition_by=["period"]),
            None,
        )
        for (period,) in sorted(results.select("period").distinct().collect()):
            period_results = results.where(F.col("period") == period)
            ratings = _replay_period(
                period_results, rules, ratings, max_rows, f"{scratch}/{period}"
            )
        return checkpoint(ratings)


def _replay_period(
    results: DataFrame,
    rules: EloRules,
    opening: DataFrame | None,
    max_rows: int,
    folder: str,
) -> DataFrame:
    """Return all ratings after a period's ``results``, recursively bisecting networks larger than ``max_rows``."""
    single_pass_df = _with_network(results)
    halves = []
    if results.count() > max_rows:
        single_pass_df, halves = _split_large_networks(
            materialize_parquet(single_pass_df, f"{folder}/networks"), max_rows
        )
    updates = _replay(single_pass_df, rules, opening)
    ratings = materialize_parquet(
        updates if opening is None else _continued(opening, updates),
        f"{folder}/ratings",
    )
    for index, half in enumerate(halves):
        ratings = _replay_period(half, rules, ratings, max_rows, f"{folder}/{index}")
    return ratings


def _split_large_networks(
    results: DataFrame, max_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the results of unsplit networks, plus the earlier and later halves of any oversized networks.

    A network is split at its median date, or at its median id if it has only one date. Neither half is ever empty.
    """
    span_aggs = (
        F.expr(
            f"struct(min({key}) AS low, percentile_approx({key}, 0.5) AS middle, max({key}) AS high) AS {key}_span"
        )
        for key in KICKOFF_ORDER
    )
    splittable_exprs = [f"{key}_span.low < {key}_span.high" for key in KICKOFF_ORDER]
    stats = results.groupBy(*_NETWORK_KEY).agg(
        F.count("*").alias("row_count"), *span_aggs
    )
    splits = prepare_join_side(
        stats.where(F.col("row_count") > max_rows).where(" OR ".join(splittable_exprs))
    )
    if splits.isEmpty():
        return results, []

    def is_in_upper_half(key: str) -> Column:
        value, span = F.col(key), F.col(f"{key}_span")
        return (value > F.greatest(span["low"], span["middle"])) | (
            value == span["high"]
        )

    cases = (
        F.when(F.expr(expr), is_in_upper_half(key))
        for key, expr in zip(KICKOFF_ORDER, splittable_exprs)
    )
    # A null id sorts first.
    is_later = F.coalesce(*cases, F.lit(False))
    halves = [
        results.join(splits, _NETWORK_KEY).where(cond).select(results.columns)
        for cond in (~is_later, is_later)
    ]
    return results.join(splits, _NETWORK_KEY, "anti"), halves


def _continued(earlier: DataFrame, later: DataFrame) -> DataFrame:
    combined = earlier.withColumn("is_later", F.lit(False)).union(
        later.withColumn("is_later", F.lit(True))
    )
    return combined.groupBy("competition", "team").agg(
        F.sum("games").alias("games"),
        F.max_by("rating", "is_later").alias("rating"),
        F.max("peak_rating").alias("peak_rating"),
    )


def _replay(
    results: DataFrame, rules: EloRules, opening: DataFrame | None = None
) -> DataFrame:
    """Apply Elo updates per network in kickoff order, starting from the ``opening`` ratings where available."""
    k = rules.k
    scale = rules.scale
    key = [*_NETWORK_KEY, "team"]

    def replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        team_states: dict[tuple, tuple] = {}
        for batch in batches:
            side_pdfs = (
                batch[[*key[:2], f"{side}_team", f"{side}_start"]]
                for side in ("home", "away")
            )
            team_rows = pd.concat(
                pdf.set_axis([*key, "start"], axis=1) for pdf in side_pdfs
            )
            team_indices, unique_teams = team_rows.groupby(
                key, sort=False
            ).ngroup().tolist(), team_rows.drop_duplicates(key)
            teams = list(unique_teams[key].itertuples(index=False, name=None))
            initial_states = (
                team_states.get(team, (0, start, start))
                for team, start in zip(teams, unique_teams["start"])
            )
            games, ratings, peaks = map(list, zip(*initial_states))
            for home, away, outcome in zip(
                team_indices, team_indices[len(batch) :], batch["outcome"].tolist()
            ):
                delta = k * (
                    outcome - 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / scale))
                )
                ratings[home], ratings[away] = (
                    ratings[home] + delta,
                    ratings[away] - delta,
                )
                games[home], games[away] = games[home] + 1, games[away] + 1
                gaining_team = home if delta > 0 else away
                peaks[gaining_team] = max(peaks[gaining_team], ratings[gaining_team])
            team_states |= zip(teams, zip(games, ratings, peaks))
            # Only the last network can continue into the next batch, so flush the others.
            last_network = teams[team_indices[-1]][:2]
            if next(iter(team_states))[:2] != last_network:
                completed_teams = [
                    team for team in team_states if team[:2] != last_network
                ]
                yield pd.DataFrame(
                    [
                        (team[0], team[2], *team_states.pop(team))
                        for team in completed_teams
                    ]
                )
        if team_states:
            yield pd.DataFrame(
                [(team[0], team[2], *state) for team, state in team_states.items()]
            )

    for side in ("home", "away"):
        start = F.lit(rules.start)
        if opening is not None:
            prior_ratings = opening.selectExpr(
                "competition", f"team AS {side}_team", f"rating AS {side}_start"
            )
            results = lookup(
                results, prior_ratings, ["competition", f"{side}_team"], "left"
            )
            start = F.coalesce(f"{side}_start", start)
        results = results.withColumn(f"{side}_start", start)
    return (
        results.repartition(*_NETWORK_KEY)
        .sortWithinPartitions(*_NETWORK_KEY, *KICKOFF_ORDER)
        .select(
            *_NETWORK_KEY,
            "home_team",
            "away_team",
            "home_start",
            "away_start",
            "outcome",
        )
        .mapInPandas(replay_partition, _RATINGS_SCHEMA)
    )
