"""Python reference implementations of the algorithms that cannot be expressed in SQL."""

from collections import Counter, defaultdict

import numpy as np


def filter_valid_results(matches: list[dict], *extra_columns: str) -> list[dict]:
    required_columns = [
        "home_team",
        "away_team",
        "home_score",
        "away_score",
        *extra_columns,
    ]
    return [
        match
        for match in matches
        if match["status"] == "FINISHED"
        and all(match[column] is not None for column in required_columns)
        and match["home_team"] != match["away_team"]
    ]


def home_outcome_score(match: dict) -> float:
    return (np.sign(match["home_score"] - match["away_score"]) + 1) / 2


def components(edges: list[tuple]) -> set[frozenset]:
    component_by_node: dict = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def elo(matches: list[dict]) -> dict:
    histories = defaultdict(lambda: [1500.0])
    results = filter_valid_results(matches, "competition", "match_date")
    for match in sorted(
        results, key=lambda match: (match["match_date"], match["match_id"])
    ):
        home, away = (
            histories[match["competition"], match[side]]
            for side in ("home_team", "away_team")
        )
        delta = 20 * (
            home_outcome_score(match) - 1 / (1 + 10 ** ((away[-1] - home[-1]) / 400))
        )
        home.append(home[-1] + delta)
        away.append(away[-1] - delta)
    return {
        key: (len(history) - 1, history[-1], max(history))
        for key, history in histories.items()
    }


def _index_nodes(pairs: list[tuple]) -> dict:
    return {node: i for i, node in enumerate({node for pair in pairs for node in pair})}


def schedule_ratings(matches: list[dict]) -> dict:
    results = filter_valid_results(matches, "season")
    pairs = [
        ((match["season"], match["home_team"]), (match["season"], match["away_team"]))
        for match in results
    ]
    index = _index_nodes(pairs)
    matchups = np.zeros((len(index), len(index)))
    wins = np.zeros(len(index))
    losses = np.zeros(len(index))
    for pair, match in zip(pairs, results):
        indices = [index[team] for team in pair]
        won = [home_outcome_score(match) == 1, home_outcome_score(match) == 0]
        matchups[indices, indices[::-1]] += 1
        wins[indices] += won
        losses[indices] += won[::-1]
    games = matchups.sum(axis=1)
    ratings = np.linalg.solve(np.diag(2 + games) - matchups, 1 + (wins - losses) / 2)
    return dict(
        zip(index, zip(games, wins, losses, ratings, matchups @ ratings / games))
    )


def win_graph_scores(matches: list[dict]) -> dict:
    results = filter_valid_results(matches)
    pairs = [(match["home_team"], match["away_team"]) for match in results]
    index = _index_nodes(pairs)
    games = Counter(team for pair in pairs for team in pair)
    weights = np.zeros((len(index), len(index)))
    for (home, away), match in zip(pairs, results):
        weights[index[away], index[home]] += home_outcome_score(match)
        weights[index[home], index[away]] += 1 - home_outcome_score(match)
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(index), 1 / len(index))
    for _ in range(20):
        scores = 0.15 / len(index) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    return {(team,): (games[team], scores[i]) for team, i in index.items()}
