from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import match, payload, payloads
from touchline.analytics import queries, sketches
from touchline.sources.feeds import MATCHES


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def read(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def ids_by_payload(folder):
    deduped = {
        row["payload_id"]: row for row in read(folder, "match_payloads")
    }.values()
    return [
        (
            row["fetched_at"].date(),
            [record and record["id"] for record in row["matches"] or []],
        )
        for row in deduped
    ]


def approx_distinct_count(values):
    return pytest.approx(len(set(values) - {None}), rel=0.05, abs=0.5)


def test_participant_estimates_are_within_tolerance(spark, folder):
    pairs_by_season = defaultdict(list)
    for row in read(folder, "raw_matches"):
        for season in {row["season"], None} if row["season"] is not None else ():
            pairs_by_season[season].append(
                frozenset([row["home_team"], row["away_team"]])
            )
    estimates = queries.approx_season_participants(spark, folder).collect()
    assert len(estimates) == len(pairs_by_season)
    for row in estimates:
        pairs = pairs_by_season[row.season]
        assert (row.level, row.matches) == (
            "all" if row.season is None else "season",
            len(pairs),
        )
        assert row.approx_teams == approx_distinct_count(
            team for pair in pairs for team in pair
        )
        assert row.approx_pairings == approx_distinct_count(
            pair for pair in pairs if len(pair - {None}) == 2
        )


def test_feed_growth_estimates_are_within_tolerance(spark, folder):
    polls = ids_by_payload(folder)
    estimates = queries.approx_feed_growth(spark, folder).collect()
    assert {row.fetch_date: row.payloads for row in estimates} == Counter(
        date for date, _ in polls
    )
    for row in estimates:
        daily_ids = [
            match_id
            for date, ids in polls
            if date == row.fetch_date
            for match_id in ids
        ]
        cumulative_ids = [
            match_id
            for date, ids in polls
            if date <= row.fetch_date
            for match_id in ids
        ]
        assert row[2:] == (
            len(daily_ids),
            approx_distinct_count(daily_ids),
            approx_distinct_count(cumulative_ids),
        )


def test_feed_growth_updates_incrementally_from_stored_summaries(warehouse):
    summary_table = warehouse.table(sketches.FEED_DAYS)
    for payload_id, ids in {0: [], 1: [1, 2], 900: [2, 3, None]}.items():
        summary_df = sketches.summarize_feed_days(
            payloads(MATCHES, payload(MATCHES, payload_id, map(match, ids)))
        )
        summary_table.merge(summary_df, ["fetch_date"], F.lit(True))
    growth = sorted(sketches.estimate_feed_growth(summary_table.read()).collect())
    assert [row[1:] for row in growth] == [(1, 0, 0, 0), (1, 2, 2, 2), (1, 3, 2, 3)]


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    rates = defaultdict(list)
    for row in read(folder, "raw_standings"):
        if row["season"] is not None and (row["played"] or 0) > 0:
            rates[row["season"], "points_per_game"].append(
                (row["points"] or 0) / row["played"]
            )
            rates[row["season"], "goals_per_game"].append(
                (row["goals_for"] or 0) / row["played"]
            )
    estimates = queries.approx_rate_quantiles(spark, folder).collect()
    assert len(estimates) == 5 * len(rates)
    for row in estimates:
        values, quantile = rates[row.season, row.metric], row.percentile / 100
        assert row.row_count == len(values) and row.approx_value in values
        assert (
            sum(value < row.approx_value for value in values)
            <= (quantile + 0.01) * len(values) + 1
        )
        assert (
            sum(value <= row.approx_value for value in values)
            >= (quantile - 0.01) * len(values) - 1
        )


def test_match_screen_has_no_false_negatives_and_few_false_positives(spark, folder):
    stored_ids = {row["match_id"] for row in read(folder, "raw_matches")}
    incoming_counts = Counter(
        match_id
        for _, ids in ids_by_payload(folder)
        for match_id in ids
        if match_id is not None
    )
    screened_rows = queries.unseen_match_screen(spark, folder).collect()
    assert {row.match_id: row.records for row in screened_rows} == incoming_counts
    flagged_ids = {row.match_id for row in screened_rows if row.maybe_stored}
    assert flagged_ids >= incoming_counts.keys() & stored_ids
    assert (
        len(flagged_ids - stored_ids)
        <= 0.02 * len(incoming_counts.keys() - stored_ids) + 1
    )
