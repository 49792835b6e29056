import json
import random
from itertools import permutations

import pytest

from tests.builders import (
    MINI_SEASON,
    day,
    document,
    fixture,
    match,
    payload,
    payloads,
    raw,
    response,
    responses,
    scorer,
    standing,
)
from tests.compare import list_data_files
from tests.observe import measure_shuffle_write
from touchline.ingest.loader import CORRECTIONS_WIN, EARLIEST_WINS, INSERT_ONLY, Loader
from touchline.operators import skew
from touchline.runtime import temporary_settings
from touchline.sources.feeds import FEEDS, MATCHES, SCORERS, STANDINGS
from touchline.warehouse.table import BUCKETS_SETTING


def load(loader, *documents):
    return loader.load(payloads(loader.feed, *documents))


def stored(loader, *columns):
    return sorted(loader.table.read().select(*columns).collect())


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.entity)
def test_load_responses_is_idempotent(warehouse, feed):
    valid = response(feed, 1, document(feed, MINI_SEASON[feed]))
    responses_df = responses(valid, valid, response(feed, 2, "slow down", 429))
    loader = Loader(warehouse, feed)
    row_count = len(MINI_SEASON[feed])

    first = loader.load_responses(responses_df)
    assert (first.payloads, first.rejected, first.changes.inserted, first.skipped) == (
        2,
        1,
        row_count,
        0,
    )
    files_before = list_data_files(loader.table) | list_data_files(loader.quarantine)

    second = loader.load_responses(responses_df)
    assert (second.changes.inserted, second.changes.updated, second.skipped) == (
        0,
        0,
        row_count,
    )
    assert (
        list_data_files(loader.table) | list_data_files(loader.quarantine)
        == files_before
    )
    assert loader.quarantine.read().collect() == [
        (2, day(2), "bad_status", "slow down")
    ]


def test_append_preserves_existing_matches_and_files(warehouse):
    loader = Loader(warehouse, MATCHES)
    for _ in range(2):
        loader.import_history(raw(MATCHES, [fixture(1, season="2023"), fixture(3)]))
    files_before = list_data_files(loader.table)
    load(
        loader,
        payload(MATCHES, 1, [match(1), match(2, home_score=5), match(2), match(None)]),
    )
    assert stored(loader, "match_id", "season", "home_score") == [
        (1, "2023", None),
        (2, "2024", 5),
        (3, "2024", None),
    ]
    assert files_before < list_data_files(loader.table)


@pytest.mark.parametrize(
    ("rule", "winner"), [(INSERT_ONLY, 2), (EARLIEST_WINS, 1), (CORRECTIONS_WIN, 3)]
)
def test_merge_rule_selects_expected_match_version(warehouse, rule, winner):
    loader = Loader(warehouse, MATCHES, rule)
    for poll in (2, 3, 1):
        load(
            loader,
            payload(MATCHES, poll, [match(9, home_score=poll)], season=f"202{poll}"),
        )
    assert stored(loader, "home_score", "season", "inserted_at") == [
        (winner, f"202{winner}", day(winner))
    ]


def test_stored_score_is_independent_of_arrival_order(warehouse):
    goals_by_poll = {1: 1, 2: 7, 3: 1}
    arrival_orders = list(permutations([1, 2, 3]))
    loader = Loader(warehouse, MATCHES, CORRECTIONS_WIN)
    for polls in zip(*arrival_orders):
        versions = {
            10 * n + poll: match(n, home_score=goals_by_poll[poll])
            for n, poll in enumerate(polls)
        }
        load(
            loader,
            *(
                payload(MATCHES, payload_id, [version])
                for payload_id, version in versions.items()
            ),
        )
    assert stored(loader, "home_score") == [(1,)] * len(arrival_orders)


def test_updating_one_competition_rewrites_only_its_bucket(spark, warehouse):
    standings_df = raw(
        STANDINGS, [standing("A", competition=f"L{n}") for n in range(40)]
    )
    with temporary_settings(spark, {BUCKETS_SETTING: "5"}):
        Loader(warehouse, STANDINGS).import_history(standings_df)
    loader = Loader(warehouse, STANDINGS)
    files_before = list_data_files(loader.table)
    load(loader, payload(STANDINGS, 1, [standing("A", won=2)], competition="L7"))
    assert (len(files_before), len(files_before - list_data_files(loader.table))) == (
        5,
        1,
    )
    assert (
        stored(loader, "won") == [(1,)] * 39 + [(2,)]
        and loader.table.read_partition("2024").count() == 40
    )


def test_late_arriving_original_does_not_overwrite_correction(warehouse):
    load(Loader(warehouse, MATCHES, CORRECTIONS_WIN), payload(MATCHES, 2, [match(9)]))
    loader = Loader(warehouse, MATCHES, EARLIEST_WINS)
    load(loader, payload(MATCHES, 1, [fixture(9)]))
    assert stored(loader, "status") == [("FINISHED",)]


@pytest.mark.parametrize("broadcast_limit", [0, skew.BROADCAST_LIMIT_BYTES])
def test_upserts_overwrite_with_nulls_and_never_delete(
    warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    loader = Loader(warehouse, SCORERS)
    loader.import_history(
        raw(
            SCORERS, [scorer("PA", assists=3, inserted_at=day(99))] * 2 + [scorer("PB")]
        )
    )
    load(loader, payload(SCORERS, 1, [scorer("PA", None, 8), scorer("PE", assists=1)]))
    assert stored(loader, "player_name", "team", "goals", "assists") == [
        ("PA", None, 8, None),
        ("PB", "A", 1, None),
        ("PE", "A", 1, 1),
    ]
    assert len(set(stored(loader, "id"))) == 3


def test_existing_team_gets_new_standings_row_in_new_season(warehouse):
    loader = Loader(warehouse, STANDINGS)
    load(loader, payload(STANDINGS, 1, [standing("A", won=20)]))
    load(loader, payload(STANDINGS, 2, [standing("A", won=1)], season="2025"))
    assert stored(loader, "season", "won") == [("2024", 20), ("2025", 1)]


def test_rejected_snapshot_loads_no_rows_and_is_quarantined_as_text(warehouse):
    loader = Loader(warehouse, STANDINGS)
    rows_with_duplicates = [standing("B"), standing("C"), standing("C")]
    load(
        loader,
        payload(STANDINGS, 1, [standing("A")]),
        payload(STANDINGS, 2, rows_with_duplicates),
        payload(STANDINGS, 3, [standing("D"), standing(None)]),
        payload(STANDINGS, 4, [standing("E")], season=None),
        payload(STANDINGS, 5, []),
    )
    assert stored(loader, "team") == [("A",)]
    rejected = sorted(loader.quarantine.read().collect())
    assert [(row.payload_id, row.reason) for row in rejected] == [
        (2, "repeated_key"),
        (3, "null_key"),
        (4, "null_key"),
    ]
    assert json.loads(rejected[0].body) == document(STANDINGS, rows_with_duplicates)


@pytest.mark.parametrize(
    ("rule", "winner"), [(EARLIEST_WINS, 0), (CORRECTIONS_WIN, 29)]
)
def test_deduplicating_polls_avoids_shuffling_full_rows(spark, warehouse, rule, winner):
    # Use long, incompressible synthetic names so full rows dominate the shuffle size.
    names = [random.Random(seed).randbytes(2_000).hex() for seed in range(20)]
    fixtures = [fixture(match_id, name) for match_id, name in enumerate(names)]
    polls = [
        payload(MATCHES, poll, fixtures + [match(99)] * (poll == 7))
        for poll in range(30)
    ]
    payloads_df = payloads(MATCHES, *polls).repartition(30).localCheckpoint()
    loader = Loader(warehouse, MATCHES, rule)
    _, shuffle_bytes = measure_shuffle_write(spark, lambda: loader.load(payloads_df))
    assert stored(loader, "match_id", "inserted_at") == [
        *((n, day(winner)) for n in range(20)),
        (99, day(7)),
    ]
    assert shuffle_bytes < 8 * sum(map(len, names))


@pytest.mark.parametrize("broadcast_limit", [0, skew.BROADCAST_LIMIT_BYTES])
@pytest.mark.parametrize(("rule", "winner"), [(INSERT_ONLY, 5), (EARLIEST_WINS, 1)])
def test_reloading_matches_avoids_shuffling_full_rows(
    spark, warehouse, monkeypatch, broadcast_limit, rule, winner
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    # Use long, incompressible synthetic names so full rows dominate the shuffle size.
    names = [random.Random(seed).randbytes(2_000).hex() for seed in range(50)]
    existing = [fixture(match_id, name) for match_id, name in enumerate(names)]
    loader = Loader(warehouse, MATCHES, rule)
    loader.import_history(raw(MATCHES, existing[:25]))
    load(loader, payload(MATCHES, 5, [*existing[25:], match(98)]))
    polls = {
        1: [match(98)],
        6: existing,
        7: [match(0), match(98), match(99)],
        8: [match(99)],
    }
    _, shuffle_bytes = measure_shuffle_write(
        spark,
        lambda: load(loader, *(payload(MATCHES, n, rows) for n, rows in polls.items())),
    )
    unchanged = [
        (match_id, None if match_id < 25 else day(5)) for match_id in range(50)
    ]
    assert stored(loader, "match_id", "inserted_at") == [
        *unchanged,
        (98, day(winner)),
        (99, day(7)),
    ]
    assert shuffle_bytes < sum(map(len, names)) / 4
