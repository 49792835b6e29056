import re
from datetime import timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    START,
    arrow_table,
    day,
    fixture,
    match,
    payload,
    raw,
    response,
    scorer,
    standing,
)
from tests.observe import recorded_plans
from touchline.operators import skew
from touchline.sources.feeds import MATCHES, SCORERS, STANDINGS
from touchline.streaming.jobs import STREAMING_JOBS
from touchline.streaming.live_form import live_form
from touchline.streaming.replay import replay
from touchline.streaming.runner import read_arrivals
from touchline.warehouse.table import Table


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Provide a helper that lands one file per input stream, runs a job from its checkpoint, and returns its table."""
    file_ids = count()

    def land_and_run(job_name, *batches):
        job, streams = STREAMING_JOBS[job_name], []
        for index, (schema, rows) in enumerate(zip(job.schemas, batches)):
            folder = tmp_path / f"landing-{index}"
            folder.mkdir(exist_ok=True)
            if rows:
                pq.write_table(
                    arrow_table(rows, schema), folder / f"{next(file_ids)}.parquet"
                )
            streams.append(read_arrivals(spark, str(folder), schema))
        run = (
            partial(job.run, state_partitions=2)
            if "state_partitions" in job.options
            else job.run
        )
        return run(warehouse, *streams)

    return land_and_run


@pytest.fixture
def deliver_through_a_crash(deliver, monkeypatch):
    """Provide a helper that fails a micro-batch after its first table overwrite, then restarts the job to replay it."""
    original_overwrite = Table._overwrite

    def overwrite_then_crash(*args):
        original_overwrite(*args)
        raise OSError("lost the machine")

    def land_and_run(job_name, rows):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "_overwrite", overwrite_then_crash)
            deliver(job_name, rows)
        return deliver(job_name, [])

    return land_and_run


def poll(payload_id, offset_minutes, status_code):
    return response(
        MATCHES, payload_id, "é", status_code, START + timedelta(minutes=offset_minutes)
    )


def test_late_snapshot_inserts_new_teams_without_overwriting_existing(
    deliver, deliver_through_a_crash
):
    deliver(
        "standings",
        [payload(STANDINGS, 5, [standing("A", won=5), standing("B", won=5)])],
    )
    late_payload = payload(STANDINGS, 1, [standing("A"), standing("C")])
    standings_df = deliver_through_a_crash(
        "standings", [late_payload, payload(STANDINGS, 6, [standing("B", won=6)])]
    )
    assert sorted(standings_df.select("team", "won").collect()) == [
        ("A", 5),
        ("B", 6),
        ("C", 1),
    ]


def test_live_table_retracts_superseded_results(deliver, deliver_through_a_crash):
    deliver("live-table", [payload(MATCHES, 2, [match(1), match(2, "C", "D")])])
    corrections = [
        payload(MATCHES, 3, [match(1, away_score=3)], season="2025"),
        payload(MATCHES, 4, [fixture(2, "C", "D")]),
        payload(MATCHES, 1, [match(1, home_score=9)]),
    ]
    standings_df = deliver_through_a_crash("live-table", corrections)
    assert sorted(
        standings_df.select("season", "league_position", "team", "points").collect()
    ) == [
        ("2025", 1, "B", 3),
        ("2025", 2, "A", 0),
    ]


def test_unchanged_payload_does_not_rewrite_live_table_files(deliver):
    files = set(deliver("live-table", [payload(MATCHES, 1, [match(1)])]).inputFiles())
    assert (
        files
        and set(deliver("live-table", [payload(MATCHES, 2, [match(1)])]).inputFiles())
        == files
    )


def test_live_form_deduplicates_redelivered_match(deliver):
    deliver("live-form", [match(1), match(1)])
    assert deliver("live-form", [match(1), match(2, away_score=1)]).filter(
        "team = 'A'"
    ).first()[3:] == (2, 4, 4, "W D")


def test_late_match_is_ordered_by_event_time_and_counted_once(
    deliver, deliver_through_a_crash
):
    deliver("live-form", [match(match_id) for match_id in (2, 3, 4, 6, 7)])
    form_df = deliver_through_a_crash(
        "live-form", [match(5, away_score=2), match(1, away_score=1)]
    )
    assert form_df.filter("team = 'A'").first()[3:] == (7, 16, 12, "W W L W W")


def test_feed_health_deduplicates_and_counts_late_response_in_its_hourly_window(
    deliver, deliver_through_a_crash
):
    deliver(
        "feed-health", [poll(1, 59, 429), poll(2, 60, 200), poll(3, 90 * 24 * 60, 200)]
    )
    health_df = deliver_through_a_crash(
        "feed-health", [poll(1, 59, 429), poll(4, 0, None)]
    )
    assert sorted(health_df.drop("entity").collect()) == [
        (START, 2, 2, 1, 1, 4),
        (START + timedelta(hours=1), 1, 0, 0, 0, 2),
        (day(90), 1, 0, 0, 0, 2),
    ]


def test_late_response_merges_two_sessions(deliver, deliver_through_a_crash):
    assert (
        deliver(
            "retry-sessions", [poll(1, -11, 200), poll(2, 0, 500), poll(3, 20, 200)]
        ).count()
        == 3
    )
    sessions_df = deliver_through_a_crash("retry-sessions", [poll(4, 10, None)])
    assert [row[2:] for row in sorted(sessions_df.collect())] == [
        (START - timedelta(minutes=11), START - timedelta(minutes=11), 1, 0, True),
        (START, START + timedelta(minutes=20), 3, 2, True),
    ]


def test_sessionization_prunes_to_relevant_week_partitions(deliver):
    before_monday = (16 * 24 - 14) * 60 - 5
    deliver(
        "retry-sessions",
        [
            poll(1, 0, 200),
            poll(2, before_monday, 500),
            poll(3, before_monday + 10, 500),
        ],
    )
    with recorded_plans() as plans:
        sessions_df = deliver("retry-sessions", [poll(4, before_monday + 20, 200)])
    assert sorted(row.attempts for row in sessions_df.collect()) == [1, 3]
    filters = re.findall(
        r"FileScan parquet \S+\.poll_slots.*PartitionFilters: \[(.*?)\]",
        "\n".join(plans),
    )
    assert all(filters) and any(">= 2024-08-26" in predicate for predicate in filters)


def test_crosscheck_joins_late_records_exactly_once(spark, deliver):
    conf_before = spark.conf.getAll
    snapshot = payload(
        STANDINGS, 1, [standing("A", goals_for=2), standing("A", goals_for=4)]
    )
    scorers = [scorer("P", goals=3), scorer("R", "B"), scorer("Q", goals=2)]
    deliver("crosscheck", [snapshot, payload(STANDINGS, 300, [standing("A")])], [])
    scorer_payloads = [
        payload(SCORERS, 2, scorers),
        payload(SCORERS, 3, scorers, day(2) + timedelta(microseconds=1)),
    ]
    assert deliver("crosscheck", [snapshot], scorer_payloads * 2).collect() == [
        (1, 2, "A", "League", "2024", 4, 5, True)
    ]
    assert spark.conf.getAll == conf_before


def test_live_form_compares_only_ids_for_non_duplicate_matches(warehouse):
    with recorded_plans() as plans:
        form_df = replay(
            live_form, warehouse, raw(MATCHES, map(match, range(12))), deliveries=2
        )
    assert sorted(row[2:] for row in form_df.collect()) == [
        ("A", 12, 36, 15, "W W W W W"),
        ("B", 12, 0, 0, "L L L L L"),
    ]
    assert plans and not any("first(home_team" in plan for plan in plans)


@pytest.mark.parametrize("broadcast_limit", [0, skew.BROADCAST_LIMIT_BYTES])
def test_live_form_deduplicates_within_and_across_batches(
    warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    matches = [
        match(match_id) for match_id in range(12) for _ in range(1 + match_id % 4)
    ]
    form_df = replay(live_form, warehouse, raw(MATCHES, matches), deliveries=2)
    assert sorted(row[2:] for row in form_df.collect()) == [
        ("A", 12, 36, 15, "W W W W W"),
        ("B", 12, 0, 0, "L L L L L"),
    ]
