import os
import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from threading import Barrier

import pytest
from py4j.protocol import Py4JError

from tests.builders import (
    correction,
    day,
    document,
    frame,
    match,
    payload,
    payloads,
    raw,
    response,
    responses,
    scorer,
    standing,
    write_dataset,
)
from tests.compare import to_multiset, list_data_files
from tests.observe import recorded_plans, measure_shuffle_write
from touchline.ingest.loader import CORRECTIONS_WIN, Loader
from touchline.models.build import FORM_MART, STANDINGS_MART, rebuild_models
from touchline.models.staging import STG_SCORERS
from touchline.operators import skew
from touchline.plans.backlog import Backlog, Task
from touchline.plans.gated import gated_build
from touchline.plans.incremental import update_league_table, update_team_form
from touchline.plans.lock import RunInProgress, run_lock
from touchline.plans.queries import sync_match_results
from touchline.plans.refresh import daily_refresh, import_history, refresh_competitions
from touchline.plans.repair import repair_grain
from touchline.plans.replay import replay_quarantine
from touchline.runtime import temporary_settings
from touchline.sources.datasets import Dataset
from touchline.sources.feeds import CORRECTION_SCHEMA, MATCHES, SCORERS, STANDINGS
from touchline.sources.files import Folder
from touchline.warehouse.catalog import Warehouse
from touchline.warehouse.layout import MART_STANDINGS, MART_TEAM_FORM, RAW_SCORERS


class Stopped(Exception):
    pass


def stop(*arguments):
    raise Stopped


def setup_mart(warehouse, feed, mart, rows):
    loader = Loader(warehouse, feed)
    loader.import_history(raw(feed, rows))
    mart.rebuild(warehouse, mart.source.apply(loader.table.read()))
    return warehouse.table(mart.spec)


def make_daily_scorer_responses(days):
    bodies = [
        document(SCORERS, [scorer("Regular", goals=offset), scorer(f"Guest {offset}")])
        for offset in days
    ]
    return responses(
        *(response(SCORERS, offset, body) for offset, body in zip(days, bodies))
    )


def test_staging_view_reflects_subsequent_loads(warehouse):
    loader = Loader(warehouse, SCORERS)
    STG_SCORERS.publish(warehouse)
    for goals in (1, 2):
        loader.load(
            payloads(SCORERS, payload(SCORERS, goals, [scorer("P", goals=goals)]))
        )
        view_df = warehouse.spark.sql(
            f"SELECT goals, assists FROM {warehouse.qualified('stg_scorers')}"
        )
        assert view_df.collect() == [(goals, 0)]


def test_backlog_resumes_from_first_unlogged_task(spark, warehouse, tmp_path):
    responses_df = make_daily_scorer_responses([1, 2, 3])
    tasks = [Task(day(n).date(), "scorers") for n in (1, 2, 3)]
    with pytest.raises(Stopped):
        Backlog(warehouse, responses_df).run(
            after_write=lambda task: task == tasks[1] and stop()
        )

    resumed_tasks = []
    restarted_warehouse = Warehouse(spark, warehouse.location, database="restarted")
    run_log_df = Backlog(restarted_warehouse, responses_df).run(
        after_write=resumed_tasks.append
    )
    assert resumed_tasks == tasks[1:]
    assert [row.table_rows for row in sorted(run_log_df.collect())] == [2, 3, 4]

    bulk_loader = Loader(Warehouse(spark, str(tmp_path / "at_once")), SCORERS)
    bulk_loader.load_responses(responses_df)
    assert to_multiset(restarted_warehouse.table(RAW_SCORERS).read()) == to_multiset(
        bulk_loader.table.read()
    )


@pytest.mark.parametrize("failures", [3, 4])
def test_backlog_retries_task_three_times(warehouse, monkeypatch, failures):
    side_effects = iter([stop] * failures + [Loader.load_responses])
    monkeypatch.setattr(
        Loader, "load_responses", lambda *arguments: next(side_effects)(*arguments)
    )
    backlog = Backlog(
        warehouse, make_daily_scorer_responses([1]), retry_delay=timedelta(0)
    )
    if failures > 3:
        with pytest.raises(Stopped):
            backlog.run()
    else:
        backlog.run()
    assert len(backlog.pending()) == failures - 3


def test_second_run_is_rejected_while_lock_is_held(warehouse, monkeypatch):
    def fail_once(*arguments):
        monkeypatch.undo()
        raise Py4JError("the file system is briefly away")

    monkeypatch.setattr(Folder, "touch_marker", fail_once)
    lease = timedelta(seconds=2)
    with run_lock(warehouse, lease):
        with pytest.raises(RunInProgress):
            Backlog(warehouse, responses()).run()
        time.sleep(2.5)
        with pytest.raises(RunInProgress), run_lock(warehouse, lease):
            pass
    assert Backlog(warehouse, responses()).run().isEmpty()


def test_concurrent_runs_never_both_acquire_lock(warehouse):
    barrier = Barrier(2, timeout=60)

    def try_acquire_lock(_):
        barrier.wait()
        try:
            with run_lock(warehouse):
                barrier.wait()
                return True
        except RunInProgress:
            barrier.wait()
            return False

    with ThreadPoolExecutor(2) as pool:
        assert not any(
            all(list(pool.map(try_acquire_lock, range(2)))) for _ in range(25)
        )


def test_stale_lock_expires_without_being_deleted(spark, tmp_path):
    stale_lock = tmp_path / "_locks" / "1"
    stale_lock.parent.mkdir()
    stale_lock.touch()
    os.utime(stale_lock, (0, 0))
    with run_lock(Warehouse(spark, str(tmp_path))):
        assert len(list(stale_lock.parent.glob("[!.]*"))) == 2
    assert list(stale_lock.parent.iterdir()) == [stale_lock]


def test_competition_failing_quality_gate_keeps_previous_rows(warehouse):
    matches_loader = Loader(warehouse, MATCHES, CORRECTIONS_WIN)
    standings_loader = Loader(warehouse, STANDINGS)
    matches_loader.import_history(raw(MATCHES, [match(1)]))
    standings_loader.import_history(
        raw(STANDINGS, [standing("A"), standing("Z", competition="Other")])
    )
    gated_build(warehouse)

    invalid = payload(STANDINGS, 1, [standing("A", won=2, points=99)])
    standings_loader.load(
        payloads(
            STANDINGS,
            invalid,
            payload(STANDINGS, 2, [standing("Z", won=2)], competition="Other"),
        )
    )
    matches_loader.load(
        payloads(MATCHES, payload(MATCHES, 3, [match(1, status="CANCELLED")]))
    )
    assert sorted(gated_build(warehouse).collect()) == [
        ("mart_standings", "League", 1, "skipped", 0),
        ("mart_standings", "Other", 0, "published", 1),
        ("mart_team_form", "League", 0, "published", 0),
    ]
    assert dict(
        warehouse.table(MART_STANDINGS).read().select("team", "points").collect()
    ) == {"A": 3, "Z": 6}
    assert warehouse.table(MART_TEAM_FORM).read().isEmpty()


def test_interrupted_gated_build_leaves_previous_mart_intact(warehouse, monkeypatch):
    standings = [standing("A"), standing("Z", competition="Ended", season="2020")]
    mart = setup_mart(warehouse, STANDINGS, STANDINGS_MART, standings)
    setup_mart(warehouse, MATCHES, FORM_MART, [match(1)])
    Loader(warehouse, STANDINGS).load(
        payloads(STANDINGS, payload(STANDINGS, 1, [standing("B")], season="2025"))
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr("touchline.warehouse.published.PublishedTable.publish", stop)
        gated_build(warehouse)
    assert dict(mart.read().select("team", "season").collect()) == {
        "A": "2024",
        "Z": "2020",
    }
    gated_build(warehouse)
    assert dict(mart.read().select("team", "season").collect()) == {
        "B": "2025",
        "Z": "2020",
    }


def test_new_season_replaces_previous_without_rewriting_other_competitions(warehouse):
    standings = [standing("A"), standing("Z", competition="Ended", season="2020")]
    mart = setup_mart(warehouse, STANDINGS, STANDINGS_MART, standings)
    ended_season_files = list_data_files(mart, "2020")
    snapshot_df = payloads(
        STANDINGS, payload(STANDINGS, 1, [standing("B")], season="2025")
    )
    for _ in range(2):
        updated_df = update_league_table(warehouse, snapshot_df).select(
            "team", "season", "refreshed"
        )
        assert sorted(updated_df.collect()) == [
            ("B", "2025", True),
            ("Z", "2020", False),
        ]
    assert ended_season_files and list_data_files(mart, "2020") == ended_season_files


@pytest.mark.parametrize(
    "step",
    ["touchline.models.build.Mart.refresh", "touchline.ingest.loader.Loader.commit"],
)
def test_interrupted_update_completes_on_rerun(warehouse, monkeypatch, step):
    setup_mart(warehouse, MATCHES, FORM_MART, [match(1)])
    moved_match_df = payloads(
        MATCHES, payload(MATCHES, 1, [match(1, away_score=4)], competition="Cup")
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(step, stop)
        update_team_form(warehouse, moved_match_df)
    updated_df = update_team_form(warehouse, moved_match_df).select(
        "competition", "team", "form_string"
    )
    assert sorted(updated_df.collect()) == [("Cup", "A", "L"), ("Cup", "B", "W")]


def setup_history(warehouse, folder, **tables):
    dataset = Dataset(warehouse.spark, write_dataset(folder / "data", tables))
    import_history(warehouse, dataset)
    return dataset


def test_mart_builds_and_updates_prune_to_current_season_partitions(
    warehouse, tmp_path
):
    matches = [match(1, season="2020"), match(2)]
    setup_history(
        warehouse,
        tmp_path,
        raw_matches=matches,
        raw_standings=[standing("A", season="2020"), standing("A")],
    )
    with recorded_plans() as plans:
        rebuild_models(warehouse)
        update_league_table(
            warehouse, payloads(STANDINGS, payload(STANDINGS, 1, [standing("B")]))
        )
        update_team_form(warehouse, payloads(MATCHES, payload(MATCHES, 1, [match(3)])))
    mart_plans = [
        plan for plan in plans if "points_per_game" in plan and ".raw_" in plan
    ]
    filters = re.findall(
        r"FileScan parquet \S+\.raw_.*PartitionFilters: \[(.*?)\]",
        "\n".join(mart_plans),
    )
    assert (
        len(mart_plans) == 4
        and filters
        and all(re.search(r"part#.* = 2024\)$", predicate) for predicate in filters)
    )


def test_daily_refresh_scans_responses_once(warehouse, tmp_path):
    response_rows = [
        response(MATCHES, 1, document(MATCHES, [match(1)])),
        response(SCORERS, 2, "slow down", 429),
    ]
    dataset = Dataset(
        warehouse.spark,
        write_dataset(tmp_path / "data", {"feed_responses": response_rows}),
    )
    with recorded_plans() as plans:
        daily_refresh(warehouse, dataset.responses)
    assert len(re.findall("FileScan .*feed_responses", "\n".join(plans))) == 1


def test_late_response_triggers_reprocessing_of_its_date(warehouse):
    def make_response(payload_id, days, *matches):
        return response(
            MATCHES, payload_id, document(MATCHES, matches), fetched_at=day(days)
        )

    on_time = [
        make_response(1, 1, match(1)),
        make_response(2, 2, match(2, home_score=5)),
    ]
    late = make_response(3, 1.1, match(2), match(3))
    Backlog(warehouse, responses(*on_time), retries=0).run()
    backlog = Backlog(warehouse, responses(*on_time, late), retries=0)
    assert backlog.pending() == [Task(day(1).date(), "matches")]
    assert [row.responses for row in sorted(backlog.run().collect())] == [
        2,
        1,
    ] and backlog.pending() == []
    scores_df = Loader(warehouse, MATCHES).table.read().select("match_id", "home_score")
    assert dict(scores_df.collect()) == {1: 1, 2: 1, 3: 1}


def test_replayed_response_loads_once_and_is_removed_from_quarantine(warehouse):
    def make_body(**goals_by_player):
        return document(
            SCORERS,
            [scorer(name, goals=goals) for name, goals in goals_by_player.items()],
        )

    # Two synthetic failures, a valid body with an unusual status, and a newer response that loads immediately.
    cases = [
        (1, "<html>", 200),
        (2, "slow down", 429),
        (3, make_body(R=3), 203),
        (4, make_body(P=4), 200),
    ]
    loader = Loader(warehouse, SCORERS)
    loader.load_responses(responses(*(response(SCORERS, *args) for args in cases)))
    corrections = [
        correction(7, 1, None, 500),
        correction(8, 1, make_body(P=1, Q=1)),
        correction(9, 2, "{"),
    ]
    report_df = replay_quarantine(
        warehouse, frame(corrections, CORRECTION_SCHEMA), passing=(200, 203)
    ).drop("entity")
    assert sorted(report_df.collect()) == [
        (1, 8, "accepted", 1),
        (2, 9, "malformed", 0),
        (3, None, "accepted", 1),
    ]
    assert dict(loader.table.read().select("player_name", "goals").collect()) == {
        "P": 4,
        "Q": 1,
        "R": 3,
    }
    assert loader.quarantine.read().collect() == [(2, day(2), "bad_json", "{")]

    files_before = list_data_files(loader.table) | list_data_files(loader.quarantine)
    assert (
        replay_quarantine(
            warehouse, frame(corrections, CORRECTION_SCHEMA), passing=(200, 203)
        ).count()
        == 1
    )
    assert (
        list_data_files(loader.table) | list_data_files(loader.quarantine)
        == files_before
    )


def test_competition_refresh_does_not_load_or_validate_other_competitions(
    warehouse, tmp_path
):
    setup_history(
        warehouse,
        tmp_path,
        raw_standings=[standing("A"), standing("Z", competition="Other", points=99)],
    )
    rebuild_models(warehouse)
    selected_response = response(STANDINGS, 1, document(STANDINGS, [standing("A", 2)]))
    other_response = response(
        STANDINGS, 2, document(STANDINGS, [standing("Z", 2)], "Other"), code="O"
    )
    result = refresh_competitions(
        warehouse, responses(selected_response, other_response), ["L", "unknown"]
    )
    assert result.competitions.collect() == [("League",)]
    assert [row.passed for row in result.report.collect()] == [True] * 23
    assert dict(
        warehouse.table(MART_STANDINGS).read().select("team", "points").collect()
    ) == {"A": 6, "Z": 99}


def test_rebuild_reports_changed_teams(warehouse):
    old_rows = [standing("Same", 9), standing("Gone", 2), standing("Doubled")]
    new_rows = [
        standing("Same", 9),
        standing("New", 3),
        standing("Doubled"),
        standing("Doubled"),
    ]
    for standings in (old_rows, new_rows):
        STANDINGS_MART.rebuild(
            warehouse, STANDINGS_MART.source.apply(raw(STANDINGS, standings))
        )
    assert [row[2:] for row in sorted(STANDINGS_MART.changes(warehouse).collect())] == [
        ("Doubled", "changed", "2024", "2024", 3, 3, 3, 3),
        ("Gone", "removed", "2024", None, 6, None, 2, None),
        ("New", "added", None, "2024", None, 9, None, 2),
    ]


def test_repair_archives_duplicates_once_without_rewriting_clean_partitions(
    warehouse, tmp_path
):
    duplicate_rows = [
        scorer("P", assists=0, competition=None),
        scorer("P", competition=None, inserted_at=day(9)),
    ]
    retained_rows = [scorer("P", competition=None), scorer("P", season="2020")]
    setup_history(warehouse, tmp_path, raw_scorers=duplicate_rows + retained_rows)
    table = warehouse.table(RAW_SCORERS)
    clean_partition_files = {
        path for path in list_data_files(table) if "part=2020" in path
    }
    for _ in range(2):
        assert sorted(
            repair_grain(warehouse)
            .select("id", "action", "kept_id", "conflicting")
            .collect()
        ) == [
            (0, "archived", 2, True),
            (1, "archived", 2, False),
            (2, "kept", 2, False),
            (3, "kept", 3, False),
        ]
    assert clean_partition_files and clean_partition_files < list_data_files(table)


@pytest.mark.parametrize("broadcast_limit", [0, skew.BROADCAST_LIMIT_BYTES])
def test_sync_classifies_unchanged_matches_without_shuffling_them(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    poll = payload(MATCHES, 1, [match(1), match(2, home_score=5), match(3_000)])
    folder = write_dataset(
        tmp_path, {"raw_matches": map(match, range(3_000)), "match_payloads": [poll]}
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actions_df = sync_match_results(spark, folder).select("match_id", "action")
        shuffled_rows, _ = measure_shuffle_write(spark, actions_df.collect)
    assert dict(actions_df.collect()) == dict.fromkeys(range(3_000), "unchanged") | {
        2: "updated",
        3_000: "inserted",
    }
    assert actions_df.count() == 3_001 and shuffled_rows < 100


def test_backlog_does_not_shuffle_history_for_each_day(spark, warehouse, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 0)
    Loader(warehouse, MATCHES).import_history(raw(MATCHES, map(match, range(5_000))))
    polls = [
        response(MATCHES, n, document(MATCHES, [match(0), match(5_000 + n)]))
        for n in range(2)
    ]
    backlog = Backlog(warehouse, responses(*polls), retries=0)
    shuffled_rows, _ = measure_shuffle_write(spark, backlog.run)
    assert sorted(entry.table_rows for entry in backlog.finished().collect()) == [
        5_001,
        5_002,
    ]
    assert shuffled_rows < 500


@pytest.mark.parametrize("failed_first", [0, 200])
def test_daily_responses_are_decoded_across_multiple_partitions(
    spark, warehouse, monkeypatch, failed_first
):
    # Synthetic errors and player names. The names are long and random so they do not compress.
    errors = [response(SCORERS, n, "", 503, day(1)) for n in range(failed_first)]
    bodies = {
        n: document(SCORERS, [scorer(random.Random(n).randbytes(2_000).hex())])
        for n in range(1_000, 2_500)
    }
    landed_df = responses(
        *errors,
        *(response(SCORERS, n, body, fetched_at=day(1)) for n, body in bodies.items()),
    )
    loads, original_commit = [], Loader.commit
    monkeypatch.setattr(
        Loader,
        "commit",
        lambda loader, load: loads.append(load) or original_commit(loader, load),
    )
    # Simulate a high-volume day by forcing more input splits than there are cores.
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        run_log_df = Backlog(warehouse, landed_df.coalesce(1), retries=0).run()
    assert run_log_df.collect() == [
        (day(1).date(), "scorers", 1_500 + failed_first, failed_first, 1_500)
    ]
    partition_counts_df = (
        loads[0]
        .accepted.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(dict(partition_counts_df.collect()).values()) <= 600
