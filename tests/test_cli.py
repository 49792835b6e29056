import json

import pytest

from tests.builders import (
    MINI_SEASON,
    document,
    fixture,
    match,
    payload,
    response,
    responses,
    scorer,
    standing,
    write_dataset,
)
from touchline import cli
from touchline.plans.lock import run_lock
from touchline.registry import all_queries
from touchline.runtime import temporary_settings
from touchline.sources.feeds import MATCHES, SCORERS, STANDINGS
from touchline.sources.jdbc import Database, read_jdbc
from touchline.sources.landing import land_responses
from touchline.streaming.source_health import FEED_HEALTH
from touchline.warehouse.layout import (
    MART_STANDINGS,
    MART_TEAM_FORM,
    QUARANTINE_TABLES,
    RAW_MATCHES,
)


@pytest.fixture
def run(warehouse):
    return lambda command, *args: cli.main(
        [command, "--warehouse", warehouse.location, *map(str, args)]
    )


def test_refresh_succeeds_on_valid_documents(run, warehouse, tmp_path):
    for feed, rows in MINI_SEASON.items():
        (tmp_path / feed.entity).mkdir()
        (tmp_path / feed.entity / "today.json").write_text(
            json.dumps(document(feed, rows))
        )
    assert run("refresh", "--responses", tmp_path, "--format", "documents") == cli.DONE
    assert warehouse.table(MART_TEAM_FORM).read().count() == 4


def test_failed_checks_set_exit_code_and_block_mart_only_when_gated(
    run, warehouse, tmp_path
):
    data_dir = write_dataset(
        tmp_path / "data", {"raw_standings": [standing("A", points=99)]}
    )
    mart = warehouse.table(MART_STANDINGS)
    assert run("import", "--data", data_dir) == cli.DONE
    assert (run("build", "--gated"), mart.read().count()) == (cli.CHECKS_FAILED, 0)
    assert (
        run("refresh", "--responses", f"{data_dir}/feed_responses.parquet")
        == cli.CHECKS_FAILED
    )
    assert mart.read().count() == 1
    assert run("check") == cli.CHECKS_FAILED


def test_load_build_update_and_export(spark, run, tmp_path):
    initial_dir = write_dataset(
        tmp_path / "first",
        {"standing_payloads": [payload(STANDINGS, 1, [standing("A")])]},
    )
    update_dir = write_dataset(
        tmp_path / "second", {"match_payloads": [payload(MATCHES, 2, [match(1)])]}
    )
    assert [
        run("load", "--data", initial_dir),
        run("build"),
        run("update", "--data", update_dir),
    ] == [cli.DONE] * 3
    assert run("export", "mart_standings") == cli.BAD_USAGE
    database = Database.embedded(spark)
    with temporary_settings(spark, {"spark.touchline.jdbc.url": database.url}):
        assert (
            run("export", "mart_standings")
            == run("export", "mart_team_form")
            == cli.DONE
        )
    assert read_jdbc(spark, database, "mart_standings", "points").count() == 1
    assert read_jdbc(spark, database, "mart_team_form", "total_points").count() == 2


def test_backlog_and_streams_share_landing_directory(run, warehouse, tmp_path):
    landing_dir = str(tmp_path / "landing")
    format_args = ("--format", "json-lines")
    land_responses(
        responses(response(MATCHES, 1, document(MATCHES, [fixture(1)]))), landing_dir
    )
    assert run("backlog", "--responses", landing_dir, *format_args) == cli.DONE

    # The second document is corrupted on purpose.
    valid_doc = document(MATCHES, [match(1)])
    corrupt_doc = document(SCORERS, [scorer("P", goals="two")])
    land_responses(
        responses(response(MATCHES, 2, valid_doc), response(SCORERS, 3, corrupt_doc)),
        landing_dir,
    )
    assert (
        run(
            "stream",
            "responses",
            landing_dir,
            *format_args,
            "--update-matches",
            "--files-per-batch",
            2,
        )
        == cli.DONE
    )
    assert (
        run("stream", "feed-health", landing_dir, *format_args, "--state-partitions", 2)
        == cli.DONE
    )

    assert warehouse.table(RAW_MATCHES).read().select("status").collect() == [
        ("FINISHED",)
    ]
    assert warehouse.table(QUARANTINE_TABLES[SCORERS]).read().select(
        "reason"
    ).collect() == [("bad_type",)]
    assert sorted(
        row.entity for row in warehouse.table(FEED_HEALTH).read().collect()
    ) == ["matches"] * 2 + ["scorers"]


@pytest.mark.parametrize(
    "arguments",
    [
        ["check"],
        ["build"],
        ["export", "raw_matches"],
        ["stream", "crosscheck", "one-folder"],
        ["stream", "matches", "one-folder", "--format", "json-lines"],
    ],
)
def test_rejects_invalid_directory_or_format(spark, run, arguments):
    with temporary_settings(
        spark, {"spark.touchline.jdbc.url": Database.embedded(spark).url}
    ):
        assert run(*arguments) == cli.BAD_USAGE


def test_single_competition_refresh_then_replay_and_repair(run, warehouse, tmp_path):
    body = document(STANDINGS, [standing("A")])
    feed_responses = [
        response(STANDINGS, 1, body, 203),
        response(STANDINGS, 2, body, 500, code="Other"),
    ]
    responses_path = (
        write_dataset(tmp_path / "data", {"feed_responses": feed_responses})
        + "/feed_responses.parquet"
    )
    assert (
        run("refresh", "--responses", responses_path, "--competitions", "L") == cli.DONE
    )
    quarantine = warehouse.table(QUARANTINE_TABLES[STANDINGS])
    assert quarantine.read().select("payload_id").collect() == [(1,)]
    assert run("replay", "--passing", 200, 203) == run("repair") == cli.DONE
    assert quarantine.read().isEmpty()


def test_locked_warehouse_returns_busy_exit_code(run, warehouse, tmp_path):
    assert run("import", "--data", write_dataset(tmp_path / "data", {})) == cli.DONE
    with run_lock(warehouse):
        assert run("build") == cli.BUSY


def test_queries_are_listed_and_run_by_name(spark, sample, tmp_path, capsys):
    assert cli.main(["queries"]) == cli.DONE
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    assert (
        cli.main(
            [
                "query",
                "unknown_statuses",
                "--data",
                sample,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == cli.DONE
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
