"""Check that every query with a SQL definition returns the same columns, types and rows as that definition."""

import re

import pytest

from tests.builders import write_dataset
from tests.compare import assert_same_table, get_physical_plan, run_sql
from tests.observe import recorded_plans
from touchline.definitions import SQL_FILES, load_sql_definition
from touchline.registry import all_queries
from touchline.runtime import temporary_settings

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in SQL_FILES]
TIMELINE_QUERIES = [
    "fixture_preview",
    "match_change_log",
    "rest_day_effect",
    "rolling_form",
    "standings_at_kickoff",
    "standings_history",
    "standings_regressions",
    "team_streaks",
]
QUERIES_REQUIRING_ROWS = [
    "approx_season_participants",
    "club_identity_resolution",
    "competition_refresh",
    "daily_refresh",
    "incremental_team_form",
    "match_goals_forecast",
    "match_outcome_forecast",
    "quarantine_replay",
    "repair_snapshot_grain",
    "scan_landed_files",
    "schedule_adjusted_ratings",
    "season_points_forecast",
    "stream_snapshot_crosscheck",
    "team_profile_clusters",
    "unseen_match_screen",
    "warehouse_database_exchange",
    "win_graph_rank",
]


def assert_matches_reference_sql(spark, query_name, data_dir):
    with recorded_plans() as plans:
        result_df = QUERIES[query_name](spark, data_dir)
    expected = run_sql(load_sql_definition(query_name), data_dir)
    assert expected.num_rows, "an empty result would prove nothing"
    assert_same_table(result_df.toArrow(), expected)
    plan_tokens = " ".join([*plans, get_physical_plan(result_df)]).split()
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        plan_tokens
    )


@pytest.mark.parametrize("name", TIMELINE_QUERIES)
def test_matches_reference_sql_with_hot_keys(spark, awkward, hot_keys, name):
    assert_matches_reference_sql(spark, name, awkward)


@pytest.mark.parametrize("name", ["gated_build", "rebuild_models"])
def test_matches_reference_sql_without_adaptive_execution(spark, awkward, name):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_matches_reference_sql(spark, name, awkward)


@pytest.mark.parametrize("name", QUERIES_REQUIRING_ROWS)
def test_handles_empty_tables(spark, tmp_path, name):
    expected_row_counts = {"daily_refresh": 23, "approx_season_participants": 1}
    assert len(
        QUERIES[name](spark, write_dataset(tmp_path, {})).collect()
    ) == expected_row_counts.get(name, 0)


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("match_load_metrics", "homeTeam"),
        ("missed_daily_polls", "body"),
        ("payload_key_violations", "goals"),
        ("season_movers", "goals_for"),
        ("stale_fixtures", "homeTeam"),
        ("standings_at_kickoff", "goalsFor"),
    ],
)
def test_scans_prune_unused_columns(spark, awkward, name, unneeded):
    read_schemas = re.findall(
        "ReadSchema: .*", get_physical_plan(QUERIES[name](spark, awkward))
    )
    assert read_schemas and unneeded not in "".join(read_schemas)


@pytest.mark.parametrize(
    "name", ["league_table", "league_table_pooled", "team_form", "team_form_pooled"]
)
def test_mart_row_order_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    expected = run_sql(load_sql_definition(name), data_dir)
    assert (
        QUERIES[name](spark, data_dir).toArrow()["team"].to_pylist()
        == expected["team"].to_pylist()
    )
