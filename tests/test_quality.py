import pytest

from tests.builders import MINI_SEASON, day, match, raw, scorer, standing
from tests.compare import get_physical_plan
from touchline.models.build import derive_models
from touchline.operators import skew
from touchline.quality import queries
from touchline.quality.audits import schedule_clashes
from touchline.quality.checks import QueryCheck, RowCheck, count_violations, run_checks
from touchline.quality.suite import STANDARD_CHECKS, checks_for_relation, quality_report
from touchline.sources.feeds import MATCHES, SCORERS, STANDINGS


def violations(report_df):
    return {
        (row.relation, row.check_name): row.violations for row in report_df.collect()
    }


@pytest.fixture
def models():
    return derive_models(*(raw(feed, rows) for feed, rows in MINI_SEASON.items()))


def test_valid_season_passes_standard_checks_but_fails_stricter_checks(models):
    extra_checks = [
        RowCheck("stg_matches", "no_thrashing", "abs(home_score - away_score) > 2"),
        QueryCheck(
            "mart_team_form",
            "somebody_beat_them",
            lambda form_df: form_df.filter("form_losses = 0"),
        ),
    ]
    counts = violations(quality_report(models, extra_checks))
    assert len(counts) == 23 + 2
    assert {name: count for (_, name), count in counts.items() if count} == {
        "no_thrashing": 1,
        "somebody_beat_them": 1,
    }


def test_quality_report_computes_each_relation_once(spark, sample):
    # One scan per staging view, one for the statuses, and two source scans per mart.
    assert (
        get_physical_plan(queries.quality_report(spark, sample)).count("FileScan")
        <= 3 + 1 + 2 * 2
    )


def test_every_standard_check_can_fail():
    invalid_row = standing("A", played=9, points=90, goal_difference=5)
    standings_df = raw(
        STANDINGS, [invalid_row, invalid_row, standing(None, position=None)]
    )
    relations = {
        "stg_matches": raw(
            MATCHES,
            [
                match(None, None, None, status="LIVE"),
                match(1, "A", "A"),
                match(1, home_score=None),
            ],
        ),
        "stg_standings": standings_df,
        "stg_scorers": raw(
            SCORERS, [scorer("P", penalties=2), scorer("P"), scorer(None, goals=None)]
        ),
        "mart_standings": standings_df.selectExpr(
            "*", "position AS league_position", "points / played AS points_per_game"
        ),
        "mart_team_form": standings_df,
    }
    counts = violations(run_checks(relations, STANDARD_CHECKS))
    assert len(counts) == 23 and all(counts.values())


def test_violations_are_counted_independently_per_competition():
    matches = [
        match(1),
        match(1, competition="Cup"),
        match(2, status="LIVE"),
        match(2, status="LIVE"),
    ]
    counts_df = count_violations(
        raw(MATCHES, matches), checks_for_relation("stg_matches"), by=["competition"]
    )
    assert sorted(counts_df.filter("violations > 0").collect()) == [
        ("League", "accepted_status", 1),
        ("League", "unique_match_id", 1),
    ]


def test_schedule_clash_partitions_scale_with_match_count(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 40, raising=False)
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", 100)
    matches = [match(n, "Busy", f"T{n // 2}", match_date=day(0)) for n in range(1_600)]
    partitions = (
        schedule_clashes(raw(MATCHES, matches))
        .select("team", "matches", "last_match_id")
        .rdd.glom()
        .collect()
    )
    expected = [("Busy", 1_600, 1_599), *((f"T{n}", 2, 2 * n + 1) for n in range(800))]
    assert sorted(row for partition in partitions for row in partition) == sorted(
        expected
    )
    assert max(map(len, partitions)) <= 40
