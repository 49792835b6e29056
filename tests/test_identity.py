import pytest

from tests.builders import match, raw, scorer, standing
from tests.compare import run_sql
from touchline.analytics import queries
from touchline.analytics.identity import resolve_clubs
from touchline.sources.feeds import MATCHES, SCORERS, STANDINGS

# Synthetic team names and the seasons in which each appears in the standings.
SEASONS_BY_TEAM = {
    "Ashford Rovers": ["2020"],
    "Tidewater Ashford Rovers": ["2021"],
    "Kiln Tidewater Ashford Rovers": ["2022", "2023"],
    "Birchwood Town": ["2022", "2023"],
    "Birchwood Town Reserves": ["2023"],
    "Élmstead F.C.": ["2023"],
    "Hazel Vale": ["2021"],
    "Northern Comets": ["2022"],
    "Larkfield United": ["2023"],
    "Larkfield City": ["2023"],
    "Maple Park U21": ["2023"],
    "Oakhurst": ["2023"],
    "Quarry Larkfield United": ["2024"],
    "First National Bank of Tidewater Oakhurst": ["2025"],
    "Yarrow": ["2023"],
}
ONE_OFF_NAMES = [
    "ELMSTEAD  FC",
    "Bircwhood Town",
    "Larkfield",
    "Maple Park U23",
    "Yarow",
]

ALL_SPELLINGS_SQL = """
    SELECT unnest([home_team, away_team]) AS team FROM raw_matches
    UNION SELECT team FROM raw_standings UNION SELECT team FROM raw_scorers EXCEPT SELECT NULL
"""


@pytest.fixture(scope="module")
def clubs():
    team_seasons = [
        (name, season)
        for name, seasons in SEASONS_BY_TEAM.items()
        for season in seasons
    ]
    appearances = team_seasons * 10 + [(name, "2023") for name in ONE_OFF_NAMES]
    matches = [
        match(match_id, name, "Visitors", season=season)
        for match_id, (name, season) in enumerate(appearances)
    ]
    matches += [
        match(-1, "Oakhurst", "Oakhurst Veterans"),
        match(-2, "", None, season=None, competition=None),
    ]
    scorers = [
        scorer(player, team, season=SEASONS_BY_TEAM[team][0])
        for team in ("Hazel Vale", "Northern Comets")
        for player in "PQR"
    ]
    standings = [standing(name, season=season) for name, season in team_seasons]
    resolved_df = resolve_clubs(
        raw(MATCHES, matches), raw(STANDINGS, standings), raw(SCORERS, scorers)
    )
    return {row.team: (row.club, row.linked_by) for row in resolved_df.collect()}


@pytest.mark.parametrize(
    ("name", "club", "evidence"),
    [
        ("Ashford Rovers", "Kiln Tidewater Ashford Rovers", "sponsor"),
        ("ELMSTEAD  FC", "Élmstead F.C.", "spelling"),
        ("Bircwhood Town", "Birchwood Town", "typo"),
        ("Yarow", "Yarrow", "typo"),
        ("Oakhurst", "First National Bank of Tidewater Oakhurst", "sponsor"),
        ("Larkfield United", "Quarry Larkfield United", "sponsor"),
        ("Hazel Vale", "Northern Comets", "succession"),
    ],
)
def test_aliases_resolve_to_canonical_club(clubs, name, club, evidence):
    assert clubs[name] == (club, evidence)


@pytest.mark.parametrize(
    "name",
    [
        "Birchwood Town Reserves",
        "Oakhurst Veterans",
        "Larkfield",
        "Larkfield City",
        "Maple Park U23",
        "",
    ],
)
def test_distinct_clubs_with_similar_names_are_not_linked(clubs, name):
    assert clubs[name] == (name, None)


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_each_name_resolves_to_one_club_shared_with_its_variants(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    resolved = queries.club_identity_resolution(spark, data_dir).collect()
    club_by_team = {row.team: row.club for row in resolved}
    assert sorted(row.team for row in resolved) == sorted(
        run_sql(ALL_SPELLINGS_SQL, data_dir)["team"].to_pylist()
    )
    for variant in queries.team_name_variants(spark, data_dir).collect():
        assert club_by_team[variant.team] == club_by_team[variant.preferred_name]
