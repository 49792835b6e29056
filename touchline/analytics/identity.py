"""Entity resolution from team names to clubs. The source identifies teams by name only."""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.names import fold_name
from touchline.models.games import (
    SEASON_KEY,
    TEAM_SEASON_KEY,
    has_two_teams,
    with_pairing,
)
from touchline.operators.components import connected_components
from touchline.operators.keyed import all_not_null, union_all
from touchline.operators.skew import prepare_join_side, lookup
from touchline.runtime import checkpoint, scratch_folder, materialize_parquet

MAX_TYPO_FREQUENCY_RATIO = 0.2
MIN_SCORERS_MOVED = 3


def find_name_variants(
    matches: DataFrame, standings: DataFrame, scorers: DataFrame
) -> DataFrame:
    """Find spellings that differ only in case, spacing or accents, and map each to the most frequent variant."""
    spellings = (
        _extract_team_mentions(matches, standings, scorers)
        .groupBy("team")
        .agg(F.count("*").alias("mentions"))
    )
    spellings = checkpoint(
        spellings.withColumn("folded_name", fold_name(F.col("team")))
    )
    groups = spellings.groupBy("folded_name").agg(
        F.count("*").alias("spellings"), _most_frequent("team").alias("preferred_name")
    )
    return lookup(
        spellings, groups.filter(F.col("spellings") > 1), ["folded_name"]
    ).select("team", "folded_name", "mentions", "preferred_name")


def resolve_clubs(
    matches: DataFrame, standings: DataFrame, scorers: DataFrame
) -> DataFrame:
    """Map each spelling (``team``) to a canonical ``club``: the most frequent spelling of the club's latest name.

    Spellings are normalized to a ``name`` by ignoring case, accents and punctuation. Two names are linked if
    one is the other with a sponsor added, a rare typo of it, or its successor with the same scorers. Each
    connected component is a club. Two names cannot be the same club if they have played each other or both
    appear in the standings in the same season; the weakest links that could connect such names are removed
    until they are in separate components. ``linked_by`` lists the evidence types linking the spelling to others.
    """
    mention_counts = checkpoint(
        _extract_team_mentions(matches, standings, scorers)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.count("*").alias("mentions"))
    )
    spellings = checkpoint(_aggregate_spellings(mention_counts))
    names = checkpoint(_aggregate_names(spellings))
    name_mapping = spellings.select("team", "name")
    candidate_links = [
        _find_sponsor_links(names),
        _find_typo_links(mention_counts.join(name_mapping, "team")),
        _find_successor_links(scorers.join(name_mapping, "team"), names),
    ]
    cluster_members = _cluster_linked_names(
        checkpoint(union_all(candidate_links)), name_mapping, matches, standings
    )
    return spellings.join(_assign_clubs(names, cluster_members), "name").select(
        "team",
        "club",
        "linked_by",
        "club_spellings",
        "mentions",
        "first_season",
        "last_season",
    )


def _aggregate_spellings(mention_counts: DataFrame) -> DataFrame:
    spellings = mention_counts.groupBy("team").agg(
        F.sum("mentions").alias("mentions"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )
    return spellings.withColumn("name", _strip_punctuation(fold_name(F.col("team"))))


def _aggregate_names(spellings: DataFrame) -> DataFrame:
    return spellings.groupBy("name").agg(
        _most_frequent("team").alias("usual_spelling"),
        F.count("*").alias("spellings"),
        F.sum("mentions").alias("mentions"),
        F.min("first_season").alias("first_season"),
        F.max("last_season").alias("last_season"),
    )


def _assign_clubs(names: DataFrame, cluster_members: DataFrame) -> DataFrame:
    """Assign a club to each name, treating each unlinked name as a separate club."""
    names = names.join(cluster_members, "name", "left").withColumn(
        "group", F.coalesce("group", "name")
    )
    clubs = names.groupBy("group").agg(
        F.max(F.struct("last_season", "mentions", "usual_spelling"))[
            "usual_spelling"
        ].alias("club"),
        F.sum("spellings").alias("club_spellings"),
    )
    linked_by = F.concat_ws(",", "evidence", F.when(F.col("spellings") > 1, "spelling"))
    return lookup(names, clubs, ["group"]).select(
        "name",
        "club",
        "club_spellings",
        F.nullif(linked_by, F.lit("")).alias("linked_by"),
    )


def _extract_team_mentions(
    matches: DataFrame, standings: DataFrame, scorers: DataFrame
) -> DataFrame:
    match_teams = matches.select(
        *SEASON_KEY, F.explode(F.array("home_team", "away_team")).alias("team")
    )
    mention_dfs = [
        df.select(*TEAM_SEASON_KEY) for df in (match_teams, standings, scorers)
    ]
    return union_all(mention_dfs).filter(all_not_null("team"))


def _most_frequent(column: str) -> Column:
    return F.min(F.struct(-F.col("mentions"), column))[column]


def _strip_punctuation(normalized_name: Column) -> Column:
    """Strip punctuation from a normalized name, leaving it unchanged if the result would be empty."""
    stripped = F.trim(
        F.regexp_replace(
            F.translate(normalized_name, ".'’", ""), r"[^\p{L}\p{M}\p{N}]+", " "
        )
    )
    return F.when(stripped == "", normalized_name).otherwise(stripped)


def _word_count(column: str) -> Column:
    return F.size(F.split(column, " "))


def _find_sponsor_links(names: DataFrame) -> DataFrame:
    """Link each name to every other known name that is a whole-word prefix or suffix of it."""
    signed_word_count = F.explode(
        F.sequence(1 - _word_count("name"), _word_count("name") - 1)
    ).alias("kept")
    truncated_names = (
        names.select(F.col("name").alias("a"), signed_word_count)
        .filter("kept != 0")
        .selectExpr("a", "substring_index(a, ' ', kept) AS b")
    )
    return truncated_names.join(names.selectExpr("name AS b"), "b").withColumn(
        "evidence", F.lit("sponsor")
    )


def _find_typo_links(mention_counts: DataFrame) -> DataFrame:
    """Link a rare name to a frequent name in the same competition that differs by a single typo.

    Candidates share a blocking key, built by deleting at most one character. Each name is compared only with
    the most frequent name in each block, which avoids pairwise comparison. Digits must match, so U21 is not
    linked to U23. The larger the edit distance relative to the name's length, the rarer the name must be.
    """
    blocking_keys = (
        mention_counts.filter(all_not_null("competition"))
        .groupBy("competition", "name")
        .agg(F.sum("mentions").alias("mentions"))
        .selectExpr(
            "*", "xxhash64(competition, regexp_replace(name, '[^0-9]', '')) AS scope"
        )
        .selectExpr("*", "explode(sequence(1, length(name) + 1)) AS dropped")
        .selectExpr(
            "name",
            "mentions",
            "xxhash64(scope, overlay(name, '', dropped, 1)) AS shape",
        )
    )
    block_stats = blocking_keys.groupBy("shape").agg(
        _most_frequent("name").alias("b"),
        (F.max("mentions") * MAX_TYPO_FREQUENCY_RATIO).alias("rare"),
        F.min("mentions").alias("fewest"),
    )
    typos = lookup(blocking_keys, block_stats.filter("fewest <= rare"), ["shape"])
    edit_distance = F.levenshtein("name", "b")
    similarity = 1 - F.try_divide(
        edit_distance, F.greatest(F.length("name"), F.length("b"))
    )
    typos = typos.filter(
        (edit_distance <= 2) & (F.col("mentions") <= F.col("rare") * similarity**2)
    )
    return typos.selectExpr("name AS a", "b", "'typo' AS evidence").distinct()


def _find_successor_links(scorers: DataFrame, names: DataFrame) -> DataFrame:
    """Link a discontinued name to one that first appears later, if most of its still-active scorers move there."""
    player_clubs = (
        scorers.filter(all_not_null("season"))
        .groupBy("player_name", "season")
        .agg(F.max(F.struct("goals", "name"))["name"].alias("a"))
    )
    # Window partitions hold one row per season, so common player names do not cause skew.
    career_window = Window.partitionBy("player_name").orderBy("season")
    transfers = (
        player_clubs.withColumns(
            {
                "b": F.lead("a").over(career_window),
                "next_season": F.lead("season").over(career_window),
            }
        )
        .filter("a != b")
        .groupBy("a", "season", "b", "next_season")
        .agg(F.count("*").alias("moved"))
        .join(names.selectExpr("name AS a", "last_season AS season"), ["a", "season"])
    )
    return (
        lookup(
            transfers,
            transfers.groupBy("a").agg(F.sum("moved").alias("all_moved")),
            ["a"],
        )
        .filter(
            (F.col("moved") >= MIN_SCORERS_MOVED)
            & (F.col("moved") * 2 > F.col("all_moved"))
        )
        .join(
            names.selectExpr("name AS b", "first_season AS next_season"),
            ["b", "next_season"],
        )
        .selectExpr("a", "b", "'succession' AS evidence")
    )


def _cluster_linked_names(
    links: DataFrame, name_mapping: DataFrame, matches: DataFrame, standings: DataFrame
) -> DataFrame:
    """Prune links between known distinct clubs and return the ``group`` and ``evidence`` of each name still linked."""
    name_mapping = prepare_join_side(
        name_mapping.join(_explode_endpoints(links).select("name").distinct(), "name")
    )
    name_seasons = checkpoint(
        standings.join(name_mapping, "team")
        .select("name", "season")
        .dropna()
        .distinct()
    )
    opponent_pairs = checkpoint(
        with_pairing(matches.filter(has_two_teams()))
        .join(name_mapping.selectExpr("team AS team_a", "name"), "team_a")
        .join(name_mapping.selectExpr("team AS team_b", "name AS rival"), "team_b")
        .filter("name != rival")
        .select("name", "rival")
        .distinct()
    )

    def find_conflicts(members: DataFrame) -> DataFrame:
        """Return names known to belong to a different club than another name in their ``group``."""
        memberships = members.select("name", "group").distinct()
        opponents_in_group = memberships.join(opponent_pairs, "name").join(
            memberships.toDF("rival", "group"), ["rival", "group"]
        )
        member_seasons = memberships.join(name_seasons, "name")
        overlapping_seasons = (
            member_seasons.groupBy("group", "season").count().filter("count > 1")
        )
        opponent_conflicts = opponents_in_group.select(
            F.explode(F.array("name", "rival")).alias("name"), "group"
        )
        return checkpoint(
            opponent_conflicts.union(
                lookup(member_seasons, overlapping_seasons, ["group", "season"]).select(
                    "name", "group"
                )
            )
        )

    # Check each link for conflicts as a two-name group, then check the components formed by the remaining links.
    invalid_links = find_conflicts(
        _explode_endpoints(links).withColumn("group", F.struct("a", "b"))
    ).select("group.*")
    links = checkpoint(links.join(invalid_links, ["a", "b"], "anti"))
    with scratch_folder(links.sparkSession, "clubs") as scratch_dir:
        for iteration in count():
            components = checkpoint(connected_components(links).toDF("name", "group"))
            if (conflicts := find_conflicts(components)).isEmpty():
                break
            weakest_links = _find_weakest_links(links, components, conflicts)
            links = materialize_parquet(
                links.join(weakest_links, ["a", "b"], "anti"),
                f"{scratch_dir}/{iteration}",
            )
        evidence = (
            _explode_endpoints(links)
            .groupBy("name")
            .agg(F.sort_array(F.collect_set("evidence")).alias("evidence"))
        )
        return checkpoint(components.join(evidence, "name"))


def _explode_endpoints(links: DataFrame) -> DataFrame:
    return links.select("*", F.explode(F.array("a", "b")).alias("name"))


def _find_weakest_links(
    links: DataFrame, components: DataFrame, conflicts: DataFrame
) -> DataFrame:
    """Return the links whose shorter name has the fewest words in each component with ``conflicts``.

    Links to non-conflicting leaf nodes are excluded because they cannot be on a path between conflicting names.
    """
    pairs = links.select("a", "b").distinct()
    leaf_nodes = (
        _explode_endpoints(pairs)
        .groupBy("name")
        .count()
        .filter("count = 1")
        .join(conflicts, "name", "anti")
    )
    for endpoint in ("a", "b"):
        pairs = pairs.join(
            leaf_nodes.select(F.col("name").alias(endpoint)), endpoint, "anti"
        )
    affected_components = components.join(
        conflicts.select("group").distinct(), "group", "semi"
    ).withColumnRenamed("name", "a")
    candidate_links = pairs.join(affected_components, "a").withColumn(
        "strength", F.least(_word_count("a"), _word_count("b"))
    )
    min_strengths = candidate_links.groupBy("group").agg(
        F.min("strength").alias("strength")
    )
    return lookup(candidate_links, min_strengths, ["group", "strength"]).select(
        "a", "b"
    )
