"""Approximate analytics using bounded-size sketches that can be stored and merged."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.ingest.records import deduplicate_payloads
from touchline.models.games import has_two_teams
from touchline.models.seasons import has_season_started
from touchline.models.staging import STG_STANDINGS
from touchline.operators.bloom import FILTER_SCHEMA, probe_filter
from touchline.operators.keyed import all_not_null
from touchline.sources.feeds import MATCHES
from touchline.warehouse.layout import TableSpec

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

PERCENTILES = (5, 25, 50, 75, 95)
QUANTILE_ACCURACY = 1_000

FEED_DAYS = TableSpec(
    "feed_days",
    "fetch_date date, payloads bigint, records bigint, match_ids binary",
    "fetch_date",
    "year",
)
STORED_MATCH_FILTER = TableSpec("stored_match_filter", FILTER_SCHEMA)


def estimate_season_participants(matches: DataFrame) -> DataFrame:
    """Count matches and estimate distinct teams and pairings, per season and across all seasons."""
    pairing_hash = F.xxhash64(
        F.least("home_team", "away_team"), F.greatest("home_team", "away_team")
    )
    # Hash names first because HLL sketches ignore empty strings.
    home_hash, away_hash = (
        F.when(F.isnotnull(column), F.xxhash64(column))
        for column in ("home_team", "away_team")
    )
    season_sketches = (
        matches.filter(all_not_null("season"))
        .groupBy("season")
        .agg(
            F.count("*").alias("matches"),
            F.hll_union(
                _build_hll_sketch(home_hash), _build_hll_sketch(away_hash)
            ).alias("teams"),
            _build_hll_sketch(F.when(has_two_teams(), pairing_hash)).alias("pairings"),
        )
    )
    agg_exprs = [
        F.coalesce(F.sum("matches"), F.lit(0)).alias("matches"),
        F.hll_sketch_estimate(F.hll_union_agg("teams")).alias("approx_teams"),
        F.hll_sketch_estimate(F.hll_union_agg("pairings")).alias("approx_pairings"),
    ]
    season_estimates = season_sketches.groupBy(
        F.lit("season").alias("level"), "season"
    ).agg(*agg_exprs)
    return season_estimates.unionByName(
        season_sketches.agg(F.lit("all").alias("level"), *agg_exprs),
        allowMissingColumns=True,
    )


def summarize_feed_days(match_payloads: DataFrame) -> DataFrame:
    """Return exact payload and record counts and an HLL sketch of match IDs for each fetch date."""
    records = _extract_payload_match_ids(match_payloads).select(
        "fetch_date", F.posexplode_outer("ids").alias("index", "id")
    )
    return records.groupBy("fetch_date").agg(
        F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("payloads"),
        F.count("index").alias("records"),
        _build_hll_sketch(F.col("id")).alias("match_ids"),
    )


def estimate_feed_growth(daily_summaries: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct match counts using only the daily summaries.

    The window is partitioned by year for parallelism. Each partition is seeded with one merged sketch per prior year.
    """
    daily_summaries = daily_summaries.withColumn("year", F.year("fetch_date"))
    yearly_sketches = daily_summaries.groupBy("year").agg(
        F.hll_union_agg("match_ids").alias("match_ids")
    )
    seed_sketches = (
        yearly_sketches.withColumn(
            "last_year", daily_summaries.agg(F.max("year")).scalar()
        )
        .filter("year < last_year")
        .selectExpr("explode(sequence(year + 1, last_year)) AS year", "match_ids")
    )
    cumulative_sketch = F.hll_union_agg("match_ids").over(
        Window.partitionBy("year").orderBy(F.asc_nulls_first("fetch_date"))
    )
    estimates = daily_summaries.unionByName(
        seed_sketches, allowMissingColumns=True
    ).select(
        "fetch_date",
        "payloads",
        "records",
        F.hll_sketch_estimate("match_ids").alias("approx_matches"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_matches_to_date"),
    )
    return estimates.filter(all_not_null("fetch_date"))


def estimate_rate_quantiles(standings: DataFrame) -> DataFrame:
    """Estimate percentiles of points and goals per game across each season's standings rows."""
    rates = (
        STG_STANDINGS.apply(
            standings.filter(has_season_started() & all_not_null("season"))
        )
        .selectExpr(
            "season",
            "points / played AS points_per_game",
            "goals_for / played AS goals_per_game",
        )
        .unpivot("season", None, "metric", "value")
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(PERCENTILES)), "estimates")
    return (
        rates.groupBy("season", "metric")
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .select("*", F.explode(percentile_map).alias("percentile", "approx_value"))
        .select("season", "metric", "percentile", "row_count", "approx_value")
    )


def probe_stored_match_filter(
    match_payloads: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Count records per incoming match ID and use the Bloom filter to flag IDs that may already be stored."""
    match_ids = (
        _extract_payload_match_ids(match_payloads)
        .select(F.explode("ids").alias("match_id"))
        .filter(all_not_null("match_id"))
    )
    record_counts = match_ids.groupBy("match_id").agg(F.count("*").alias("records"))
    return probe_filter(record_counts, "match_id", bloom_filter, "maybe_stored")


def _extract_payload_match_ids(match_payloads: DataFrame) -> DataFrame:
    match_ids = MATCHES.values(MATCHES.record_key).alias("ids")
    return deduplicate_payloads(
        match_payloads.select(
            "payload_id", F.to_date("fetched_at").alias("fetch_date"), match_ids
        )
    )


def _build_hll_sketch(value: Column) -> Column:
    return F.hll_sketch_agg(value, SKETCH_PRECISION)
