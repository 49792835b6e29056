import json
import os
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward import DST_TRANSITION
from tests.builders import (
    MINI_SEASON,
    document,
    match,
    raw,
    response,
    responses,
    scorer,
    standing,
)
from tests.compare import to_multiset
from touchline.ingest import monitoring
from touchline.ingest.inspection import inspect_documents, quarantine_malformed
from touchline.ingest.monitoring import schema_drift
from touchline.ingest.records import flatten
from touchline.runtime import temporary_settings
from touchline.sources.bodies import decode_responses
from touchline.sources.feeds import MATCHES, SCORERS, STANDINGS
from touchline.sources.jdbc import Database, read_jdbc, write_jdbc
from touchline.sources.landing import (
    land_responses,
    read_document_files,
    read_landed_responses,
)

VALID_BODIES = {
    MATCHES: json.dumps(document(MATCHES, [match(7)])),
    STANDINGS: json.dumps(document(STANDINGS, [standing("A")])),
    SCORERS: json.dumps(document(SCORERS, [scorer("P")])),
}

FIELDS_EXCEEDING_PARSER_LIMITS = [
    f'"deep": {"[" * 50_000}{"]" * 50_000}',
    f'"long": {"9" * 5_000}',
    f'"{"k" * 60_000}": 1',
]

# Synthetic mutations of the valid bodies: (original text, replacement, expected rejection reason).
EDITS = {
    MATCHES: [
        ('"home": 1', '"home": null', None),
        ('"id": 7', '"id": 9223372036854775807', None),
        ('"id": 7', '"id": "first", "id": 7', None),
        ('"season": "2024"', '"season": 2024', None),
        ('"season": "2024"', f'"season": {2**70}', None),
        ('"season": "2024"', '"season": 2024.0', "bad_type"),
        *(
            ('"id": 7', f'{field}, "id": 7', None)
            for field in FIELDS_EXCEEDING_PARSER_LIMITS
        ),
        *(
            ('"id": 7', field, "missing_key")
            for field in FIELDS_EXCEEDING_PARSER_LIMITS
        ),
        ('"home": 1', f'"home": {"9" * 5_000}', "bad_type"),
        ('"home": 1', f'"home": {"[" * 2_000}{"]" * 2_000}', "bad_type"),
        ('"home": 1', f'"home": {"[" * 50_000}', "bad_json"),
        ('"status"', '"\\u0073tatus"', None),
        ('"home": 1, ', "", "missing_key"),
        ('"id"', '"ID"', "missing_key"),
        ('{"name": "A"}', "null", "missing_key"),
        ('{"name": "A"}', '[{"name": "A"}]', "missing_key"),
        ('"matches": [', '"matches": [null, ', "missing_key"),
        ('"id": 7, "matchday": 1', '"id": "7"', "missing_key"),
        ('"home": 1', '"home": "1"', "bad_type"),
        ('"home": 1', '"home": 1.0', "bad_type"),
        ('"home": 1', '"home": 2147483648', "bad_type"),
        ('"id": 7', '"id": 9223372036854775808', "bad_type"),
        ('"League"', "5", "bad_type"),
        ('"2024-08-24T14:00:00Z"', "1724508000", "bad_type"),
        ('"2024-08-24T14:00:00Z"', "null", "bad_date"),
        ("08-24", "02-30", "bad_date"),
        ('"home": 1', '"home": NaN', "bad_json"),
        ('"League"', "'League'", "bad_json"),
        ("]}", "],}", "bad_json"),
        ("]}", "]} trailing", "bad_json"),
        ("]}", "]}, 1]", "bad_json"),
    ],
    STANDINGS: [
        ("}]}]}", '}]}, {"table": [{"points": "many"}]}, 3]}', None),
        ('"standings": [', '"standings": [], "other": [', "no_group"),
        ('"standings": [', '"standings": [null, ', "missing_key"),
        ('"standings": [', '"standings": {}, "other": [', "missing_key"),
    ],
    SCORERS: [
        ('"goals": 1', '"goals": 1, "assists": null', None),
        ('"goals": 1', '"goals": 1, "assists": true', "bad_type"),
        (', "goals": 1', "", "missing_key"),
    ],
}


@pytest.mark.parametrize("feed", EDITS, ids=lambda feed: feed.entity)
def test_decoding_reports_expected_rejection_reason(feed):
    assert all(old in VALID_BODIES[feed] for old, _, _ in EDITS[feed])
    bodies = [VALID_BODIES[feed].replace(old, new) for old, new, _ in EDITS[feed]]
    decoded_df = decode_responses(
        responses(*(response(feed, n, body) for n, body in enumerate(bodies))), feed
    )
    actual = decoded_df.select("payload_id", "reason", "body").collect()
    assert sorted(actual) == [
        (n, reason, reason and bodies[n])
        for n, (_, _, reason) in enumerate(EDITS[feed])
    ]


def test_valid_body_with_non_200_status_is_rejected():
    responses_df = responses(
        response(MATCHES, 1, VALID_BODIES[MATCHES], 203),
        response(MATCHES, 2, VALID_BODIES[MATCHES], None),
    )
    assert (
        decode_responses(responses_df, MATCHES).select("reason", "matches").collect()
        == [("bad_status", None)] * 2
    )


@pytest.mark.parametrize("season", [2024, 10**50])
def test_decoding_preserves_text_and_casts_numeric_season_to_string(season):
    body = document(SCORERS, [scorer('Zoë "Z" \U0001f945 ', None, 9)], season=season)
    records_df = flatten(
        decode_responses(responses(response(SCORERS, 1, body)), SCORERS), SCORERS
    )
    assert records_df.first()[3:] == (
        "League",
        str(season),
        'Zoë "Z" \U0001f945 ',
        None,
        9,
        None,
        None,
    )


def test_decoding_does_not_modify_session_config(spark):
    conf_before = spark.conf.getAll
    decode_responses(responses(), MATCHES)
    assert (
        spark.conf.getAll == conf_before
        and "spark.sql.variant.allowDuplicateKeys" not in conf_before
    )


def test_schema_drift_counts_every_level_of_deeply_nested_document():
    body = f'{{"a": {"[" * 12_000}{"9" * 5_000}{"]" * 12_000}}}'
    type_counts_df = (
        schema_drift(responses(response(MATCHES, 1, body))).groupBy("json_type").count()
    )
    assert dict(type_counts_df.collect()) == {"array": 12_000, "number": 1}


def test_landed_responses_round_trip(spark, awkward_tables, tmp_path):
    df = responses(*awkward_tables["feed_responses"])
    land_responses(df, str(tmp_path))
    assert to_multiset(
        read_landed_responses(spark, str(tmp_path)).select(*df.columns)
    ) == to_multiset(df)


def write_response_line(folder, fetched_at):
    (folder / "poll.json").write_text(
        json.dumps({**response(MATCHES, 1, "{}"), "fetched_at": fetched_at})
    )
    return str(folder)


@pytest.mark.parametrize(
    "text", ["2026-03-08T02:00:00Z", "2026-03-08 02:00:00", "2026-03-08T02:00:00.0"]
)
def test_fetched_at_accepts_multiple_timestamp_formats(spark, tmp_path, text):
    assert (
        read_landed_responses(spark, write_response_line(tmp_path, text))
        .first()
        .fetched_at
        == DST_TRANSITION
    )


@pytest.mark.parametrize("text", ["yesterday", None])
def test_read_fails_on_invalid_or_null_fetched_at(spark, tmp_path, text):
    with pytest.raises(Exception, match="FAILED_READ_FILE|has no fetched_at"):
        read_landed_responses(spark, write_response_line(tmp_path, text)).collect()


def test_reads_document_files_and_quarantines_malformed_json(spark, tmp_path):
    for feed, rows in MINI_SEASON.items():
        (tmp_path / feed.entity).mkdir()
        (tmp_path / feed.entity / "poll.json").write_text(
            json.dumps(document(feed, rows), indent=2)
        )
    # Simulate a truncated download.
    truncated_file = tmp_path / "matches" / "cut.json"
    truncated_file.write_text('{"matches": [')
    os.utime(truncated_file, (DST_TRANSITION.replace(tzinfo=UTC).timestamp(),) * 2)

    documents_df = inspect_documents(read_document_files(spark, str(tmp_path)))
    record_counts = dict(
        documents_df.where("reason IS NULL").select("entity", "records").collect()
    )
    assert record_counts == {"matches": 7, "standings": 4, "scorers": 4}
    quarantined_df = quarantine_malformed(
        documents_df, str(tmp_path / "quarantine")
    ).drop("payload_id")
    assert quarantined_df.collect() == [
        ("matches", DST_TRANSITION, "bad_json", '{"matches": [')
    ]


@pytest.mark.parametrize("connections", [1, 5])
def test_jdbc_export_is_idempotent_and_lossless(spark, connections):
    standings = [
        standing("x" * 40_000, inserted_at=DST_TRANSITION),
        standing("", season=None, inserted_at=datetime(2025, 11, 2, 1, 30, 0, 123456)),
        standing("Ash ", competition="", points=None, id=2**62),
    ]
    df = raw(STANDINGS, standings)
    database = Database(Database.embedded(spark).url, connections=connections)
    for _ in range(2):
        write_jdbc(df, database, "lines")
    exported_df = read_jdbc(spark, database, "lines", split_by="id")
    assert (exported_df.dtypes, to_multiset(exported_df)) == (
        df.dtypes,
        to_multiset(df),
    )
    assert exported_df.rdd.getNumPartitions() == connections


def test_jdbc_export_stores_native_timestamps_and_preserves_them_on_failure(spark):
    df = raw(STANDINGS, [standing("A", inserted_at=DST_TRANSITION), standing("B")])
    database = Database.embedded(spark)
    write_jdbc(df, database, "lines")
    out_of_range_df = df.withColumn(
        "inserted_at", F.expr("inserted_at + INTERVAL 9000 YEARS")
    )
    with pytest.raises(Exception, match="date/time"):
        write_jdbc(out_of_range_df, database, "lines")
    query = """SELECT "id" FROM lines WHERE "inserted_at" = TIMESTAMP('2026-03-08 02:00:00')"""
    assert spark.read.format("jdbc").load(url=database.url, query=query).collect() == [
        (0,)
    ]


def test_database_is_configured_from_session_settings(spark):
    # Dummy JDBC URL and credentials.
    settings = {
        "url": "jdbc:example:football",
        "user": "coach",
        "password": "offside",
        "connections": "3",
    }
    assert Database.from_settings(spark) is None
    with temporary_settings(
        spark, {f"spark.touchline.jdbc.{key}": value for key, value in settings.items()}
    ):
        database = Database.from_settings(spark)
    assert database == Database(
        "jdbc:example:football", {"user": "coach", "password": "offside"}, 3
    )
    assert "offside" not in repr(database)


def test_schema_drift_limits_udf_batch_size(spark, monkeypatch):
    @F.pandas_udf("array<struct<path: string, json_type: string, occurrences: bigint>>")
    def report_batch_size(bodies):
        return bodies.map(lambda body: [(str(len(bodies)), "string", len(body))])

    monkeypatch.setattr(monitoring, "spread", lambda df: df.coalesce(1))
    monkeypatch.setattr(monitoring, "_path_counts", report_batch_size)
    # Synthetic bodies made of filler text.
    responses_df = responses(
        *(response(MATCHES, payload_id, "x" * 200_000) for payload_id in range(40))
    )
    conf_before = spark.conf.getAll
    batches = schema_drift(responses_df).collect()
    assert max(int(batch.path) for batch in batches) <= 6
    assert sum(batch.occurrences for batch in batches) == 40 * 200_000
    assert spark.conf.getAll == conf_before
