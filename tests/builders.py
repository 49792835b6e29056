"""Builders for small test inputs. All clubs, players and documents are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.sources.feeds import (
    CORRECTION_SCHEMA,
    MATCHES,
    RESPONSE_SCHEMA,
    SCORERS,
    STANDINGS,
    Feed,
)
from touchline.warehouse.layout import RAW_TABLES

START = datetime(2024, 8, 17, 14)

SCHEMAS = {
    **{spec.name: spec.schema for spec in RAW_TABLES.values()},
    "feed_responses": RESPONSE_SCHEMA,
    "feed_corrections": CORRECTION_SCHEMA,
    "match_payloads": MATCHES.payload_schema,
    "standing_payloads": STANDINGS.payload_schema,
    "scorer_payloads": SCORERS.payload_schema,
}


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def frame(rows: Iterable[dict], schema: str) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return SparkSession.active().createDataFrame(
        arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def raw(feed: Feed, rows: Iterable[dict]) -> DataFrame:
    return frame(
        ({"id": row_id, **row} for row_id, row in enumerate(rows)),
        RAW_TABLES[feed].schema,
    )


def payloads(feed: Feed, *rows: dict) -> DataFrame:
    return frame(rows, feed.payload_schema)


def responses(*rows: dict) -> DataFrame:
    return frame(rows, RESPONSE_SCHEMA)


def write_dataset(dataset_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write each table to ``dataset_dir`` as Parquet. Omitted tables are written empty."""
    dataset_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = (
            {"id": row_id, **row} for row_id, row in enumerate(tables.get(name, []))
        )
        pq.write_table(arrow_table(rows, schema), dataset_dir / f"{name}.parquet")
    return str(dataset_dir)


def match(match_id, home="A", away="B", home_score=1, away_score=0, **changes) -> dict:
    return {
        "match_id": match_id,
        "competition": "League",
        "season": "2024",
        "matchday": 1,
        "status": "FINISHED",
        "home_team": home,
        "away_team": away,
        "home_score": home_score,
        "away_score": away_score,
        "match_date": day(match_id or 0),
        **changes,
    }


def fixture(match_id, home="A", away="B", **changes) -> dict:
    return match(match_id, home, away, None, None, **{"status": "SCHEDULED", **changes})


def standing(
    team, won=1, drawn=0, lost=0, goals_for=2, goals_against=1, **changes
) -> dict:
    return {
        "competition": "League",
        "season": "2024",
        "team": team,
        "position": 1,
        "played": won + drawn + lost,
        "won": won,
        "drawn": drawn,
        "lost": lost,
        "goals_for": goals_for,
        "goals_against": goals_against,
        "goal_difference": goals_for - goals_against,
        "points": 3 * won + drawn,
        **changes,
    }


def scorer(player_name, team="A", goals=1, **changes) -> dict:
    scope = {"competition": "League", "season": "2024"}
    return {
        **scope,
        "player_name": player_name,
        "team": team,
        "goals": goals,
        **changes,
    }


def document(
    feed: Feed, rows: Iterable[dict], competition="League", season="2024"
) -> dict:
    """Build a nested source document from flat ``rows``, omitting the keys for missing columns."""
    records = []
    for row in rows:
        record: dict = {}
        for field in feed.fields:
            if field.column in row:
                *parents, key = field.path.split(".")
                node, value = record, row[field.column]
                for parent in parents:
                    node = node.setdefault(parent, {})
                node[key] = (
                    f"{value:%Y-%m-%dT%H:%M:%S}Z"
                    if isinstance(value, datetime)
                    else value
                )
        records.append(record)
    return {
        "competition": {"name": competition},
        "filters": {"season": season},
        feed.entity: [{"table": records}] if feed.grouped else records,
    }


def payload(
    feed: Feed, payload_id: int, rows: Iterable[dict], fetched_at=None, **scope
) -> dict:
    return {
        "payload_id": payload_id,
        "fetched_at": fetched_at or day(payload_id),
        **document(feed, rows, **scope),
    }


def response(
    feed: Feed, payload_id: int, body, status_code=200, fetched_at=None, code="L"
) -> dict:
    return {
        "payload_id": payload_id,
        "entity": feed.entity,
        "competition_code": code,
        "fetched_at": fetched_at or day(payload_id),
        "status_code": status_code,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def correction(correction_id: int, payload_id: int, body, status_code=200) -> dict:
    response_row = response(MATCHES, payload_id, body, status_code)
    return {**response_row, "correction_id": correction_id, "corrected_at": day(100)}


# A valid four-team season that passes every data quality check.
MINI_MATCHES = [
    match(1, "A", "D", 3, 0),
    match(2, "B", "C", 2, 1),
    match(3, "C", "A", 1, 2, matchday=2),
    match(4, "D", "B", 1, 1, matchday=2),
    match(5, "A", "B", 2, 1, matchday=3),
    match(6, "C", "D", 3, 1, matchday=3),
    fixture(7, "D", "A", matchday=4),
]
MINI_STANDINGS = [
    standing("A", 3, 0, 0, 8, 2),
    standing("B", 1, 2, 0, 5, 3),
    standing("C", 1, 0, 2, 4, 6),
    standing("D", 0, 1, 2, 2, 7),
]
MINI_SCORERS = [
    scorer("PA", "A", 6, assists=3, penalties=1),
    scorer("PB", "B", 5, assists=2, penalties=2),
    scorer("PC", "C", 4, assists=1, penalties=0),
    scorer("PD", "D", 2),
]
MINI_SEASON = {MATCHES: MINI_MATCHES, STANDINGS: MINI_STANDINGS, SCORERS: MINI_SCORERS}
