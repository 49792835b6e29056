"""Random edge-case dataset with many ties, nulls, duplicates, unusual strings and extreme values.

All data is synthetic, including the deliberately corrupted response bodies.
"""

import json
import random
from datetime import datetime, timedelta

from tests.builders import document
from touchline.models.games import MATCH_STATUSES
from touchline.models.staging import SCORER_COUNTERS, STANDING_COUNTERS
from touchline.sources.feeds import (
    FEEDS,
    FEEDS_BY_ENTITY,
    MATCHES,
    SCORERS,
    STANDINGS,
    Feed,
)

TEAMS = [
    "Ash",
    "ash",
    "Ash ",
    "",
    "Élm",
    "Élm",
    'Oak\'s "XI"',
    "～",
    "\U0001f332",
    "Yew\tTown",
    "x" * 500,
]
COMPETITIONS = ["Big"] * 5 + ["big", "", "Cup/Ü%"]
SEASONS = [
    "2023",
    "2023/24",
    "2024",
    "2025",
    "2025",
    "",
    "02025",
    "__HIVE_DEFAULT_PARTITION__",
    "É " * 150,
]
PLAYERS = [f"Player {letter}" for letter in "abcdefghijklmnopqrstuvwxyz"] + [
    "",
    "player a",
]
STATUSES = ["FINISHED"] * 25 + [*MATCH_STATUSES, "TIMED", "finished", "FINISHED ", ""]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2026-02-30T10:00:00Z",
    "2026-03-01T24:00:00Z",
    "2026-03-01 10:00:00Z",
    "2026-03-01T10:00:00",
    "2026-03-01T10:00:00.5Z",
    "2026-03-01T10:00:00Z\n",
]
WRONG_TYPE_VALUES = [None, "7", 7, 1.5, 2.0, True, [], {}, [1], 2**31, 2**70]

# DST skips 02:00 to 03:00 on this date in New York, the test session's time zone.
DST_TRANSITION = datetime(2026, 3, 8, 2, 0)


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.payload_ids = iter(self.random.sample(range(-500, 5000), 2000))

    def tables(self) -> dict[str, list[dict]]:
        tables = {
            "raw_matches": [
                self.stored(self.match(number)) for number in range(-20, 900)
            ],
            "raw_standings": [
                self.stored(self.standing(self.random.choice(TEAMS)))
                for _ in range(300)
            ],
            "raw_scorers": [
                self.stored(self.scorer(self.random.choice(PLAYERS)))
                for _ in range(500)
            ],
            "match_payloads": self.with_copies(
                [self.payload(MATCHES) for _ in range(90)]
            ),
            "standing_payloads": self.with_copies(
                [self.payload(STANDINGS) for _ in range(120)]
            ),
            "scorer_payloads": self.with_copies(
                [self.payload(SCORERS) for _ in range(120)]
            ),
            "feed_responses": self.with_copies(
                [self.response(feed) for feed in FEEDS for _ in range(160)]
            ),
        }
        refetched = self.random.choices(tables["feed_responses"], k=300)
        return tables | {
            "feed_corrections": self.with_copies(
                [self.correction(request) for request in refetched]
            )
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, values, null: float = 0.05):
        return None if self.chance(null) else self.random.choice(values)

    def counter(self) -> int | None:
        return self.pick(
            [2**31 - 1, -(2**31), -1, 40, 41] if self.chance(0.03) else range(4)
        )

    def time(self, days=(-30, -21, -7, -1, 0, 1, 2, 14)) -> datetime:
        minutes = self.random.choice([-10, 0, 10, 20, 25, 30, 60, 600])
        return DST_TRANSITION + timedelta(
            self.random.choice(days), minutes=minutes, microseconds=self.chance(0.2)
        )

    def stored(self, row: dict) -> dict:
        scope = {
            "competition": self.pick([*COMPETITIONS, "Rare"]),
            "season": self.pick(SEASONS),
        }
        return {**row, **scope, "inserted_at": self.pick([self.time()])}

    def match(self, number: int | None) -> dict:
        return {
            "match_id": number and number * (2**33 + 1),
            "matchday": self.pick([-1, 1, 2, 3, 7, 2**31 - 1]),
            "status": self.pick(STATUSES),
            "home_team": self.pick(TEAMS + ["Ash"] * 10),
            "away_team": self.pick(TEAMS),
            "home_score": self.counter(),
            "away_score": self.counter(),
            "match_date": self.pick([self.time()]),
        }

    def standing(self, team: str | None) -> dict:
        all_zero = self.chance(0.6)
        return {
            "team": team,
            **{
                counter: 0 if all_zero else self.counter()
                for counter in STANDING_COUNTERS
            },
        }

    def scorer(self, name: str | None) -> dict:
        counters = {counter: self.counter() for counter in SCORER_COUNTERS}
        return {"player_name": name, "team": self.pick(TEAMS), **counters}

    def document(self, feed: Feed) -> dict:
        num_rows = self.random.choice([0, 1, 3, 6, 9])
        if feed is MATCHES:
            rows = [self.match(self.pick(range(850, 950))) for _ in range(num_rows)]
            for row in rows:
                kickoff = f"{self.time():%Y-%m-%dT%H:%M:%S}" + self.random.choice(
                    ["Z", "+00:10", "-09:30"]
                )
                row["match_date"] = (
                    self.random.choice(INVALID_TIMESTAMPS)
                    if self.chance(0.04)
                    else kickoff
                )
        else:
            names, make_row = (
                (TEAMS, self.standing) if feed is STANDINGS else (PLAYERS, self.scorer)
            )
            extra_names = [self.pick(names, null=0.3)] if self.chance(0.2) else []
            rows = [
                make_row(name)
                for name in self.random.sample(names, num_rows) + extra_names
            ]
        doc = document(
            feed, rows, self.pick(COMPETITIONS), self.pick([*SEASONS[2:], "ÿ"])
        )
        if feed.grouped and self.chance(0.3):
            doc[feed.entity] += document(feed, [self.standing(None)])[feed.entity]
        if feed.grouped and self.chance(0.04):
            doc[feed.entity] = []
        return doc

    def places(self, node) -> list[tuple]:
        """Recursively list every (container, key) pair under ``node``."""
        keys = (
            list(node)
            if isinstance(node, dict)
            else range(len(node)) if isinstance(node, list) else []
        )
        return [
            location
            for key in keys
            for location in [(node, key), *self.places(node[key])]
        ]

    def payload(self, feed: Feed) -> dict:
        doc = self.document(feed)
        if self.chance(0.3):
            container, key = self.random.choice(self.places(doc))
            container[key] = None
        return {"payload_id": next(self.payload_ids), "fetched_at": self.time(), **doc}

    def response(self, feed: Feed) -> dict:
        doc = self.document(feed)
        if self.chance(0.2):
            doc["extra.key"] = {
                "": [[{"deep": [None, 1e3]}], '{"not": "parsed"}'],
                "Ünï": False,
            }
        while self.chance(0.35) and doc:
            container, key = self.random.choice(self.places(doc))
            if isinstance(key, str) and self.chance(0.3):
                container[key.upper()] = container.pop(key)
            else:
                container[key] = json.loads(
                    json.dumps(self.random.choice(WRONG_TYPE_VALUES))
                )
        body = json.dumps(
            doc, indent=self.pick([1], 0.7), ensure_ascii=self.chance(0.5)
        )
        malformed = [
            None,
            "",
            "null",
            body[:-3],
            body + " x",
            body + body,
            f"{body},{body}",
            body + "]",
            f"[{body}]",
        ]
        return {
            "payload_id": next(self.payload_ids),
            "entity": "Matches" if self.chance(0.02) else feed.entity,
            "competition_code": self.random.choice(["BIG"] * 20 + ["big", ""]),
            "fetched_at": self.time(days=(0, 2)),
            "status_code": self.pick([200] * 12 + [203, 429, 500]),
            "body": (
                self.random.choice(malformed) if self.chance(0.12) else f" \n{body}\t"
            ),
        }

    def correction(self, request: dict) -> dict:
        response = self.response(FEEDS_BY_ENTITY.get(request["entity"], MATCHES))
        ids = {
            "correction_id": response["payload_id"],
            "payload_id": request["payload_id"] + 9000 * self.chance(0.05),
        }
        return {**response, **ids, "corrected_at": self.time(days=(30,))}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows
