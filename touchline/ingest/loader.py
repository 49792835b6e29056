"""Idempotent loads of payloads into the raw tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from touchline.ingest.records import (
    PAYLOAD_ORDER,
    RECORD_ORDER,
    flatten,
    validate_payloads,
    deduplicate_payloads,
)
from touchline.operators.key_set import KeySet
from touchline.operators.keyed import all_not_null, first_per_key, last_per_key
from touchline.operators.merge import differs, stored
from touchline.operators.skew import total_bytes
from touchline.runtime import checkpoint_measuring, run_concurrently
from touchline.sources.bodies import decode_responses
from touchline.sources.feeds import ENVELOPE, Feed
from touchline.warehouse.catalog import Warehouse
from touchline.warehouse.layout import MATCH_POLLS, QUARANTINE_TABLES, RAW_TABLES
from touchline.warehouse.table import Changes, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeRule:
    """Merge strategy: whether to keep a batch's first or last record per key, and when to update a stored row.

    With ``remembers_polls``, a match is merged only if no later poll of it has been seen. With
    ``keeps_known``, only an earlier poll can replace a stored row, so ``replace_when`` needs no record values.
    """

    picks_first: bool
    replace_when: Callable[[Feed], Column]
    remembers_polls: bool = False
    keeps_known: bool = False

    def deciding(self, payloads: DataFrame, feed: Feed, table: Table) -> DataFrame:
        """Filter to ``payloads`` that may change ``table``. Polls repeat known data, so a key-only scan prunes most."""
        agg_fn = F.min if self.picks_first else F.max
        polls = (
            flatten(payloads, feed, only=())
            .groupBy(*feed.keys)
            .agg(agg_fn(F.struct(*PAYLOAD_ORDER)).alias("poll"))
        )
        polls = polls.select(
            *feed.keys, "poll.payload_id", F.col("poll.fetched_at").alias("inserted_at")
        )
        if self.keeps_known and table.partitions():
            polls = table.compare(polls, feed.keys, self.replace_when(feed))
        ids = polls.select("payload_id").distinct()
        ids, metrics = checkpoint_measuring(
            ids, count=F.count("*"), size=total_bytes(ids.columns)
        )
        return KeySet(ids, **metrics).candidates(payloads)

    def rows(self, records: DataFrame, feed: Feed) -> DataFrame:
        """Deduplicate ``records`` to one raw row per key, using the fetch time as ``inserted_at``."""
        deduplicate = first_per_key if self.picks_first else last_per_key
        deduplicated = deduplicate(
            records.filter(all_not_null(*feed.keys)), feed.keys, RECORD_ORDER
        )
        rows = deduplicated.drop("record_index").withColumnRenamed(
            "fetched_at", "inserted_at"
        )
        rows = rows.withColumn("first_version", F.lit(self.picks_first))
        # Loaded rows are unique per key, so a hash of the key is a stable surrogate ID.
        return rows.withColumn("id", F.xxhash64(*feed.keys)) if feed.snapshot else rows


def _poll_order_key(get_column: Callable[[str], Column]) -> Column:
    return F.struct(
        get_column("inserted_at").alias("fetched_at"),
        get_column("payload_id").alias("payload_id"),
    )


def _is_earlier(feed: Feed) -> Column:
    return stored("first_version") & (_poll_order_key(F.col) < _poll_order_key(stored))


def _is_later(feed: Feed) -> Column:
    return stored("payload_id").isNull() | (
        _poll_order_key(F.col) > _poll_order_key(stored)
    )


def _is_correction(feed: Feed) -> Column:
    return _is_later(feed) & differs(
        [field.column for field in (*ENVELOPE, *feed.fields)]
    )


# Imported history has no payload ID and is treated as older than any payload, regardless of its load time.
INSERT_ONLY = MergeRule(
    picks_first=True, replace_when=lambda feed: F.lit(False), keeps_known=True
)
EARLIEST_WINS = MergeRule(picks_first=True, replace_when=_is_earlier, keeps_known=True)
LATEST_WINS = MergeRule(picks_first=False, replace_when=_is_later)

# Like LATEST_WINS, but unchanged rows are not updated. The latest poll is tracked in a narrow state table,
# so that a late-arriving older poll cannot overwrite a row with a stale value.
CORRECTIONS_WIN = MergeRule(
    picks_first=False, replace_when=_is_correction, remembers_polls=True
)


@dataclass(frozen=True)
class ValidatedPayloads:
    """Checkpointed payloads with their rejection reasons, and the entities with at least one rejection."""

    rows: DataFrame
    with_refusals: frozenset[str]

    @classmethod
    def of(cls, payloads: DataFrame, *feeds: Feed) -> Self:
        """Validate ``payloads`` for all ``feeds`` in a single pass."""
        rejected_entities = F.collect_set(
            F.when(F.isnotnull("reason"), F.col("entity"))
        )
        rows, metrics = checkpoint_measuring(
            validate_payloads(payloads, *feeds), refusing=rejected_entities
        )
        return cls(rows, frozenset(metrics["refusing"]))

    def share_of(self, feed: Feed) -> DataFrame:
        """Return the payloads that belong to ``feed``."""
        return self.rows.filter(F.col("entity") == feed.entity)


@dataclass(frozen=True)
class LoadBatch:
    """A validated batch for one feed, with its changes to the raw table and the poll state table."""

    feed: Feed
    screened: DataFrame
    changes: Changes
    polls: Changes | None = None

    @property
    def accepted(self) -> DataFrame:
        """Payloads that passed validation."""
        return self.screened.filter(F.isnull("reason"))

    @property
    def records(self) -> DataFrame:
        """Flattened records of the accepted payloads."""
        return flatten(self.accepted, self.feed)

    @property
    def payloads(self) -> int:
        """Number of distinct payloads in the batch. Counts are computed lazily on first access."""
        return self._counts.payloads

    @property
    def rejected(self) -> int:
        """Number of distinct payloads that failed validation."""
        return self._counts.rejected

    @property
    def extracted(self) -> int:
        """Number of records in the distinct accepted payloads."""
        return self._counts.extracted

    @property
    def skipped(self) -> int:
        """Number of accepted records that caused no insert or update."""
        return self.extracted - self.changes.inserted - self.changes.updated

    def __str__(self) -> str:
        return (
            f"{self.feed.entity}: {self.payloads} payloads, {self.rejected} rejected; {self.extracted} records, "
            f"{self.changes.inserted} inserted, {self.changes.updated} updated, {self.skipped} skipped"
        )

    @cached_property
    def _counts(self) -> Row:
        outcomes = deduplicate_payloads(
            self.screened.select(
                "payload_id", "reason", self.feed.record_count().alias("n")
            )
        )
        extracted_expr = (
            "coalesce(sum(n) FILTER (WHERE reason IS NULL), 0) AS extracted"
        )
        return outcomes.selectExpr(
            "count(*) AS payloads", "count(reason) AS rejected", extracted_expr
        ).first()


class Loader:
    """Loads one feed into its raw table, creating the table if it does not exist.

    By default matches are append-only and snapshots are upserted. A rejected payload is skipped entirely
    and written to the feed's quarantine table without blocking the rest of the batch.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed, rule: MergeRule | None = None):
        self.warehouse, self.feed = warehouse, feed
        self.rule = rule or (LATEST_WINS if feed.snapshot else INSERT_ONLY)
        self.table = warehouse.table(RAW_TABLES[feed])

    @cached_property
    def quarantine(self) -> Table:
        """Quarantine table with one row per rejected payload, including its reason and body."""
        return self.warehouse.table(QUARANTINE_TABLES[self.feed])

    def import_history(self, history: DataFrame) -> None:
        """Backfill the raw table from an export. Do nothing if the table already has rows."""
        if self.table.partitions():
            log.info("%s already has rows; nothing imported", self.table.name)
        else:
            self.table.append_bulk(
                history.selectExpr("*", "NULL AS payload_id", "NULL AS first_version")
            )

    def load_responses(self, responses: DataFrame) -> LoadBatch:
        """Decode and load the landed ``responses`` that belong to this feed."""
        return self.load(decode_responses(responses, self.feed))

    def load(self, payloads: DataFrame) -> LoadBatch:
        """Validate ``payloads`` and merge the accepted ones into the raw table."""
        return self.load_screened(ValidatedPayloads.of(payloads, self.feed))

    def load_screened(self, validated: ValidatedPayloads) -> LoadBatch:
        """Load the already validated payloads that belong to this feed."""
        return self.commit(self.prepare(validated))

    def prepare(
        self, validated: ValidatedPayloads, remember: Sequence[str] = ()
    ) -> LoadBatch:
        """Quarantine rejected payloads and plan the merge of accepted ones without modifying the raw table."""

        def quarantine_rejected() -> None:
            if self.feed.entity in validated.with_refusals:
                rejected = (
                    validated.share_of(self.feed)
                    .filter(F.isnotnull("reason"))
                    .select(*self.quarantine.columns)
                )
                self.quarantine.append_unseen(
                    deduplicate_payloads(rejected), ["payload_id"]
                )

        return run_concurrently(
            self.warehouse.spark,
            [lambda: self.plan(validated, remember), quarantine_rejected],
        )[0]

    def plan(
        self, validated: ValidatedPayloads, remember: Sequence[str] = ()
    ) -> LoadBatch:
        """Plan the merge of the accepted payloads without writing anything."""
        payloads = validated.share_of(self.feed)
        keys = self.feed.keys
        accepted = payloads.filter(F.isnull("reason"))
        # Snapshot records consist mostly of their key, so a key-only scan would save nothing.
        if not self.feed.snapshot:
            accepted = self.rule.deciding(accepted, self.feed, self.table)
        # Duplicate payloads resolve to the same rows, so skip the shuffle to deduplicate whole documents.
        batch = self.rule.rows(flatten(accepted, self.feed), self.feed)
        poll_changes = None
        if self.rule.remembers_polls:
            poll_changes = self.warehouse.table(MATCH_POLLS).plan_merge(
                batch, keys, _is_later(self.feed)
            )
            batch = poll_changes.rows.select(*batch.columns)
        changes = self.table.plan_merge(
            batch, keys, self.rule.replace_when(self.feed), remember
        )
        return LoadBatch(self.feed, payloads, changes, poll_changes)

    def commit(self, batch: LoadBatch) -> LoadBatch:
        """Write a prepared batch. Poll state is written last so that an interrupted load can be retried."""
        self.table.apply(batch.changes)
        if batch.polls:
            self.warehouse.table(MATCH_POLLS).apply(batch.polls)
        log.info("Loaded %s", batch)
        return batch
