"""Cross-document line deduplication using sorted runs of line hashes with leveled compaction.

Documents are processed in batches. Each batch reduces its lines to one owner per hash, anti-joins them against
every stored run with a sort-merge join, and writes the remainder as a new run. Runs share the same bucketing
and sort order, so the history is read in place and only the batch is shuffled. Level 0 holds the newest runs
and is compacted into the deeper levels once it is full. Each deeper level holds one run.

A line's key is the line with surrounding whitespace trimmed and A-Z lowercased. Keys are compared by their
SHA-256, truncated to 128 bits. A key's owner is the smallest ``doc_id`` that contains it in the first batch
where it appears, and that document keeps all its occurrences. Null and empty texts are unchanged, and a text
with every line removed becomes empty. Rows that share an id are treated as one document, and rows with a
null id as the last document.
"""

import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    let,
    row_key,
    unique_column_name,
    with_text,
)
from touchline.operators.skew import prepare_join_side
from touchline.runtime import (
    scratch_folder,
    shuffle_partitions,
    materialize_parquet,
    temporary_settings,
)
from touchline.sources.files import Folder

MIN_KEY_LENGTH = 10

_MAX_DOC_ID = 2**63 - 1
_MAX_BUCKETS = 100_000
_RUN_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-buckets-(\d+)-[0-9a-f]+")

# Lets Spark rely on the sort order of bucket files and merge them without re-sorting.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class SortedRun:
    """The hashes added by batches ``first`` through ``last``, each with its owning document."""

    first: int
    last: int
    buckets: int
    name: str

    @property
    def batches(self) -> int:
        """The number of batches the run covers."""
        return self.last - self.first + 1


class SortedRunStore:
    """Single-writer store of sorted runs in a shared ``folder`` that later sessions can reopen.

    Only fully written runs are read, so an interrupted batch or compaction does not affect results.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_out: int = 3):
        if fan_out < 2:
            raise ValueError(
                "Each level must be at least twice as large as the one above it."
            )
        self._spark = spark
        self._folder = folder
        self._fan_out = fan_out
        self._made: dict[SortedRun, Folder] = {}
        self.runs = self._stored_runs()
        self._buckets = (
            self.runs[0].buckets
            if self.runs
            else min(_MAX_BUCKETS, shuffle_partitions(spark))
        )

    def level(self, batches: int) -> int:
        """Return the level of a run that covers the given number of ``batches``."""
        return (
            0 if batches < self._fan_out else 1 + self.level(batches // self._fan_out)
        )

    def clean(
        self, docs: DataFrame, batch_id: int, min_key_length: int = MIN_KEY_LENGTH
    ) -> DataFrame:
        """Add ``docs`` as batch ``batch_id`` and return them with duplicate lines removed."""
        return _remove_lines(
            docs, self.add(_hash_lines(docs, min_key_length), batch_id), None
        )

    def add(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Store the new hashes in ``lines`` (``hash``, ``owner``) and return the duplicate lines.

        Batch ids start at 0. Retrying the latest batch, for example after a failure, is idempotent.
        Consume the result before adding the next batch.
        """
        next_batch_id = self.runs[-1].last + 1 if self.runs else 0
        if batch_id == next_batch_id:
            self._compact()
            new_hashes = lines.groupBy("hash").agg(F.min("owner").alias("owner"))
            for run in self.runs:
                new_hashes = new_hashes.join(
                    self.read(run).select("hash").hint("merge"), "hash", "left_anti"
                )
            self.runs.append(self._write(new_hashes, batch_id, batch_id))
        elif not self.runs or (self.runs[-1].first, self.runs[-1].last) != (
            batch_id,
            batch_id,
        ):
            raise ValueError(
                f"Batch {batch_id} is out of turn: the next is {next_batch_id}."
            )
        # Including the owner in the join key avoids skew when a line appears in every document.
        return lines.join(self.read(self.runs[-1]), ["hash", "owner"], "left_anti")

    def read(self, run: SortedRun) -> DataFrame:
        """Read ``run`` as a bucketed table so that Spark knows its bucketing and sort order."""
        table = f"line_run_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table} (hash BINARY, owner BIGINT) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION {{path}}",
            path=self._files(run.name).absolute(),
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _compact(self) -> None:
        """Compact level 0 once it is full, merging in older runs until the result is the only run on its level."""
        runs_to_merge = [run for run in self.runs if self.level(run.batches) == 0]
        if len(runs_to_merge) < self._fan_out:
            return
        older_runs = self.runs[: -len(runs_to_merge)]
        while older_runs and self.level(older_runs[-1].batches) <= self.level(
            sum(run.batches for run in runs_to_merge)
        ):
            runs_to_merge.insert(0, older_runs.pop())
        hashes = reduce(DataFrame.unionByName, map(self.read, runs_to_merge))
        self.runs = [
            *older_runs,
            self._write(hashes, runs_to_merge[0].first, runs_to_merge[-1].last),
        ]
        for run in self._made.keys() & runs_to_merge:
            self._made.pop(run).remove_own_entries()

    def _write(self, hashes: DataFrame, first: int, last: int) -> SortedRun:
        attempt_id = uuid.uuid4().hex[:12]
        run = SortedRun(
            first,
            last,
            self._buckets,
            f"batches-{first}-{last}-buckets-{self._buckets}-{attempt_id}",
        )
        self._made[run] = Folder(self._spark, self._folder)
        self._made[run].create_subfolder(run.name)
        spark = hashes.sparkSession
        table = f"line_run_{attempt_id}"
        writer = (
            hashes.repartition(run.buckets, "hash")
            .write.bucketBy(run.buckets, "hash")
            .sortBy("hash")
        )
        with temporary_settings(spark, _BUCKET_ORDERING_CONF):
            writer.saveAsTable(
                table, format="parquet", path=self._files(run.name).absolute()
            )
        spark.sql(f"DROP TABLE {table}")
        return run

    def _stored_runs(self) -> list[SortedRun]:
        """List the fully written runs, oldest first, excluding those superseded by a compaction."""
        matches = filter(
            None,
            map(
                _RUN_NAME_PATTERN.fullmatch, Folder(self._spark, self._folder).entries()
            ),
        )
        candidates = [
            SortedRun(*map(int, match.groups()), match[0]) for match in matches
        ]
        runs: list[SortedRun] = []
        for run in sorted(candidates, key=lambda run: (run.first, -run.last)):
            if (not runs or run.first > runs[-1].last) and self._files(
                run.name, "_SUCCESS"
            ).exists():
                runs.append(run)
        return runs

    def _files(self, run_name: str, *path_parts: str) -> Folder:
        return Folder(
            self._spark, "/".join([self._folder, run_name, "hashes", *path_parts])
        )


def drop_repeated_lines(
    docs: DataFrame,
    min_key_length: int = MIN_KEY_LENGTH,
    batches: int = 4,
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines whose key also appears in a document with a smaller id.

    Lines with keys shorter than ``min_key_length`` are always kept. Documents are processed through a new run
    store in ``batches`` of ascending ids; the number of batches does not affect the result. ``count_as`` names
    an optional output column for the number of lines dropped.
    """
    with scratch_folder(docs.sparkSession, "line-runs") as scratch_dir:
        probabilities = [batch_id / batches for batch_id in range(1, batches)]
        boundaries = sorted(
            {
                int(boundary)
                for boundary in docs.approxQuantile("doc_id", probabilities, 0.01)
            }
        )
        batch_expr = sum(
            (
                (F.col("owner") > min(boundary, _MAX_DOC_ID)).cast("int")
                for boundary in boundaries
            ),
            F.lit(0),
        )
        lines = materialize_parquet(
            _hash_lines(docs, min_key_length).withColumn("batch", batch_expr),
            f"{scratch_dir}/lines",
            ["batch"],
        )
        store = SortedRunStore(docs.sparkSession, f"{scratch_dir}/runs")
        duplicates = [
            materialize_parquet(
                store.add(lines.filter(F.col("batch") == batch_id), batch_id).select(
                    "row", "line"
                ),
                f"{scratch_dir}/{batch_id}",
            )
            for batch_id in range(len(boundaries) + 1)
        ]
        return _remove_lines(docs, reduce(DataFrame.unionByName, duplicates), count_as)


def _hash_lines(docs: DataFrame, min_key_length: int) -> DataFrame:
    """Return the ``row`` key, ``line`` index, ``owner`` id and key ``hash`` of each line that is long enough."""
    lines = docs.select(row_key().alias("row"), "text").select(
        "row", F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    stripped = lines.withColumn("content", F.btrim("content", F.lit(WHITE_SPACE)))
    return stripped.filter(F.length("content") >= min_key_length).select(
        "row",
        "line",
        F.coalesce(F.col("row.doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("owner"),
        F.unhex(F.substring(F.sha2(ascii_lower(F.col("content")), 256), 1, 32)).alias(
            "hash"
        ),
    )


def _remove_lines(
    docs: DataFrame, duplicates: DataFrame, count_as: str | None
) -> DataFrame:
    row_col = unique_column_name(docs, "row")
    dropped_col = unique_column_name(docs, "dropped")
    lines_to_drop = prepare_join_side(
        duplicates.groupBy(F.col("row").alias(row_col)).agg(
            F.collect_set("line").alias(dropped_col)
        )
    )

    def rebuild_text(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_col
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    text = F.when(F.isnull(dropped_col), F.col("text")).otherwise(
        let(F.split("text", "\n"), rebuild_text)
    )
    cleaned = with_text(
        docs.join(lines_to_drop, row_key() == F.col(row_col), "left"), text
    )
    dropped_count = F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long")
    with_count = cleaned.withColumns({count_as: dropped_count} if count_as else {})
    return with_count.drop(*{row_col, dropped_col} - {count_as})
