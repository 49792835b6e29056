"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Each text is keyed by its hash. The directory maps a key's leading bits to a bucket, which is a range of
keys. Buckets over capacity are split, and the directory doubles when a split needs one more bit. Each
bucket is processed by one task, which chains texts with the same key and compares their bytes, so hash
collisions cannot affect the result.

Splitting cannot separate duplicates of a single text, so hot keys are salted across overflow pages that
are processed independently. Only one text per page and chain position is shuffled to merge the pages.

Null text is treated as empty. Among duplicates, the row with the largest ``doc_id`` is kept. Null ids
rank lowest, and exactly one of several identical rows is kept.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.columns import text_or_empty
from touchline.operators.skew import prepare_join_side, lookup
from touchline.runtime import (
    unique_run_path,
    scratch_folder,
    shuffle_partitions,
    materialize_parquet,
)

BUCKET_BYTES = 64 << 20

# The directory uses one byte per slot, so this caps the copy sent to tasks at 4 MB.
MAX_DEPTH = 22

_ROW_OVERHEAD_BYTES = 64
_BUCKETS_PER_TASK = 4

# Extra splits allowed per bucket beyond what uniformly distributed keys would need.
_SPARE_BITS = 3


@dataclass(frozen=True)
class HashDirectory:
    """Maps each key prefix to its bucket's local depth, the number of leading bits the bucket's keys share."""

    key_bits: int
    local_depths: bytes

    @classmethod
    def fitting(
        cls, key_loads: DataFrame, capacity: int, key_bits: int, max_depth: int
    ) -> Self:
        """Split buckets, up to ``max_depth`` times, until their ``key_loads`` (``key``, ``load``) fit ``capacity``."""
        splits, local_depths = _find_buckets_to_split(
            key_loads, capacity, key_bits, max_depth
        ), bytearray(1)
        for depth in range(len(splits)):
            local_depths = bytearray(bits for bits in local_depths for _ in range(2))
            for prefix in splits[depth]:
                local_depths[2 * prefix] = local_depths[2 * prefix + 1] = depth + 1
        return cls(key_bits, bytes(local_depths))

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits used to select a slot."""
        return len(self.local_depths).bit_length() - 1

    def bucket_of(self, key: Column) -> Column:
        """Return the bucket id for ``key``, which is the lowest key in the bucket's range."""
        slot = F.shiftright(key, self.key_bits - self.depth).cast("int")
        suffix_bits = self.key_bits - F.ascii(
            F.substring(F.lit(self.local_depths), slot + 1, 1).cast("string")
        )
        return F.call_function(
            "shiftleft", F.call_function("shiftright", key, suffix_bits), suffix_bits
        )


@dataclass(frozen=True)
class TextIndex:
    """A hash index stored in ``folder``. It references texts by ``doc_id`` instead of copying the corpus."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = 63,
    ) -> Self:
        """Index ``docs`` in a new ``folder``, by default under the shared folder. Each text is shuffled once.

        Buckets hold up to ``bucket_bytes`` of text, or less if needed to avoid idle tasks.
        """
        spark = docs.sparkSession
        folder = folder or unique_run_path(spark, "text-index")
        keyed_docs = _add_hash_key(docs, key_bits)
        with scratch_folder(spark, "key-loads") as scratch:
            key_load = F.sum(F.octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES)
            key_loads = materialize_parquet(
                keyed_docs.groupBy("key").agg(key_load.alias("load")),
                f"{scratch}/loads",
            )
            total_bytes = key_loads.agg(F.sum("load")).first()[0] or 0
            num_partitions = max(
                shuffle_partitions(spark),
                total_bytes // (_BUCKETS_PER_TASK * bucket_bytes),
            )
            capacity = 1 + total_bytes // (_BUCKETS_PER_TASK * num_partitions)
            is_hot = F.col("load") > capacity / 2
            max_depth = min(
                MAX_DEPTH,
                key_bits,
                (total_bytes // capacity).bit_length() + _SPARE_BITS,
            )
            directory = HashDirectory.fitting(
                key_loads.filter(~is_hot), capacity, key_bits, max_depth
            )
            hot_keys = prepare_join_side(
                key_loads.filter(is_hot).select(
                    "key", F.ceil(F.col("load") / capacity).alias("pages")
                )
            )

        page = F.coalesce(1 + F.pmod(F.xxhash64("doc_id"), F.col("pages")), F.lit(0))
        bucketed_docs = keyed_docs.join(hot_keys, "key", "left").select(
            directory.bucket_of(F.col("key")).alias("bucket"),
            page.alias("page"),
            "key",
            "doc_id",
            "text",
        )
        pages = materialize_parquet(
            _build_collision_chains(
                bucketed_docs.repartition(num_partitions, "bucket", "page")
            ),
            f"{folder}/pages",
        )
        _merge_overflow_pages(pages).write.parquet(f"{folder}/overflow")
        directory_cols = F.lit(key_bits).alias("key_bits"), F.lit(
            directory.local_depths
        ).alias("local_depths")
        spark.range(1, numPartitions=1).select(*directory_cols).write.parquet(
            f"{folder}/directory"
        )
        return cls(spark, folder)

    def directory(self) -> HashDirectory:
        """Load the stored hash directory."""
        row = self._read("directory").first()
        return HashDirectory(row.key_bits, bytes(row.local_depths))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each indexed row."""
        digest = F.lower(F.hex("sha256")).alias("text_sha256")
        return self._entries().select("doc_id", "keep_id", "group_size", "kept", digest)

    def find(self, docs: DataFrame, corpus: DataFrame) -> DataFrame:
        """Return ``(doc_id, keep_id)`` for ``docs`` whose text is indexed. ``corpus`` is the index's source data."""
        directory = self.directory()
        keyed_corpus = _add_hash_key(corpus, directory.key_bits).withColumnRenamed(
            "doc_id", "keep_id"
        )
        chains = (
            self._entries()
            .filter("kept")
            .select("bucket", "key", "keep_id")
            .join(keyed_corpus, ["key", "keep_id"])
        )
        probes = _add_hash_key(docs, directory.key_bits).withColumn(
            "bucket", directory.bucket_of(F.col("key"))
        )
        return (
            lookup(probes, chains, ["bucket", "key", "text"])
            .select("doc_id", "keep_id")
            .distinct()
        )

    def _entries(self) -> DataFrame:
        pages = self._read("pages").drop("text")
        overflow_entries = pages.filter("page > 0").drop("keep_id", "group_size")
        merged = overflow_entries.join(self._read("overflow"), ["key", "page", "link"])
        merged = merged.withColumn("kept", F.col("kept") & F.col("keeps")).drop("keeps")
        return pages.filter("page = 0").unionByName(merged)

    def _read(self, subfolder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{subfolder}")


def _add_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    key = F.shiftrightunsigned(F.xxhash64("text"), 64 - key_bits)
    return docs.select("doc_id", text_or_empty()).withColumn("key", key)


def _find_buckets_to_split(
    key_loads: DataFrame, capacity: int, key_bits: int, max_depth: int
) -> dict[int, list[int]]:
    """Collect the prefixes of over-capacity buckets by depth. There are fewer of them than directory slots."""
    slots = key_loads.groupBy(
        F.shiftright("key", key_bits - max_depth).alias("slot")
    ).agg(F.sum("load").alias("load"))
    prefixes_expr = (
        f"transform(sequence({max_depth}, 1), free_bits -> shiftright(slot, free_bits))"
    )
    buckets = slots.selectExpr(
        f"posexplode({prefixes_expr}) AS (depth, prefix)", "load"
    )
    oversized = (
        buckets.groupBy("depth", "prefix")
        .agg(F.sum("load").alias("load"))
        .filter(F.col("load") > capacity)
    )
    return dict(oversized.groupBy("depth").agg(F.collect_list("prefix")).collect())


def _build_collision_chains(bucketed_docs: DataFrame) -> DataFrame:
    """Within each page, number the distinct texts per key and flag the row to keep in each duplicate group."""
    chain_window = Window.partitionBy("bucket", "page", "key").orderBy("text")
    chained = bucketed_docs.withColumn(
        "link", F.dense_rank().over(chain_window)
    ).withColumns(
        {
            "sha256": F.unhex(F.sha2("text", 256)),
            "text": F.when(F.col("page") > 0, F.col("text")),
        }
    )
    dedup_window = Window.partitionBy("bucket", "page", "key", "link").orderBy(
        F.desc_nulls_last("doc_id")
    )
    group_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = chained.withColumns(
        {
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": F.count("*").over(group_window),
            "kept": F.row_number().over(dedup_window) == 1,
        }
    )
    return flagged.withColumn("text", F.when(F.col("kept"), F.col("text")))


def _merge_overflow_pages(pages: DataFrame) -> DataFrame:
    """For each overflow chain entry, return its totals across pages and whether its page has the row to keep."""
    representatives = pages.filter("page > 0 AND kept")
    totals = representatives.groupBy("key", "text").agg(
        F.max(F.struct("keep_id", "page")).alias("best"),
        F.sum("group_size").alias("group_size"),
    )
    merged = lookup(
        representatives.select("key", "text", "page", "link"), totals, ["key", "text"]
    )
    return merged.selectExpr(
        "key", "page", "link", "best.keep_id", "group_size", "best.page = page AS keeps"
    )
