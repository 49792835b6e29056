"""Word shingle sets and prefix filtering for set similarity joins.

Shingles are sorted in one global order, rarest first. Two sets with enough overlap must then share several
prefix shingles (Wang, Li and Feng, 2012). This holds for any order, but a good one produces few candidate
pairs from sets that only share boilerplate. Shingles are represented by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from touchline.llm.batches import (
    Batches,
    sizes_to_offsets,
    chunk_batches,
    to_list_array,
    map_batches,
    broadcast_model,
    hash_words,
)
from touchline.llm.columns import row_key, text_or_empty

# Shingles are counted in 2**COUNTER_BITS hash buckets, which are broadcast (16 MB). More buckets give
# a more accurate frequency order on larger corpora.
COUNTER_BITS = 22

# All texts containing a rare shingle are collected into one row, so cap their number regardless of corpus size.
MAX_RARE_TEXTS = 1 << 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COMMON_DOC_FREQUENCY = 200
_SLICE_BITS = 6
_TASKS_PER_SUM = 512
_PROFILE_SCHEMA = (
    "digest binary, rare array<long>, common array<long>, size int, needed int"
)
_COUNTS_SCHEMA = "slice int, lane int, counts binary"


@dataclass(frozen=True)
class Similarity:
    """Similarity criterion: Jaccard similarity of at least ``threshold`` over shingles of ``words`` words."""

    words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not isinstance(self.threshold, Fraction)
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "A shingle needs a word, and the threshold must be a Fraction above 0 and at most 1."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct shingle hashes. Text shorter than a shingle yields one; blank text yields none."""
        word_hashes = hash_words(text.lower().split())
        width = min(self.words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + bool(width), np.uint64)
        for offset in range(width):
            hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + word_hashes[
                offset : offset + len(hashes)
            ]
        hashes.sort()
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap between a set of ``size`` and a similar set, also that set's minimum size."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def witnesses(self, size: int) -> int:
        """Return how many shingles in a set's prefix are guaranteed to occur in any similar set."""
        return min(self.least_overlap(size), 2 + size // 50)

    def prefix_length(self, size: int) -> int:
        """Return the prefix length needed to guarantee ``witnesses(size)`` shared shingles."""
        return size - self.least_overlap(size) + self.witnesses(size)


def build_shingle_profiles(
    docs: DataFrame, similarity: Similarity, counter_bits: int = COUNTER_BITS
) -> DataFrame:
    """Return each row's key (``row``) and the ``size``, ``digest`` and ordered prefix of its shingle set.

    The prefix is split into ``rare`` shingles, which have bounded document frequency, and ``common`` shingles.
    Among identical sets in a batch, only the first gets a prefix. ``needed`` is the minimum overlap between
    this prefix and the prefix of any similar set.
    """
    texts_df = docs.select(
        row_key().alias("row"), text_or_empty().cast("binary").alias("text")
    )
    counts = _count_shingles(texts_df.select("text"), similarity, counter_bits)
    counts_bc = broadcast_model(docs.sparkSession, counts)
    common_threshold = min(
        2 * np.median(counts) + _COMMON_DOC_FREQUENCY, MAX_RARE_TEXTS
    )

    def build_prefix(shingles: np.ndarray) -> list[np.ndarray]:
        frequencies = counts_bc.value[shingles >> (64 - counter_bits)]
        rarest = np.argsort(frequencies, kind="stable")[
            : similarity.prefix_length(len(shingles))
        ]
        return np.split(
            shingles[rarest].view(np.int64),
            [np.count_nonzero(frequencies[rarest] < common_threshold)],
        )

    def to_arrow_lists(arrays: tuple[np.ndarray, ...]) -> pa.Array:
        return to_list_array(
            np.concatenate(arrays), sizes_to_offsets(list(map(len, arrays)))
        )

    def build_profiles(batches: Batches) -> Batches:
        for batch in chunk_batches(batches):
            shingle_sets = [
                similarity.shingles(text) for text in batch["text"].to_pylist()
            ]
            sizes, digests = list(map(len, shingle_sets)), [
                xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ]
            pending_sets = dict(zip(digests, shingle_sets))
            rare, common = zip(
                *(
                    build_prefix(pending_sets.pop(digest, shingle_sets[0][:0]))
                    for digest in digests
                )
            )
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "digest": digests,
                    "rare": to_arrow_lists(rare),
                    "common": to_arrow_lists(common),
                    "size": pa.array(sizes, pa.int32()),
                    "needed": pa.array(
                        map(similarity.witnesses, map(similarity.least_overlap, sizes)),
                        pa.int32(),
                    ),
                }
            )

    return map_batches(
        texts_df,
        build_profiles,
        f"row {texts_df.schema['row'].dataType.simpleString()}, {_PROFILE_SCHEMA}",
    )


def _count_shingles(
    texts_df: DataFrame, similarity: Similarity, counter_bits: int
) -> np.ndarray:
    """Count shingle document frequencies per hash bucket. Per-task counts are aggregated by slice in two stages."""
    n_slices = 1 << min(counter_bits, _SLICE_BITS)

    def compress_counts(counts: np.ndarray) -> bytes:
        return pa.compress(
            np.minimum(counts, 2**32 - 1).astype(np.uint32), "zstd", asbytes=True
        )

    def decompress_counts(compressed: bytes) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(compressed, (4 << counter_bits) // n_slices, "zstd"),
            np.uint32,
        )

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(1 << counter_bits, np.uint32)
        for batch in chunk_batches(batches):
            shingles = np.concatenate(
                [similarity.shingles(text) for text in set(batch["text"].to_pylist())]
            )
            buckets, batch_counts = np.unique(
                shingles >> (64 - counter_bits), return_counts=True
            )
            counts[buckets] += batch_counts.astype(np.uint32)
        slice_ids = np.arange(n_slices, dtype=np.int32)
        yield pa.record_batch(
            {
                "slice": slice_ids,
                "counts": [
                    compress_counts(part) for part in np.split(counts, n_slices)
                ],
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << counter_bits) // n_slices, np.uint64)
        for batch in batches:
            for compressed in batch["counts"]:
                total += decompress_counts(compressed.as_py())
            group_key = batch.select(["slice", "lane"])[:1]
        yield group_key.append_column("counts", pa.array([compress_counts(total)]))

    task_counts_df = map_batches(texts_df, count_partition, "slice int, counts binary")
    task_counts_df = task_counts_df.select(
        "slice",
        (F.spark_partition_id() / _TASKS_PER_SUM).cast("int").alias("lane"),
        "counts",
    )
    partial_counts_df = task_counts_df.groupBy("slice", "lane").applyInArrow(
        merge_counts, _COUNTS_SCHEMA
    )
    bucket_counts = np.zeros((n_slices, (1 << counter_bits) // n_slices), np.uint32)
    for row in (
        partial_counts_df.groupBy("slice")
        .applyInArrow(merge_counts, _COUNTS_SCHEMA)
        .collect()
    ):
        bucket_counts[row["slice"]] = decompress_counts(row["counts"])
    return bucket_counts.ravel()
