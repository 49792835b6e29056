"""Arrow helpers for operators that process text inside Spark tasks."""

from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from touchline.runtime import ship_library

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of bytes per byte of text, so texts are processed in chunks of this size.
CHUNK_BYTES = 2 << 20
CACHE_BYTES = 32 << 20

# Spark keeps several off-heap copies of each batch sent to Python, and the default batch size is 64 MB.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES)}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``df.mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def broadcast_model(spark: SparkSession, model: T) -> Broadcast:
    """Broadcast a ``model`` of bounded size. Each worker reuses its copy, including any caches, across tasks."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split non-null ``texts`` into consecutive slices, each exceeding ``chunk_bytes`` by at most one text."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // chunk_bytes, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def chunk_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split ``batches`` into chunks based on the byte size of ``column``."""
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch[column]))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment ``sizes`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return non-null ``texts`` as a contiguous byte array and their offsets within it."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_words(words: Collection[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    ``values`` holds all words as bytes, with those of text ``i`` at ``bounds[i]:bounds[i + 1]``.
    ``starts`` holds each word's byte offset in the concatenated texts.
    """

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize non-null ``texts``."""
        data, text_offsets = to_byte_buffer(texts)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            cut(data[in_word], sizes_to_offsets(ends - starts + 1)),
            np.searchsorted(starts, text_offsets),
            starts,
        )

    @property
    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class WordTable:
    """Maps distinct ``words`` to sequential IDs. Lookups binary search the sorted hashes, then compare bytes."""

    def __init__(self, words: pa.Array):
        self.words = words[:0]
        self._hashes = np.empty(0, np.uint64)
        self._numbers = np.empty(0, np.int32)
        self.extend(words)

    def extend(self, words: pa.Array) -> None:
        """Append ``words`` and assign them the next IDs."""
        hashes = hash_words(words.to_numpy(zero_copy_only=False))
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._numbers = np.insert(self._numbers, positions, len(self.words) + order)
        self.words = pa.concat_arrays([self.words, words])

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's ID, or -1 if not found. On a hash collision, only one of the words is found."""
        word_ids = np.full(len(words), -1, np.int64)
        if len(self.words):
            hashes = hash_words(words.to_numpy(zero_copy_only=False))
            order = np.argsort(hashes)
            word_ids[order] = self._numbers.take(
                np.searchsorted(self._hashes, hashes[order]), mode="clip"
            )
            word_ids[
                pc.not_equal(self.words.take(word_ids), words).to_numpy(
                    zero_copy_only=False
                )
            ] = -1
        return word_ids


class WordCache:
    """Memoizes an expensive per-word function in bounded memory.

    Frequent words tend to appear early, so entries are never evicted.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._capacity_bytes = capacity_bytes
        self._known = WordTable(pa.array([], pa.binary()))
        self._results = compute(self._known.words)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing only cache misses."""
        encoded = words.dictionary_encode()
        result_indices = self._known.find(encoded.dictionary)
        misses = np.flatnonzero(result_indices < 0)
        result_indices[misses] = len(self._results) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        results = pa.concat_arrays([self._results, self._compute(new_words)])
        if (
            self._known.words.nbytes + new_words.nbytes + results.nbytes
            <= self._capacity_bytes
        ):
            self._known.extend(new_words)
            self._results = results
            # The replaced buffers are too small to reuse, but Arrow's memory pool would retain them.
            pa.default_memory_pool().release_unused()
        return results.take(result_indices).take(encoded.indices)
