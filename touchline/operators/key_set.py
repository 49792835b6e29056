"""Filter a large table by a much smaller set of keys without shuffling the table."""

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.skew import fits_broadcast
from touchline.runtime import checkpoint

# Each Bloom filter block is one row. A key sets one bit in each of its block's 64-bit words.
_WORDS = tuple(f"_word_{index}" for index in range(8))
_KEYS_PER_BLOCK = 40
_MAX_BLOCKS = 400_000


@dataclass(frozen=True)
class KeySet:
    """Distinct ``keys``, with their ``count`` and measured ``size`` in bytes. Types must match the probed table.

    Small key sets are broadcast directly. Larger ones broadcast a split-block Bloom filter of at most 32 MB, so
    only rows that pass it need an exact join. Saturation adds false positives, but never false negatives.
    """

    keys: DataFrame
    count: int
    size: int

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows of ``df`` that match a key, possibly with false positives."""
        if fits_broadcast(self.size):
            return self._joined(df, "left_semi")
        return self._probed(df).filter("_passes").select(*df.columns)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` excluded from :meth:`candidates`. None of them matches a key."""
        if fits_broadcast(self.size):
            return self._joined(df, "left_anti")
        return self._probed(df).filter("NOT _passes").select(*df.columns)

    def false_candidates(self, df: DataFrame) -> DataFrame:
        """Return the false positives among :meth:`candidates`. Null keys never match."""
        return (
            df.limit(0)
            if fits_broadcast(self.size)
            else self._joined(self.candidates(df), "left_anti")
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        keys = self.keys.hint("broadcast" if fits_broadcast(self.size) else "merge")
        return df.join(keys, keys.columns, how).select(*df.columns)

    def _probed(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn("_hash", F.xxhash64(*self.keys.columns)).withColumn(
            "_block", self._block()
        )
        all_bits_set = reduce(
            and_,
            (F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks().items()),
        )
        probed = hashed.join(F.broadcast(self._filter), "_block", "left")
        return probed.withColumn("_passes", all_bits_set.eqNullSafe(True))

    def _block(self) -> Column:
        return F.pmod(
            F.xxhash64("_hash"),
            F.lit(min(_MAX_BLOCKS, 1 + self.count // _KEYS_PER_BLOCK)),
        )

    @cached_property
    def _filter(self) -> DataFrame:
        hashes = self.keys.select(
            F.xxhash64(*self.keys.columns).alias("_hash")
        ).withColumn("_block", self._block())
        # Repartition first: hashes are smaller to shuffle than the sparse blocks from map-side aggregation.
        blocks = hashes.repartition("_block").groupBy("_block")
        return checkpoint(
            blocks.agg(
                *(F.bit_or(mask).alias(word) for word, mask in _bit_masks().items())
            )
        )


def _bit_masks() -> dict[str, Column]:
    return {
        word: F.expr(f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))")
        for n, word in enumerate(_WORDS)
    }
