"""Running aggregates over each key's ordered rows: sums, previous values and as-of lookups.

A window partitioned by key sends all rows of a key to one task, so :class:`Timeline` checks for skew
first. If a key is skewed, it range-partitions all rows into evenly sized slices, evaluates the windows
within each slice, and carries one partial aggregate across each slice boundary.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.operators.skew import find_skewed_keys
from touchline.runtime import checkpoint, shuffle_partitions

_SLICE = "_slice"


@dataclass(frozen=True, eq=False)
class RunningAggregate(ABC):
    """An associative aggregate of ``value`` over consecutive rows. Ignores nulls; empty input yields null."""

    value: Column

    @abstractmethod
    def before(self, column: str, window: WindowSpec) -> Column:
        """Aggregate ``column`` over the rows of ``window`` that precede the current row."""

    @abstractmethod
    def merge(self, earlier: Column, later: Column) -> Column:
        """Combine the partial aggregates of two adjacent row ranges."""


class RunningSum(RunningAggregate):
    """The running sum of the values."""

    def before(self, column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def merge(self, earlier: Column, later: Column) -> Column:
        return F.coalesce(earlier + later, earlier, later)


class RunningMax(RunningAggregate):
    """The running maximum of the values."""

    def before(self, column: str, window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def merge(self, earlier: Column, later: Column) -> Column:
        return F.greatest(earlier, later)


class LastValue(RunningAggregate):
    """The last non-null value. Wrap the value in a struct to carry nulls forward too."""

    def before(self, column: str, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def merge(self, earlier: Column, later: Column) -> Column:
        return F.coalesce(later, earlier)


@dataclass(frozen=True, eq=False)
class TrailingConcat(RunningAggregate):
    """The last ``length`` characters of the concatenated values."""

    length: int

    def before(self, column: str, window: WindowSpec) -> Column:
        offsets = range(self.length, 0, -1)
        return self._tail(
            *(
                F.expr(f"lag({column}, {offset}) IGNORE NULLS").over(window)
                for offset in offsets
            )
        )

    def merge(self, earlier: Column, later: Column) -> Column:
        return self._tail(earlier, later)

    def _tail(self, *parts: Column) -> Column:
        return F.nullif(F.right(F.concat_ws("", *parts), F.lit(self.length)), F.lit(""))


@dataclass(frozen=True, eq=False)
class Timeline:
    """Rows ordered deterministically within each key. Keys must not be null, and ``order`` must have no ties."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "Timeline":
        """Create a timeline from ``df``, range-partitioning it into slices if any key is skewed."""
        if find_skewed_keys(df, keys) is not None:
            partitioned_df = df.repartitionByRange(
                shuffle_partitions(df.sparkSession), *keys, *order
            )
            # Range bounds are sampled, so checkpoint the slice ids before anything depends on them.
            df = checkpoint(partitioned_df.withColumn(_SLICE, F.spark_partition_id()))
        return cls(df, keys, order)

    def finer(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "Timeline":
        """Create a timeline whose ``keys`` subdivide this one's groups, checking skew only if this one is sliced."""
        return (
            Timeline.of(df, keys, order)
            if _SLICE in self.frame.columns
            else Timeline(df, keys, order)
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with every column added so far."""
        return self.frame.drop(_SLICE)

    def gathered(self) -> "Timeline":
        """Repartition by key, unless already sliced, so that columns added afterwards are not shuffled."""
        return (
            self
            if _SLICE in self.frame.columns
            else replace(self, frame=self.frame.repartition(*self.keys))
        )

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add or replace columns that depend only on the current row."""
        return replace(self, frame=self.frame.withColumns(columns))

    def look_back(self, **folds: RunningAggregate) -> "Timeline":
        """Add one column per aggregate, computed over the key's preceding rows and excluding the current row."""
        is_sliced = _SLICE in self.frame.columns
        window = Window.partitionBy(
            *self.keys, *([_SLICE] if is_sliced else [])
        ).orderBy(*self.order)
        input_columns = {f"_own_{name}": agg.value for name, agg in folds.items()}
        df = self.frame.withColumns(input_columns).withColumns(
            {name: agg.before(f"_own_{name}", window) for name, agg in folds.items()}
        )
        if is_sliced:
            df = self._carry_across_slices(df, window, folds)
        return replace(self, frame=df.drop(*input_columns))

    def _carry_across_slices(
        self, df: DataFrame, window: WindowSpec, folds: dict[str, RunningAggregate]
    ) -> DataFrame:
        join_keys = [*self.keys, _SLICE]
        slice_aggs = [
            agg.merge(F.col(name), F.col(f"_own_{name}")).alias(name)
            for name, agg in folds.items()
        ]
        last_rows_df = df.withColumn(
            "_last", F.lead(_SLICE).over(window).isNull()
        ).filter("_last")
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_columns = {
            f"_carried_{name}": agg.before(name, cross_slice_window)
            for name, agg in folds.items()
        }
        # A slice boundary splits at most one key, so fewer rows are broadcast than there are slices.
        carry_df = (
            last_rows_df.select(*join_keys, *slice_aggs)
            .withColumns(
                {
                    **carry_columns,
                    "_continued": F.row_number().over(cross_slice_window) > 1,
                }
            )
            .filter("_continued")
            .select(*join_keys, *carry_columns)
        )
        merged_columns = {
            name: agg.merge(F.col(f"_carried_{name}"), F.col(name))
            for name, agg in folds.items()
        }
        return (
            df.join(F.broadcast(carry_df), join_keys, "left")
            .withColumns(merged_columns)
            .select(*df.columns)
        )
