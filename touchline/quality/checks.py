"""Data quality check types and violation counting. A check passes if it finds no violations."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.literals import sql_string
from touchline.operators.keyed import duplicate_keys, count_by_key, union_all


@dataclass(frozen=True)
class RowCheck:
    """Flags each row where the SQL predicate ``offends`` is true. A null result is not a violation."""

    relation: str
    name: str
    offends: str

    def violations(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the rows that fail the check."""
        return df.filter(self.offends)


@dataclass(frozen=True)
class UniqueCheck:
    """Flags each duplicated value of ``keys`` among the rows matching the ``where`` filter."""

    relation: str
    name: str
    keys: Sequence[str]
    where: str = "true"

    def violations(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the duplicate keys in each ``by`` group, with their ``row_count``."""
        return duplicate_keys(
            df.filter(self.where), list(dict.fromkeys([*by, *self.keys]))
        )


@dataclass(frozen=True)
class AcceptedValuesCheck:
    """Flags each distinct non-null value of ``column`` that is not in ``values``."""

    relation: str
    name: str
    column: str
    values: Sequence[str]

    @property
    def offends(self) -> str:
        """SQL predicate matching rows with an unexpected value."""
        return f"{self.column} NOT IN ({', '.join(map(sql_string, self.values))})"

    def violations(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the unexpected values in each ``by`` group, with their ``row_count``."""
        return count_by_key(df.filter(self.offends), [*by, self.column])


@dataclass(frozen=True)
class QueryCheck:
    """Flags each row that a custom ``query`` returns for the relation."""

    relation: str
    name: str
    query: Callable[[DataFrame], DataFrame]

    def violations(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the query result, which must include the ``by`` columns."""
        return self.query(df)


Check = RowCheck | UniqueCheck | AcceptedValuesCheck | QueryCheck


def not_null(relation: str, column: str) -> RowCheck:
    """Build a check that ``column`` contains no nulls."""
    return RowCheck(relation, f"not_null_{column}", f"{column} IS NULL")


def unique(relation: str, column: str, within: Sequence[str] = ()) -> UniqueCheck:
    """Build a check that ``column`` is unique per ``within`` group. Nulls are ignored; see :func:`not_null`."""
    return UniqueCheck(
        relation, f"unique_{column}", (*within, column), f"{column} IS NOT NULL"
    )


def find_row_violations(df: DataFrame, checks: Iterable[RowCheck]) -> DataFrame:
    """Return each row once per failed check, labeled with ``check_name``, using a single scan."""
    checks = list(checks)
    failed_checks = F.array_compact(
        F.array(*(F.when(F.expr(check.offends), check.name) for check in checks))
    )
    invalid_df = df.filter(" OR ".join(f"({check.offends})" for check in checks))
    return invalid_df.withColumn("check_name", F.explode(failed_checks))


def count_violations(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``violations`` per ``check_name`` and ``by`` group.

    All row checks and the first uniqueness check share one pass and report every group. Other checks omit
    groups with no violations.
    """
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    unique_check = next(
        (check for check in checks if isinstance(check, UniqueCheck)), None
    )
    counts = [
        check.violations(df, by)
        .groupBy(*by)
        .agg(F.lit(check.name).alias("check_name"), F.count("*").alias("violations"))
        for check in checks
        if check is not unique_check and not isinstance(check, RowCheck)
    ]
    if row_checks or unique_check:
        counts.append(_count_in_single_pass(df, row_checks, unique_check, by))
    return union_all(counts)


def _count_in_single_pass(
    df: DataFrame,
    row_checks: Sequence[RowCheck],
    unique_check: UniqueCheck | None,
    by: Sequence[str],
) -> DataFrame:
    """Count violations in one pass. With a ``unique_check``, pre-aggregate by key to also detect duplicates."""
    counts: list[tuple[str, Column]] = [
        (check.name, F.count_if(F.expr(check.offends))) for check in row_checks
    ]
    if unique_check:
        partial_sums = [
            count.alias(f"_tally_{index}") for index, (_, count) in enumerate(counts)
        ]
        keys = dict.fromkeys([*by, *unique_check.keys])
        df = df.groupBy(*keys).agg(
            F.count_if(F.expr(unique_check.where)).alias("_rows"), *partial_sums
        )
        counts = [
            (name, F.coalesce(F.sum(f"_tally_{index}"), F.lit(0)))
            for index, (name, _) in enumerate(counts)
        ]
        counts.append((unique_check.name, F.count_if(F.col("_rows") > 1)))
    count_structs = [
        F.struct(F.lit(name).alias("check_name"), count.alias("violations"))
        for name, count in counts
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*count_structs).alias("tallies"))
        .select(*by, F.inline("tallies"))
    )


def run_checks(
    relations: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check, including passing checks: relation, check_name, violations and passed."""
    reports = [
        count_violations(
            relations[name], [check for check in checks if check.relation == name]
        ).select(F.lit(name).alias("relation"), "check_name", "violations")
        for name in dict.fromkeys(check.relation for check in checks)
    ]
    return union_all(reports).withColumn("passed", F.col("violations") == 0)
