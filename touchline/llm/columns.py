"""Column expressions shared by the corpus operators. All of them run entirely in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def row_key() -> Column:
    """Build a document join key that works even if ``doc_id`` is null or shared by different texts."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column of ``docs`` and recompute ``n_chars`` if present."""
    docs = docs.withColumn("text", text)
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty array of integers.

    Appending to an array copies it, so long arrays are summed in blocks to avoid quadratic time.
    """

    def scan(values: Column, start: Column) -> Column:
        initial = F.array(start).cast("array<int>")
        return F.aggregate(
            values,
            initial,
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_blocks(values: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(values))).cast("int")
        return F.transform(
            F.sequence(F.lit(1), F.size(values), block_size),
            lambda i: F.slice(values, i, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        starts = F.slice(scan(F.transform(blocks, total), F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                starts,
                lambda block, start: F.slice(scan(block, start), 2, F.size(block)),
            )
        )

    return let(let(numbers, split_into_blocks), scan_blocks)
