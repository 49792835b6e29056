"""License detection using an exact set-similarity join between text blocks and templates (Xiao et al., 2008).

A block is a paragraph, regardless of line wrapping, and a token is a word bigram. A block matches a template
when it contains at least a given fraction of the template's tokens. Token sets are sorted by ascending block
frequency in the corpus, and three lossless filters prune the join: a match must share a token with the
template's prefix (prefix filter), have enough tokens in the block (size filter), and have enough tokens
left on both sides after the first shared one (positional filter).

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Null and empty texts have
no words and no matches. Each row gets the matches for its own text, regardless of its id.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.columns import ascii_lower, let, row_key, text_or_empty
from touchline.llm.license_notices import PHRASES, TEMPLATES
from touchline.operators.skew import prepare_join_side, lookup
from touchline.runtime import unique_run_path, scratch_folder, materialize_parquet

CONTAINMENT = Fraction(4, 5)

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"

# Blocks are separated by a blank line.
_BLOCK_BREAK = r"\n[ \t\r]*+\n"


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``label`` and ``template`` columns."""
    rows = (
        F.struct(F.lit(label).alias("label"), F.lit(text).alias("template"))
        for label, text in TEMPLATES
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def find_matching_blocks(
    docs: DataFrame, templates: DataFrame, threshold: Fraction = CONTAINMENT
) -> DataFrame:
    """Find the blocks that contain at least a ``threshold`` fraction of a template's tokens.

    Templates shorter than two words have no tokens and never match.
    The result has the document's ``row`` key, the ``block`` index, ``label``, ``template`` and ``containment``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1.")
    spark = docs.sparkSession
    template_tokens = templates.select(
        "label", "template", F.explode(_tokens(F.col("template"))).alias("token")
    )
    vocabulary = template_tokens.select("token").distinct()
    blocks = docs.select(row_key().alias("row"), "text").select(
        "row", F.posexplode(F.split("text", _BLOCK_BREAK)).alias("block", "content")
    )
    tokens = blocks.select(
        "row", "block", F.explode(_tokens(F.col("content"))).alias("token")
    )
    with scratch_folder(spark, "license-tokens") as scratch_dir:
        # Tokens outside the template vocabulary do not affect containment, so filter them out during the scan.
        block_tokens = materialize_parquet(
            tokens.join(prepare_join_side(vocabulary), "token", "left_semi"),
            f"{scratch_dir}/held",
        )
        counts = block_tokens.groupBy("token").agg(F.count("*").alias("frequency"))
        frequencies = prepare_join_side(
            vocabulary.join(counts, "token", "left").fillna(0)
        )
        matches = _containment_join(
            _sort_tokens_by_frequency(block_tokens, ["row", "block"], frequencies),
            _sort_tokens_by_frequency(
                template_tokens, ["label", "template"], frequencies
            ),
            threshold,
        )
        return materialize_parquet(matches, unique_run_path(spark, "license-blocks"))


def find_phrase_positions(
    words: Column, phrases: Mapping[str, str] = PHRASES
) -> Column:
    """Find the lowercase ``phrases`` in ``words``, returning each match's start index (``word``) and ``label``."""

    def find_occurrences(phrase: list[str], label: str) -> Column:
        expected = F.array(*map(F.lit, phrase))

        def match_at(word: Column, index: Column) -> Column:
            is_match = (word == phrase[0]) & (
                F.slice(words, index + 1, len(phrase)) == expected
            )
            return F.when(
                is_match,
                F.struct(index.cast("long").alias("word"), F.lit(label).alias("label")),
            )

        return F.when(
            F.array_contains(words, phrase[0]),
            F.array_compact(F.transform(words, match_at)),
        )

    matches = F.array(
        *(find_occurrences(phrase.split(), label) for phrase, label in phrases.items())
    )
    return F.sort_array(
        F.flatten(
            F.array_compact(
                matches.cast("array<array<struct<word:long,label:string>>>")
            )
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    threshold: Fraction = CONTAINMENT,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Scan each row for licenses, returning ``doc_id``, ``n_words``, the positions of ``phrases``, and ``notices``.

    ``notices`` contains the ``block``, ``label`` and ``containment`` of every match against ``templates``.
    """
    templates = (
        standard_templates(docs.sparkSession) if templates is None else templates
    )
    notice = F.struct("block", "label", "containment")
    matches = find_matching_blocks(docs, templates, threshold)
    notices = matches.groupBy("row").agg(
        F.sort_array(F.collect_set(notice)).alias("notices")
    )
    tokenized = docs.select(
        row_key().alias("row"), _tokenize(text_or_empty()).alias("words")
    )
    scanned = tokenized.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        find_phrase_positions(F.col("words"), phrases).alias("phrases"),
    )
    return lookup(scanned, notices, ["row"], "left").select(
        "row.doc_id",
        "n_words",
        "phrases",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD), 0)


def _tokens(text: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, i: F.concat(words[i], F.lit(" "), word)
        )

    return F.array_distinct(let(_tokenize(text), to_bigrams))


def _sort_tokens_by_frequency(
    tokens: DataFrame, keys: list[str], frequencies: DataFrame
) -> DataFrame:
    """Collect each key's ``tokens``, rarest first. Set size is bounded by the template vocabulary."""
    sorted_tokens = F.sort_array(F.collect_set(F.struct("frequency", "token")))["token"]
    return (
        tokens.join(frequencies, "token")
        .groupBy(*keys)
        .agg(sorted_tokens.alias("tokens"))
    )


def _containment_join(
    blocks: DataFrame, templates: DataFrame, threshold: Fraction
) -> DataFrame:
    numerator, denominator = threshold.as_integer_ratio()
    with_min_overlap = templates.selectExpr(
        "label",
        "template",
        "tokens AS wanted",
        f"int((size(tokens) * {numerator}L + {denominator - 1}) div {denominator}) AS needed",
    )
    prefixes = with_min_overlap.selectExpr(
        "*",
        "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, token)",
    )
    candidates = (
        blocks.selectExpr("*", "posexplode(tokens) AS (held_at, token)")
        .join(prepare_join_side(prefixes), "token")
        .filter("size(tokens) >= needed")
        .filter("least(size(tokens) - held_at, size(wanted) - wanted_at) >= needed")
    )
    # Keep each pair only at its first shared token, which deduplicates without a shuffle.
    verified = candidates.withColumn(
        "shared", F.array_intersect("wanted", "tokens")
    ).filter("size(shared) >= needed AND get(shared, 0) = token")
    return verified.selectExpr(
        "row",
        "block",
        "label",
        "template",
        "size(shared) / size(wanted) AS containment",
    )
