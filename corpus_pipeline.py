"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last return documents with every input column preserved and ``n_chars`` up to date. Empty input yields empty
output. See each stage's operator for how null ids, duplicate rows and very long texts are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.columns import unique_column_name
from touchline.llm.jaccard import JaccardJoin
from touchline.llm.language import LanguageModel
from touchline.llm.line_dedup import drop_repeated_lines
from touchline.llm.packing import pack
from touchline.llm.personal_data import mask_personal_data
from touchline.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_documents,
    tokenizer_file,
)
from touchline.llm.token_pieces import tokenize_into_chunks
from touchline.runtime import unique_run_path, materialize_parquet

# Slightly below 0.5 so that bilingual documents are retained.
MIN_LANGUAGE_SCORE = 0.45


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not mainly in a language learned from the ``lang`` labels.

    Null texts and texts without letters are dropped. Individual documents may be unlabeled, but if all
    are, the model learns no languages and every document is dropped.
    """
    prediction = LanguageModel.fit(docs).identify(spark, F.col("text"))
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SCORE)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id.

    A document is dropped only if this leaves nothing but whitespace, as with an exact duplicate. Texts
    that are already null or empty pass through unchanged.
    """
    removed_count_col = unique_column_name(docs, "lost")
    deduped_df = drop_repeated_lines(docs, count_as=removed_count_col)
    return deduped_df.filter(
        (F.col(removed_count_col) == 0) | F.col("text").rlike(r"\S")
    ).drop(removed_count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words never match and are retained."""
    return JaccardJoin().deduplicate(docs)


def mask_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders naming their type. Null texts remain null."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its ``ids`` and packed position. Null or empty text yields only the end token."""
    chunks_df = tokenize_into_chunks(
        docs, tokenizer_file(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS
    ).pieces


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("pii", mask_personal_details),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's ``documents`` table, materializing each result in the shared directory."""
    run_dir = unique_run_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
