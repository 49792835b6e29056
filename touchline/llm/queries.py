"""Named queries that run the corpus operators on a dataset directory with production settings.

Large outputs are replaced with digests so that results are cheap to store and compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.columns import text_or_empty
from touchline.llm.exact_dedup import TextIndex
from touchline.llm.impact_search import ImpactIndex, quantise
from touchline.llm.jaccard import JaccardJoin
from touchline.llm.language import LanguageModel
from touchline.llm.licenses import scan_licenses
from touchline.llm.line_dedup import drop_repeated_lines
from touchline.llm.packing import pack
from touchline.llm.personal_data import CARD, EMAIL, IP_ADDRESS, PHONE, detect_pii_spans
from touchline.llm.scoring import score_documents
from touchline.llm.sentence_pieces import encode_documents
from touchline.llm.token_pieces import tokenize_into_chunks

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0


def read_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the ``documents`` table from a dataset directory."""
    return spark.read.parquet(f"{dataset_dir}/documents.parquet")


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(tokenizer_dir, filename)


def exact_dedup(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the group's retained document (the largest id)."""
    return TextIndex.build(read_documents(spark, dataset_dir)).documents()


def language_id(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a third of the documents from training."""
    docs = read_documents(spark, dataset_dir)
    held_out = _in_fold(1, folds=3)
    prediction = LanguageModel.fit(docs.filter(~held_out)).identify(
        spark, F.col("text")
    )
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    spans = _format_spans(F.col("found.spans"), "lang").alias("spans")
    return predictions_df.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        spans,
    )


def sentencepiece_encoding(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return each document's token count, digests of its ids and decoded text, and source span length in bytes."""
    encoded_df = encode_documents(
        read_documents(spark, dataset_dir),
        tokenizer_file(PIECE_MODEL),
        with_decoded=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1))
        .cast("long")
        .alias("spanned_bytes"),
    )


def line_dedup(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Drop lines that occur in a document with a smaller id; return line counts and a digest of the remaining text."""
    docs = read_documents(spark, dataset_dir).select("doc_id", text_or_empty())
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    deduped_df = drop_repeated_lines(
        docs.withColumn("n_lines", n_newlines.cast("long") + 1), count_as="n_dropped"
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def best_fit_packing(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Pack document chunks into training sequences and return each chunk's position and token id checksum."""
    chunks_df = tokenize_into_chunks(
        read_documents(spark, dataset_dir),
        tokenizer_file(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_ID,
    )
    return pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def top_k_search(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """For every 100th embedding, find the top 10 others by inner product, with vectors quantised to steps of 1/1024."""
    embeddings_df = spark.read.parquet(f"{dataset_dir}/embeddings.parquet")
    vectors_df = embeddings_df.select(
        "vec_id", quantise(F.col("embedding"), scale=1024).alias("vector")
    )
    return ImpactIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 100 = 0"), k=10
    )


def pii_scan(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four kinds identifiable by format alone."""
    base_kinds = [detector.kind for detector in (EMAIL, IP_ADDRESS, CARD, PHONE)]
    pii_df = read_documents(spark, dataset_dir).select(
        "doc_id", detect_pii_spans(F.col("text")).alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(_format_spans(filter_spans(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("found"), "kind").alias("spans"),
    )


def jaccard_join(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    return JaccardJoin().components(read_documents(spark, dataset_dir))


def lattice_scores(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Score each document with a subword language model, holding out a seventh of the documents from training."""
    return score_documents(
        read_documents(spark, dataset_dir),
        _in_fold(2, folds=7),
        tokenizer_file(PIECE_MODEL),
    )


def license_scan(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Detect each document's licenses by phrase or notice match. ``score`` is its highest notice containment."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, dataset_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a document to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _format_spans(spans: Column, label: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label], span["start"], span["end"]),
        ),
        ",",
    )
