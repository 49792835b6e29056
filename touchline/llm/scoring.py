"""Language-model scoring of documents by marginal probability over all subword segmentations.

The pieces and their initial scores come from an existing vocabulary. Expectation-maximisation (EM) over the
training documents' words adapts the scores to the corpus without changing the pieces. No piece crosses a
word boundary, so a document's lattice is the concatenation of its word lattices, and the forward algorithm
runs once per distinct word. Frequent words are then resolved by a broadcast lookup, and the rest by a join.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Null or empty text
yields only the end token. Duplicate rows and null ids are included in both training and scoring.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import (
    Batches,
    TokenizedTexts,
    WordTable,
    chunk_batches,
    to_list_array,
    map_batches,
    broadcast_model,
)
from touchline.llm.columns import text_or_empty
from touchline.llm.lattice import END, UnigramModel
from touchline.operators.skew import lookup
from touchline.runtime import unique_run_path, scratch_folder, materialize_parquet

EM_STEPS = 2

# Limits on the broadcast lookup table: maximum number of words and maximum bytes per word.
FREQUENT_WORDS = 1 << 18
_FREQUENT_WORD_BYTES = 32

# Weight of the vocabulary's original scores, as a pseudo-count of training pieces.
_PRIOR_PIECES = 1_000


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model_path: str,
    em_steps: int = EM_STEPS,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Score all ``docs``, training on the rows where ``held_out`` is false or null.

    The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``. Both scores are log10 probabilities: ``score`` comes from the
    lattice, and ``base_score`` is a word-level unigram baseline with add-one smoothing. If ``em_steps`` is 0,
    the lattice uses the unmodified scores of the SentencePiece model at ``model_path``.
    """
    spark = docs.sparkSession
    run_path = unique_run_path(docs.sparkSession, "scores")
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty(),
    )
    n_train_docs = texts_df.filter("NOT held_out").count()
    with scratch_folder(spark, "word-counts") as scratch_dir:
        counts_df = materialize_parquet(_word_counts(texts_df), f"{scratch_dir}/counts")
        model = reestimate_model(
            UnigramModel.from_vocabulary(model_path),
            counts_df.filter("trained > 0"),
            n_train_docs,
            em_steps,
        )
        vocab_df = materialize_parquet(
            _with_likelihoods(counts_df, model), f"{run_path}/vocabulary"
        )
    n_train_words, train_vocab_size = vocab_df.selectExpr(
        "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    ).first()

    partial_df = _sum_frequent_words(
        texts_df, _most_frequent_words(vocab_df, frequent_words)
    )
    partial_df = materialize_parquet(
        partial_df.withColumn("row", F.monotonically_increasing_id()),
        f"{run_path}/documents",
    )
    rare_df = lookup(
        partial_df.select("row", F.explode("rare").alias("word")), vocab_df, ["word"]
    )
    contributions_df = partial_df.select(
        "row", "known", "log_counts", "likelihood"
    ).unionByName(
        rare_df.selectExpr(
            "row",
            "double(trained > 0) AS known",
            "log10(trained + 1) AS log_counts",
            "likelihood",
        )
    )
    totals_df = contributions_df.groupBy("row").agg(
        *(
            F.sum(metric).alias(metric)
            for metric in ("known", "log_counts", "likelihood")
        )
    )

    n_tokens = F.col("n_words") + 1
    smoothed_total = (
        n_train_words + n_train_docs + train_vocab_size + (n_train_docs > 0) + 1
    )
    end_log_prob = float(model.log_probabilities[model.pieces.index(END)])
    return (
        partial_df.select("row", "doc_id", "held_out", "n_words")
        .join(totals_df, "row")
        .select(
            "doc_id",
            "held_out",
            n_tokens.alias("n_tokens"),
            (F.col("known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
            F.lit(n_train_words + n_train_docs).cast("long").alias("train_tokens"),
            (
                F.col("log_counts")
                + math.log10(n_train_docs + 1)
                - n_tokens * math.log10(smoothed_total)
            ).alias("base_score"),
            ((F.col("likelihood") + end_log_prob) / math.log(10)).alias("score"),
        )
    )


def reestimate_model(
    prior: UnigramModel, counts_df: DataFrame, n_end_tokens: int, steps: int
) -> UnigramModel:
    """Re-estimate piece probabilities with EM from word counts (``word``, ``trained``) and the end token count."""
    model = prior
    for _ in range(steps):
        totals = _PRIOR_PIECES * np.exp(prior.log_probabilities) + _expected_counts(
            model, counts_df
        )
        totals[prior.pieces.index(END)] += n_end_tokens
        model = UnigramModel(prior.pieces, np.log(totals / totals.sum()))
    return model


def _word_counts(texts_df: DataFrame) -> DataFrame:
    """Count occurrences of each ``word`` in all texts (``uses``) and in training texts (``trained``)."""

    def count_words(batches: Batches) -> Batches:
        for batch in chunk_batches(batches):
            words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
            encoded = words.values.dictionary_encode()
            codes = encoded.indices.to_numpy()
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            train_counts = np.bincount(
                codes[~held_out[words.owners]], minlength=len(encoded.dictionary)
            )
            yield pa.record_batch(
                {
                    "word": encoded.dictionary,
                    "uses": np.bincount(codes),
                    "trained": train_counts,
                }
            )

    partial_df = map_batches(
        texts_df.select("held_out", "text"),
        count_words,
        "word binary, uses long, trained long",
    )
    return partial_df.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("trained").alias("trained")
    )


def _expected_counts(model: UnigramModel, counts_df: DataFrame) -> np.ndarray:
    model_bc = broadcast_model(counts_df.sparkSession, model)
    n_pieces = len(model.pieces)

    def sum_expected_counts(batches: Batches) -> Batches:
        totals = np.zeros(n_pieces)
        for batch in batches:
            totals += model_bc.value.expected_counts(
                batch["word"], batch["trained"].to_numpy()
            )
        piece_ids = np.flatnonzero(totals)
        yield pa.record_batch({"piece": piece_ids, "n": totals[piece_ids]})

    partial_df = map_batches(
        counts_df.select("word", "trained"), sum_expected_counts, "piece long, n double"
    )
    piece_counts = partial_df.groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        piece_counts["piece"].to_numpy(), piece_counts["n"].to_numpy(), n_pieces
    )


def _with_likelihoods(counts_df: DataFrame, model: UnigramModel) -> DataFrame:
    model_bc = broadcast_model(counts_df.sparkSession, model)

    def score_words(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "likelihood", pa.array(model_bc.value.log_likelihoods(batch["word"]))
            )

    return map_batches(
        counts_df,
        score_words,
        "word binary, uses long, trained long, likelihood double",
    )


def _most_frequent_words(vocab_df: DataFrame, limit: int) -> pa.Table:
    """Collect frequent short words, using the lowest power-of-two ``uses`` threshold that yields at most ``limit``."""
    short_words_df = vocab_df.filter(
        F.length("word") <= _FREQUENT_WORD_BYTES
    ).withColumn("octave", F.floor(F.log2("uses")))
    histogram = dict(short_words_df.groupBy("octave").count().collect())
    min_bucket = next(
        cutoff
        for cutoff in range(65)
        if sum(n for bucket, n in histogram.items() if bucket >= cutoff) <= limit
    )
    return (
        short_words_df.filter(F.col("octave") >= min_bucket)
        .select("word", "trained", "likelihood")
        .toArrow()
    )


def _sum_frequent_words(texts_df: DataFrame, frequent_vocab: pa.Table) -> DataFrame:
    """Sum each text's metrics over the words in ``frequent_vocab`` and list its remaining words in ``rare``."""
    train_counts = frequent_vocab["trained"].to_numpy()
    metrics = np.column_stack(
        [
            train_counts > 0,
            np.log10(train_counts + 1),
            frequent_vocab["likelihood"].to_numpy(),
        ]
    )
    lookup_bc = broadcast_model(
        texts_df.sparkSession,
        (
            WordTable(frequent_vocab["word"].combine_chunks()),
            np.vstack([metrics, [0, 0, 0]]),
        ),
    )

    def sum_metrics(batches: Batches) -> Batches:
        word_table, word_metrics = lookup_bc.value
        for batch in chunk_batches(batches):
            words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
            encoded = words.values.dictionary_encode()
            word_indices, row_indices = (
                word_table.find(encoded.dictionary)[encoded.indices.to_numpy()],
                words.owners,
            )
            sums = (
                np.bincount(row_indices, metric, len(batch)).astype(np.float64)
                for metric in word_metrics[word_indices].T
            )
            rare_indices = np.flatnonzero(word_indices < 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_words": np.diff(words.bounds),
                    **dict(zip(("known", "log_counts", "likelihood"), sums)),
                    "rare": to_list_array(
                        words.values.take(rare_indices),
                        np.searchsorted(rare_indices, words.bounds),
                    ),
                }
            )

    metrics_schema = "known double, log_counts double, likelihood double"
    return map_batches(
        texts_df,
        sum_metrics,
        f"doc_id long, held_out boolean, n_words long, {metrics_schema}, rare array<binary>",
    )
