import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    generate_text,
    read_texts,
)
from touchline.llm import queries
from touchline.llm.lattice import END, UnigramModel
from touchline.llm.scoring import score_documents

PIECE_PROBABILITIES = {
    b" ": 0.2,
    b"a": 0.2,
    b"b": 0.15,
    b" a": 0.15,
    b"ab": 0.1,
    b"ba": 0.1,
    b" aba": 0.1,
}
WORDS = [b"a", b"abab", b"bbab", b"ababababa"]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file(queries.PIECE_MODEL)


def enumerate_segmentations(text):
    if not text:
        yield [], 1.0
    for piece in filter(text.startswith, PIECE_PROBABILITIES):
        yield from (
            ([piece, *rest], PIECE_PROBABILITIES[piece] * prob)
            for rest, prob in enumerate_segmentations(text[len(piece) :])
        )


def test_lattice_sums_over_all_segmentations():
    model = UnigramModel(
        tuple(PIECE_PROBABILITIES), np.log(list(PIECE_PROBABILITIES.values()))
    )
    likelihoods = [
        sum(prob for _, prob in enumerate_segmentations(b" " + word)) for word in WORDS
    ]
    counts = Counter()
    for frequency, (word, likelihood) in enumerate(zip(WORDS, likelihoods)):
        for pieces, prob in enumerate_segmentations(b" " + word):
            for piece in pieces:
                counts[piece] += frequency * prob / likelihood
    assert np.exp(model.log_likelihoods(pa.array(WORDS))) == pytest.approx(likelihoods)
    assert model.expected_counts(pa.array(WORDS), np.arange(4)) == pytest.approx(
        [counts[piece] for piece in PIECE_PROBABILITIES]
    )


def test_query_matches_reference_sql_and_training_improves_held_out_likelihood(
    spark, sample, path
):
    texts = read_texts(sample)
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    folds = pa.table({"doc_id": list(held_out), "held_out": list(held_out.values())})
    expected = run_reference_sql("word_count_scores", sample, folds=folds).sort_by(
        "doc_id"
    )
    actual = queries.lattice_scores(spark, sample).toArrow().sort_by("doc_id")
    for column in expected.column_names:
        assert actual[column].to_numpy() == pytest.approx(
            expected[column].to_numpy(), rel=1e-10
        )
    assert actual["held_out"].to_pylist() == [
        held_out[doc_id] for doc_id in sorted(texts)
    ]

    held_out_words = [
        word
        for doc_id, text in texts.items()
        if held_out[doc_id]
        for word in text.encode().lower().split()
    ]
    initial_score = UnigramModel.from_vocabulary(path).log_likelihoods(
        pa.array(held_out_words)
    ).sum() / math.log(10)
    assert (
        0.9 * initial_score
        < sum(actual.filter(actual["held_out"])["score"].to_pylist())
        < 0
    )


def test_edge_case_scores_match_reference_on_broadcast_and_join_paths(path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "X x again")] * 2,
        (20, generate_text(1, 50_000, "abc")),
        (21, "ab" * 10_000),
    ]
    model = UnigramModel.from_vocabulary(path)
    tokens = [(doc_id, (text or "").encode().lower().split()) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, words in tokens
        if not (doc_id or 0) % 2
        for token in [*words, END]
    )
    scored_rows = score_documents(
        documents(rows), F.col("doc_id") % 2 == 1, path, em_steps=0, frequent_words=50
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        words = dict(tokens)[row.doc_id]
        baseline_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in [*words, END]
        )
        end_log_prob = model.log_probabilities[model.pieces.index(END)]
        log_likelihood = (
            model.log_likelihoods(pa.array(words, pa.binary())).sum() + end_log_prob
        )
        in_vocab_count = 1 + sum(word in counts for word in words)
        assert row[2:] == pytest.approx(
            (
                len(words) + 1,
                in_vocab_count,
                counts.total(),
                baseline_score,
                log_likelihood / math.log(10),
            )
        )


def test_empty_input_and_empty_training_set(path):
    assert (
        score_documents(documents([]), F.lit(False), path, em_steps=1).collect() == []
    )
    (row,) = score_documents(
        documents([(1, "a b")]), F.lit(True), path, em_steps=1
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and -50 < row.score < 0
