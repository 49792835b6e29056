from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from touchline.llm import queries
from touchline.llm.batches import sizes_to_offsets
from touchline.llm.language import LanguageModel, viterbi_decode, sample_training_ids

# Three synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "cy": "абвгдеж"}


@pytest.fixture(scope="module")
def model():
    rows = [
        (seed, generate_text(seed, 200, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(5)
    ]
    ignored_rows = [(7, "123", "digits"), (8, "text", None), (None, "text", "nameless")]
    return LanguageModel.fit(documents([*rows, *rows, *ignored_rows]))


def test_predicts_language_of_held_out_documents(spark, sample):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    rows = queries.language_id(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: crc32(str(i).encode()) % 3 == 1 for i in labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_viterbi_decode_matches_brute_force():
    lengths, penalty = [3, 0, 6, 1, 6, 5], 1.5
    offsets = sizes_to_offsets(lengths)
    scores = np.random.default_rng(1).integers(-4, 1, (sum(lengths), 3)).astype(float)
    states = viterbi_decode(scores, offsets, penalty)

    def score_path(path, start):
        switches = np.count_nonzero(np.diff(path))
        return (
            sum(scores[start + step, state] for step, state in enumerate(path))
            - penalty * switches
        )

    for start, length in zip(offsets, lengths):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=length)
        )
        assert score_path(states[start : start + length], start) == best_score


def test_segments_mixed_text_without_splitting_on_single_foreign_word(model):
    text_with_loanword = (
        f"{generate_text(50, 20, 'abcd')} hijk {generate_text(51, 20, 'abcd')}"
    )
    segments = [
        text_with_loanword,
        generate_text(52, 1, ALPHABETS["cy"]),
        generate_text(53, 12, "hijk"),
    ]
    text = " \n".join(segments)
    _, prediction = model.label(pa.array(["é", text])).to_pylist()
    spans = [
        (text[span["start"] : span["end"]], span["lang"])
        for span in prediction["spans"]
    ]
    assert spans == list(zip(segments, ["aa", "cy", "bb"]))
    assert prediction["lang"] == "aa" and 0.6 < prediction["score"] < 0.9


def test_handles_edge_cases(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 ... 34",
        "ελληνικά",
        generate_text(9, 60_000, ALPHABETS["bb"]),
    ] * 2
    docs = documents((None, text) for text in texts)
    predictions = [
        row[0] for row in docs.select(model.identify(spark, F.col("text"))).collect()
    ]
    assert (
        model.languages == tuple(ALPHABETS)
        and predictions[: len(texts) // 2] == predictions[len(texts) // 2 :]
    )
    for text, prediction in zip(texts, predictions):
        assert (
            prediction.lang in ALPHABETS
            if any(map(str.isalpha, text or ""))
            else prediction == ("und", 0.0, [])
        )
    assert predictions[-2] == ("aa", 0.0, [(0, 8, "und")]) and predictions[-1][:2] == (
        "bb",
        1.0,
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    prediction_col = LanguageModel.fit(documents([])).identify(spark, F.col("text"))
    assert documents([]).select(prediction_col).collect() == []
    rows = documents([(1, "text"), (2, None)]).select(prediction_col).collect()
    assert [row[0][:2] for row in rows] == [("und", 0.0)] * 2


def test_samples_training_ids_with_smallest_hashes_per_language():
    labels = ["big"] * 900 + ["exact"] * 20 + ["small"] * 3 + [None] * 5
    docs = documents(
        [
            *((doc_id, "x", lang) for doc_id, lang in enumerate(labels)),
            (None, "x", "small"),
        ]
    )
    hashed_rows = sorted(
        docs.dropna(subset="doc_id")
        .selectExpr("xxhash64(doc_id)", "doc_id", "lang")
        .collect()
    )
    expected = [
        [row[1:] for row in hashed_rows if row.lang == lang][:20]
        for lang in ("big", "exact", "small")
    ]
    assert sorted(sample_training_ids(docs, 20).collect()) == sorted(
        row for rows in expected for row in rows
    )
