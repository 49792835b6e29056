import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_same_table, to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    generate_text,
)
from touchline.llm import queries
from touchline.llm.count_tree import CountTree
from touchline.llm.jaccard import JaccardJoin
from touchline.llm.shingles import Similarity


def apply_random_edits(text, rng, max_edits):
    words = text.split()
    for _ in range(rng.randint(0, max_edits)):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 2)] = [f"edit{rng.randrange(50)}"]
    return " ".join(words)


def generate_rows():
    rng = random.Random(1)
    chain_words = generate_text(2, 200).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(generate_text(1, 90), rng, 3) for _ in range(260)),
        *(
            apply_random_edits(generate_text(10 + i % 20, 8 + 5 * (i % 20)), rng, 2)
            for i in range(80)
        ),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)),
        *(f"{generate_text(3, 40)} {generate_text(100 + i, i % 9)}" for i in range(30)),
        *[
            "one two three",
            "ONE\ttwo  three",
            "one two",
            generate_text(4, 9),
            generate_text(4, 8),
            generate_text(4, 7),
        ],
        *[
            generate_text(5, 40_000),
            apply_random_edits(generate_text(5, 40_000), rng, 100),
        ],
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


ROWS = generate_rows()


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_similar_pairs(sets):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    scores = (
        (a, b, Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scores
        if similarity >= Fraction(4, 5)
    ]


def test_query_matches_reference_sql(spark, sample):
    assert_same_table(
        queries.jaccard_join(spark, sample).toArrow(),
        run_reference_sql("jaccard_join", sample),
    )


def test_components_match_brute_force_when_group_spans_many_tiles():
    sets = {doc_id: shingles(text) for doc_id, text in ROWS}
    labels = {doc_id: doc_id for doc_id in sets}
    for a, b, _ in brute_force_similar_pairs(sets):
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    components_df = JaccardJoin(tree_shingles=8_000, counter_bits=16).components(
        documents(ROWS)
    )
    assert to_multiset(components_df) == Counter(
        (doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets():
    canonical_ids = {
        shingles(text): doc_id for doc_id, text in reversed(ROWS) if shingles(text)
    }
    edges_df, membership_df = JaccardJoin(tree_shingles=4_000, counter_bits=4).pairs(
        documents(ROWS)
    )
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()}
    )
    assert sorted(edges_df.collect()) == expected and 0.8 in {
        similarity for *_, similarity in expected
    }
    assert sorted(membership_df.collect()) == [
        (doc_id, canonical_ids.get(shingles(text))) for doc_id, text in ROWS
    ]


def test_deduplicate_keeps_one_document_per_cluster():
    text = generate_text(1, 50)
    expected = [
        (3, text),
        (3, text),
        (5, None),
        (6, ""),
        (7, ""),
        (None, "alone"),
        (4, "same id, other text"),
    ]
    docs = documents([*expected, (4, f"{text} more"), (None, text), (9, text)])
    deduped_df = JaccardJoin(counter_bits=8).deduplicate(docs)
    assert deduped_df.columns == docs.columns and to_multiset(
        deduped_df
    ) == to_multiset(documents(expected))


def test_empty_input():
    assert JaccardJoin(counter_bits=8).components(documents([])).collect() == []


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_count_tree_retains_all_similar_sets_and_prunes_most_others(threshold):
    arrays = [
        hashes
        for _, text in ROWS
        if 0 < len(hashes := Similarity().shingles((text or "").encode())) < 1000
    ]
    tree = CountTree(arrays, threshold)
    sets = [set(hashes.tolist()) for hashes in arrays]
    false_positives = negatives = 0
    for probe, probe_set in zip(arrays[::7], sets[::7]):
        similar = [
            i
            for i, other in enumerate(sets)
            if len(probe_set & other) >= threshold * len(probe_set | other)
        ]
        candidates = tree.survivors(probe)
        assert np.sort(tree.verified(probe, candidates)[0]).tolist() == similar
        false_positives = false_positives + len(candidates) - len(similar)
        negatives = negatives + len(arrays) - len(similar)
    assert false_positives < negatives / 2


def test_finds_similar_pairs_without_rare_shingles(monkeypatch):
    monkeypatch.setattr("touchline.llm.shingles.MAX_RARE_TEXTS", 1)
    base_text = generate_text(7, 84)
    at_threshold = f"{base_text} {generate_text(8, 20)}"
    below_threshold = f"{generate_text(9, 21)} {base_text}"
    rows = [
        (1, base_text),
        (2, at_threshold),
        (3, below_threshold),
        (4, generate_text(10, 84)),
    ]
    components_df = JaccardJoin(counter_bits=4).components(documents(rows))
    assert sorted(components_df.collect()) == [
        (1, 80, 1),
        (2, 100, 1),
        (3, 101, 3),
        (4, 80, 4),
    ]
