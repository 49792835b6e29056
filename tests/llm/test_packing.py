import random
from collections import Counter, defaultdict
from itertools import accumulate, permutations
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.builders import frame
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_texts
from touchline.llm import queries
from touchline.llm.packing import best_fit_decreasing, lower_bound, pack
from touchline.llm.token_pieces import tokenize_into_chunks


def reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous from offset 0 and fits ``capacity``, and return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


def brute_force_min_bins(lengths, capacity):
    def count_next_fit_bins(ordered_lengths):
        num_bins, remaining = 0, 0
        for length in ordered_lengths:
            num_bins, remaining = (
                (num_bins, remaining - length)
                if length <= remaining
                else (num_bins + 1, capacity - length)
            )
        return num_bins

    return min(map(count_next_fit_bins, set(permutations(lengths))))


def test_query_matches_tokenizer_and_packs_near_optimally(spark, sample):
    rows = queries.best_fit_packing(spark, sample).collect()
    expected = reference_chunks(
        list(read_texts(sample).items()), queries.PACKING_TOKENIZER, 2048
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*chunk[:4], crc32(chunk[4])) for chunk in expected
    )
    assert (
        validate_and_count_sequences(rows, 2048)
        <= 1.01 * sum(row.length for row in rows) / 2048
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_chunks_match_reference_tokenizer(name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "a " * 63)] * 2,
        (1, "a " * 64),
        (2, generate_text(1, 30_000)),
    ]
    chunks_df = tokenize_into_chunks(
        documents(rows), queries.tokenizer_file(name), 64, 0
    )
    assert Counter(map(tuple, chunks_df.collect())) == Counter(
        reference_chunks(rows, name, 64)
    )


def test_sequences_concatenate_chunks_in_order():
    rows = [(1, "a b c"), (2, None), (None, "d e f g h")]
    chunks_df = tokenize_into_chunks(
        documents(rows), queries.tokenizer_file(queries.PACKING_TOKENIZER), 6, 0
    )
    token_ids = {
        chunk[0]: chunk[4]
        for chunk in reference_chunks(rows, queries.PACKING_TOKENIZER, 6)
    }
    actual = sorted(
        (row.lengths, row.doc_ids, row.ids)
        for row in pack(chunks_df, 6).sequences().collect()
    )
    assert actual == [
        ([4, 1], [1, 2], token_ids[1] + token_ids[2]),
        ([6], [None], token_ids[None]),
    ]


def test_repacking_reduces_sequence_count_and_respects_lower_bounds():
    rng = random.Random(1)
    chunks = [
        {"length": rng.randint(15, 85), "item": i, "offset": -1} for i in range(600)
    ]
    packing = pack(
        frame(chunks, "length int, item int, offset int"), 100, partition_size=30
    )
    rows = packing.pieces.collect()
    certificates = packing.certificates.collect()
    assert sorted((row.item, row.length) for row in rows) == [
        (chunk["item"], chunk["length"]) for chunk in chunks
    ]
    assert all(row.bound <= row.sequences for row in certificates)
    assert validate_and_count_sequences(rows, 100) < sum(
        row.sequences for row in certificates if row.exchange == 0
    )


def test_lower_bound_never_exceeds_optimum_and_improves_on_volume_bound():
    rng = np.random.default_rng(1)
    for _ in range(150):
        lengths = rng.integers(1, 13, 6)
        bin_ids = best_fit_decreasing(lengths, 12)
        assert np.bincount(bin_ids, lengths).max() <= 12
        assert (
            lengths.sum() / 12
            <= lower_bound(lengths, 12)
            <= brute_force_min_bins(lengths.tolist(), 12)
            <= bin_ids.max() + 1
        )
    assert (
        lower_bound(np.full(10, 34), 100) == 5
        and lower_bound(np.array([70, 70, 31, 31]), 100) == 3
    )


def test_empty_input():
    chunks_df = tokenize_into_chunks(
        documents([]), queries.tokenizer_file(queries.PACKING_TOKENIZER), 8, 0
    )
    assert pack(chunks_df, 8).pieces.collect() == []
