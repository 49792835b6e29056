import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import frame
from tests.compare import assert_same_table
from tests.llm.corpus import run_reference_sql
from touchline.llm import queries
from touchline.llm.impact_search import ImpactIndex, Shard, quantise


def make_vectors_df(rows):
    records = (
        {"vec_id": vec_id, "vector": vector, "shard": "extra", "score": "extra"}
        for vec_id, vector in rows
    )
    return frame(records, "vec_id long, vector array<long>, shard string, score string")


def brute_force_top_k(rows, query_ids, k):
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if None not in (vec_id, vector) and None not in vector
    ]
    for query_id, query in sorted(
        {vec_id: vector for vec_id, vector in valid_rows if vec_id in query_ids}.items()
    ):
        candidates = (
            (vec_id, vector) for vec_id, vector in valid_rows if vec_id != query_id
        )
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def test_query_matches_reference_sql(spark, sample):
    assert_same_table(
        queries.top_k_search(spark, sample).toArrow(),
        run_reference_sql("top_k_search", sample),
    )


def test_search_handles_ties_and_edge_cases_across_shards_and_blocks():
    rng = np.random.default_rng(1)
    rows = [
        *enumerate(rng.integers(-300, 300, (400, 8)).tolist()),
        *((1000 + i, [250] * 8) for i in range(200)),
        *[
            (-1, None),
            (-2, [1, None]),
            (None, [999] * 8),
            (-3, []),
            (-4, [0] * 8),
            (-5, [7]),
            (-6, [-900] * 40),
        ],
        *[(-7, [400, -400] * 4)] * 2,
    ]
    query_ids = {*range(-7, 60), 1000, 1100}
    index = ImpactIndex.build(make_vectors_df(rows), shard_components=1000)
    top_k_df = index.search(
        make_vectors_df(row for row in rows if row[0] in query_ids),
        k=5,
        block_components=1000,
    )
    assert index.shard_count > 16 and sorted(top_k_df.collect()) == list(
        brute_force_top_k(rows, query_ids, 5)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [0])], [(1, []), (2, [])], [(1, [2]), (2, [-3]), (3, [1])]]
)
def test_search_with_fewer_than_k_rows(rows):
    top_k_df = ImpactIndex.build(make_vectors_df(rows)).search(
        make_vectors_df(rows), k=10
    )
    assert sorted(top_k_df.collect()) == list(brute_force_top_k(rows, {1, 2, 3}, 10))


def test_pruning_leaves_few_candidates_and_retains_top_k():
    matrix = np.random.default_rng(2).normal(0, 128, (3000, 64)).astype(np.int64)
    ids = np.arange(len(matrix))
    shard = Shard.of(ids, matrix)
    assert (np.diff(np.abs(shard.impacts)) <= 0).all()
    for query_id, candidates in enumerate(
        shard.possible_members(ids[:40], matrix[:40], np.full(40, -np.inf), 10)
    ):
        top_k = set(np.argsort(-(matrix @ matrix[query_id]))[:11]) - {query_id}
        assert top_k <= set(candidates) and len(candidates) < 110


def test_raises_on_int64_score_overflow():
    matrix = np.full((2, 2), 2**40)
    with pytest.raises(OverflowError):
        Shard.of(np.arange(2), matrix).possible_members(
            np.arange(2), matrix, np.full(2, -np.inf), 1
        )


def test_quantise_floors_values_and_maps_non_finite_to_null():
    embedding_df = frame(
        [{"x": [0.5, -0.0001, None, float("nan"), float("-inf")]}], "x array<float>"
    )
    assert embedding_df.select(quantise(F.col("x"), 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
    ]
