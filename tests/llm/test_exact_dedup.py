from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tests.builders import frame
from tests.compare import assert_same_table, to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    generate_text,
)
from touchline.llm import queries
from touchline.llm.exact_dedup import HashDirectory, TextIndex

LONG = generate_text(1, 100_000)
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, LONG, LONG, LONG + " "]),
    *((100 + i, "a third of all rows" * 200) for i in range(150)),
    *((1000 + i, generate_text(i % 250, 20)) for i in range(300)),
    *[(-5, "repeated row")] * 2,
    *[(None, "nameless"), (None, "nameless"), (None, "x"), (-5, "same id")],
]


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    expected = Counter()
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(ids):
            expected[
                doc_id,
                canonical_id,
                len(ids),
                i == ids.index(canonical_id),
                sha256(text.encode()).hexdigest(),
            ] += 1
    return expected


def test_query_matches_reference_sql(spark, sample):
    assert_same_table(
        queries.exact_dedup(spark, sample).toArrow(),
        run_reference_sql("exact_dedup", sample),
    )


@pytest.mark.parametrize("key_bits", [63, 3], ids=["distinct keys", "colliding keys"])
def test_handles_edge_cases_and_hot_key(spark, tmp_path, key_bits):
    index_dir = str(tmp_path / "index")
    assert to_multiset(
        TextIndex.build(documents(ROWS), index_dir, key_bits=key_bits).documents()
    ) == brute_force_dedup(ROWS)
    hot_key_df = spark.read.parquet(f"{index_dir}/pages").filter(
        "doc_id BETWEEN 100 AND 249"
    )
    assert hot_key_df.select("page").distinct().count() > 1

    probes_df = documents([(1, "repeated row"), (2, "never seen"), (3, None)])
    matches_df = TextIndex(spark, index_dir).find(probes_df, documents(ROWS))
    assert sorted(matches_df.collect()) == [(1, -5), (3, len(EDGE_CASE_TEXTS) + 1)]


def test_empty_input():
    assert TextIndex.build(documents([])).documents().collect() == []


def test_directory_splits_only_overflowing_buckets_and_grows_to_max_local_depth():
    rows = [
        {"key": key, "load": load} for key, load in enumerate([1, 1, 1, 1, 4, 0, 4, 9])
    ]
    loads_df = frame(rows, "key long, load long")
    directory = HashDirectory.fitting(loads_df, capacity=4, key_bits=3, max_depth=3)
    assert (directory.depth, list(directory.local_depths)) == (
        3,
        [1, 1, 1, 1, 2, 2, 3, 3],
    )
    buckets = loads_df.select("key", directory.bucket_of(loads_df.key)).collect()
    assert [bucket for _, bucket in sorted(buckets)] == [0, 0, 0, 0, 4, 4, 6, 7]
    assert list(
        HashDirectory.fitting(
            loads_df, capacity=4, key_bits=3, max_depth=2
        ).local_depths
    ) == [1, 1, 2, 2]
    assert (
        HashDirectory.fitting(loads_df, capacity=21, key_bits=3, max_depth=3).depth == 0
    )
