import math
from collections import Counter

import pytest

from tests.compare import assert_same_table, to_multiset, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, run_reference_sql, documents
from touchline.llm import queries
from touchline.llm.line_dedup import SortedRunStore, drop_repeated_lines

MANY_LINES = "\n".join(f"line number {number}" for number in range(30_000))
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]),
    (40, "Shared Line\nshared line\n123456789\nÉÉÉÉÉÉÉÉÉÉ"),
    (41, "own line here\n \tSHARED LINE\r\n123456789\néééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n"),
    *[(42, "shared line\nrepeated row")] * 2,
    (42, "repeated row\nshared line"),
    (None, "only without an id\nshared line"),
    (None, "only without an id"),
    (-(2**63), MANY_LINES),
    (2**62, f"first\n{MANY_LINES}"),
]


def brute_force_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    ranked_rows = [(math.inf if i is None else i, i, text) for i, text in rows]
    min_rank_by_line = {}
    expected = Counter()
    for rank, _, text in ranked_rows:
        for line in (text or "").split("\n"):
            min_rank_by_line[normalize(line)] = min(
                rank, min_rank_by_line.get(normalize(line), rank)
            )
    for rank, doc_id, text in ranked_rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_rank_by_line[normalize(line)] == rank
        ]
        expected[
            doc_id, text and "\n".join(retained_lines), len(lines) - len(retained_lines)
        ] += 1
    return expected


def test_query_matches_reference_sql(spark, sample):
    assert_same_table(
        queries.line_dedup(spark, sample).toArrow(),
        run_reference_sql("line_dedup", sample),
    )


def test_deduplicates_edge_cases_and_preserves_other_columns():
    docs_df = documents(ROWS)
    deduplicated = drop_repeated_lines(docs_df, batches=2, count_as="lost").toArrow()
    assert deduplicated.column_names == [*docs_df.columns, "lost"]
    assert to_multiset(
        deduplicated.select(["doc_id", "text", "lost"])
    ) == brute_force_line_dedup(ROWS)
    for row in deduplicated.to_pylist():
        assert row["row"] == row["dropped"] == "extra"
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))


def test_empty_input():
    assert drop_repeated_lines(documents([])).collect() == []


def test_runs_are_compacted_by_level_and_persist_after_reopening(spark, tmp_path):
    def deduplicate_batch(store, batch_id):
        text = "\n".join(
            f"first seen in batch {number}" for number in range(batch_id + 1)
        )
        return store.clean(documents([(-batch_id, text)]), batch_id).first().text

    store = SortedRunStore(spark, str(tmp_path), fan_out=2)
    assert [deduplicate_batch(store, i) for i in range(5)] == [
        f"first seen in batch {i}" for i in range(5)
    ]
    assert [(run.first, run.last, store.level(run.batches)) for run in store.runs] == [
        (0, 3, 2),
        (4, 4, 0),
    ]
    assert len(list(tmp_path.iterdir())) == 2

    reopened_store = SortedRunStore(spark, str(tmp_path), fan_out=2)
    assert (
        deduplicate_batch(reopened_store, 4) == "first seen in batch 4"
        and reopened_store.runs == store.runs
    )
    with pytest.raises(ValueError, match="out of turn"):
        deduplicate_batch(reopened_store, 2)

    older_run_df, newer_run_df = map(reopened_store.read, reopened_store.runs)
    plan = get_physical_plan(
        newer_run_df.join(older_run_df.hint("merge"), "hash", "left_anti")
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan
