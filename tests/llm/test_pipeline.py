"""All documents in this module, including the email address, are synthetic test data."""

import corpus_pipeline
from tests.llm.corpus import documents, generate_text
from touchline.runtime import materialize_parquet


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    body = generate_text(1, 200)
    footer = "subscribe to our newsletter"
    rows = [
        (1, f"{body}\n{footer}", "en"),
        (2, f"{body} again\n{footer}", "en"),
        (3, f"{generate_text(2, 3000)} write to a@b.example\n{footer}", None),
        (4, "12345 !!!", "en"),
        (5, None, None),
        (6, footer, "en"),
        *[(None, generate_text(3, 30), "en")] * 2,
    ]
    docs_df, stage_texts = documents(rows), []
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_parquet(
            stage(spark, docs_df, str(tmp_path)), str(tmp_path / name)
        )
        output_rows = docs_df.collect()
        assert docs_df.columns == columns and {
            (row.row, row.score, row.dropped) for row in output_rows
        } == {("extra",) * 3}
        stage_texts.append({row.doc_id: row.text for row in output_rows})

    language_filtered, line_deduplicated, doc_deduplicated, masked = stage_texts
    assert set(language_filtered) == {1, 2, 3, 6, None} and set(line_deduplicated) == {
        1,
        2,
        3,
        None,
    }
    assert set(doc_deduplicated) == set(masked) == {1, 3, None}
    assert [doc_id for doc_id, text in line_deduplicated.items() if footer in text] == [
        1
    ]
    assert masked == {
        **doc_deduplicated,
        3: f"{generate_text(2, 3000)} write to <EMAIL>",
    }

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert sorted(str(row.doc_id) for row in chunks if row.piece == 0) == [
        "1",
        "3",
        "None",
        "None",
    ]
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 2048
        for row in chunks
    )


def test_empty_input(spark, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
