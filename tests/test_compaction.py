from tests.builders import match, raw
from tests.compare import run_sql
from touchline.cli import BAD_USAGE, DONE, main
from touchline.definitions import load_sql_definition
from touchline.plans import queries
from touchline.plans.compaction import compact_raw_tables
from touchline.sources.feeds import MATCHES
from touchline.warehouse.layout import RAW_TABLES


def loaded(*ids_and_seasons):
    matches_df = raw(
        MATCHES,
        [match(match_id, season=season) for match_id, season in ids_and_seasons],
    )
    return matches_df.selectExpr(
        "*", "match_id + 100 AS payload_id", "match_id > 2 AS first_version"
    )


def test_rewrites_only_fragmented_partitions_and_preserves_rows(warehouse):
    table = {feed: warehouse.table(spec) for feed, spec in RAW_TABLES.items()}[MATCHES]
    table.append(loaded((1, "2024"), (2, "2025"), (3, None)))
    table.append(loaded((2, "2025"), (4, "2025"), (5, None)))
    rows = sorted(table.scan().collect())
    old_files = set(table.scan().inputFiles())

    report_df = compact_raw_tables(warehouse).select(
        "row_count", "compacted", "files_before", "files_after"
    )
    assert sorted(report_df.collect()) == [
        (1, False, 1, 1),
        (2, True, 2, 1),
        (3, True, 2, 1),
    ]
    new_files = set(table.scan().inputFiles())
    (unchanged_file,) = old_files & new_files
    assert "part=2024" in unchanged_file and sorted(table.scan().collect()) == rows

    assert main(["compact", "--warehouse", warehouse.location]) == DONE
    assert set(table.scan().inputFiles()) == new_files


def test_rejects_directory_without_tables(tmp_path):
    assert main(["compact", "--warehouse", str(tmp_path)]) == BAD_USAGE


def test_query_preserves_all_loaded_matches(spark, sample):
    report = queries.compact_raw_tables(spark, sample).collect()
    match_count = sum(row.row_count for row in report if row.relation == "raw_matches")
    assert match_count == run_sql(load_sql_definition("sync_matches"), sample).num_rows
    assert any(row.compacted for row in report)
    assert all((row.files_after < row.files_before) == row.compacted for row in report)
