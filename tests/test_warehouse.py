from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.awkward import SEASONS
from tests.builders import frame
from tests.compare import to_multiset, list_data_files, get_physical_plan
from touchline.operators.merge import differs
from touchline.sources.files import Folder
from touchline.warehouse.catalog import Warehouse
from touchline.warehouse.layout import TableSpec
from touchline.warehouse.published import PublishedTable
from touchline.warehouse.table import Table

POINTS = TableSpec(
    "points", "season string, team string, points int", split_by="season"
)


def rows(*values):
    return frame(
        [dict(zip(("season", "team", "points"), value)) for value in values],
        POINTS.schema,
    )


@pytest.fixture
def table(warehouse):
    table = warehouse.table(POINTS)
    table.append(
        rows(("2023", "A", 1), ("2024", "B", 2), ("2024", "B", 3), ("2024", "C", 4))
    )
    return table


def test_read_partition_round_trips_values_and_prunes_partitions(warehouse):
    seasons = {*SEASONS, None, "2023-24", "_none"}
    table = warehouse.table(POINTS)
    table.append(rows(*((season, "A", 1) for season in seasons)))
    for season in seasons:
        assert table.read_partition(season).collect() == [(season, "A", 1)]
    assert (
        "= 2024)]"
        in get_physical_plan(table.read_partition("2024")).split("PartitionFilters")[1]
    )


def test_new_catalog_reads_existing_data(spark, warehouse, table):
    reopened = Warehouse(spark, warehouse.location, database="reopened").table(POINTS)
    assert to_multiset(reopened.read()) == to_multiset(warehouse.table(POINTS).read())
    assert reopened.read().count() == 4


def test_open_catalog_picks_up_external_writes(spark, warehouse, table):
    assert table.read().count() == 4
    other_writer = Warehouse(spark, warehouse.location, database="other_process").table(
        POINTS
    )
    other_writer.append(rows(("2024", "D", 5), ("2025", "E", 6), ("2025", "F", 7)))
    changes = warehouse.table(POINTS).merge(
        rows(("2024", "D", 0), ("2025", "E", 0)), ["team"], F.lit(True)
    )
    assert (changes.updated, table.read().count()) == (2, 7)


def test_partition_emptied_by_another_writer_is_dropped(spark, warehouse, table):
    Warehouse(spark, warehouse.location, database="emptying_process").table(
        POINTS
    ).replace_all(rows())
    table.replace_all(rows(("2024", "A", 1)))
    assert table.partitions() == {"2024"} and table.read().collect() == [
        ("2024", "A", 1)
    ]


def test_rejects_database_owned_by_another_warehouse(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "elsewhere"), database=warehouse.database)


def test_merge_rewrites_only_affected_partitions(table):
    unaffected_files = list_data_files(table, "2023")
    changes = table.merge(
        rows(("2024", "B", None), ("2025", "A", 0)), ["season", "team"], F.lit(True)
    )
    assert (changes.inserted, changes.updated) == (1, 1)
    assert to_multiset(table.read()) == to_multiset(
        rows(("2023", "A", 1), ("2024", "B", None), ("2024", "C", 4), ("2025", "A", 0))
    )
    assert unaffected_files and list_data_files(table, "2023") == unaffected_files


def test_noop_merge_writes_no_files(table):
    files_before = list_data_files(table)
    assert not table.merge(rows(), ["team"], F.lit(True))
    assert not table.merge(
        rows(("2024", "C", 4)), ["team"], differs(["season", "points"])
    )
    assert list_data_files(table) == files_before


def test_merge_removes_moved_row_from_old_partition(spark, warehouse, table):
    table.merge(rows(("2025", "A", 9)), ["team"], F.lit(True))
    assert table.partitions() == {"2024", "2025"}
    reopened = Warehouse(spark, warehouse.location, database="after_move").table(POINTS)
    assert reopened.read().filter("team = 'A'").collect() == [("2025", "A", 9)]


@pytest.mark.parametrize("new", [[("2022", "Z", 0)], []])
def test_replace_all_removes_existing_rows(table, new):
    table.replace_all(rows(*new))
    assert table.read().collect() == new


def test_failed_replace_all_preserves_existing_rows(table):
    rows_before = to_multiset(table.read())
    with pytest.raises(PySparkException):
        table.replace_all(
            table.read().withColumn("points", F.expr("int(10 div (points - 4))"))
        )
    assert to_multiset(table.read()) == rows_before


def test_groups_are_replaced_across_partitions(table):
    table.replace_groups(
        frame([{"team": "A"}, {"team": "B"}], "team string"), rows(("2025", "B", 7))
    )
    assert sorted(table.read().collect()) == [("2024", "C", 4), ("2025", "B", 7)]


@pytest.mark.parametrize(
    ("owner", "step", "published"),
    [
        (Table, "_empty", False),
        (Folder, "create_marker", False),
        (PublishedTable, "open", True),
    ],
)
def test_publish_is_atomic_when_interrupted(
    spark, warehouse, monkeypatch, owner, step, published
):
    def raise_os_error(*args):
        raise OSError("lost the machine")

    spec = replace(POINTS, published=True)
    table, (initial_rows, old_rows, new_rows) = warehouse.table(spec), (
        [(season, "A", 1)] for season in ("2022", "2023", "2024")
    )
    table.replace_all(rows(*initial_rows))
    table.replace_all(rows(*old_rows))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(owner, step, raise_os_error)
        table.replace_all(rows(*new_rows))
    assert spark.table(table.name).collect() == old_rows
    reopened = Warehouse(spark, warehouse.location, database=f"after_{step}").table(
        spec
    )
    assert (
        spark.table(reopened.name).collect()
        == reopened.read().collect()
        == (new_rows if published else old_rows)
    )
