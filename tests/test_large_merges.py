"""Test that loads shuffle changed rows without shuffling the stored history."""

import pytest
from pyspark.sql import functions as F

from tests.builders import match, raw
from tests.compare import to_multiset
from tests.observe import measure_shuffle_write
from touchline.ingest.loader import Loader
from touchline.operators import skew
from touchline.sources.feeds import MATCHES
from touchline.warehouse.layout import TableSpec

GOALS = TableSpec("goals", "id bigint, season string, goals int", split_by="season")


@pytest.mark.parametrize("broadcast_limit", [0, skew.BROADCAST_LIMIT_BYTES])
def test_merge_does_not_shuffle_unchanged_rows(
    spark, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    table = warehouse.table(GOALS)
    table.append(
        spark.range(20_000).selectExpr("id", "string(id % 3) AS season", "0 AS goals")
    )
    batch_df = spark.range(19_900, 20_100).selectExpr(
        "int(id) AS id", "'2' AS season", "1 AS goals"
    )
    shuffle_rows, _ = measure_shuffle_write(
        spark, lambda: table.merge(batch_df, ["id"], F.lit(True))
    )
    expected = [
        (n, str(n % 3), 0) if n < 19_900 else (n, "2", 1) for n in range(20_100)
    ]
    assert sorted(table.read().collect()) == expected
    assert shuffle_rows < 4_000


def test_merge_with_saturated_bloom_filter_preserves_unmatched_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr("touchline.operators.key_set._MAX_BLOCKS", 1)
    existing_df = spark.range(1_000).selectExpr(
        "nullif(id div 2, 7) AS id", "'1' AS season", "0 AS goals"
    )
    batch_df = spark.range(150).selectExpr(
        "nullif(id, 7) AS id", "'1' AS season", "1 AS goals"
    )
    table = warehouse.table(GOALS)
    table.append(existing_df)
    table.merge(batch_df, ["id"], F.lit(True))
    assert to_multiset(table.read()) == to_multiset(
        existing_df.filter("id IS NULL OR id >= 150").union(batch_df)
    )


def test_large_history_import_does_not_shuffle_input(spark, warehouse):
    history_df = raw(MATCHES, map(match, range(10_000))).coalesce(1)
    loader = Loader(warehouse, MATCHES)
    shuffle_rows, _ = measure_shuffle_write(
        spark, lambda: loader.import_history(history_df)
    )
    assert to_multiset(loader.table.read()) == to_multiset(history_df)
    assert shuffle_rows < 100
