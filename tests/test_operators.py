import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import frame
from tests.compare import to_multiset, get_physical_plan
from touchline.operators import skew
from touchline.operators.bloom import build_filter, probe_filter
from touchline.operators.components import connected_components
from touchline.operators.graph import Graph
from touchline.operators.keyed import count_by_key
from touchline.operators.ranking import rank_within
from touchline.operators.timeline import LastValue, Timeline, RunningSum, TrailingConcat
from touchline.runtime import checkpoint, temporary_settings

# Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share one key and one score."""
    return spark.range(0, 120_000, 1, 8).selectExpr(
        "id",
        "if(id % 3 = 0, -1, id % 5000) AS key",
        "if(id % 3 = 0, 0, id % 7) AS score",
    )


def test_timeline_aggregates_preceding_rows(either_path):
    rng = random.Random(5)
    rows = [
        {
            "key": rng.choice("aaaaaabcd"),
            "step": step,
            "value": rng.randrange(10) if rng.random() < 0.1 else None,
        }
        for step in range(400)
    ]
    value = F.col("value")
    timeline = Timeline.of(
        frame(rows, "key string, step int, value int"), ["key"], [F.desc("step")]
    )
    actual = timeline.look_back(
        total=RunningSum(value),
        latest=LastValue(value),
        trail=TrailingConcat(value.cast("string"), 7),
    )

    expected = set()
    history_by_key = defaultdict(list)
    for row in reversed(rows):
        history = history_by_key[row["key"]]
        aggregates = (
            (sum(history), history[-1], "".join(map(str, history[-7:])))
            if history
            else (None, None, None)
        )
        expected.add((*row.values(), *aggregates))
        history += [] if row["value"] is None else [row["value"]]
    assert set(actual.rows.collect()) == expected


def test_timeline_splits_hot_key_across_slices(lopsided):
    sliced_df = Timeline.of(lopsided, ["key"], ["id"]).frame
    assert (
        count_by_key(sliced_df, ["key", "_slice"]).agg(F.max("row_count")).first()[0]
        < 120_000 / 6
    )


def test_find_skewed_keys_returns_only_hot_keys(lopsided):
    assert skew.find_skewed_keys(lopsided, ["key"]).collect() == [(-1,)]
    assert skew.find_skewed_keys(lopsided.filter("key >= 0"), ["key"]) is None


def test_rank_within_matches_window_rank(lopsided):
    df = lopsided.filter("key < 40").withColumn("second", F.col("id") % 2)
    expected = [
        F.rank().over(Window.partitionBy("key").orderBy(*map(F.desc, order_cols)))
        for order_cols in (["score"], ["second", "score"])
    ]
    ranked_df = rank_within(df, ["key"], plain=["score"], other=["second", "score"])
    assert to_multiset(ranked_df) == to_multiset(df.select("*", *expected))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: rank_within(df, ["key"], place=["score"]),
        lambda df: skew.lookup(df, count_by_key(df, ["key"]), ["key"]),
        lambda df: count_by_key(
            skew.lookup(df, df.select("key").distinct(), ["key"]), ["key", "id"]
        ),
    ],
    ids=["rank", "lookup in an aggregate", "lookup before a finer grouping"],
)
def test_skew_join_splits_hot_key_when_auto_broadcast_is_disabled(
    spark, lopsided, operator
):
    with temporary_settings(spark, LARGE_DATA_CONF):
        joined_df = operator(lopsided)
        assert joined_df.toArrow().num_rows == 120_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_joins_int_and_bigint_keys(spark):
    int_keys_df = spark.range(3).selectExpr("int(id) AS id")
    assert skew.lookup(
        int_keys_df, spark.range(1, 2**40, 2**39), ["id"]
    ).collect() == [(1,)]


def test_join_side_is_broadcast_only_below_size_limit(spark, lopsided, monkeypatch):
    def get_join_plan():
        return get_physical_plan(
            lopsided.join(skew.prepare_join_side(spark.range(100)), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 100)
    assert "BroadcastHashJoin" not in get_join_plan()


def test_connected_components_match_brute_force_on_chain_star_and_random_graphs():
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(-5000, 0)]
    edges += [(1000, node) for node in range(1001, 1200)] + [(2000, 2000)]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(200)
    ]
    nodes_by_component = defaultdict(list)
    for row in connected_components(
        frame([{"a": a, "b": b} for a, b in edges], "a int, b int")
    ).collect():
        nodes_by_component[row.component].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, brute_force.components(edges))
    )


def test_graph_propagation_shuffles_only_messages_and_survives_cache_eviction(spark):
    nodes_df = spark.range(5).selectExpr("string(id) AS node", "double(id) AS received")
    edges_df = spark.range(5).selectExpr(
        "string(id) AS source", "string((id + 1) % 5) AS target", "2 AS weight"
    )
    with Graph(nodes_df, edges_df) as graph:
        step1_df = checkpoint(graph.propagate(graph.nodes, F.col("received")))
        step2_df = graph.propagate(step1_df, F.col("received"))
        assert get_physical_plan(step2_df).count("ENSURE_REQUIREMENTS") == 1
        spark.catalog.clearCache()
        assert dict(graph.with_keys(step2_df).collect()) == {
            str(node): 4 * ((node - 2) % 5) for node in range(5)
        }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(-20_000, 20_000).selectExpr(
        "shiftleft(id, 32) AS key", "id % 2 = 0 AS member"
    )
    bloom_df = build_filter(keys_df.filter("member"), "key")
    hits = dict(
        probe_filter(keys_df, "key", bloom_df, "hit")
        .groupBy("member")
        .agg(F.count_if("hit"))
        .collect()
    )
    assert hits[True] == 20_000
    assert hits[False] < 20_000 * 0.005
    assert bloom_df.count() * len(bloom_df.columns) * 8 <= 20_000 * 4
