"""A quality-gated build that publishes only data that passes its checks, so bad data never reaches consumers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.models.build import MARTS, Mart
from touchline.operators.keyed import all_not_null, count_by_key, union_all
from touchline.operators.skew import prepare_join_side
from touchline.plans.lock import run_lock
from touchline.quality.checks import count_violations
from touchline.quality.suite import checks_for_relation
from touchline.runtime import checkpoint, run_concurrently
from touchline.warehouse.catalog import Warehouse

PUBLISHED, SKIPPED = "published", "skipped"


def gated_build(warehouse: Warehouse) -> DataFrame:
    """Atomically publish each mart for the competitions whose rows in its staging view pass all checks.

    A skipped competition keeps its previously published rows. Returns the violation count, outcome and
    published row count per model and competition.
    """
    with run_lock(warehouse):
        return union_all(
            run_concurrently(
                warehouse.spark, [partial(_build, warehouse, mart) for mart in MARTS]
            )
        )


def _build(warehouse: Warehouse, mart: Mart) -> DataFrame:
    mart.source.publish(warehouse)
    staged_df = mart.source.scan(warehouse).filter(all_not_null("competition"))
    violation_counts_df = count_violations(
        staged_df, checks_for_relation(mart.source.name), by=["competition"]
    )
    totals_df = checkpoint(
        violation_counts_df.groupBy("competition").agg(
            F.sum("violations").alias("violations")
        )
    )
    passed = F.col("violations") == 0
    mart.republish(
        warehouse,
        staged_df,
        prepare_join_side(totals_df.filter(passed).select("competition")),
    )
    row_counts_df = count_by_key(warehouse.table(mart.spec).read(), ["competition"])
    return totals_df.join(row_counts_df, "competition", "left").select(
        F.lit(mart.spec.name).alias("model"),
        "competition",
        "violations",
        F.when(passed, PUBLISHED).otherwise(SKIPPED).alias("outcome"),
        F.coalesce(F.when(passed, F.col("row_count")), F.lit(0)).alias(
            "rows_published"
        ),
    )
