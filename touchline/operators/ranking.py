"""Skew-resistant ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.keyed import count_by_key
from touchline.operators.skew import lookup


def rank_within(
    rows: DataFrame, by: Sequence[str], **rankings: Sequence[str]
) -> DataFrame:
    """Add one rank column per keyword argument, ordered by its score columns descending (ties rank 1, 1, 3).

    A rank is one plus the number of rows with a higher score. Ranks are computed on a histogram of
    the scores and joined back, so no task sorts an entire group: the window holds only distinct scores,
    whose cardinality depends on the length of a season rather than the number of teams.

    Group and score columns must not be null.
    """
    keys = list(
        dict.fromkeys(
            [
                *by,
                *(
                    column
                    for score_columns in rankings.values()
                    for column in score_columns
                ),
            ]
        )
    )
    rank_columns = []
    for name, score_columns in rankings.items():
        score_window = Window.partitionBy(*by).orderBy(*map(F.desc, score_columns))
        cumulative_count = F.sum("row_count").over(
            score_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        tie_count = F.sum("row_count").over(score_window.rangeBetween(0, 0))
        rank_columns.append((cumulative_count - tie_count + 1).alias(name))
    ranked_scores = count_by_key(rows, keys).select(*keys, *rank_columns)
    return lookup(rows, ranked_scores, keys).select(*rows.columns, *rankings)
