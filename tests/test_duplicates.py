import pytest

from tests.builders import frame
from tests.compare import get_physical_plan
from touchline.operators import skew


def make_bodies_df(ids):
    return frame(
        ({"body": f"body {row_id}", "id": row_id} for row_id in ids),
        "body string, id long",
    )


@pytest.mark.parametrize(
    ("limit", "broadcasts"), [(skew.BROADCAST_LIMIT_BYTES, True), (1, False)]
)
def test_keeps_one_row_per_key(monkeypatch, limit, broadcasts):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", limit)
    deduplicated_df = skew.deduplicate_wide_rows(
        make_bodies_df([1, 2, 2, 3, *[4] * 50]), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(deduplicated_df)) == broadcasts
    assert sorted(deduplicated_df.collect()) == [
        (f"body {row_id}", row_id) for row_id in (1, 2, 3, 4)
    ]


@pytest.mark.parametrize("ids", [[], [1, 2, 3]])
def test_input_without_duplicates_is_returned_unchanged(ids):
    df = make_bodies_df(ids)
    assert skew.deduplicate_wide_rows(df, "id") is df
