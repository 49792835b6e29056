from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tests.awkward import DST_TRANSITION, INVALID_TIMESTAMPS
from tests.builders import frame
from touchline.functions.names import fold_name
from touchline.functions.rates import exact_percentage, exact_ratio
from touchline.functions.times import (
    from_epoch_micros,
    is_readable_instant,
    parse_instant,
    to_epoch_micros,
)


def evaluate(function, values, data_type):
    df = frame([{"value": value} for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_rates_match_decimal_arithmetic():
    def divide_and_round(numerator, denominator, precision):
        return (
            float(
                (Decimal(numerator) / denominator).quantize(
                    Decimal(precision), ROUND_HALF_UP
                )
            )
            if denominator
            else None
        )

    int_bounds = [2**31 - 1, -(2**31)]
    pairs = [
        {"a": a, "b": b}
        for a in [*range(-45, 90), *int_bounds]
        for b in [*range(-8, 81), *int_bounds]
    ]
    a, b = F.col("a"), F.col("b")
    for row in (
        frame(pairs, "a int, b int")
        .select(a, b, exact_ratio(a, b), exact_percentage(a, b))
        .collect()
    ):
        assert row[2:] == (
            divide_and_round(row.a, row.b, "0.01"),
            divide_and_round(100 * row.a, row.b, "0.1"),
        )


def test_parse_instant_converts_to_utc():
    cases = {
        "2024-08-17T23:30:00Z": datetime(2024, 8, 17, 23, 30),
        "2024-02-29T00:15:59+05:45": datetime(2024, 2, 28, 18, 30, 59),
        "2024-12-31T23:50:00-00:30": datetime(2025, 1, 1, 0, 20),
        "2026-03-08T02:00:00Z": DST_TRANSITION,
    }
    assert evaluate(parse_instant, cases, "string") == list(cases.values())


def test_parse_instant_returns_null_for_invalid_timestamps():
    invalid = [
        *INVALID_TIMESTAMPS,
        "2026-03-01T10:00:60Z",
        "2026-03-01T10:00:00z",
        "2026-03-01T10:00:00+0200",
        "TBD",
    ]
    assert set(evaluate(parse_instant, invalid, "string")) == {None}


def test_epoch_micros_round_trip_is_lossless():
    timestamps = [
        DST_TRANSITION,
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2999, 1, 1, 0, 0, 0, 1),
        None,
    ]
    assert (
        evaluate(
            lambda col: from_epoch_micros(to_epoch_micros(col)),
            timestamps,
            "timestamp_ntz",
        )
        == timestamps
    )


def test_fold_name_preserves_non_decomposable_letters():
    cases = {
        " ÉLM \t Town\n": "elm town",
        "Élm": "elm",
        "Ørn Łom": "ørn łom",
        "a b": "a b",
        None: None,
    }
    assert evaluate(fold_name, cases, "string") == list(cases.values())


def test_is_readable_instant_agrees_with_parse_instant():
    years = ("0000", "0001", "1582", "1900", "2024", "9999")
    times = ("00:00:00", "23:59:59", "24:00:00", "12:00:60")
    dates = [
        f"{year}-{month:02}-{day:02}"
        for year in years
        for month in range(14)
        for day in (0, 1, 10, 29, 31, 32)
    ]
    offsets = ("Z", "+23:59", "-23:59", "+24:00", "", "Z\n")
    inputs = [
        None,
        "",
        *(
            f"{date}T{time}{offset}"
            for date in dates
            for time in times
            for offset in offsets
        ),
    ]
    is_parsed = evaluate(lambda col: parse_instant(col).isNotNull(), inputs, "string")
    assert evaluate(is_readable_instant, inputs, "string") == is_parsed and set(
        is_parsed
    ) == {True, False}
