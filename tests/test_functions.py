from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from requestlake.functions import dates, geo, parsing, ratios, text
from requestlake.session import create_literal_df


def evaluate(spark, expression, inputs, schema="x string"):
    input_rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return (
        create_literal_df(spark, input_rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_parse_timestamp_accepts_valid_formats(spark):
    cases = {
        "2025-04-30": datetime(2025, 4, 30),
        "  2025-04-30 09:15:00 ": datetime(2025, 4, 30, 9, 15),
        "2025-03-09T02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500_000),
        "2024-02-29T23:59:59.999999": datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
    }
    assert evaluate(spark, parsing.parse_timestamp("x"), cases) == list(cases.values())


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    # Synthetic, nearly valid timestamps, most of which a plain cast would accept.
    inputs = [None, "", "2025", "2025-4-30", "2025-02-30", "0000-01-01"]
    inputs += ["\t2025-04-30", "2025-04-30\n"]
    inputs += [
        f"2025-04-30T{t}" for t in ("", "09:15", "24:00:00", "23:59:60", "09:15:00Z")
    ]
    inputs += [
        "2025-04-30T09:15:00.",
        "2025-04-30T09:15:00.1234567",
        "２０２５-04-30",
        "now",
    ]
    assert set(evaluate(spark, parsing.parse_timestamp("x"), inputs)) == {None}


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    valid_cases = {
        " -41.25 ": -41.25,
        "+3e1": 30,
        ".5": 0.5,
        "5.": 5,
        "1E-999": 0,
        "1000": 1000,
    }
    invalid_inputs = [
        None,
        "",
        "38,36",
        "1.2.3",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        "1d",
        "0x1p3",
        "1\n",
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, parsing.parse_double("x"), cases) == list(cases.values())


@pytest.mark.parametrize("parse", [parsing.parse_timestamp, parsing.parse_double])
def test_strict_parsing_raises_on_invalid_input_but_allows_null(spark, parse):
    assert evaluate(spark, parse("x", strict=True), [None]) == [None]
    with pytest.raises(SparkRuntimeException, match="unreadable .*'N/A'"):
        create_literal_df(spark, [("N/A",)], "x string").select(
            parse("x", strict=True)
        ).collect()


def test_parse_flag_accepts_only_exact_true_or_false(spark):
    inputs = ["true", "false", "TRUE", " true", "1", "yes", None]
    assert (
        evaluate(spark, parsing.parse_flag("x"), inputs) == [True, False] + [None] * 5
    )


def test_fill_unknown_replaces_only_nulls(spark):
    assert evaluate(spark, parsing.fill_unknown("x"), [None, "", "7"]) == [
        "Unknown",
        "",
        "7",
    ]
    assert evaluate(spark, parsing.fill_unknown("x"), [None, 7], "x int") == [
        "Unknown",
        "7",
    ]


def test_days_between_counts_calendar_days(spark):
    pairs = [
        (datetime(2025, 3, 8, 23, 59), datetime(2025, 3, 9, 0, 1)),
        (datetime(2025, 3, 9, 0, 1), datetime(2025, 3, 9, 23, 59)),
        (datetime(2025, 3, 9), datetime(2025, 3, 7)),
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, dates.days_between("b", "a"), pairs, schema) == [1, 0, -2]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_times = [datetime(2025, 3, 9, 2, 30, 0, 1)]
    schema = "x timestamp_ntz"
    assert evaluate(spark, dates.hour_start("x"), gap_times, schema) == [
        datetime(2025, 3, 9, 2)
    ]
    assert evaluate(spark, dates.epoch_micros("x"), gap_times, schema) == [
        1741487400000001
    ]
    assert evaluate(spark, dates.timestamp_literal(gap_times[0]), [""]) == gap_times


def test_trailing_period_preserves_time_of_day_truncated_to_seconds():
    period = dates.Period.trailing(datetime(2025, 5, 21, 8, 0, 5, 999), days=90)
    assert period == dates.Period(datetime(2025, 2, 20, 8, 0, 5))


def test_rounded_ratio_matches_decimal_half_up_rounding(spark):
    pairs = [(a, n) for a in range(-410, 411) for n in (3, 8, 200, 1000)] + [
        (10**18, 7 * 10**15)
    ]
    expected = [
        float((Decimal(a) / n).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, n in pairs
    ]
    ratio = ratios.rounded_ratio(col("a"), col("n"))
    assert evaluate(spark, ratio, [*pairs, (1, 0)], "a long, n long") == [
        *expected,
        None,
    ]


def test_percentage_and_bar_length(spark):
    numerator = col("a")
    denominator = col("n")
    schema = "a long, n long"
    assert evaluate(
        spark, ratios.percentage(numerator, denominator), [(1, 32)], schema
    ) == [3.13]
    bar_lengths = evaluate(
        spark, ratios.bar_length(numerator, denominator), [(29, 100), (7, 7)], schema
    )
    assert bar_lengths == [28, 100]


def test_display_labels(spark):
    labels = text.display_labels("n", "ward", "day")
    row = (1234567, "7", date(2025, 4, 3))
    (actual,) = evaluate(spark, labels, [row], "n long, ward string, day date")
    assert list(actual.values()) == [
        "1,234,567",
        "Ward 7",
        "April 03, 2025",
        "2025-04-03",
    ]


def test_normalize_text_changes_only_case_and_spaces(spark):
    assert evaluate(spark, text.normalize_text("x"), ["  12   RÖS\tSt. "]) == [
        "12 rös\tst."
    ]


def test_haversine_distance(spark):
    points = [
        (38.3, -41, (38.3, -41)),
        (0, 180, (0, -179)),
        (90, 0, (-90, 0)),
        (None, 0, (0, 0)),
    ]
    schema = "latitude double, longitude double, to struct<latitude double, longitude double>"
    distances = evaluate(spark, geo.haversine_distance_m("to"), points, schema)
    assert distances == [
        0,
        pytest.approx(111_194.93),
        pytest.approx(20_015_086.8),
        None,
    ]
