from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col, lit, transform

from cartpath.functions import calendar, csv_fields, labels
from cartpath.functions.money import money_mean, money_sum
from cartpath.functions.numbers import percent, round_half_up
from cartpath.sources.literals import create_local_dataframe


@pytest.fixture
def assert_maps(spark):
    def check(ddl: str, expression, expected: dict) -> None:
        df = create_local_dataframe(spark, ([value] for value in expected), ddl)
        assert [row[0] for row in df.select(expression).collect()] == list(
            expected.values()
        )

    return check


def test_price_band_upper_bound_is_inclusive(assert_maps):
    expected = {
        -3.0: "$0-25",
        0.0: "Free ($0)",
        25.0: "$0-25",
        25.01: "$25-50",
        1000.0: "$500-1000",
        1000.01: "$1000+",
    }
    assert_maps("price double", labels.price_band(), expected)


def test_only_second_taxonomy_level_is_null_when_empty(assert_maps):
    expected = {
        "a.b.c": ["a", "b"],
        "a": ["a", None],
        "a..c": ["a", None],
        ".b": ["", "b"],
        None: [None, None],
    }
    assert_maps(
        "category_code string", array(*labels.taxonomy_levels().values()), expected
    )


def test_round_half_up_rounds_ties_away_from_zero(assert_maps):
    assert_maps(
        "x double",
        round_half_up("x"),
        {1.005: 1.01, -1.005: -1.01, 0.28745 * 100: 28.75, 1.0049: 1.0, None: None},
    )


def test_percent_returns_null_for_zero_denominator(assert_maps):
    assert_maps("whole bigint", percent(lit(1), "whole"), {0: None, 8: 12.5})


def test_money_aggregations_are_exact(spark):
    amounts_df = spark.range(0, 1001, numPartitions=7).select(lit(0.1).alias("amount"))
    assert amounts_df.agg(money_sum("amount"), money_mean("amount")).first() == (
        100.1,
        0.1,
    )
    assert amounts_df.limit(0).agg(
        money_sum("amount"), money_mean("amount")
    ).first() == (0, None)


def test_money_sum_preserves_fractional_cents(spark):
    amounts_df = spark.range(1000).select(lit(0.004).alias("amount"))
    assert amounts_df.agg(money_sum("amount")).first()[0] == pytest.approx(4)


def test_calendar_functions_ignore_session_time_zone(spark):
    before_dst = datetime(2019, 10, 5, 23, 30)
    in_dst_gap = datetime(2019, 10, 6, 0, 30, 0, 500_000)
    timestamps_df = create_local_dataframe(
        spark, [(before_dst, in_dst_gap)], "before timestamp_ntz, time timestamp_ntz"
    )
    truncate_fns = (
        calendar.hour_of,
        calendar.day_of,
        calendar.week_of,
        calendar.month_of,
    )
    assert timestamps_df.select(
        *(truncate("time") for truncate in truncate_fns),
        calendar.weekday_name(calendar.day_of("time")),
        calendar.seconds_between("before", "time"),
    ).first() == (
        datetime(2019, 10, 6),
        date(2019, 10, 6),
        date(2019, 9, 30),
        date(2019, 10, 1),
        "Sunday",
        3600.5,
    )


def test_split_fields_requires_valid_quoting(assert_maps):
    # Synthetic lines; the last four are deliberately malformed.
    expected = {
        "a,, b ,": ["a", None, " b ", None],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', None],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        '"open,b': None,
        'a"b,c': None,
        '"a"b,c': None,
        '"""': None,
    }
    assert_maps(
        "line string",
        transform(csv_fields.split_fields(col("line")), csv_fields.as_text),
        expected,
    )


@pytest.mark.parametrize(
    ("type_name", "valid", "invalid"),
    [
        (
            "bigint",
            {"-7": -7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), " 7", "7.0", "1e3", "7\n", "٧"],
        ),
        (
            "double",
            {"-1.5": -1.5, ".5": 0.5, "1e2": 100.0},
            ["NaN", "Infinity", "1e999", "12d", "1,5", "1.5 "],
        ),
        (
            "timestamp_ntz",
            {"2019-10-06 00:30:00 UTC": datetime(2019, 10, 6, 0, 30)},
            [
                "2019-11-31 00:00:00 UTC",
                "2019-10-06 24:00:00 UTC",
                "2019-10-06 00:30:00",
                "2019-1-6 00:30:00 UTC",
            ],
        ),
    ],
)
def test_fields_are_parsed_strictly(assert_maps, type_name, valid, invalid):
    assert_maps(
        "text string",
        csv_fields.parse_as_type(col("text"), type_name),
        valid | dict.fromkeys(invalid),
    )
