"""Test column expressions on hand-picked values."""

import math
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import parse_timestamp
from tillroll.functions import dates, numbers, parsing
from tillroll.operators.frames import alias_columns


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of a dictionary to its value."""

    def assert_cases(expression, cases):
        df = spark.createDataFrame(pa.table({"value": list(cases)}))
        assert (
            dict(
                zip(
                    cases,
                    df.select(expression(F.col("value")))
                    .toArrow()
                    .column(0)
                    .to_pylist(),
                )
            )
            == cases
        )

    return assert_cases


def cast_to_timestamp_ntz(column):
    return column.cast("timestamp_ntz")


# The malformed strings in this file are synthetic test data.
def test_parse_integer(check):
    valid_cases = {
        "7": 7,
        " -07 ": -7,
        "+3": 3,
        "0" * 30 + "1": 1,
        "9223372036854775807": 2**63 - 1,
    }
    invalid_inputs = [
        "",
        " ",
        "12.0",
        "1e2",
        "7\n",
        "\t7",
        "1 2",
        "٣",
        "+",
        "9223372036854775808",
        None,
    ]
    check(parsing.parse_integer, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_amount(check):
    valid_cases = {
        None: 0.0,
        "": 0.0,
        "-5.": -5.0,
        ".5": 0.5,
        " 1.25e3 ": 1250.0,
        "+1E-2": 0.01,
        "1e308": 1e308,
    }
    invalid_inputs = [
        " ",
        "1,250",
        "45f",
        "2d",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "0x1p3",
        ".",
        "1e",
        "7\n",
        "90/-",
    ]
    check(parsing.parse_amount, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_id_list(check):
    valid_cases = {
        "[3]": [3],
        "3": [3],
        "[03, 7]": [3, 7],
        "[[3]]": [3],
        "[]": [],
        "": [],
        "[-1,+2": [-1, 2],
    }
    invalid_inputs = [None, "[ ]", "[3,]", "[1,x]", '["3"]', " [3]", "][", "[1],[2]"]
    check(parsing.parse_id_list, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_day_first_time(check):
    valid_cases = {
        "03/04/2022 10:00:00": parse_timestamp("2022-04-03 10:00"),
        "2022-03-04 10:00:00.75": parse_timestamp("2022-03-04 10:00"),
        "13/03/2022 02:30:00": parse_timestamp("2022-03-13 02:30"),
    }
    invalid_inputs = [
        "31/02/2022 10:00:00",
        "04/13/2022 10:00:00",
        "2022-03-04 24:00:00",
        "2022",
        "now",
        "",
        None,
    ]
    check(parsing.parse_day_first_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_normalise_code_trims_spaces_and_uppercases_ascii_only(check):
    check(
        parsing.normalise_code,
        {
            " ab-1 ": "AB-1",
            "straße é": "STRAßE é",
            "a\t": "A\t",
            "  ": None,
            None: None,
        },
    )


def test_non_finite_numbers_become_null(check):
    check(numbers.finite, {math.inf: None, -math.inf: None, math.nan: None, 1.5: 1.5})


def test_rounded_rate_matches_numpy_rounding(spark):
    ratios_df = spark.range(1, 401).select(
        "id", F.explode(F.sequence(F.lit(0), "id")).alias("part")
    )
    denominator, numerator, rate = (
        ratios_df.withColumn("rate", numbers.rounded_rate(F.col("part"), F.col("id")))
        .toArrow()
        .columns
    )
    assert np.array_equal(
        rate, np.round(numerator.to_numpy() / denominator.to_numpy(), 2)
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_is_exact_regardless_of_partitioning(spark, partitions):
    amounts_df = spark.range(50_000, numPartitions=partitions).select(
        (F.col("id") * 7919 % 100_003 / 100).alias("amount")
    )
    expected = Decimal(sum(row_id * 7919 % 100_003 for row_id in range(50_000))) / 100
    assert amounts_df.agg(numbers.money_sum(F.col("amount"))).first()[0] == float(
        expected
    )


@pytest.mark.parametrize(
    ("amounts", "total"), [([1e-9, 2e-9], 3e-9), ([1e307, 1e307], 2e307), ([None], 0.0)]
)
def test_money_sum_handles_very_small_and_very_large_amounts(spark, amounts, total):
    df = spark.createDataFrame(pa.table({"amount": pa.array(amounts, pa.float64())}))
    assert math.isclose(df.agg(numbers.money_sum(F.col("amount"))).first()[0], total)


def test_calendar_columns(check):
    new_year = [
        date(2021, 1, 1),
        "13:05:09",
        2021,
        "January",
        "January-2021",
        53,
        "Friday",
    ]
    dst_gap = [
        date(2022, 3, 13),
        "02:30:00.000250",
        2022,
        "March",
        "March-2022",
        10,
        "Sunday",
    ]
    column_names = [
        "Date",
        "Time",
        "Year",
        "Month_Number",
        "Month_Year",
        "Week_Number",
        "Day_of_Week",
    ]
    cases = {"2021-01-01 13:05:09": new_year, "2022-03-13 02:30:00.00025": dst_gap}
    check(
        lambda column: F.struct(
            *alias_columns(dates.calendar_columns(cast_to_timestamp_ntz(column)))
        ),
        {text: dict(zip(column_names, values)) for text, values in cases.items()},
    )


def test_is_on_or_before_includes_entire_day(check):
    cases = {
        "2022-08-17 23:59:59.999999": True,
        "2022-08-18 00:00:00": False,
        None: None,
    }
    check(
        lambda column: dates.is_on_or_before(
            cast_to_timestamp_ntz(column), date(2022, 8, 17)
        ),
        cases,
    )


def test_time_buckets_have_equal_width_before_and_after_unix_epoch(check):
    cases = {
        "1969-12-31 23:00:00": -1,
        "1969-12-31 23:59:59.999999": -1,
        "1970-01-01 00:59:59": 0,
        "1970-01-02": 24,
    }
    check(
        lambda column: dates.time_bucket(
            cast_to_timestamp_ntz(column), timedelta(hours=1)
        ),
        cases,
    )
