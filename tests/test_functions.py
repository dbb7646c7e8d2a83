"""Test column expressions on hand-picked values. The malformed values are synthetic."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import numpy
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, settings
from truetally.functions import calendar, channels, csv_lines, metrics, parsing, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "not ansi"])
def check(spark, request):
    """Assert that a function maps each key of a dict to its value."""

    def assert_cases(function, cases: dict, data_type: str = "string") -> None:
        input_df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
        # The shuffle makes executors evaluate the function, rather than the optimizer.
        result_df = input_df.repartition(2).select("value", function(F.col("value")))
        assert dict(result_df.collect()) == cases

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_strip_removes_all_leading_and_trailing_whitespace(check):
    padded = f"{text.WHITE_SPACE}a \t b{text.WHITE_SPACE}"
    check(text.strip_white_space, {padded: "a \t b", "\xa0": "", "\xad": "\xad"})
    check(text.strip_white_space, {"": "", None: None})


def test_title_case_capitalises_each_run_of_letters(check):
    values = [
        "google_ads",
        "gOOGLE  aDS ",
        "print2web",
        "o'neil",
        "RÉFÉRENCE",
        "店a頭b",
        "ßa",
        "",
    ]
    check(text.title_case, {value: value.title() for value in values} | {None: None})


def test_plain_decimal_never_uses_scientific_notation(check):
    numbers = [
        0.0,
        -0.0,
        -5.25,
        310.0,
        1e7,
        -12345678.9,
        1.25e20,
        1e-4,
        -1.234e-9,
        0.001,
        1e23,
    ]
    expected = {
        number: numpy.format_float_positional(number, trim="0") for number in numbers
    }
    expected[0.0] = "0.0"
    check(text.plain_decimal, expected, "double")


def test_value_shape_returns_format_pattern(check):
    check(
        text.value_shape,
        {"$1,204.50": "$9,9.9", " 1e5 USD": " 9A9 A", "é9": "é9", None: None},
    )


def test_day_first_timestamp(check):
    invalid = [
        "31/02/2024 09:05",
        "1/5/24 9:05",
        " 1/5/2024 9:05",
        "1/5/2024 9:05\n",
        "",
        None,
    ]
    invalid += ["1/5/2024 24:00", "1/5/2024 9:60", "1/5/2024", "2024-05-01 09:05"]
    invalid += ["1/1/0000 0:0", "1/13/2024 9:05", "1/5/2024  9:05"]
    check(
        parsing.day_first_timestamp,
        {
            "1/5/2026 9:5": datetime(2026, 5, 1, 9, 5),
            "29/02/2024 23:59": datetime(2024, 2, 29, 23, 59),
            # This time falls in a daylight saving gap in the session time zone.
            "10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
            **dict.fromkeys(invalid),
        },
    )


def test_date_parsers_reject_other_formats(check):
    may_first = date(2024, 5, 1)
    check(
        parsing.day_first_date,
        {"1/05/2024": may_first, "2024-05-01": None, "29/2/2023": None},
    )
    invalid = ["2024-5-1", "2024", "2024-05-01T09", "1/5/2024"]
    check(parsing.iso_date, {"2024-05-01": may_first} | dict.fromkeys(invalid))


def test_money_rounds_half_away_from_zero_and_rejects_invalid_values(check):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "+.5": "0.5",
        "5.": "5",
        "1E2": "100",
    }
    amounts |= {"-0.004": "0", "5e-3": "0.01", "99999999.994": "99999999.99"}
    amounts |= {"1e-999999999": "0", "0e400": "0"}
    invalid = ["99999999.995", "1e2147483647", "$1", "1,5", "1\t"]
    invalid += ["1d", "NaN", "١٢", ".", "", None]
    expected = {value: Decimal(amount) for value, amount in amounts.items()}
    check(parsing.money, expected | dict.fromkeys(invalid))


def test_lenient_number_ignores_non_numeric_characters(check):
    numbers = {
        "$1,234.50": 1234.5,
        "12,50": 1250.0,
        "(5.00)": 5.0,
        "1e3": 13.0,
        "-.5": -0.5,
    }
    invalid = ["1.2.3", "5-", "-", ".", "NaN", "Infinity", "9" * 400, "", None]
    check(parsing.lenient_number, numbers | dict.fromkeys(invalid))


def test_yes_flag(check):
    check(parsing.yes_flag, {" yEs ": 1, "Y": 0, "true": 0, "\tyes": 0, "": 0, None: 0})


def test_only_paid_channel_name_normalizes_underscores(check):
    check(
        channels.channel_name, {" EMAIL ": "Email", "google_ads": None, "\tEmail": None}
    )
    check(
        channels.paid_channel_name,
        {" google_ads": "Google Ads", "_Meta Ads": None, "Email": None, None: None},
    )


def test_ratios_round_half_away_from_zero(check):
    two_hundred = F.lit(Decimal("200.00"))
    expected = {
        Decimal(201): Decimal("1.01"),
        Decimal(-201): Decimal("-1.01"),
        None: None,
    }
    check(lambda revenue: metrics.roas(revenue, two_hundred), expected, "decimal(20,2)")
    check(
        lambda spend: metrics.roas(two_hundred, spend),
        {Decimal(0): None},
        "decimal(20,2)",
    )
    check(
        lambda spend: metrics.cost_per(spend, F.lit(3)),
        {Decimal(0): None},
        "decimal(20,2)",
    )


def test_clock_seconds_ignore_daylight_saving(check):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    expected = {
        ts: Decimal((ts - datetime(1970, 1, 1)).total_seconds()) for ts in timestamps
    }
    check(calendar.clock_seconds, expected, "timestamp_ntz")


def test_csv_fields_round_trips_csv_writer_output(check):
    rng, cases = random.Random(1), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a ,"\\\t#é', k=rng.randrange(4))) for _ in range(3)
        ]
        line = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(line, quoting=quoting, lineterminator="").writerow(fields)
        cases[line.getvalue()] = fields
    check(csv_lines.csv_fields, cases)


def test_csv_fields_rejects_malformed_quoting_and_parses_long_lines(check):
    malformed = ['a"b,c', '"a"b,c', ' "a",b', '"a,b', 'a,"b""', '"a"\n']
    long_line = '"' + 'a""' * 50_000 + '"' + ',""' * 50_000
    expected = {long_line: ['a"' * 50_000] + [""] * 50_000}
    check(csv_lines.csv_fields, expected | dict.fromkeys(malformed))
