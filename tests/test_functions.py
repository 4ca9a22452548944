"""Tests for parsing numbers, dates and dimensions, and for date arithmetic independent of the session time zone."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millplan.functions import times
from millplan.functions.parsing import (
    parse_quantity,
    parse_thickness,
    parse_time,
    parse_width,
)
from tests.support import to_records

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})? *"


def apply_parser(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "raw string").coalesce(1)
    return {
        row["raw"]: row["value"]
        for row in to_records(df.withColumn("value", parser(F.col("raw"))))
    }


def test_parse_quantity(spark):
    valid_cases = {
        " 12 ": "12",
        "+1.": "1",
        "-.5": "-0.5",
        "0.0005": "0.001",
        "-0.0005": "-0.001",
        "2.425E+02": "242.5",
    }
    valid_cases |= {
        "999999999999999.9994": "999999999999999.999",
        "0." + "0" * 60 + "1e61": "1",
        "0" * 50 + "7": "7",
    }
    valid_cases |= {
        "0e99": "0",
        "1e-999999999": "0",
        "1e-99999999999999999999": "0",
        "1." + "4" * 60: "1.444",
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "1,5",
        "12-",
        "NaN",
        "Infinity",
        "1e",
        "1.2.3",
        "\t1",
        "1\n",
        "١",
        "1 0",
        "1d",
        "0x10",
    ]
    invalid_inputs += ["1e15", "999999999999999.9995", "1e999999999", "9" * 50]
    expected = {
        text: Decimal(value) for text, value in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert apply_parser(spark, parse_quantity, expected) == expected


@given(
    st.lists(
        st.from_regex(NUMBER_PATTERN, fullmatch=True)
        | st.text("0159.,+- e", max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_parse_quantity_matches_python_decimal(spark, texts):
    def parse_with_decimal(text):
        if not re.fullmatch(NUMBER_PATTERN, text) or Decimal(
            text
        ).copy_abs() >= Decimal("999999999999999.9995"):
            return None
        return Decimal(text).quantize(Decimal("0.001"), ROUND_HALF_UP)

    assert apply_parser(spark, parse_quantity, texts) == {
        text: parse_with_decimal(text) for text in texts
    }


def test_parse_time(spark):
    expected = {
        "2025-03-05": datetime(2025, 3, 5),
        " 05.03.2025 ": datetime(2025, 3, 5),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "29.02.2024": datetime(2024, 2, 29),
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "2025",
            "2025-3-5",
            "29.02.2025",
            "00.00.0000",
            "0000-01-01",
            "2025-03-05\n",
        ]
    )
    expected |= dict.fromkeys(
        ["2025-03-05T10:00:00", "2025-03-05 24:00:00", "2025-03-05 10:00", "sem. 14"]
    )
    assert apply_parser(spark, parse_time, expected) == expected


def test_parse_thickness_and_width(spark):
    sizes = {
        "FITA LQ 1,50 X 75,5 K18": (1.5, 75.5),
        "bobina 2 x 1050": (2.0, 1050.0),
        "SELO TIPO 12": (None, None),
    }
    assert apply_parser(spark, parse_thickness, sizes) == {
        text: size[0] for text, size in sizes.items()
    }
    assert apply_parser(spark, parse_width, sizes) == {
        text: size[1] for text, size in sizes.items()
    }


def test_time_functions_ignore_dst_gap_in_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 250_000)
    timestamp_col = times.timestamp_ntz_lit(dst_gap_time)
    cases = [
        (times.run_id(timestamp_col), "20250309_023000"),
        (times.format_run_timestamp(timestamp_col), "20250309_023000.25"),
        (
            times.parse_run_id(times.run_id(timestamp_col)),
            dst_gap_time.replace(microsecond=0),
        ),
        (
            times.period_start(timestamp_col, hours=8, first_hour=6),
            datetime(2025, 3, 8, 22),
        ),
        (times.week_start(timestamp_col), date(2025, 3, 3)),
        (times.week_number(timestamp_col, date(2025, 3, 10)), -1),
        (
            times.seconds_between(
                times.timestamp_ntz_lit(datetime(2025, 3, 9)), timestamp_col
            ),
            9000.25,
        ),
    ]
    assert list(spark.range(1).select(*(column for column, _ in cases)).first()) == [
        expected for _, expected in cases
    ]
