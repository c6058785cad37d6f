"""Edge case tests for column expressions and report configuration."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from loanloom.config import DEFAULTS, ReportConfig
from loanloom.functions.labels import delinquency_bucket
from loanloom.functions.ranges import parse_range
from loanloom.functions.text import one_spelling


def evaluate(spark, data_type, inputs, expression):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", expression(col("value"))).collect())


def test_buckets_include_upper_bound_and_map_invalid_days_to_worst_bucket(spark):
    expected = {
        0: "0",
        1: "1-30",
        30: "1-30",
        31: "31-60",
        60: "31-60",
        61: "61-90",
        90: "61-90",
        91: "90+",
    }
    expected |= {None: "90+", -1: "90+"}
    assert (
        evaluate(
            spark, "int", expected, lambda days: delinquency_bucket(days, DEFAULTS)
        )
        == expected
    )


def test_buckets_use_configured_edges(spark):
    config = ReportConfig(bucket_edges=(7, 45))
    expected = {0: "0", 7: "1-7", 8: "8-45", 46: "45+", None: "unknown"}
    assert (
        evaluate(
            spark,
            "int",
            expected,
            lambda days: delinquency_bucket(days, config, "unknown"),
        )
        == expected
    )


def test_parse_range_returns_half_open_interval(spark):
    july = (False, date(2026, 7, 1), date(2026, 8, 1))
    empty = (True, None, None)
    expected = {
        "[2026-07-01,2026-08-01)": july,
        "(2026-06-30,2026-07-31]": july,
        "[2026-07-01,infinity)": (False, date(2026, 7, 1), None),
        "(,)": (False, None, None),
        "empty": empty,
        "[2026-07-01,2026-07-01)": empty,
        "(2026-07-01,2026-07-02)": empty,
        "[2026-07-02,2026-07-01]": None,
        "[infinity,)": None,
        "[2026-07-01, )": None,
        None: None,
    }
    assert evaluate(spark, "string", expected, parse_range) == expected


def test_parse_range_accepts_only_valid_calendar_dates(spark):
    def try_parse_date(text):
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None

    date_strings = [
        f"2026-{month:02}-{day:02}" for month in range(14) for day in range(33)
    ]
    date_strings += [f"{year:04}-02-29" for year in range(2500)]
    expected = {f"[{day},)": try_parse_date(day) for day in date_strings}
    assert (
        evaluate(
            spark, "string", expected, lambda text: parse_range(text)["valid_from"]
        )
        == expected
    )


def test_text_normalization_changes_only_case_and_whitespace(spark):
    expected = {
        " Общий\t\r\n РЕЗЕРВ ": "общий резерв",
        "Ёж": "ёж",
        " \n": None,
        None: None,
    }
    assert evaluate(spark, "string", expected, one_spelling) == expected


def test_calendar_dates_are_derived_from_reporting_period():
    config = ReportConfig(date(2023, 12, 1), date(2024, 2, 29))
    assert config.book_month_ends == [
        date(2023, 11, 30),
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    assert config.last_judged_due_date == date(2024, 2, 14)


@pytest.mark.parametrize(
    "setting",
    [
        {"first_day": date(2030, 1, 1)},
        {"bucket_edges": (6, 3)},
        {"bucket_edges": ()},
        {"missed_payment_days": (9, 1)},
    ],
)
def test_config_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        ReportConfig(**setting)
