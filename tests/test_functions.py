"""Tests for strict parsing, timestamp arithmetic and text formatting."""

from datetime import UTC, date, datetime

import numpy as np
from pyspark.sql import functions as F

from eddyline.functions import parsing, render, times


def evaluate(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    result = df.select("text", column_fn(F.col("text")).alias("value")).toArrow()
    return {row["text"]: row["value"] for row in result.to_pylist()}


def test_integer_accepts_sign_and_ascii_digits_within_int64_range(spark):
    expected = {
        "007": 7,
        "+7": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    expected |= dict.fromkeys(
        [None, "", " 7", "7\n", "7.0", "1e3", "７", "+", str(2**63)]
    )
    assert evaluate(spark, parsing.integer, expected) == expected


def test_number_accepts_only_finite_decimals(spark):
    expected = {
        "7": 7.0,
        "-.5": -0.5,
        "2.": 2.0,
        "1E-4": 1e-4,
        " \t7\r\n": 7.0,
        "1e-999": 0.0,
    }
    expected |= dict.fromkeys(
        [None, "", ".", "NaN", "Infinity", "1e999", "7d", "0x1p3", "1,5"]
    )
    expected["9" * 200_000 + "x"] = None
    assert evaluate(spark, parsing.number, expected) == expected


def test_float_parsing_avoids_double_rounding(spark):
    just_above_midpoint = "16777217.0000000001"
    expected = {
        "201.30312": float(np.float32(201.30312)),
        just_above_midpoint: 16777218.0,
    }
    expected |= {"1e39": None, "~~~": None}
    assert (
        evaluate(spark, lambda text: parsing.number(text, "float"), expected)
        == expected
    )


def test_instant_accepts_only_valid_utc_timestamps(spark):
    expected = {
        "2017-03-20T07:11:00Z": datetime(2017, 3, 20, 7, 11, tzinfo=UTC),
        "0001-01-01T00:00:00Z": datetime(1, 1, 1, tzinfo=UTC),
    }
    expected |= dict.fromkeys(
        [
            "2025-02-29T00:00:00Z",
            "0000-01-01T00:00:00Z",
            "2017-03-20T07:11:00.5Z",
            "2017-03-20",
        ]
    )
    assert evaluate(spark, parsing.instant, expected) == expected


def test_pre_epoch_timestamps_are_truncated_to_milliseconds(spark):
    expected = {
        "1969-12-31T23:59:59.9999Z": datetime(1969, 12, 31, 23, 59, 59, 999_000, UTC)
    }
    assert evaluate(spark, parsing.fractional_instant, expected) == expected


def test_utc_formatting_and_date_ignore_session_time_zone(spark):
    dst_gap_timestamp = "2025-03-09T02:30:00Z"
    texts = [
        "0001-01-01T00:00:00Z",
        "1969-12-31T23:59:59Z",
        dst_gap_timestamp,
        "9999-12-31T23:59:59Z",
    ]
    formatted = evaluate(
        spark, lambda text: times.format_utc_timestamp(parsing.instant(text)), texts
    )
    dates = evaluate(spark, lambda text: times.utc_date(parsing.instant(text)), texts)
    assert formatted == {text: text for text in texts}
    assert dates == {text: date.fromisoformat(text[:10]) for text in texts}


def test_render_handles_nulls_and_escaped_braces(spark):
    rendered = evaluate(
        spark, lambda _: render.render("{{{text}}} {n}", n=F.lit(7)), ["a", None]
    )
    assert rendered == {"a": "{a} 7", None: "{null} 7"}


def test_series_tags_are_escaped_and_empty_tags_omitted(spark):
    tags = evaluate(
        spark, lambda text: render.format_series_tags(key=text), ["a=b, c", ""]
    )
    assert tags == {"a=b, c": r",key=a\=b\,\ c", "": ""}
