"""Decoder tests using handwritten synthetic lines, most of them deliberately malformed."""

import json
from random import Random

from eddyline.operators.flights import on_time_label
from eddyline.sources import decode
from tests.support import at, collect_sorted_rows


def lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "seq bigint, line string")


def create_messages_df(spark, payloads):
    rows = [(seq, "SF", at(0), payload) for seq, payload in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "seq int, topic string, arrived_at timestamp, payload string"
    )


def collect_outcomes(decoded_df, *columns) -> list:
    """Return each row's reject reason, or its column values if it was accepted."""
    rows = collect_sorted_rows(decoded_df.select("seq", "reject_reason", *columns))
    return [reason or tuple(values) for _, reason, *values in rows]


def test_decodes_account_transfers(spark):
    expected = {
        "007 +8 5 memo": (7, 8, 5),
        "970 477 abc": (970, 477, 0),
        "1 2  5": (1, 2, 0),
        "-2 3 -4": (-2, 3, -4),
        "-01 3 4": "invalid_account",
        " 1 2 3": "invalid_account",
        "970 477": "field_count",
        None: "field_count",
    }
    decoded_df = decode.decode_account_transfers(create_messages_df(spark, expected))
    assert collect_outcomes(decoded_df, "source", "target", "amount") == list(
        expected.values()
    )


def test_first_failed_validation_sets_reject_reason(spark):
    expected = {
        "2025-03-09T00:00:05Z;1;2;3;more": (at(5), 3),
        "yesterday;x;2": "field_count",
        "yesterday;x;2;3": "bad_time",
        "2025-03-09T00:00:05Z;1;2;": "bad_number",
    }
    decoded_df = decode.decode_timed_transfers(create_messages_df(spark, expected))
    assert collect_outcomes(decoded_df, "ts", "amount") == list(expected.values())


def test_decodes_control_messages(spark):
    expected = {
        "temp 2.0  ": ("temp", 2.0),
        " -1": ("", -1.0),
        "temp  2": "field_count",
        "": "field_count",
        "temp 1,5": "bad_number",
    }
    decoded_df = decode.decode_controls(create_messages_df(spark, expected))
    assert collect_outcomes(decoded_df, "series_key", "amplitude") == list(
        expected.values()
    )


def test_decodes_both_flight_layouts(spark):
    prefix = '1,3,"AA","100","ATL","SFO","0900"'
    expected = {
        f"{prefix},-2.00,15.00,0.00,2139.00": (11, "0900", -2.0, 1),
        f"{prefix},,,,2139.00,": (11, "0900", 0.0, 1),
        f"{prefix},-12.00,2139.00": (9, "0900", None, 0),
        f'{prefix},5,15,"",""': (9, "0900", None, 0),
        f"{prefix},5,15,0": "field_count",
        f"{prefix},5, ,0,2139": "bad_number",
    }
    decoded_df = decode.decode_flights(lines(spark, expected))
    columns = ("layout", "sched_dep", "dep_delay", on_time_label())
    assert collect_outcomes(decoded_df, *columns) == list(expected.values())


def test_fuzzed_ads_are_accepted_iff_single_json_object(spark):
    valid_json = json.dumps(
        {"make": 'é "A"', "other": [1, {"a": None}], "year": 2001, "color": "red"}
    )
    rng = Random(0)
    texts = [valid_json[:length] for length in range(len(valid_json) + 1)]
    for _ in range(3000):
        position = rng.randrange(len(valid_json) + 1)
        replacement = rng.choice(["", *'{}[]",:\\ x0\n'])
        texts.append(
            valid_json[:position]
            + replacement
            + valid_json[position + rng.randrange(3) :]
        )

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    accepted_df = decode.accepted(decode.decode_ads(lines(spark, texts))).select("seq")
    assert [texts[seq] for (seq,) in collect_sorted_rows(accepted_df)] == list(
        filter(is_json_object, texts)
    )
