"""Test running aggregates, frames and joins against plain Python, with skewed keys sliced."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddyline.operators import running as R
from eddyline.operators.anomaly import score_series
from eddyline.operators.frames import count_windows, last_values, rolling_quartiles
from eddyline.operators.joins import BROADCAST_BYTES_CONF_KEY, asof_join, lookup_join
from eddyline.operators.lateness import with_windows_missed
from eddyline.operators.quartiles import exact_quartiles
from eddyline.operators.slices import MIN_ROWS_CONF_KEY, SLICE_COLUMN, RangeSlices
from tests.support import physical_plan, collect_sorted_rows, settings

SCHEMA = "key string, time bigint, seq bigint, a double, b double"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return ordered rows, half with one hot key, with many time ties and null runs in ``b``."""
    rng = Random(1)
    keys = ["heavy"] * 6 + [None, None, None, "", "x", "y"]
    return [
        (
            rng.choice(keys),
            max(seq // 3, 200),
            seq,
            rng.choice([None, *map(float, range(-4, 5))]),
            rng.random() if seq % 500 < 25 else None,
        )
        for seq in range(1500)
    ]


@pytest.fixture
def table(spark, rows, as_if_large):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        yield spark.createDataFrame(Random(2).sample(rows, len(rows)), SCHEMA)


def iter_row_histories(rows):
    """Yield each row with the history of its key, up to and including that row."""
    history_by_key = defaultdict(list)
    for row in rows:
        history_by_key[row[0]].append(row)
        yield row, list(history_by_key[row[0]])


def non_null_values(rows, column_index: int) -> list[float]:
    return [row[column_index] for row in rows if row[column_index] is not None]


def test_skewed_key_is_sliced_evenly_despite_tied_timestamps(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS time", "id AS seq"
    )
    with settings(spark, {MIN_ROWS_CONF_KEY: "1000"}):
        slices = RangeSlices(df, ["key"], ["time", "seq"])
    assert (
        slices.assign(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 2500
    )
    assert collect_sorted_rows(slices.of_cut_keys(df).select("key").distinct()) == [
        (-1,)
    ]


def test_running_aggregates(table, rows):
    result = R.with_running_aggregates(
        table,
        ["key"],
        ["time", "seq"],
        n=R.running_count(),
        total=R.running_sum("a"),
        least=R.running_min("b"),
        record=R.preceding_max("b"),
        last=R.latest("b"),
        before=R.previous_non_null("a"),
        of_key=R.key_total(F.lit(1)),
    )
    key_counts = Counter(row[0] for row in rows)
    expected = [
        (
            row[2],
            len(history),
            sum(non_null_values(history, 3)) if non_null_values(history, 3) else None,
            min(non_null_values(history, 4), default=None),
            max(non_null_values(history[:-1], 4), default=None),
            [None, *non_null_values(history, 4)][-1],
            [None, *non_null_values(history[:-1], 3)][-1],
            key_counts[row[0]],
        )
        for row, history in iter_row_histories(rows)
    ]
    assert collect_sorted_rows(result.drop("key", "time", "a", "b")) == expected


def test_running_aggregates_carry_initial_state_across_all_null_slices(
    spark, table, rows
):
    initial_df = spark.createDataFrame(
        [("heavy", 9.0), (None, 8.0), ("gone", 7.0)], "key string, last double"
    )
    tail_values = F.when(F.col("seq") >= 1000, F.col("b"))
    result = R.with_running_aggregates(
        table, ["key"], ["seq"], initial_df, last=R.latest(tail_values)
    )
    initial_values = {"heavy": 9.0, None: 8.0}
    expected = [
        (
            row[2],
            [
                initial_values.get(row[0]),
                *non_null_values([r for r in history if r[2] >= 1000], 4),
            ][-1],
        )
        for row, history in iter_row_histories(rows)
    ]
    assert collect_sorted_rows(result, "seq", "last") == expected


@pytest.mark.parametrize("size", [1, 4, 30])
def test_rolling_quartiles_skip_nulls_per_column(table, rows, size):
    result = rolling_quartiles(table, ["key"], ["time", "seq"], ["a", "b"], size)
    actual = collect_sorted_rows(result, "seq", "a_q1", "a_q3", "b_q1", "b_q3")
    for (_, *quartiles), (row, history) in zip(
        actual, iter_row_histories(rows), strict=True
    ):
        expected = []
        for column_index in (3, 4):
            frame = non_null_values(history, column_index)[-size:]
            if row[column_index] is not None and len(frame) == size:
                expected += list(np.quantile(frame, [0.25, 0.75], method="weibull"))
            else:
                expected += [None, None]
        assert quartiles == pytest.approx(expected)


def test_rolling_quartiles_reject_string_columns(table):
    with pytest.raises(TypeError):
        rolling_quartiles(table, ["time"], ["seq"], ["key"], 3)


@pytest.mark.parametrize(("size", "slide"), [(1, 1), (50, 1), (5, 7)])
def test_count_windows_preserve_nulls(table, rows, size, slide):
    result = count_windows(table, ["key"], ["seq"], ["a", "b"], size, slide)
    expected = [
        (
            row[2],
            len(history),
            [r[3] for r in history[-size:]],
            [r[4] for r in history[-size:]],
        )
        for row, history in iter_row_histories(rows)
        if len(history) % slide == 0
    ]
    assert (
        collect_sorted_rows(result, "seq", "position", "a_frame", "b_frame") == expected
    )


def test_last_values_retains_only_last_n_non_null_values(table, rows):
    retained_rows = collect_sorted_rows(
        last_values(table, ["key"], ["time", "seq"], ["a", "b"], 5)
    )
    for key in {row[0] for row in rows}:
        for column_index in (3, 4):
            expected = non_null_values(
                [row for row in rows if row[0] == key], column_index
            )[-5:]
            assert (
                non_null_values(
                    [row for row in retained_rows if row[0] == key], column_index
                )
                == expected
            )


def test_exact_quartiles(table, rows):
    result = collect_sorted_rows(exact_quartiles(table, ["key"], "b"))
    assert len(result) == 5
    for key, n, *quartiles in result:
        values = non_null_values([row for row in rows if row[0] == key], 4)
        assert n == len(values)
        assert quartiles == pytest.approx(
            np.quantile(values, [0.25, 0.75], method="weibull")
        )


@pytest.mark.parametrize(
    ("values", "size", "last"),
    [
        (
            [7, 7, 31, 31, 47, 75, 87, 115, 116, 119, 119, 155, 177],
            13,
            (31, 119, 88, 0.5),
        ),
        (range(1, 101), 100, (25.25, 75.75, 50.5, 0.5)),
        ([1, 2], 3, (None, None, None, None)),
        ([1, 2, None, 3, 4], 4, (1.25, 3.75, 2.5, 0.5)),
        ([100, 101, 102, 103], 4, (100.25, 102.75, 2.5, 1)),
        ([5, 5, 5, 5], 4, (5, 5, 0, 1)),
        ([4, 100, 5, -50], 4, (-36.5, 76.25, 112.75, 0)),
    ],
)
def test_anomaly_score_of_last_value(spark, values, size, last):
    points = [(seq, "s", value) for seq, value in enumerate(values)]
    series_df = spark.createDataFrame(points, "seq int, series_key string, reading int")
    scored_rows = collect_sorted_rows(
        score_series(series_df, ["seq"], size), "seq", "q1", "q3", "iqr", "score"
    )
    assert scored_rows[-1][1:] == last


@pytest.mark.parametrize(
    ("limit", "strategy"), [("1000", "BroadcastHashJoin"), ("9", "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_within_size_threshold(
    spark, table, rows, limit, strategy
):
    lookup_rows = [("heavy", 1), ("heavy", 2), ("x", 3), (None, 4)]
    with settings(spark, {BROADCAST_BYTES_CONF_KEY: limit}):
        joined_df = lookup_join(
            table,
            spark.createDataFrame(lookup_rows, "key string, n int"),
            ["key"],
            "left",
        )
    matches = {"heavy": [1, 2], "x": [3]}
    assert strategy in physical_plan(joined_df)
    assert collect_sorted_rows(joined_df, "seq", "n") == [
        (row[2], n) for row in rows for n in matches.get(row[0], [None])
    ]


@pytest.mark.parametrize(("size", "slide", "delay"), [(10, 2, 0), (4, 4, 3), (9, 3, 7)])
def test_windows_missed(spark, as_if_large, size, slide, delay):
    rng = Random(3)
    seconds = [
        seq // 2 - 100 + rng.choice([0, 0, 0, 1, 5, -1, -4, -9]) for seq in range(600)
    ]
    events_df = spark.createDataFrame(
        list(enumerate(seconds)), "seq bigint, second bigint"
    )
    durations = (timedelta(seconds=duration) for duration in (size, slide, delay))
    result = with_windows_missed(
        events_df.withColumn("ts", F.timestamp_seconds("second")), "ts", *durations
    )
    for seq, second, n_missed in collect_sorted_rows(
        result, "seq", "second", "windows_missed"
    ):
        window_ends = [
            end for end in range(second + 1, second + size + 1) if end % slide == 0
        ]
        assert n_missed == sum(
            any(t >= end + delay for t in seconds[:seq]) for end in window_ends
        )
    assert result.count() == len(seconds)


def test_asof_join_uses_latest_change_even_if_null(spark, table, rows):
    changes = [
        ("heavy", 250, 2, 1),
        ("heavy", 250, 1, 2),
        ("heavy", 400, 0, None),
        ("x", 0, 9, 3),
    ]
    changes_df = spark.createDataFrame(
        changes, "key string, time bigint, seq bigint, gain int"
    )
    result = asof_join(table, changes_df, ["key"], "time", ["gain"])
    expected = [
        (
            seq,
            max(
                (c[1:] for c in changes if c[0] == key and c[1] <= time), default=[None]
            )[-1],
        )
        for key, time, seq, *_ in rows
    ]
    assert collect_sorted_rows(result, "seq", "gain") == expected
