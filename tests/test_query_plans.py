"""Test physical plans for scalability: shuffle counts, pruning and pushdown."""

import re

import pytest

from eddyline.cli import JOBS
from eddyline.functions.times import epoch_micros
from eddyline.operators.slices import deterministic_uniform
from eddyline.sinks.tables import read_table
from eddyline.sources import decode
from eddyline.sources.feeds import read_feed
from eddyline.streaming.cities import CitySeriesIngest
from tests.support import assert_results_equal, at, physical_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("valid_city_transfers", 0),
        ("sensor_readings", 0),
        ("hashed_features", 0),
        ("predict_on_time", 0),
        ("expand_by_weight", 0),
        ("tumbling_key_sum", 1),
        ("dedup_first", 1),
        ("running_pair_total", 1),
        ("amplify_asof", 1),
        ("rolling_iqr", 1),
        ("count_window", 1),
        ("sliding_pair_totals", 2),
        ("laundering_episodes", 2),
        ("alerts_missed_by_lateness", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_row_udfs_or_cross_joins(
    spark, data_dir, name, shuffles
):
    plan = physical_plan(JOBS[name](spark, data_dir), "simple")
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("BatchEvalPython|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["flag_late_events", "running_pair_total", "rolling_iqr"]
)
def test_shuffles_by_slice_and_avoids_single_partition(
    spark, odd_dir, as_if_large, name
):
    plan = physical_plan(JOBS[name](spark, odd_dir), "simple")
    assert "_slice" in re.search(r"Exchange hashpartitioning\(.*", plan)[0]
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    ("name", "costly"),
    [("sliding_pair_totals", "split("), ("dedup_first", "from_json(")],
)
def test_reject_reason_filter_does_not_repeat_decoding(spark, data_dir, name, costly):
    assert physical_plan(JOBS[name](spark, data_dir)).count(costly) == 1


def test_unused_columns_are_pruned(spark, data_dir):
    plan = physical_plan(JOBS["tumbling_key_sum"](spark, data_dir))
    assert "ReadSchema: struct<payload:string>" in plan


def test_sample_per_key_applies_partial_limit_before_shuffle(spark, data_dir):
    plan = physical_plan(JOBS["sample_per_key"](spark, data_dir), "simple")
    assert re.search(
        r"WindowGroupLimit .* 500, Partial", plan.rpartition("Exchange")[2]
    )


def test_time_range_filter_prunes_earlier_partitions(spark, odd_dir):
    series = CitySeriesIngest(spark, None).run(odd_dir).series
    plan = physical_plan(series.between(series.read(), epoch_micros(at(7200))))
    assert re.search(r"PartitionFilters: .*period_start#\d+L >= ", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("running_pair_total", 3),
        ("rolling_iqr", 4),
        ("count_window", 6),
        ("sensor_quartiles", 4),
        ("sensor_daily_board", 3),
        ("search_documents", 0),
    ],
)
def test_plan_with_sliced_keys_does_not_rescan_source(
    spark, odd_dir, as_if_large, name, shuffles
):
    plan = physical_plan(JOBS[name](spark, odd_dir), "simple")
    assert (plan.count("FileScan"), len(re.findall(r"\bExchange ", plan))) == (
        0,
        shuffles,
    )


def test_slice_boundary_sampling_is_pushed_below_decoding(spark, data_dir):
    sample_df = JOBS["valid_city_transfers"](spark, data_dir).filter(
        deterministic_uniform("seq") < 0.001
    )
    assert "xxhash64" in physical_plan(sample_df, "simple").rpartition("split(")[2]


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("publish_flight_feed", {"cap": 0}),
        ("publish_flight_feed", {}),
        ("bootstrap_models", {}),
    ],
)
def test_sample_and_quarantine_share_single_scan(
    spark, odd_dir, tmp_path, monkeypatch, name, options
):
    history_df = read_feed(spark, odd_dir, "flight_lines")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = history_df.mapInArrow(count_rows, history_df.schema)
    monkeypatch.setattr(decode, "read_feed", lambda *_: instrumented_df)
    JOBS[name](spark, odd_dir, output=str(tmp_path), **options).count()
    assert rows_read.value == history_df.count()
    quarantined_df = read_table(spark, f"{tmp_path}/quarantine")
    assert_results_equal(
        quarantined_df, decode.rejected(decode.decode_flights(history_df))
    )
