"""Test that streaming results are unaffected by batch boundaries, restarts and replays."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from eddyline.functions.times import NEVER, epoch_micros
from eddyline.operators.dedup import deduplicate_with_ttl
from eddyline.plans import cities, events, ingest, points, transfers
from eddyline.sinks.tables import read_table
from eddyline.streaming.ads import ExpiringAdDedup
from eddyline.streaming.cities import ExpiringTotals, RunningAlerts
from eddyline.streaming.job import BY_SEQ, TriggerConfig, StreamJob
from eddyline.streaming.points import AmplifiedPoints
from eddyline.streaming.state import EventTimeClock
from eddyline.streaming.transfers import WindowedAlerts
from tests.interruptions import crashing_once, run_interrupted
from tests.jobs import JOBS_WITH_SQL, expected_sql, run_concurrently, has_parameter
from tests.support import (
    LARGE_INPUT_CONF,
    add_file,
    assert_results_equal,
    at,
    count_spark_jobs,
    collect_sorted_rows,
    settings,
    sql,
    read_text_lines,
)

PAUSING_PACE = TriggerConfig(files_per_batch=1, more_to_come=True)

# Exclude jobs that use Spark's native watermark, where lateness depends on batch boundaries.
EXACT_STREAMS = [
    name
    for name in JOBS_WITH_SQL
    if has_parameter(name, "pace") and "watermarked" not in name
]


@pytest.fixture(scope="module")
def interrupted(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("interrupted")
    with settings(spark, LARGE_INPUT_CONF), crashing_once():
        return run_concurrently(
            request,
            test_interrupted_run,
            lambda name: run_interrupted(spark, name, base_dir / name),
        )


@pytest.mark.parametrize("name", EXACT_STREAMS)
def test_interrupted_run(interrupted, odd_dir, name):
    assert_results_equal(interrupted[name].result(), sql(odd_dir, expected_sql(name)))


def add_events(data_dir, first_seq, *seconds):
    rows = [(first_seq + i, "k", at(second)) for i, second in enumerate(seconds)]
    return add_file(data_dir, "feed_events", rows)


def test_events_are_buffered_until_watermark_or_end_of_input(spark, tmp_path):
    output = str(tmp_path / "output")
    add_events(tmp_path, 0, 100, 90, 70)
    data_dir = add_events(tmp_path, 10, 69, 71, 135, 104, 200)
    expected = [(n + 1, at(second)) for n, second in enumerate([71, 90, 100, 135, 200])]

    partial_df = events.ordered_feed(spark, data_dir, output, pace=PAUSING_PACE)
    assert collect_sorted_rows(partial_df, "emit_no", "event_time") == expected[:-1]
    for _ in range(2):
        final_df = events.ordered_feed(spark, data_dir, output)
        assert collect_sorted_rows(final_df, "emit_no", "event_time") == expected

    with pytest.raises(StreamingQueryException, match="after the end of the input"):
        events.ordered_feed(spark, add_events(tmp_path, 20, 300), output)
    with pytest.raises(ValueError, match="another checkpoint"):
        events.ordered_feed(spark, data_dir, output, str(tmp_path / "new-checkpoint"))


@pytest.mark.parametrize("sink", ["print", "discard"])
def test_events_can_be_printed_or_discarded(spark, tmp_path, capsys, sink):
    data_dir = add_events(tmp_path, 0, *(second ^ 1 for second in range(300)))
    assert events.ordered_feed(spark, data_dir, sink=sink).isEmpty()
    emit_numbers = [
        json.loads(line)["emit_no"] for line in capsys.readouterr().out.splitlines()
    ]
    assert emit_numbers == (list(range(1, 301)) if sink == "print" else [])


def test_out_of_order_batch_is_rejected(spark, tmp_path):
    for seq in (2, 1):
        data_dir = add_file(
            tmp_path, "city_messages", [(seq, "SF", at(seq), "1 2 6000")]
        )
    with pytest.raises(StreamingQueryException, match="goes back to seq 1 after 2"):
        cities.running_laundering_alerts(spark, data_dir, pace=PAUSING_PACE)
    assert collect_sorted_rows(
        cities.running_laundering_alerts(spark, data_dir), "seq"
    ) == [(2,)]


def test_closed_windows_publish_alerts_and_evict_state(spark, tmp_path):
    def make_transfer(seq, time, fields):
        return seq, at(seq), f"2017-07-23T{time}Z;{fields}"

    suspicious_transfers = [
        make_transfer(1, "01:06:47", "66;26;7810"),
        make_transfer(2, "01:09:00", "66;26;2191"),
    ]
    data_dir = add_file(tmp_path, "transfer_messages", suspicious_transfers)
    job = WindowedAlerts(spark, str(tmp_path / "output")).run(data_dir, PAUSING_PACE)
    assert job.topics.read().isEmpty()

    add_file(tmp_path, "transfer_messages", [make_transfer(3, "01:10:00", "1;2;3")])
    expected_alert = (
        "TransactionAggregate {startTimestamp=1500772007000, endTimestamp=1500772140000, "
        "totalAmount=10001:\n"
        "Transaction{timestamp=1500772007000, origin=66, target='26', amount=7810}\n"
        "Transaction{timestamp=1500772140000, origin=66, target='26', amount=2191}}"
    )
    assert collect_sorted_rows(
        job.run(data_dir, PAUSING_PACE).topics.read(), "topic", "value"
    ) == [("frauds", expected_alert)]

    add_file(tmp_path, "transfer_messages", [make_transfer(4, "02:00:00", "1;2;3")])
    assert (
        collect_sorted_rows(job.run(data_dir, PAUSING_PACE).topics.read(), "value")
        == [(expected_alert,)] * 4
    )
    assert collect_sorted_rows(job.in_open_windows.read(), "seq") == [(4,)]


def test_native_watermark_drops_late_data_and_survives_restart(spark, tmp_path):
    for seq, event_times_ms in enumerate(
        [(9000, 1000), (8500, 20_000), (1001, 30_000)]
    ):
        rows = [
            (10 * seq + i, at(0), f"{ms},k,1") for i, ms in enumerate(event_times_ms)
        ]
        data_dir = add_file(tmp_path, "point_messages", rows)
        sums_df = points.watermarked_point_sums(
            spark, data_dir, str(tmp_path / "out"), pace=PAUSING_PACE
        )
    closed_windows_df = sums_df.selectExpr("unix_seconds(window_start)", "n_points")
    assert collect_sorted_rows(closed_windows_df) == [(1, 1), (8, 1), (9, 1), (20, 1)]
    assert (
        points.watermarked_point_sums(spark, data_dir, str(tmp_path / "out")).count()
        == 5
    )


def test_watermarked_job_emits_each_window_once_and_quarantines_invalid_rows(
    spark, tmp_path
):
    for minute in (0, 3, 4, 30):
        payloads = [f"2025-03-09T00:{minute:02d}:00Z;1;2;6000", "unreadable"]
        data_dir = add_file(
            tmp_path, "transfer_messages", [(0, at(0), text) for text in payloads]
        )
    alerts_df = transfers.watermarked_laundering_alerts(
        spark,
        data_dir,
        f"{tmp_path}/out",
        pace=TriggerConfig(files_per_batch=1),
        threshold=0,
    )
    assert_results_equal(
        alerts_df,
        transfers.sliding_pair_totals(spark, data_dir).select(*alerts_df.columns),
    )
    assert (
        collect_sorted_rows(read_table(spark, f"{tmp_path}/out/quarantine"), "raw")
        == [("unreadable",)] * 4
    )


def test_running_job_discovers_new_files(spark, tmp_path):
    data_dir = add_file(tmp_path, "city_messages", [(1, "SF", at(0), "970 477 6000")])
    job = RunningAlerts(spark, str(tmp_path), threshold=6000)
    trigger = TriggerConfig(every=timedelta(seconds=0.1))
    query = job.start(job.open_feeds(data_dir, trigger), trigger)
    try:
        query.processAllAvailable()
        new_rows = [
            (2, "NYC", at(1), "0970 477 1"),
            (3, "NYC", at(1), "x 477 9"),
            (4, "SF", at(2), "1"),
        ]
        add_file(tmp_path, "city_messages", new_rows)
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_text_lines(tmp_path) == [
        "POTENTIAL MONEY LAUNDERING: 0970 -> 477 totalling 6001 now "
    ]
    assert collect_sorted_rows(
        job.quarantine.read(), "seq", "raw", "reject_reason"
    ) == [
        (3, "x 477 9", "invalid_account"),
        (4, "1", "field_count"),
    ]


def test_idle_pairs_are_evicted_from_state(spark, tmp_path):
    add_file(
        tmp_path,
        "city_messages",
        [(1, "SF", at(0), "1 2 5"), (2, "SF", at(1), "3 4 5")],
    )
    data_dir = add_file(tmp_path, "city_messages", [(3, "SF", at(60), "5 6 5")])
    job = ExpiringTotals(spark, None, None, timedelta(seconds=60), 10).run(
        data_dir, PAUSING_PACE
    )
    assert collect_sorted_rows(job.live_runs.read(), "source") == [(3,), (5,)]


def test_expired_cars_are_evicted_and_duplicates_do_not_extend_ttl(spark, tmp_path):
    for ads in ([(0, "A"), (1, "B"), (59, "A")], [(60, "A"), (61, "A")]):
        lines = [(second, at(second), f'{{"make":"{make}"}}') for second, make in ads]
        data_dir = add_file(tmp_path, "ad_lines", lines)
    job = ExpiringAdDedup(spark, None, None, timedelta(seconds=60)).run(
        data_dir, PAUSING_PACE
    )
    assert collect_sorted_rows(job.kept.read(), "seq") == [(0,), (1,), (60,)]
    assert collect_sorted_rows(job.live_cars.read(), "arrived_at") == [(at(60),)]


def test_skewed_dedup_spark_job_count_is_independent_of_ttl(spark, as_if_large):
    rows = [(n, f"car {n % 3 and n % 50}", at(n * n % 7919 * 300)) for n in range(900)]
    ads_df = spark.createDataFrame(
        rows * 2, "seq bigint, car string, arrived_at timestamp"
    )

    def assert_deduplicated(ttl):
        last_emitted_at, expected = {}, []
        for seq, car, arrived_at in sorted(rows, key=lambda row: (row[2], row[0])):
            if car not in last_emitted_at or arrived_at - last_emitted_at[car] >= ttl:
                last_emitted_at[car] = arrived_at
                expected.append((seq,))
        assert collect_sorted_rows(
            deduplicate_with_ttl(ads_df, ads_df.limit(0), ttl), "seq"
        ) == sorted(expected)

    n_jobs = count_spark_jobs(spark, lambda: assert_deduplicated(timedelta(hours=1)))
    assert (
        n_jobs
        == count_spark_jobs(spark, lambda: assert_deduplicated(timedelta(days=7)))
        < 20
    )


def test_running_job_is_not_stalled_by_idle_control_stream(spark, tmp_path):
    add_file(tmp_path, "control_messages", [(1, at(0), "temp 2.0")])
    rows = [(second, at(second), "0,temp,0.5") for second in (1, 50, 55, 60)]
    data_dir = add_file(tmp_path, "point_messages", rows)
    trigger = TriggerConfig(every=timedelta(seconds=0.1))
    job = AmplifiedPoints(spark, None, None, trigger.max_wait(None))
    query = job.start(job.open_feeds(data_dir, trigger), trigger)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.points.read(), "seq", "amplified") == [
        (1, 1.0),
        (50, 1.0),
    ]


def test_buffered_rows_are_not_rewritten(spark, tmp_path):
    for second in range(3):
        data_dir = add_file(
            tmp_path, "point_messages", [(second, at(second), "0,temp,1")]
        )
    job = AmplifiedPoints(spark, None, None, None).run(data_dir, PAUSING_PACE)
    assert spark.read.parquet(f"{job.checkpoint}/state/waiting").count() == 3


def test_max_wait_bounds_buffering_when_control_stream_is_idle(spark, tmp_path):
    add_file(tmp_path, "control_messages", [(1, at(5), "temp 2.0")])
    rows = [(second, at(second), "0,temp,0.5") for second in (0, 5, 10, 100)]
    data_dir = add_file(tmp_path, "point_messages", rows)
    result = points.stream_amplified_points(
        spark, data_dir, pace=PAUSING_PACE, max_wait=timedelta(seconds=30)
    )
    assert collect_sorted_rows(result, "seq", "amplified") == [
        (0, 0.0),
        (5, 1.0),
        (10, 1.0),
    ]


def test_starting_from_newest_skips_only_initial_backlog(spark, tmp_path):
    def ingest_payloads():
        options = {"topics": ["SF", "NYC", "transactions"], "start": "newest"}
        return collect_sorted_rows(
            ingest.topic_source(spark, data_dir, str(tmp_path / "out"), **options),
            "payload",
        )

    add_file(tmp_path, "transfer_messages", [(50, at(0), "old")])
    data_dir = add_file(tmp_path, "city_messages", [(1, "SF", at(0), "old")])
    assert ingest_payloads() == []
    add_file(
        tmp_path,
        "city_messages",
        [(2, "SF", at(1), "a"), (3, "NYC", at(1), "b"), (4, "Tokyo", at(1), "c")],
    )
    assert ingest_payloads() == ingest_payloads() == [("a",), ("b",)]


class ClockRecorder(StreamJob):
    feeds = ("feed_events",)
    orders = BY_SEQ

    def __init__(self, spark, n_clocks):
        super().__init__(spark, None, None)
        self.clocks = [
            EventTimeClock(self, "event_time", f"clock_{n}") for n in range(n_clocks)
        ]
        self.readings = []

    def prepare(self, stream):
        reason_expr = "if(seq % 2 = 1, 'odd', NULL) AS reject_reason"
        return stream.selectExpr("*", "'feed_events' AS feed", "'' AS raw", reason_expr)

    def process(self, batch, batch_id):
        self.readings.append({clock.advance(batch_id)[1] for clock in self.clocks})


def test_event_time_clocks_ignore_rejected_rows_and_add_no_spark_jobs(spark, tmp_path):
    add_events(tmp_path, 1, 500)
    add_events(tmp_path, 10, 100, 900)
    data_dir = add_events(tmp_path, 20, 50)
    baseline_job = ClockRecorder(spark, 0)
    job_with_clocks = ClockRecorder(spark, 3)
    n_jobs = count_spark_jobs(spark, lambda: baseline_job.run(data_dir, PAUSING_PACE))
    assert (
        count_spark_jobs(spark, lambda: job_with_clocks.run(data_dir, PAUSING_PACE))
        == n_jobs
    )
    assert job_with_clocks.readings == [
        {NEVER},
        {epoch_micros(at(100))},
        {epoch_micros(at(100))},
    ]
