"""Test the files and tables that jobs write, and how reruns affect them."""

import json
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from eddyline.cli import JOBS
from eddyline.plans import (
    ads_sql,
    cities,
    exports,
    flights,
    flights_sql,
    ingest,
    sensors,
    sensors_sql,
    transfers,
)
from eddyline.session import OPEN_COST_SETTING
from eddyline.sinks.catalog import CarCatalog
from eddyline.sinks.models import ModelHistory
from eddyline.sinks.tables import read_table
from eddyline.sources import decode_sql
from eddyline.sources.decode import decode_timed_transfers
from eddyline.sources.feeds import read_feed
from eddyline.sources.sensor_csv import (
    COLUMNS,
    write_headerless_files,
    write_site_files,
)
from eddyline.streaming.job import TriggerConfig
from eddyline.streaming.sensors import SensorAnomalies, SensorSettings
from tests.interruptions import add_feed_part
from tests.support import (
    add_file,
    assert_results_equal,
    at,
    collect_sorted_rows,
    settings,
    sql,
    read_text_lines,
)


def test_ingest_quarantines_raw_payload(spark, tmp_path):
    rows = [
        (1, at(0), "5,temp,1.5"),
        (2, at(0), "5,temp,NaN"),
        (3, at(0), "253402300799999,,0"),
    ]
    ingest.ingest_points(
        spark, add_file(tmp_path, "point_messages", rows), str(tmp_path / "out")
    )
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/out/point_messages/*/status={status}")
        for status in ("accepted", "quarantined")
    )
    assert collect_sorted_rows(
        accepted_df.selectExpr("unix_millis(ts)", "reading")
    ) == [(5, 1.5), (253402300799999, 0)]
    assert collect_sorted_rows(quarantined_df, "raw", "reject_reason") == [
        ("5,temp,NaN", "bad_number")
    ]


@pytest.fixture
def wide_rows(spark, tmp_path):
    cells = [
        " 1 ",
        'a "b", c',
        "two\nlines",
        "cr\rlf\r\n",
        "back\\",
        "°",
        "",
        None,
        '"',
        "#" * 9000,
    ]
    header = ["date", *(f"Sensor-{n}" for n in range(1, 11))]
    rows = [
        header,
        ["# no comment", *cells],
        ["# no comment", *cells],
        [None] * 11,
        [""] * 11,
    ]
    sites = ["north", "007", "a/b=c %d", ""]
    numbered_rows = [
        (10 * s + n, site, *row)
        for s, site in enumerate(sites)
        for n, row in enumerate(rows)
    ]
    return read_feed(
        spark, add_file(tmp_path, "sensor_rows", numbered_rows), "sensor_rows"
    )


def empty_as_null(df, *passthrough_cols):
    return df.select(
        *passthrough_cols, *(F.nullif(name, F.lit("")).alias(name) for name in COLUMNS)
    )


def test_site_csv_round_trip(spark, tmp_path, wide_rows):
    write_site_files(wide_rows, str(tmp_path / "csv"))
    first_line = next(tmp_path.glob("csv/site=north/*.csv")).read_text().splitlines()[0]
    assert first_line == "date," + ",".join(f"Sensor-{n}" for n in range(1, 11))
    assert_results_equal(
        ingest.scan_site_csv(spark, str(tmp_path / "csv")),
        empty_as_null(wide_rows, "site"),
    )


def test_csv_scan_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "site=a").mkdir()
    (tmp_path / "site=a/export.csv").write_bytes(
        b"header\r\nd,1,2,3,4,5,6,7,8,9,10\r\n"
    )
    df = ingest.scan_site_csv(spark, str(tmp_path), crlf=True)
    assert collect_sorted_rows(df) == [("a", "d", *map(str, range(1, 11)))]


def test_headerless_files_are_ingested_exactly_once(spark, tmp_path, wide_rows):
    for predicate in ("seq < 20", "seq >= 20"):
        write_headerless_files(wide_rows.filter(predicate), str(tmp_path / "csv"))
        ingested_df = ingest.follow_headerless_csv(
            spark, str(tmp_path / "csv"), str(tmp_path / "out")
        )
    assert_results_equal(ingested_df, empty_as_null(wide_rows))


def test_appended_lines_are_numbered_by_file_name_and_position(spark, tmp_path):
    lines = [f"line {n}" if n % 50 else "" for n in range(900)]
    files = {"first/b": lines[300:800], "first/a": lines[:300], "next/a": lines[800:]}
    for name, file_lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(file_lines) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for folder in ("first", "next"):
            feed_df = ingest.append_files(
                spark, str(tmp_path / folder), str(tmp_path), "ad_lines"
            )
    assert collect_sorted_rows(feed_df, "seq", "line") == list(enumerate(lines, 1))


def test_appended_csv_rows_preserve_order_within_site(spark, tmp_path, wide_rows):
    write_site_files(wide_rows, str(tmp_path / "csv"))
    feed_df = ingest.append_files(
        spark, str(tmp_path / "csv"), str(tmp_path / "new"), "sensor_rows"
    )
    dates = [
        text
        for _, text in collect_sorted_rows(
            feed_df.filter("site = '007'"), "seq", "date_text"
        )
    ]
    assert dates == ["date", "# no comment", "# no comment", None, None]


def test_splittable_csv_is_read_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "site=a").mkdir()
    (tmp_path / "site=a/export.csv").write_text(
        "".join(f"{n},1\n" for n in range(-1, 900))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = ingest.scan_site_csv(spark, str(tmp_path), splittable=True)
        numbers, partition_ids = zip(
            *collect_sorted_rows(
                df.selectExpr("int(date_text)", "spark_partition_id()")
            )
        )
    assert numbers == tuple(range(900)) and len(set(partition_ids)) > 3


def test_csv_scan_packs_only_small_files_into_shared_partitions(spark, tmp_path):
    def write_csv(site: str, file_index: int, text: str) -> None:
        (tmp_path / f"site={site}").mkdir(exist_ok=True)
        (tmp_path / f"site={site}/{file_index}.csv").write_text(text)

    n_small, long_cell = 16 * spark.sparkContext.defaultParallelism, "#" * 2**20
    for n in range(n_small):
        write_csv(f"small-{n}", 0, f"header\n{n},\n{n},\n")
    for n in range(3):
        write_csv("large", n, f"header\n{n},{long_cell}\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        df = ingest.scan_site_csv(spark, str(tmp_path))
        rows = collect_sorted_rows(
            df.select("site", "date_text", "sensor_1", F.spark_partition_id())
        )
    large_file_rows = rows[:3]
    small_file_rows = rows[3:]
    assert [row[:3] for row in large_file_rows] == [
        ("large", str(n), long_cell) for n in range(3)
    ]
    assert [row[:3] for row in small_file_rows] == sorted(
        2 * [(f"small-{n}", str(n), None) for n in range(n_small)]
    )
    assert len({partition_id for *_, partition_id in large_file_rows}) == 3
    assert len({partition_id for *_, partition_id in small_file_rows}) <= n_small // 4


def test_csv_scan_respects_and_preserves_session_config(spark, tmp_path):
    (tmp_path / "site=a").mkdir()
    for n in range(4):
        (tmp_path / f"site=a/{n}.csv").write_text("header\nd,1\n")
    df = ingest.scan_site_csv(spark, str(tmp_path))
    assert df.sparkSession is spark and spark.conf.get(OPEN_COST_SETTING, None) is None
    with settings(
        spark, {OPEN_COST_SETTING: "1g", "spark.sql.files.minPartitionNum": "1"}
    ):
        assert ingest.scan_site_csv(spark, str(tmp_path)).rdd.getNumPartitions() == 4


def test_csv_scan_handles_empty_input(spark, tmp_path):
    assert collect_sorted_rows(ingest.scan_site_csv(spark, str(tmp_path))) == []
    (tmp_path / "site=a").mkdir()
    (tmp_path / "site=a/empty.csv").write_text("")
    (tmp_path / "site=a/header.csv").write_text("header\n")
    assert collect_sorted_rows(ingest.scan_site_csv(spark, str(tmp_path))) == []


def test_import_orders_file_names_bytewise_and_is_idempotent(spark, tmp_path):
    files = {
        "s 1/a9.csv": "head\r\nlast",
        "s 1/a10.csv": "\ufeffhead\r\r\n"
        + "".join(f'{n},"x\u2028,,3\n' for n in range(40)),
        "s 1/B+.csv": "a header that is longer than one split of the file, and has no end",
        "s 1/a 1.csv": "head\nfirst\r",
        "s-1/empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / "in 100%" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in 100%" / name).write_bytes(text.encode())
    expected_lines = [("s 1/a 1.csv", 2, "first"), ("s 1/a10.csv", 2, "")]
    expected_lines += [
        ("s 1/a10.csv", n + 3, f'{n},"x\u2028,,3') for n in range(40)
    ] + [("s 1/a9.csv", 2, "last")]
    for split_bytes in ("37", "100000"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            imported_df = ingest.import_files(
                spark,
                "sensors",
                f"{tmp_path}/in 100%",
                f"{tmp_path}/sensor_rows.parquet",
            )
        assert collect_sorted_rows(
            imported_df, "seq", "site", "file_name", "line_no", "line"
        ) == [(seq, "s 1", *line) for seq, line in enumerate(expected_lines, 1)]
    feed_rows = collect_sorted_rows(read_feed(spark, str(tmp_path), "sensor_rows"))
    assert len(feed_rows) == len(expected_lines)
    assert feed_rows[2] == (3, "s 1", "0", '"x\u2028', "", "3", *[None] * 7)


@pytest.mark.parametrize("name", ["export_delimited", "search_documents"])
def test_export_is_idempotent(spark, odd_dir, tmp_path, name):
    JOBS[name](spark, odd_dir, str(tmp_path))
    first_run_lines = read_text_lines(tmp_path)
    JOBS[name](spark, odd_dir, str(tmp_path))
    assert read_text_lines(tmp_path) == first_run_lines != []


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("city_volume_buckets", "volumes"),
        ("timeseries_points_upsert", "points"),
        ("pair_totals_upsert", "pair_totals"),
        ("arrival_time_sums", "sums"),
    ],
)
def test_upserted_table_has_one_row_per_key_after_three_batches(
    spark, tmp_path, name, table
):
    for part in (0, 1, 0):
        add_feed_part(tmp_path, part)
    result = JOBS[name](
        spark, str(tmp_path), f"{tmp_path}/out", pace=TriggerConfig(files_per_batch=1)
    )
    result = result.drop("over_threshold")
    assert_results_equal(
        read_table(spark, f"{tmp_path}/out/{table}").select(*result.columns), result
    )


def test_exported_transfers_round_trip(spark, odd_dir, tmp_path):
    result = exports.export_delimited(spark, odd_dir, str(tmp_path))
    lines = [line for (line,) in collect_sorted_rows(result, "line")]
    assert (
        sorted(read_text_lines(tmp_path))
        == [line for line in lines if "\n" not in line]
        != lines
    )
    payloads_df = spark.read.text(f"{tmp_path}/lines/*/topic=transactions").toDF(
        "payload"
    )
    fields = "ts, origin, target, amount"
    decoded_df = decode_timed_transfers(payloads_df).selectExpr(*fields.split(","))
    assert_results_equal(
        decoded_df, sql(odd_dir, f"SELECT {fields} FROM {decode_sql.TIMED_TRANSFERS}")
    )


@pytest.mark.parametrize("feeds", ["data_dir", "odd_dir"])
def test_point_export_preserves_precision_and_overwrites_previous_output(
    spark, request, tmp_path, feeds
):
    data_dir = request.getfixturevalue(feeds)
    for _ in range(2):
        result = exports.export_point_lines(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        SELECT epoch_ms(ts) AS epoch_ms, series_key, reading FROM {decode_sql.POINTS}
        WHERE NOT regexp_matches(series_key, '[\\r\\n]')"""
    assert_results_equal(result.drop("line"), sql(data_dir, expected_sql))
    assert {line.count(",") for (line,) in collect_sorted_rows(result, "line")} == {2}


def test_bulk_files_pair_each_action_with_its_document(spark, odd_dir, tmp_path):
    docs_df = sensors.search_documents(spark, odd_dir, str(tmp_path))
    expected_sql = f"""
        SELECT seq, sensor, epoch_ms(ts) AS epoch_ms, reading, score
        FROM ({sensors_sql.SENSOR_ANOMALIES})"""
    assert_results_equal(
        docs_df.drop("index_name", "doc_id", "document"), sql(odd_dir, expected_sql)
    )

    lines = list(map(json.loads, read_text_lines(tmp_path)))
    docs_by_id = {
        action["index"]["_id"]: body for action, body in zip(lines[::2], lines[1::2])
    }
    assert {action["index"]["_index"] for action in lines[::2]} == {"sensor-all"}
    assert len(docs_by_id) == len(lines) / 2 == docs_df.count()
    for doc_id, *values in collect_sorted_rows(
        docs_df, "doc_id", "epoch_ms", "sensor", "reading", "score"
    ):
        expected = dict(zip(["timestamp", "sensor", "value", "score"], values))
        assert docs_by_id[doc_id] == pytest.approx(expected)


def test_properties_file_configures_sensor_outputs(spark, odd_dir, tmp_path):
    properties = tmp_path / "job.properties"
    properties.write_text("# the chart only\nframe.size: 4\nsearch.enabled = false\n")
    job = SensorAnomalies(
        spark, None, None, SensorSettings.from_file(str(properties))
    ).run(odd_dir)
    assert job.bulk.commits() == []
    assert dict(collect_sorted_rows(job.processed.read())) == {
        f"sensor-{n}": 420 for n in range(1, 11)
    }
    backfill_df = sensors.timeseries_scores(spark, odd_dir, frame_size=4)
    assert_results_equal(job.series.read().select(*backfill_df.columns), backfill_df)

    properties.write_text("serach.enabled = false\n")
    with pytest.raises(ValueError, match="serach"):
        SensorSettings.from_file(str(properties))


def test_alerts_for_skewed_pair_include_every_transfer(spark, tmp_path, as_if_large):
    rows = [
        (
            n,
            at(0),
            f"2025-03-09T00:{n // 600:02d}:{n // 10 % 60:02d}Z;{n % 3 and n};7;{n % 100}",
        )
        for n in range(9000)
    ]
    data_dir = add_file(tmp_path, "transfer_messages", rows)
    backfill_df = transfers.laundering_alert_backfill(spark, data_dir).selectExpr(
        "window_start",
        "size(transfers)",
        "aggregate(transfers.amount, 0L, (a, b) -> a + b)",
    )
    stream_alerts = collect_sorted_rows(
        transfers.windowed_laundering_alerts(spark, data_dir).drop("origin", "target")
    )
    assert collect_sorted_rows(backfill_df) == [
        (start, n, total) for start, total, n, *_ in stream_alerts
    ]
    assert max(n for _, _, n, *_ in stream_alerts) == 2000
    for _, total, n, _, _, text in stream_alerts:
        amounts = [int(amount) for amount in re.findall(r" amount=(\d+)", text)]
        assert (len(amounts), sum(amounts)) == (n, total)


def test_retention_reports_deleted_row_count_and_is_idempotent(spark, tmp_path):
    rows = [
        (second, "SF", at(second + 0.5), "1 2 3") for second in (0, 3999, 4000, 4100)
    ]
    data_dir = add_file(tmp_path, "city_messages", rows)
    options = {
        "output": str(tmp_path / "out"),
        "now": at(4600),
        "retention": timedelta(minutes=10),
    }
    cities.city_series_ingest(spark, data_dir, options["output"])
    for _ in range(2):
        retained_df = cities.city_series_retention(spark, data_dir, **options)
        stored_df = spark.read.parquet(
            f"{tmp_path}/out/city_series", recursiveFileLookup=True
        )
        assert (
            collect_sorted_rows(retained_df, "seq")
            == collect_sorted_rows(stored_df, "seq")
            == [(4000,), (4100,)]
        )
    runs_df = read_table(spark, f"{tmp_path}/out/retention_runs")
    assert collect_sorted_rows(runs_df) == [(at(4600), 0), (at(4600), 2)]


def test_dashboard_covers_lookback_window_before_reference_time(spark, tmp_path):
    rows = [
        (second, "NYC", at(second), f"1 2 {second}")
        for second in (29, 30, 70, 150, 151)
    ]
    minute = timedelta(minutes=1)
    dashboard_df = cities.city_dashboard(
        spark,
        add_file(tmp_path, "city_messages", rows),
        None,
        at(150),
        2 * minute,
        minute,
    )
    assert dashboard_df.count() == 15
    assert collect_sorted_rows(dashboard_df.filter("city = 'NYC'"), "volume") == [
        (30,),
        (70,),
        (150,),
    ]


def test_catalog_handles_out_of_order_and_overlapping_loads(spark, odd_dir, tmp_path):
    lines_df = read_feed(spark, odd_dir, "ad_lines")
    for start_day, end_day in [(12, 99), (0, 4.5), (0, 4.5), (3, 14)]:
        start = at(start_day * 86_400)
        end = at(end_day * 86_400)
        in_range = (F.col("arrived_at") >= start) & (F.col("arrived_at") < end)
        CarCatalog(spark, str(tmp_path)).load(lines_df.filter(in_range))
    for catalog_df in (
        CarCatalog(spark, str(tmp_path)).read(),
        read_table(spark, str(tmp_path)),
    ):
        assert_results_equal(
            catalog_df.drop("days"), sql(odd_dir, ads_sql.AD_CATALOG_MERGE)
        )


def test_publishes_all_models_with_large_sequence_numbers(spark, tmp_path):
    rows = [(2**60 + n, "ATL", at(n), [1.0] * 6) for n in range(1, 10)]
    published_df = flights.publish_models(
        spark, add_file(tmp_path, "model_changes", rows)
    )
    assert collect_sorted_rows(published_df, "seq") == [row[:1] for row in rows]


def test_model_history_handles_out_of_order_and_replayed_changes(
    spark, odd_dir, tmp_path
):
    history = ModelHistory(spark, str(tmp_path))
    changes_df = read_feed(spark, odd_dir, "model_changes")
    for batch_df in (
        changes_df.filter(F.col("arrived_at") > at(60)),
        changes_df,
        changes_df,
    ):
        history.publish(batch_df)
    assert_results_equal(history.versions(), sql(odd_dir, flights_sql.PUBLISH_MODELS))


@pytest.mark.parametrize(
    ("last_causes", "status"), [([], "succeeded"), (["timeout"], "failed")]
)
def test_sink_failures_are_routed_by_cause(spark, tmp_path, last_causes, status):
    cause_chains = [["queue_full"], ["transport", "malformed_document"], last_causes]
    rows = [
        (seq, seq, at(0), None, causes, "") for seq, causes in enumerate(cause_chains)
    ] * 2
    exports.route_sink_failures(
        spark, add_file(tmp_path, "index_replies", rows), str(tmp_path)
    )
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/resubmissions"), "request_id"
    ) == [(0,)]
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/dead_letters"), "causes"
    ) == [(cause_chains[1],)]
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/run_status"), "status"
    ) == [(status,)]
