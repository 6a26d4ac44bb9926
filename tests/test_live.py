"""Tests for broker connectors and HTTP sinks. All responses are mocked, so no server is needed."""

import base64
import io
import json
import urllib.error
import urllib.request
from dataclasses import replace
from unittest.mock import MagicMock

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from eddyline.plans import sensors, sensors_sql
from eddyline.plans.live import deliver_to_servers, exchange_topics, series_store_load
from eddyline.sinks.servers import SearchServer, Sender, SeriesServer, http_post
from eddyline.sinks.tables import read_table
from eddyline.sources.brokers import RECORD_SCHEMA, FolderBroker, KafkaBroker
from eddyline.sources.feeds import read_feed
from eddyline.streaming.broker import BrokerIngest
from eddyline.streaming.job import TriggerConfig
from eddyline.streaming.points import PointDelivery
from eddyline.streaming.sensors import SensorSettings
from tests.interruptions import crashing_once, run_interrupted
from tests.support import (
    add_file,
    assert_results_equal,
    at,
    collect_sorted_rows,
    sql,
    read_text_lines,
)


def send(sender: Sender, lines: list[str]) -> list[tuple]:
    batch = pa.record_batch({"entry_id": lines, "line": lines})
    return collect_sorted_rows(pa.Table.from_batches(sender([batch])))


def test_retries_only_throttled_documents_up_to_three_times():
    statuses = {
        "ok": [201],
        "bad": [400],
        "slow": [429, 429, 200],
        "stuck": [429] * 4,
        "lost": [503],
    }

    def fake_post(url, body, headers):
        assert (url, headers["Content-Type"]) == (
            "http://search.invalid/_bulk",
            "application/x-ndjson",
        )
        items = [
            {"index": {"status": statuses[line].pop(0)}}
            for line in body.decode().split()
        ]
        return 200, json.dumps({"items": items}).encode()

    sender = Sender(
        SearchServer("http://search.invalid", post=fake_post), backoff_seconds=0
    )
    assert send(sender, list(statuses)) == [
        ("bad", 1, ["malformed_document"], "bad"),
        ("lost", 1, ["http_503"], "lost"),
        ("ok", 1, [], None),
        ("slow", 3, [], None),
        ("stuck", 4, ["queue_full"], "stuck"),
    ]


def test_sends_points_in_batches_of_2000_and_isolates_malformed_point():
    batch_sizes = []

    def fake_post(url, body, headers):
        assert url == "http://series.invalid/write?db=my+db&precision=ms"
        batch_sizes.append(body.count(b"\n"))
        return (400 if b"bad" in body else 204), b""

    lines = [*map(str, range(4499)), "bad"]
    responses = send(
        Sender(SeriesServer("http://series.invalid", "my db", post=fake_post)), lines
    )
    assert batch_sizes[:3] == [2000, 2000, 500]
    assert [response for response in responses if response[2]] == [
        ("bad", 1, ["malformed_document"], "bad")
    ]


def test_http_post_returns_status_and_body_on_http_error(monkeypatch):
    http_error = urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"busy"))
    monkeypatch.setattr(urllib.request, "urlopen", MagicMock(side_effect=http_error))
    assert http_post("http://series.invalid", b"", {}) == (429, b"busy")


@pytest.mark.parametrize(
    ("error", "cause"),
    [
        (TimeoutError(), "timeout"),
        (urllib.error.URLError(TimeoutError()), "timeout"),
        (urllib.error.URLError(ConnectionRefusedError()), "connection_refused"),
    ],
)
def test_transport_error_reports_failure_cause(error, cause):
    sender = Sender(
        SearchServer("http://search.invalid", post=MagicMock(side_effect=error))
    )
    assert send(sender, ["a"]) == [("a", 1, ["transport", cause], "a")]


def test_builds_expected_requests_from_properties_file(tmp_path):
    # Dummy credentials for testing.
    (tmp_path / "job.properties").write_text(
        "series.url = http://series.invalid\nseries.database = my db\nseries.user = ada\n"
        "series.password = made-up\nsearch.url = http://search.invalid\nsearch.bulk.size = 7\n"
        "search.retries = 1\n"
    )
    settings = SensorSettings.from_file(str(tmp_path / "job.properties"))
    mock_http = MagicMock(return_value=(204, b""))
    series = replace(settings.series_sender().server, post=mock_http)
    search = replace(settings.search_sender().server, put=mock_http)
    assert (series.set_up(), series(["m value=1 5"]), search.set_up()) == ([], [[]], [])

    auth_header = {
        "Authorization": f"Basic {base64.b64encode(b'ada:made-up').decode()}"
    }
    create_request, write_request, index_request = (
        call.args for call in mock_http.call_args_list
    )
    assert create_request[:2] == (
        "http://series.invalid/query",
        b"q=CREATE+DATABASE+%22my+db%22",
    )
    assert write_request[:2] == (
        "http://series.invalid/write?db=my+db&precision=ms",
        b"m value=1 5\n",
    )
    assert (
        auth_header.items() < create_request[2].items()
        and auth_header.items() < write_request[2].items()
    )
    assert index_request[0] == "http://search.invalid/sensor-all"
    field_types = {
        "timestamp": "date",
        "sensor": "text",
        "value": "float",
        "score": "float",
    }
    assert json.loads(index_request[1]) == {
        "settings": {"number_of_shards": 1},
        "mappings": {
            "properties": {
                name: {"type": field_type} for name, field_type in field_types.items()
            }
        },
    }
    assert (
        settings.search_sender().batch_size,
        settings.search_sender().max_retries,
    ) == (7, 1)
    assert "made-up" not in repr((settings, series))

    mock_http.return_value = (
        400,
        b'{"error": {"type": "resource_already_exists_exception"}}',
    )
    assert search.set_up() == []
    mock_http.return_value = 401, b""
    assert search.set_up() == series.set_up() == ["http_401"]


def test_creates_each_database_and_authenticates_every_request(
    spark, data_dir, tmp_path
):
    # Dummy credentials for testing.
    (tmp_path / "store").write_text(
        "user = ada\npassword = made-up\ndry.run = yes\nsums.database = s"
    )
    series_store_load(
        spark, data_dir, str(tmp_path / "out"), properties=str(tmp_path / "store")
    )
    for job, database, precision in (
        ("transfers", "transfers", "s"),
        ("sums", "s", "ms"),
    ):
        requests_df = read_table(spark, f"{tmp_path}/out/{job}/series_requests")
        create_request, *write_requests = collect_sorted_rows(
            requests_df, "url", "authorized", "body"
        )
        assert create_request == (
            "http://localhost:8086/query",
            True,
            f"q=CREATE+DATABASE+%22{database}%22",
        )
        url = f"http://localhost:8086/write?db={database}&precision={precision}"
        assert {request[:2] for request in write_requests} == {(url, True)}
        assert all(1 <= body.count("\n") <= 2000 for _, _, body in write_requests)


def test_emitted_readings_are_bulk_indexed(spark, data_dir):
    sent_df = sensors.sensor_index_load(spark, data_dir)
    assert_results_equal(
        sent_df.drop("request_id"), sql(data_dir, sensors_sql.EMITTED_DOCUMENTS)
    )
    assert max(collect_sorted_rows(sent_df.groupBy("request_id").count(), "count")) == (
        500,
    )


def test_interrupted_index_load_recovers_buffered_readings_without_duplicates(
    spark, odd_dir, tmp_path
):
    with crashing_once():
        sent_df = run_interrupted(spark, "sensor_index_load", tmp_path)
    assert_results_equal(
        sent_df.drop("request_id"), sql(odd_dir, sensors_sql.EMITTED_DOCUMENTS)
    )
    assert (
        read_table(spark, f"{tmp_path}/output/search_requests")
        .filter("method = 'PUT'")
        .count()
        == 1
    )


def test_failed_batch_stops_job_and_is_retried_on_restart(spark, tmp_path):
    data_dir = add_file(
        tmp_path, "point_messages", [(1, at(0), "5,a b,1.5"), (2, at(0), "5,a\nb,1")]
    )

    def run_delivery(status):
        def fake_post(url, body, headers):
            return (status if body == b"sensors,key=a\\ b value=1.5 5\n" else 418), b""

        sender = Sender(SeriesServer("http://series.invalid", "db", post=fake_post))
        return PointDelivery(spark, str(tmp_path / "out"), None, sender).run(data_dir)

    with pytest.raises(StreamingQueryException, match="http_500"):
        run_delivery(500)
    job = run_delivery(204)
    assert collect_sorted_rows(job.courier.failures.read(), "entry_id", "causes") == [
        ("1", ["http_500"])
    ]
    assert collect_sorted_rows(job.courier.replies.read(), "entry_id", "action") == [
        ("1", "delivered")
    ]
    assert collect_sorted_rows(job.quarantine.read(), "seq", "reject_reason") == [
        (2, "line_break")
    ]


def test_delivers_all_readings_to_search_index_and_scores_to_series_store(
    spark, tmp_path
):
    add_file(tmp_path, "point_messages", [(1, at(0), "5,a,1.5")])
    sensor_rows = [
        (seq, "site", "2025-03-09T00:00:00Z", "1", *[None] * 9) for seq in range(101)
    ]

    def fake_post(url, body, headers):
        items = [{"index": {"status": 201}}] * body.count(b"_id")
        return 200, json.dumps({"items": items}).encode()

    series = SeriesServer("http://series.invalid", "db", post=fake_post)
    search = SearchServer("http://search.invalid", post=fake_post)
    responses_df = deliver_to_servers(
        spark, add_file(tmp_path, "sensor_rows", sensor_rows), series, search
    )
    assert collect_sorted_rows(
        responses_df.filter("action = 'delivered'").groupBy("kind").count()
    ) == [
        ("document", 1010),
        ("point", 1),
        ("score", 2),
    ]


def test_kafka_subscription_starts_from_latest_offset():
    mock_spark = MagicMock()
    KafkaBroker("broker.invalid:9092").subscribe(mock_spark, ["SF", "NYC"])
    mock_spark.readStream.load.assert_called_once_with(
        format="kafka",
        subscribe="SF,NYC",
        startingOffsets="latest",
        **{"kafka.bootstrap.servers": "broker.invalid:9092"},
    )


def test_model_topic_is_read_from_earliest_offset(spark):
    ingest = BrokerIngest(spark, None)
    ingest.spark = MagicMock()
    ingest.subscribe(KafkaBroker("broker.invalid:9092"))
    load_options = [call.kwargs for call in ingest.spark.readStream.load.call_args_list]
    starting_offsets = {
        topic: options["startingOffsets"]
        for options in load_options
        for topic in options["subscribe"].split(",")
    }
    assert starting_offsets.pop("onlineRegression-by-airport") == "earliest"
    assert "ml-data-input" in starting_offsets and set(starting_offsets.values()) == {
        "latest"
    }


@pytest.fixture
def broker(tmp_path):
    return FolderBroker(str(tmp_path / "in"), str(tmp_path / "out"), since=at(1))


@pytest.fixture
def produce(spark, broker):
    def write_records(*records):
        rows = [
            (b"ATL", value.encode(), topic, partition, offset, at(seconds))
            for seconds, topic, partition, offset, value in records
        ]
        spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(
            broker.incoming, "append"
        )

    return write_records


def test_consumes_all_partitions_and_publishes_results_to_broker(
    spark, tmp_path, broker, produce
):
    flight = "1,3,AA,100,ATL,SFO,0900,12.00,2139.00"
    produce(
        (2, "SF", 0, 0, "1 2 6000"),
        (1, "NYC", 3, 900, "1 2 5000"),
        (1, "transactions", 1, 7, "1970-01-01T00:00:01Z;1;2;6000"),
        (1, "sensors", 0, 0, "1000,temp,1.5"),
        (0, "SF", 1, 0, "1 2 99999"),
        (0, "onlineRegression-by-airport", 0, 0, '{"weights": [0, 0, 0, 0, 0, 1]}'),
        (2, "raw-airline-data", 0, 0, flight),
        (2, "unrelated", 0, 0, "1 2 99999"),
    )
    exchange_topics(
        spark, broker, str(tmp_path / "jobs"), TriggerConfig(more_to_come=True)
    )
    produce(
        (3, "transactions", 0, 0, "1970-01-01T00:00:02Z;1;2;4001"),
        (3, "sensors", 0, 1, "1999,temp,1"),
        (3, "onlineRegression-by-airport", 0, 1, '{"weights": [0, 0, 0, 0, 0, -1]}'),
        (4, "raw-airline-data", 0, 1, flight),
        *((5, "ml-data-input", 0, offset, flight) for offset in range(100)),
    )
    exchange_topics(spark, broker, str(tmp_path / "jobs"))

    ingested_df = read_feed(spark, str(tmp_path / "jobs/feeds"), "transfer_messages")
    assert [
        arrived_at
        for _, arrived_at in collect_sorted_rows(ingested_df, "seq", "arrived_at")
    ] == [at(1), at(3)]
    assert read_text_lines(tmp_path) == [
        "POTENTIAL MONEY LAUNDERING: 1 -> 2 totalling 11000 now "
    ]
    published = collect_sorted_rows(
        spark.read.parquet(broker.outgoing), "topic", "value"
    )
    *alerts, model, later_prediction, prediction, sensor_sum = published
    assert [topic for topic, _ in alerts] == ["frauds"] * 5
    assert all("totalAmount=10001" in text for _, text in alerts)
    assert prediction[1].endswith("airport='ATL'} predicted to be on-time")
    assert later_prediction[1].endswith("airport='ATL'} predicted to be late")
    assert (model[0], json.loads(model[1])["version"]) == (
        "onlineRegression-by-airport",
        1,
    )
    assert sensor_sum == ("summedSensors", "1000,temp,2.5")
