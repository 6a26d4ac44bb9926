"""DuckDB SQL equivalents of the plans in :mod:`eddyline.plans.ingest`."""

from eddyline.sources import decode_sql as feeds
from eddyline.sources.decode import AD_COLUMNS, FLIGHT_FIELDS


def _build_ingest_query(
    relation: str, passthrough_columns: str, *accepted_only_columns: str
) -> str:
    masked_columns = ", ".join(
        f"CASE WHEN reject_reason IS NULL THEN {c} END AS {c}"
        for c in accepted_only_columns
    )
    return (
        f"SELECT {passthrough_columns}, {masked_columns}, reject_reason FROM {relation}"
    )


TOPIC_SOURCE = f"""
SELECT topic, seq, {feeds.to_utc("arrived_at")} AS arrived_at, payload
FROM city_messages WHERE topic IN ('London', 'NYC', 'SF', 'Moscow', 'Tokyo')
UNION ALL
SELECT 'transactions', seq, {feeds.to_utc("arrived_at")}, payload FROM transfer_messages
"""

INGEST_CITY_TRANSFERS = _build_ingest_query(
    feeds.DECODED_CITY_TRANSFERS, "seq, city, ts", "source", "target", "amount"
)
INGEST_TIMED_TRANSFERS = _build_ingest_query(
    feeds.DECODED_TIMED_TRANSFERS, "seq", "ts", "origin", "target", "amount"
)
INGEST_POINTS = _build_ingest_query(
    feeds.DECODED_POINTS, "seq", "series_key", "ts", "reading"
)
INGEST_CONTROLS = _build_ingest_query(
    feeds.DECODED_CONTROLS, "seq, ts", "series_key", "amplitude"
)
SCAN_JSON_ADS = _build_ingest_query(feeds.DECODED_ADS, "seq", *AD_COLUMNS.values())
INGEST_FLIGHTS = _build_ingest_query(
    feeds.DECODED_FLIGHT_HISTORY, "seq", "layout", *FLIGHT_FIELDS
)

NORMALIZE_TIMESTAMPS = f"""
SELECT feed, seq, ts, epoch_ms(ts) AS epoch_ms, {feeds.floor_time("ts", 1)} AS second_ts,
    strftime(ts, '%Y-%m-%dT%H:%M:%SZ') AS iso_text
FROM (
    SELECT 'sensors' AS feed, seq, {feeds.parse_timestamp("date_text", with_fraction=True)} AS ts
    FROM sensor_rows
    UNION ALL
    SELECT 'transfers', seq, {feeds.parse_timestamp("string_split(payload, ';')[1]")}
    FROM transfer_messages)
"""

INGEST_REJECT_REPORT = f"""
SELECT feed, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share, min(seq) AS first_seq
FROM (
    SELECT 'city_messages' AS feed, seq, reject_reason FROM {feeds.DECODED_CITY_TRANSFERS}
    UNION ALL SELECT 'transfer_messages', seq, reject_reason FROM {feeds.DECODED_TIMED_TRANSFERS}
    UNION ALL SELECT 'point_messages', seq, reject_reason FROM {feeds.DECODED_POINTS}
    UNION ALL SELECT 'control_messages', seq, reject_reason FROM {feeds.DECODED_CONTROLS}
    UNION ALL SELECT 'ad_lines', seq, reject_reason FROM {feeds.DECODED_ADS}
    UNION ALL SELECT 'flight_lines', seq, reject_reason FROM {feeds.DECODED_FLIGHT_HISTORY}
    UNION ALL SELECT 'flight_messages', seq, reject_reason FROM {feeds.DECODED_FLIGHT_FEED})
GROUP BY feed, outcome
"""
