"""DuckDB reference queries for :mod:`eddyline.plans.events`."""

from eddyline.sources.decode_sql import POINTS, TIMED_TRANSFERS, to_utc

_EVENTS = (
    f"(SELECT seq, event_key, {to_utc('event_time')} AS event_time FROM feed_events)"
)

FLAG_LATE_EVENTS = f"""
SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 30 SECOND AS watermark_ts,
    coalesce(event_time <= watermark_ts, false) AS is_late
FROM {_EVENTS}
"""

EVENT_TIME_REORDER = f"""
SELECT seq, event_key, event_time,
    row_number() OVER (PARTITION BY event_key ORDER BY event_time, seq) AS emit_no,
    row_number() OVER (PARTITION BY event_key ORDER BY seq) AS arrival_no,
    'Event(' || (epoch_us(event_time) - (epoch_us(event_time) % 1000 + 1000) % 1000) // 1000
        || ', ' || coalesce(event_key, 'null') || ')' AS event_text
FROM ({FLAG_LATE_EVENTS}) WHERE NOT is_late
"""

ORDERED_FEED = f"SELECT seq, event_key, event_time, emit_no FROM ({EVENT_TIME_REORDER})"

LATENESS_PER_ROW = f"""
SELECT feed, (epoch_us(max(ts) OVER (PARTITION BY feed ORDER BY seq)) - epoch_us(ts)) / 1000
    AS lag_ms
FROM (
    SELECT 'transfer_messages' AS feed, seq, ts FROM {TIMED_TRANSFERS}
    UNION ALL SELECT 'point_messages', seq, ts FROM {POINTS}
    UNION ALL SELECT 'feed_events', seq, event_time FROM {_EVENTS})
"""
