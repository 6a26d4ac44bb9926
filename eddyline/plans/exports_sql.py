"""DuckDB reference queries for :mod:`eddyline.plans.exports`."""

from eddyline.sources.decode_sql import (
    CITY_TRANSFERS,
    TIMED_TRANSFERS,
    floor_time,
    to_utc,
)


def _format_tag(name: str) -> str:
    escaped = rf"replace(replace({name}, ',', '\,'), '=', '\=')"
    return f"CASE WHEN {name} = '' THEN '' ELSE ',{name}=' || {escaped} END"


_REPLIES = f"""(
    SELECT DISTINCT seq, request_id, {to_utc("arrived_at")} AS arrived_at,
        CASE WHEN causes IS NULL OR len(causes) = 0 THEN 'delivered'
             WHEN list_contains(causes, 'queue_full') THEN 'retry'
             WHEN list_contains(causes, 'malformed_document') THEN 'drop' ELSE 'fail' END AS action
    FROM index_replies)"""

EXPORT_DELIMITED = f"""
SELECT city AS topic, seq, source || ' ' || target || ' ' || amount AS line FROM {CITY_TRANSFERS}
UNION ALL
SELECT 'transactions', seq,
    concat_ws(';', strftime(ts, '%Y-%m-%dT%H:%M:%SZ'), origin, target, amount)
FROM {TIMED_TRANSFERS}
"""

EXPORT_SERIES_LINES = f"""
SELECT seq, city AS measurement,
    city || {_format_tag("source")} || {_format_tag("target")} || ' amount=' || amount || 'i '
        || epoch_ms({floor_time("ts", 1)}) // 1000 AS line
FROM {CITY_TRANSFERS}
"""

ROUTE_SINK_FAILURES = f"""
SELECT seq, request_id, row_number() OVER (PARTITION BY request_id ORDER BY seq) AS attempt_no,
    action
FROM {_REPLIES}
"""

DELIVERY_OUTCOMES = f"""
SELECT request_id, coalesce(min(action) FILTER (seq = settled_by), 'pending') AS outcome,
    count(*) FILTER (settled_by IS NULL OR seq < settled_by) AS n_retries,
    n_retries > 3 AS backoff_exhausted, min(arrived_at) FILTER (seq = settled_by) AS settled_at
FROM (
    SELECT *, min(seq) FILTER (action != 'retry') OVER (PARTITION BY request_id) AS settled_by
    FROM {_REPLIES})
GROUP BY request_id
"""
