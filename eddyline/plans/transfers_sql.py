"""DuckDB SQL equivalents of the queries in :mod:`eddyline.plans.transfers`."""

from eddyline.sources.decode_sql import TIMED_TRANSFERS, floor_time

_WINDOWED_TRANSFERS = f"""(
    SELECT *, window_start + INTERVAL 10 MINUTE AS window_end,
        coalesce(newest_ts >= window_end, false) AS missed
    FROM (
        SELECT *, {floor_time("ts", 120)} - to_minutes(2 * unnest(range(5))) AS window_start
        FROM (
            SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                AS newest_ts
            FROM {TIMED_TRANSFERS})))"""

WINDOWED_LAUNDERING_ALERTS = f"""
SELECT origin, target, window_start, sum(amount)::BIGINT AS total, count(*) AS n_transfers,
    min(ts) AS first_ts, max(ts) AS last_ts,
    'TransactionAggregate {{startTimestamp=' || epoch_ms(min(ts)) || ', endTimestamp='
        || epoch_ms(max(ts)) || ', totalAmount=' || sum(amount) || ':'
        || string_agg(
            chr(10) || 'Transaction{{timestamp=' || epoch_ms(ts) || ', origin=' || origin
                || ', target=''' || target || ''', amount=' || amount || '}}', '' ORDER BY seq)
        || '}}' AS alert_text
FROM {_WINDOWED_TRANSFERS} WHERE NOT missed
GROUP BY origin, target, window_start HAVING sum(amount) > 10000
"""

ALERT_COUNT = f"SELECT count(*) AS n_alerts FROM ({WINDOWED_LAUNDERING_ALERTS})"

ASCENDING_ORDER_VIOLATIONS = f"""
SELECT seq, ts, newest_ts, date_diff('second', ts, newest_ts) AS behind_seconds,
    sum(missed::INTEGER)::INTEGER AS windows_missed
FROM {_WINDOWED_TRANSFERS} WHERE ts < newest_ts GROUP BY seq, ts, newest_ts
"""

SLIDING_PAIR_TOTALS = f"""
SELECT origin, target, window_start, window_end, sum(amount)::BIGINT AS total,
    count(*) AS n_transfers, min(ts) AS first_ts, max(ts) AS last_ts
FROM {_WINDOWED_TRANSFERS} GROUP BY ALL
"""

WATERMARKED_LAUNDERING_ALERTS = f"""
SELECT origin, target, window_start, total, n_transfers FROM ({SLIDING_PAIR_TOTALS})
WHERE total > 10000
"""

LAUNDERING_ALERT_BACKFILL = f"""
SELECT origin, target, window_start, sum(amount)::BIGINT AS total,
    list(struct_pack(seq, ts, amount) ORDER BY ts, seq) AS transfers
FROM {_WINDOWED_TRANSFERS} GROUP BY ALL HAVING sum(amount) > 10000
"""

SPLIT_TRANSFER_ALERTS = f"""
SELECT origin, target, window_start, sum(amount)::BIGINT AS total, count(*) AS n_transfers,
    max(amount) AS largest_amount
FROM {_WINDOWED_TRANSFERS} GROUP BY ALL HAVING sum(amount) > 10000 AND max(amount) <= 10000
"""

LAUNDERING_EPISODES = f"""
WITH alerts AS (
    SELECT *, coalesce(window_start >= lag(window_end) OVER pair, true) AS opens
    FROM ({SLIDING_PAIR_TOTALS}) WHERE total > 10000
    WINDOW pair AS (PARTITION BY origin, target ORDER BY window_start)
), episodes AS (
    SELECT origin, target, min(window_start) AS episode_start, max(window_end) AS episode_end,
        count(*) AS n_windows, max(total) AS peak_total
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY origin, target ORDER BY window_start)
              AS episode FROM alerts)
    GROUP BY origin, target, episode
)
SELECT e.*, count(*) AS n_transfers, sum(amount)::BIGINT AS total
FROM episodes e JOIN {TIMED_TRANSFERS} t
    ON e.origin = t.origin AND e.target = t.target AND ts >= episode_start AND ts < episode_end
GROUP BY ALL
"""

ALERTS_MISSED_BY_LATENESS = f"""
SELECT *, CASE WHEN live_total <= 10000 THEN 'missed' WHEN full_total <= 10000 THEN 'spurious'
               ELSE 'changed' END AS verdict
FROM (
    SELECT origin, target, window_start,
        coalesce(sum(amount) FILTER (NOT missed), 0)::BIGINT AS live_total,
        sum(amount)::BIGINT AS full_total, count(*) FILTER (missed) AS n_late
    FROM {_WINDOWED_TRANSFERS} GROUP BY ALL)
WHERE live_total != full_total AND greatest(live_total, full_total) > 10000
"""
