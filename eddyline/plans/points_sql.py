"""DuckDB SQL equivalents of the plans in :mod:`eddyline.plans.points`."""

from eddyline.plans.sensors_sql import build_rolling_scores_query
from eddyline.sources.decode_sql import CONTROLS, POINTS, floor_time, to_utc

_WITH_WATERMARK = f"""(
    SELECT *, {floor_time("ts", 1)} AS window_start,
        max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 SECOND AS watermark
    FROM {POINTS})"""

_ORDERED_POINTS = f"""(
    SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY ts, seq) AS emit_no
    FROM {_WITH_WATERMARK} WHERE watermark IS NULL OR ts > watermark)"""


def _build_amplify_query(time_column: str) -> str:
    return f"""
        SELECT p.seq, p.series_key, p.ts, coalesce(gain, 0) AS amplitude,
            reading * coalesce(gain, 0) AS amplified
        FROM {POINTS} p
        ASOF LEFT JOIN (
            SELECT series_key, ts, arg_max(amplitude, seq) AS gain FROM {CONTROLS} GROUP BY ALL) c
        ON p.series_key = c.series_key AND p.{time_column} >= c.ts"""


SENSOR_ROLLUP = f"""
SELECT series_key, window_start, sum(reading) AS total, count(*) AS n_points, min(ts) AS first_ts
FROM {_WITH_WATERMARK} WHERE watermark IS NULL OR window_start + INTERVAL 1 SECOND > watermark
GROUP BY ALL
"""

TUMBLING_KEY_SUM = f"""
SELECT series_key, window_start, window_start + INTERVAL 1 SECOND AS window_end,
    sum(reading) AS total, count(*) AS n_points, min(ts) AS first_ts
FROM {_WITH_WATERMARK} GROUP BY ALL
"""

WATERMARKED_POINT_SUMS = f"""
SELECT series_key, window_start, total, n_points FROM ({TUMBLING_KEY_SUM})
"""

ARRIVAL_TIME_SUMS = f"""
SELECT series_key, {floor_time("arrived_at", 1)} AS window_start, sum(reading) AS total,
    count(*) AS n_points
FROM {POINTS} GROUP BY ALL
"""

TIMESERIES_POINTS_UPSERT = f"""
SELECT series_key, ts, 'sensors' AS measurement, arg_max(reading, seq) AS reading,
    max(seq) AS last_seq
FROM {POINTS} GROUP BY series_key, ts
"""

AMPLIFY_ASOF = _build_amplify_query("ts")
STREAM_AMPLIFIED_POINTS = _build_amplify_query("arrived_at")

DERIVED_CHANNELS = f"""
SELECT seq, unnest(['temp', 'pressure', 'door']) AS channel, series_key, ts,
    unnest([phase, round(sin(2 * pi() * phase), 12), (phase > 0.4)::DOUBLE]) AS reading
FROM (
    SELECT *, (row_number() OVER (PARTITION BY series_key ORDER BY seq) - 1) % 10 / 10 AS phase
    FROM {POINTS})
"""

EXPAND_BY_WEIGHT = f"""
SELECT seq, series_key, offset_ms, tick + to_milliseconds(offset_ms) AS ts, 1::BIGINT AS reading
FROM (
    SELECT *, unnest(range(weight))::INTEGER AS offset_ms
    FROM (SELECT seq, {to_utc("arrived_at")} AS tick, unnest([10, 50, 80]) AS weight,
                 unnest(['light', 'medium', 'heavy']) AS series_key FROM control_messages))
"""

POINT_ANOMALY_SCORES = f"""
SELECT seq, series_key, ts, reading, iqr, score
FROM {build_rolling_scores_query(POINTS, "series_key", "ts, seq")}
"""

ORDERED_POINT_ANOMALIES = f"""
SELECT seq, series_key, ts, emit_no, iqr, score
FROM {build_rolling_scores_query(_ORDERED_POINTS, "series_key", "emit_no")}
"""
