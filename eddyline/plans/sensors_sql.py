"""DuckDB SQL equivalents of the plans in :mod:`eddyline.plans.sensors`."""

from eddyline.sources.decode_sql import READINGS


def build_rolling_scores_query(relation: str, partition_by: str, order_by: str) -> str:
    """Build a subquery that adds quartiles, IQR and anomaly score over a 100-row rolling window."""
    return f"""(
        SELECT * EXCLUDE (a),
            CASE WHEN len(a) = 100 THEN a[25] + 0.25 * (a[26] - a[25]) END AS q1,
            CASE WHEN len(a) = 100 THEN a[75] + 0.75 * (a[76] - a[75]) END AS q3,
            q3 - q1 AS iqr,
            CASE WHEN reading < 1.5 * iqr THEN 0 WHEN reading < 3 * iqr THEN 0.5
                 WHEN iqr IS NOT NULL THEN 1 END::FLOAT AS score
        FROM (
            SELECT *, list_sort(list(reading::DOUBLE) OVER (
                PARTITION BY {partition_by} ORDER BY {order_by} ROWS 99 PRECEDING)) AS a
            FROM {relation}))"""


def _quantile(p: float) -> str:
    rank = f"least(greatest({p}::DOUBLE * (len(a) + 1), 1), len(a))"
    index = f"floor({rank})::BIGINT"
    return f"a[{index}] + ({rank} - {index}) * (a[least({index} + 1, len(a))] - a[{index}])"


_VALID_READINGS = f"(SELECT * FROM {READINGS} WHERE reading IS NOT NULL)"
_SCORED_READINGS = build_rolling_scores_query(_VALID_READINGS, "site, sensor", "seq")

SENSOR_READINGS = f"SELECT * FROM {READINGS}"

ROLLING_IQR = (
    f"SELECT seq, sensor, site, reading, q1, q3, iqr, score FROM {_SCORED_READINGS}"
)

SENSOR_ANOMALIES = f"""
SELECT seq, sensor, site, ts, reading, iqr, score FROM {_SCORED_READINGS}
UNION ALL
SELECT seq, sensor, site, NULL, NULL, NULL, NULL FROM {READINGS} WHERE reading IS NULL
"""

COUNT_WINDOW = f"""
SELECT site, sensor, row_number() OVER series AS reading_no, seq,
    list(reading) OVER (series ROWS 99 PRECEDING) AS readings
FROM {READINGS} WINDOW series AS (PARTITION BY site, sensor ORDER BY seq)
"""

FILTER_BY_SCORE = f"SELECT seq, sensor, site, ts, reading, score FROM {_SCORED_READINGS} WHERE score = 0.5"

PROCESSED_PER_SENSOR = f"""
SELECT site, sensor, count(*) AS n_processed, count(*) - count(reading) AS n_invalid,
    count(reading) - count(score) AS n_warm_up, count(*) FILTER (score = 0) AS n_score_zero,
    count(*) FILTER (score = 0.5) AS n_score_half, count(*) FILTER (score = 1) AS n_score_one
FROM ({SENSOR_ANOMALIES}) GROUP BY ALL
"""

SENSOR_QUARTILES = f"""
SELECT site, sensor, len(a) AS n_valid, {_quantile(0.25)} AS q1, {_quantile(0.75)} AS q3
FROM (SELECT site, sensor, list(reading::DOUBLE ORDER BY reading) AS a FROM {_VALID_READINGS} GROUP BY ALL)
"""

SENSOR_DAILY_BOARD = f"""
SELECT site, sensor, ts::DATE AS reading_date, count(*) AS n_valid, min(reading)::DOUBLE AS low,
    max(reading)::DOUBLE AS high, q1, q3, count(*) FILTER (reading < q1) AS n_below,
    count(*) FILTER (reading > q3) AS n_above
FROM {_VALID_READINGS} JOIN ({SENSOR_QUARTILES}) USING (site, sensor) GROUP BY ALL
"""

TIMESERIES_SCORES = f"""
SELECT seq, sensor AS series_key, 'sensors' AS measurement, site, ts, reading, score
FROM {_SCORED_READINGS} WHERE score IS NOT NULL
"""

EMITTED_DOCUMENTS = f"""
WITH counted AS (
    SELECT *, (row_number() OVER (PARTITION BY site, sensor ORDER BY seq) - 1) // 25 AS slide_no
    FROM ({SENSOR_ANOMALIES}))
SELECT seq, sensor, site, max(seq) OVER slide AS released_by,
    epoch_ms(ts) AS epoch_ms, reading, score
FROM counted WINDOW slide AS (PARTITION BY site, sensor, slide_no) QUALIFY count(*) OVER slide = 25
"""
