"""DuckDB reference queries for :mod:`eddyline.plans.cities`."""

from eddyline.sources.decode_sql import ACCOUNT_TRANSFERS, CITY_TRANSFERS, floor_time

_STACK_ORDER = "['London', 'Moscow', 'NYC', 'Tokyo', 'SF']"
_DISPLAY_NAME = """
    CASE city WHEN 'NYC' THEN 'New York City' WHEN 'SF' THEN 'San Francisco' ELSE city END"""

_RUNNING_TOTALS = f"""(
    SELECT *, (sum(amount) OVER (PARTITION BY source, target ORDER BY seq))::BIGINT AS total
    FROM {ACCOUNT_TRANSFERS})"""

VALID_CITY_TRANSFERS = f"""
SELECT seq, city, ts, source, target, amount FROM {ACCOUNT_TRANSFERS} WHERE source != target
"""

RUNNING_PAIR_TOTAL = f"SELECT seq, source, target, amount, total FROM {_RUNNING_TOTALS}"

RUNNING_LAUNDERING_ALERTS = f"""
SELECT seq, city, source, target, amount, total,
    'POTENTIAL MONEY LAUNDERING: ' || source_text || ' -> ' || target_text || ' totalling '
        || total || ' now ' AS alert_text
FROM {_RUNNING_TOTALS} WHERE total > 10000
"""

FIRST_THRESHOLD_CROSSING = f"""
SELECT threshold, source, target, min(seq) AS crossing_seq, arg_min(ts, seq) AS crossing_ts,
    arg_min(total, seq) AS crossing_total, count(*) AS n_alerts, min(final) AS final_total
FROM (
    SELECT *, unnest([6000, 8000, 10000])::BIGINT AS threshold
    FROM (SELECT *, arg_max(total, seq) OVER (PARTITION BY source, target) AS final
          FROM {_RUNNING_TOTALS}))
WHERE total > threshold GROUP BY ALL
"""

PAIR_TOTALS_UPSERT = f"""
SELECT source, target, sum(amount)::BIGINT AS total, count(*) AS n_transfers, max(seq) AS last_seq,
    sum(amount) > 10000 AS over_threshold
FROM {ACCOUNT_TRANSFERS} GROUP BY ALL
"""

RUNNING_TOTAL_WITH_EXPIRY = f"""
WITH marked AS (
    SELECT *, coalesce(ts >= lag(ts) OVER pair + INTERVAL 1 HOUR, true) AS opens
    FROM {ACCOUNT_TRANSFERS} WINDOW pair AS (PARTITION BY source, target ORDER BY ts, seq)
), runs AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY source, target ORDER BY ts, seq) AS run_no
    FROM marked
)
SELECT seq, source, target, first(seq) OVER run AS run_start_seq,
    (sum(amount) OVER run)::BIGINT AS total, total > 10000 AS alert
FROM runs WINDOW run AS (PARTITION BY source, target, run_no ORDER BY ts, seq)
"""

CITY_SERIES_INGEST = f"""
SELECT seq, city AS measurement, {floor_time("ts", 1)} AS ts, source, target, amount
FROM {CITY_TRANSFERS}
"""

CITY_SERIES_RETENTION = f"""
SELECT * FROM ({CITY_SERIES_INGEST}) QUALIFY ts >= max(ts) OVER () - INTERVAL 1 HOUR
"""

CITY_DASHBOARD = f"""
WITH points AS ({CITY_SERIES_INGEST}), volumes AS (
    SELECT measurement AS city, {floor_time("ts", 10)} AS bucket_start,
        sum(amount)::BIGINT AS volume
    FROM points WHERE ts >= (SELECT max(ts) FROM points) - INTERVAL 15 MINUTE GROUP BY ALL
), buckets AS (
    SELECT last_start - to_seconds(10 * unnest(range(91))) AS bucket_start
    FROM (SELECT max(bucket_start) AS last_start FROM volumes) WHERE last_start IS NOT NULL
)
SELECT city, bucket_start, {_DISPLAY_NAME} AS display_name, volume,
    last_value(volume IGNORE NULLS) OVER (PARTITION BY city ORDER BY bucket_start) AS shown_volume,
    (sum(coalesce(volume, 0)) OVER (
        PARTITION BY bucket_start ORDER BY list_position({_STACK_ORDER}, city)
    ))::BIGINT AS stacked_volume,
    (sum(volume) OVER (PARTITION BY city))::BIGINT AS city_total,
    avg(volume) OVER (PARTITION BY city) AS city_average
FROM (SELECT unnest({_STACK_ORDER}) AS city, bucket_start FROM buckets)
    LEFT JOIN volumes USING (city, bucket_start)
"""

CITY_VOLUME_BUCKETS = f"""
SELECT city, {floor_time("ts", 10)} AS bucket_start, sum(amount)::BIGINT AS volume,
    count(*) AS n_transfers
FROM {CITY_TRANSFERS} GROUP BY ALL
"""

FILL_EMPTY_BUCKETS = f"""
WITH volumes AS ({CITY_VOLUME_BUCKETS}), buckets AS (
    SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 10 SECOND))
        AS bucket_start
    FROM volumes
)
SELECT city, bucket_start, volume,
    last_value(volume IGNORE NULLS) OVER (PARTITION BY city ORDER BY bucket_start) AS carried_volume
FROM (SELECT unnest({_STACK_ORDER}) AS city, bucket_start FROM buckets)
    LEFT JOIN volumes USING (city, bucket_start)
"""

STACKED_VOLUME = f"""
SELECT city, bucket_start, list_position({_STACK_ORDER}, city)::INTEGER AS stack_no, volume,
    (sum(volume) OVER (PARTITION BY bucket_start ORDER BY stack_no))::BIGINT AS stacked_volume
FROM ({CITY_VOLUME_BUCKETS})
"""

CITY_TOTAL_AND_AVERAGE = f"""
SELECT city, {_DISPLAY_NAME} AS display_name, sum(volume)::BIGINT AS total, count(*) AS n_buckets,
    avg(volume) AS average
FROM ({CITY_VOLUME_BUCKETS}) GROUP BY city
"""
