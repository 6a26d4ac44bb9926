"""DuckDB reference queries for :mod:`eddyline.plans.flights`."""

from eddyline.sources.decode_sql import FLIGHT_FEED, FLIGHT_HISTORY, floor_time, to_utc

_IS_HUB = """origin IN ('SLC', 'SEA', 'EWR', 'MCO', 'BOS', 'CLT', 'LAS', 'PHX', 'SFO', 'IAH',
    'LAX', 'DEN', 'DFW', 'ORD', 'ATL')"""
_HAS_VALID_WEIGHTS = """coalesce(
    len(weights) = 6 AND len([w FOR w IN weights IF isfinite(w)]) = 6, false)"""
_MARGIN = " + ".join(f"weights[{i}] * features[{i}]" for i in range(1, 7))
_PREDICTION = """1 / (1 + exp(-margin)) AS probability,
    CASE WHEN margin > 0 THEN 'on-time' ELSE 'late' END AS predicted"""


def _with_features(flights_sql: str) -> str:
    return f"""(
        SELECT * EXCLUDE (slots, amounts),
            [list_sum([CASE WHEN slots[t] = slot THEN amounts[t] ELSE 0 END FOR t IN range(1, 9)])
             FOR slot IN range(6)] AS features
        FROM (
            SELECT *,
                [('0x' || left(md5(token), 8))::BIGINT % 6 FOR token IN [
                    'bias', 'day_of_week=' || day_text, 'carrier=' || carrier, 'origin=' || origin,
                    'dest=' || dest, 'distance', 'dep_delay', 'taxi_out']] AS slots,
                [1, 1, 1, 1, 1, distance / 100000, coalesce(dep_delay, 0), coalesce(taxi_out, 0)]
                    AS amounts
            FROM {flights_sql}))"""


def _build_auc_query(scored_sql: str, key: str) -> str:
    return f"""
        SELECT {key}, count(*) FILTER (label = 1) AS n_on_time,
            count(*) FILTER (label = 0) AS n_late,
            (sum(mid_rank) FILTER (label = 1) - n_on_time * (n_on_time + 1) / 2)
                / nullif(n_on_time * n_late, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {key} ORDER BY score)
                + (count(*) OVER (PARTITION BY {key}, score) - 1) / 2 AS mid_rank
            FROM ({scored_sql}))
        GROUP BY {key}"""


HUB_EXAMPLES = f"SELECT * FROM {_with_features(FLIGHT_HISTORY)} WHERE {_IS_HUB}"
FEED_EXAMPLES = f"SELECT * FROM {_with_features(FLIGHT_FEED)} WHERE airport IS NOT NULL"

FLIGHTS_PER_AIRPORT = f"""
SELECT origin, description, {_IS_HUB} AS is_hub, count(*) AS n_flights,
    sum(label)::BIGINT AS n_on_time
FROM {FLIGHT_HISTORY} LEFT JOIN airports ON code = origin GROUP BY ALL
"""

PUBLISH_FLIGHT_FEED = f"""
SELECT unnest(['raw-airline-data', 'ml-data-input']) AS topic, *
FROM (
    SELECT seq, origin AS airport, row_number() OVER (PARTITION BY origin ORDER BY seq) AS send_no,
        unquoted AS line
    FROM {FLIGHT_HISTORY} WHERE {_IS_HUB} QUALIFY send_no <= 200)
"""

TRAIN_TEST_SPLIT = f"""
SELECT seq, origin, row_number() OVER (PARTITION BY origin ORDER BY seq) AS row_no,
    CASE WHEN row_no <= count(*) OVER (PARTITION BY origin) // 5 THEN 'train' ELSE 'test' END
        AS split_name
FROM {FLIGHT_HISTORY} WHERE {_IS_HUB}
"""

HASHED_FEATURES = (
    f"SELECT seq, origin, label, features FROM {_with_features(FLIGHT_HISTORY)}"
)

BUFFER_UNTIL_COUNT = f"""
WITH RECURSIVE ticks AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY airport ORDER BY tick_ts) AS tick_no
    FROM (
        SELECT airport, {floor_time(to_utc("arrived_at"), 10)} + INTERVAL 10 SECOND AS tick_ts,
            count(*) AS n, min(seq) AS low, max(seq) AS high
        FROM {FLIGHT_FEED} WHERE airport IS NOT NULL GROUP BY ALL)
), buffers AS (
    SELECT *, 1::BIGINT AS batch_no, n AS held FROM ticks WHERE tick_no = 1
    UNION ALL
    SELECT t.*, b.batch_no + (b.held >= 100)::INTEGER, t.n + if(b.held >= 100, 0, b.held)
    FROM buffers b JOIN ticks t ON t.airport = b.airport AND t.tick_no = b.tick_no + 1
)
SELECT airport, batch_no, max(tick_ts) AS tick_ts, max(held) AS n_flights, min(low) AS first_seq,
    max(high) AS last_seq
FROM buffers GROUP BY ALL HAVING max(held) >= 100
"""

LATEST_BY_KEY = f"""
SELECT airport, seq, weights, {_HAS_VALID_WEIGHTS} AS usable
FROM model_changes WHERE airport IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY airport) AND weights IS NOT NULL
"""

PUBLISH_MODELS = f"""
SELECT airport, row_number() OVER changes AS version, seq, {to_utc("arrived_at")} AS valid_from,
    lead({to_utc("arrived_at")}) OVER changes AS valid_to, weights,
    CASE WHEN weights IS NULL THEN 'deleted' WHEN {_HAS_VALID_WEIGHTS} THEN 'usable' ELSE 'broken' END
        AS model_state
FROM model_changes WHERE airport IS NOT NULL
WINDOW changes AS (PARTITION BY airport ORDER BY arrived_at, seq)
"""

PREDICT_ON_TIME = f"""
SELECT seq, airport, {_PREDICTION},
    'Flight{{month=''' || month_text || ''', day=''' || day_text || ''', flightNumber='''
        || flight_num || ''', time=''' || sched_dep || ''', airLine=''' || carrier
        || ''', actualDelay=''' || arr_delay_text || ''', airport=''' || origin
        || '''}} predicted to be ' || predicted AS prediction_text
FROM (
    SELECT f.*, {_MARGIN} AS margin
    FROM ({FEED_EXAMPLES}) f JOIN ({LATEST_BY_KEY}) USING (airport) WHERE usable)
"""

_SERVED_PREDICTIONS = f"""(
    SELECT f.seq, f.airport, label, m.seq AS model_seq, version, {_MARGIN} AS margin
    FROM ({FEED_EXAMPLES}) f JOIN ({PUBLISH_MODELS}) m
        ON f.airport = m.airport AND {to_utc("arrived_at")} >= valid_from
        AND {to_utc("arrived_at")} < coalesce(valid_to, 'infinity')
    WHERE model_state = 'usable')"""

STREAM_MODEL_SCORING = (
    f"SELECT seq, airport, model_seq, {_PREDICTION} FROM {_SERVED_PREDICTIONS}"
)

ACCURACY_BY_VERSION = f"""
SELECT airport, version, count(*) AS n_scored,
    count(*) FILTER ((margin > 0) = (label = 1)) AS n_correct, n_correct / n_scored AS accuracy
FROM {_SERVED_PREDICTIONS} GROUP BY airport, version
"""

AUC_BY_KEY = _build_auc_query(
    f"""SELECT origin, label, round({_MARGIN}, 9) AS score
        FROM ({HASHED_FEATURES}) JOIN ({LATEST_BY_KEY}) ON airport = origin WHERE usable""",
    "origin",
)

EXACT_AUC_AS_SERVED = _build_auc_query(
    f"SELECT airport, label, margin AS score FROM {_SERVED_PREDICTIONS}", "airport"
)
