"""DuckDB SQL for the as-of join of flights to models when trainer and scorer are separate jobs."""

from eddyline.plans.flights_sql import BUFFER_UNTIL_COUNT, FEED_EXAMPLES

MODELS_AS_OF_ARRIVAL = f"""
WITH entries AS (
    SELECT airport, epoch_us(tick_ts) AS published_us, 'trainer' AS model_source,
        batch_no AS model_no, true AS usable
    FROM ({BUFFER_UNTIL_COUNT})
    UNION ALL
    SELECT airport, epoch_us(arrived_at), 'outside', seq,
        len(weights) = 6 AND len([w FOR w IN weights IF isfinite(w)]) = 6
    FROM model_changes),
last_entries AS (
    FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY airport, published_us ORDER BY model_source, model_no DESC) = 1),
met AS MATERIALIZED (
    SELECT seq, f.airport, model_source, model_no, label, usable
    FROM ({FEED_EXAMPLES}) AS f
    ASOF JOIN last_entries AS e ON f.airport = e.airport AND epoch_us(arrived_at) >= published_us)
SELECT * EXCLUDE (usable) FROM met WHERE usable
"""
