"""DuckDB SQL equivalent of the data that the live jobs send to the time-series server."""

from eddyline.plans.exports_sql import EXPORT_SERIES_LINES
from eddyline.plans.points_sql import SENSOR_ROLLUP

SERIES_STORE_LOAD = rf"""
WITH points AS (
    SELECT split_part(line, ' ', 1) AS series, split_part(line, ' ', 3)::BIGINT AS stamp,
        's' AS time_unit, split_part(line, ' ', 2)[8:-2]::DOUBLE AS value
    FROM ({EXPORT_SERIES_LINES})
    UNION ALL
    SELECT 'summedSensors' || if(series_key = '', '', ',key=')
        || regexp_replace(series_key, '[,= ]', '\\\0', 'g'), epoch_ms(first_ts), 'ms', total
    FROM ({SENSOR_ROLLUP}))
SELECT series, stamp, time_unit, count(*) AS n_points, sum(value) AS total
FROM points WHERE NOT regexp_matches(series, '[\r\n]') GROUP BY ALL
"""
