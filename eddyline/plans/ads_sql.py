"""DuckDB reference queries for :mod:`eddyline.plans.ads`."""

from eddyline.sources.decode import AD_COLUMNS
from eddyline.sources.decode_sql import ADS, number

_AD_OCCURRENCES = f"""(
    SELECT *, min(seq) OVER car AS first_seq, max(seq) OVER car AS last_seq,
        count(*) OVER car AS n_ads, row_number() OVER (car ORDER BY seq) AS sighting_no
    FROM {ADS} WINDOW car AS (PARTITION BY make, model, year, doors, fuel, transmission, color))"""

_STATISTICS = f"""
    count(*) FILTER (seq = first_seq) AS n_unique,
    count(*) FILTER (seq > first_seq) AS n_duplicates,
    avg({number("mileage")}) FILTER (seq = first_seq) AS avg_mileage,
    avg({number("price")}) FILTER (seq = first_seq) AS avg_price"""

_FIELDS = " || ', ' || ".join(
    f"'{field}=' || coalesce({column}, 'null')" for field, column in AD_COLUMNS.items()
)

DEDUP_FIRST = f"""
SELECT seq, {", ".join(AD_COLUMNS.values())} FROM {_AD_OCCURRENCES} WHERE seq = first_seq
"""

DUPLICATES_ONLY = f"""
SELECT seq, first_seq, 'CarAd [' || {_FIELDS} || ']' AS ad_text
FROM {_AD_OCCURRENCES} WHERE seq > first_seq
"""

UNIQUE_AD_AVERAGES = (
    f"SELECT make, model, {_STATISTICS} FROM {_AD_OCCURRENCES} GROUP BY make, model"
)

AD_CATALOG_MERGE = f"""
SELECT first_seq, make, model, year, doors, fuel, transmission, color, unique_id,
    {number("mileage")} AS mileage, {number("price")} AS price, last_seq, n_ads
FROM {_AD_OCCURRENCES} WHERE seq = first_seq
"""

AD_DEDUP_REPORT = f"""
SELECT (SELECT count(*) FROM ad_lines) AS n_lines,
    (SELECT count(*) FROM ad_lines) - count(*) AS n_rejected, {_STATISTICS}
FROM {_AD_OCCURRENCES}
"""

STREAM_AD_DEDUP = f"""
SELECT seq, unique_id, first_seq, sighting_no, seq > first_seq AS is_duplicate FROM {_AD_OCCURRENCES}
"""

AD_DEDUP_WITH_EXPIRY = f"""
WITH RECURSIVE ads AS MATERIALIZED (
    SELECT seq, arrived_at, unique_id, first_seq AS car FROM {_AD_OCCURRENCES}
), kept AS (
    (SELECT * FROM ads QUALIFY row_number() OVER (PARTITION BY car ORDER BY arrived_at, seq) = 1)
    UNION ALL
    (SELECT ads.* FROM kept
     JOIN ads ON ads.car = kept.car AND ads.arrived_at >= kept.arrived_at + INTERVAL 168 HOUR
     QUALIFY row_number() OVER (PARTITION BY ads.car ORDER BY ads.arrived_at, ads.seq) = 1)
)
SELECT seq, arrived_at, unique_id FROM kept
"""
