"""The decoders' rules as DuckDB subqueries, which the ``*_sql`` modules of the jobs build on.

Times are naive UTC timestamps.
"""

_NUMBER_PATTERN = (
    r"[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*"
)
_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def parse_integer(text: str) -> str:
    """``text`` as a 64-bit integer, or null."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def number(text: str, data_type: str = "DOUBLE") -> str:
    """``text`` as a finite number, or null."""
    value = rf"try_cast(regexp_replace({text}, '\s', '', 'g') AS {data_type})"
    is_number = f"regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({value})"
    return f"CASE WHEN {is_number} THEN {value} END"


def parse_timestamp(text: str, with_fraction: bool = False) -> str:
    """``text`` as a time cut to milliseconds, or null."""
    pattern = _TIMESTAMP_PATTERN + (r"(\.[0-9]{1,9})?Z" if with_fraction else "Z")
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
        THEN try_cast(left(rtrim({text}, 'Z'), 23) AS TIMESTAMP) END"""


def to_utc(column: str) -> str:
    """A stored timestamp as a naive UTC one."""
    return f"make_timestamp(epoch_us({column}))"


def floor_time(time: str, seconds: int) -> str:
    """The start of the epoch-aligned bucket that holds ``time``."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {time}, TIMESTAMP '1970-01-01')"


def accepted(decoded: str) -> str:
    """The rows of a decoded feed that have no reject reason."""
    return f"(SELECT * FROM {decoded} WHERE reject_reason IS NULL)"


DECODED_CITY_TRANSFERS = f"""(
    SELECT seq, topic AS city, {to_utc("arrived_at")} AS ts, f[1] AS source, f[2] AS target,
        coalesce({parse_integer("f[3]")}, 0) AS amount,
        CASE WHEN topic NOT IN ('London', 'NYC', 'SF', 'Moscow', 'Tokyo') THEN 'other_topic'
             WHEN f IS NULL OR len(f) < 3 THEN 'field_count' END AS reject_reason
    FROM (SELECT *, string_split(payload, ' ') AS f FROM city_messages))"""

DECODED_TIMED_TRANSFERS = f"""(
    SELECT seq, {parse_timestamp("f[1]")} AS ts, {parse_integer("f[2]")} AS origin,
        {parse_integer("f[3]")} AS target, {parse_integer("f[4]")} AS amount,
        CASE WHEN f IS NULL OR len(f) < 4 THEN 'field_count'
             WHEN ts IS NULL THEN 'bad_time'
             WHEN origin IS NULL OR target IS NULL OR amount IS NULL THEN 'bad_number'
        END AS reject_reason
    FROM (SELECT *, string_split(payload, ';') AS f FROM transfer_messages))"""

DECODED_POINTS = f"""(
    SELECT seq, {to_utc("arrived_at")} AS arrived_at, f[2] AS series_key,
        CASE WHEN ms BETWEEN 0 AND 253402300799999 THEN make_timestamp(ms * 1000) END AS ts,
        {number("f[3]")} AS reading,
        CASE WHEN f IS NULL OR len(f) < 3 THEN 'field_count'
             WHEN ts IS NULL THEN 'bad_time'
             WHEN reading IS NULL THEN 'bad_number' END AS reject_reason
    FROM (SELECT *, string_split(payload, ',') AS f, {parse_integer("f[1]")} AS ms
          FROM point_messages))"""

DECODED_CONTROLS = f"""(
    SELECT seq, {to_utc("arrived_at")} AS ts, f[1] AS series_key, {number("f[2]")} AS amplitude,
        CASE WHEN f IS NULL OR len(f) != 2 THEN 'field_count'
             WHEN amplitude IS NULL THEN 'bad_number' END AS reject_reason
    FROM (SELECT *, string_split(rtrim(payload, ' '), ' ') AS f FROM control_messages))"""

DECODED_ADS = f"""(
    SELECT seq, {to_utc("arrived_at")} AS arrived_at,
        ad->>'country' AS country, ad->>'uniqueId' AS unique_id,
        ad->>'urlAnonymized' AS url_anonymized, ad->>'make' AS make, ad->>'model' AS model,
        ad->>'year' AS year, ad->>'mileage' AS mileage, ad->>'price' AS price,
        ad->>'doors' AS doors, ad->>'fuel' AS fuel, ad->>'carType' AS car_type,
        ad->>'transmission' AS transmission, ad->>'color' AS color, ad->>'region' AS region,
        ad->>'city' AS city, ad->>'date' AS ad_date, ad->>'titleChunk' AS title_chunk,
        ad->>'contentChunk' AS content_chunk,
        CASE WHEN ad IS NULL THEN 'bad_json' END AS reject_reason
    FROM (SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\\s*[{{]')
                         THEN line END AS ad
          FROM ad_lines))"""


def _build_decode_flights_query(feed: str) -> str:
    def minutes(text: str) -> str:
        return f"CASE WHEN {text} = '' THEN 0 ELSE {number(text)} END"

    return f"""(
        SELECT * EXCLUDE (f), len(f)::INTEGER AS layout, f[1] AS month_text, f[2] AS day_text,
            {parse_integer("f[1]")} AS month, {parse_integer("f[2]")} AS day_of_week, f[3] AS carrier,
            f[4] AS flight_num, f[5] AS origin, f[6] AS dest, f[7] AS sched_dep,
            CASE WHEN len(f) = 11 THEN {minutes("f[8]")} END AS dep_delay,
            CASE WHEN len(f) = 11 THEN {minutes("f[9]")} END AS taxi_out,
            f[-2] AS arr_delay_text, {minutes("f[-2]")} AS arr_delay,
            {number("f[-1]")} AS distance, (arr_delay = 0)::INTEGER AS label,
            CASE WHEN f IS NULL OR len(f) NOT IN (9, 11) THEN 'field_count'
                 WHEN distance IS NULL OR arr_delay IS NULL
                      OR (len(f) = 11 AND (dep_delay IS NULL OR taxi_out IS NULL))
                 THEN 'bad_number' END AS reject_reason
        FROM (SELECT *, replace(line, '"', '') AS unquoted,
                     string_split(rtrim(unquoted, ','), ',') AS f FROM {feed}))"""


DECODED_FLIGHT_HISTORY = _build_decode_flights_query("flight_lines")
DECODED_FLIGHT_FEED = _build_decode_flights_query("flight_messages")

CITY_TRANSFERS = accepted(DECODED_CITY_TRANSFERS)
TIMED_TRANSFERS = accepted(DECODED_TIMED_TRANSFERS)
POINTS = accepted(DECODED_POINTS)
CONTROLS = accepted(DECODED_CONTROLS)
ADS = accepted(DECODED_ADS)
FLIGHT_HISTORY = accepted(DECODED_FLIGHT_HISTORY)
FLIGHT_FEED = accepted(DECODED_FLIGHT_FEED)

ACCOUNT_TRANSFERS = f"""(
    SELECT * FROM (
        SELECT seq, city, ts, amount, source AS source_text, target AS target_text,
            {parse_integer("source")} AS source, {parse_integer("target")} AS target
        FROM {CITY_TRANSFERS})
    WHERE source != -1 AND target != -1)"""

READINGS = f"""(
    SELECT seq, 'sensor-' || n AS sensor, site, raw,
        CASE WHEN cell IS NOT NULL THEN read_at END AS ts,
        CASE WHEN read_at IS NOT NULL THEN cell END AS reading
    FROM (
        SELECT *, {number("raw", "FLOAT")} AS cell
        FROM (SELECT seq, site, {parse_timestamp("date_text", with_fraction=True)} AS read_at,
                     unnest(range(1, 11)) AS n,
                     unnest([{", ".join(f"sensor_{n}" for n in range(1, 11))}]) AS raw
              FROM sensor_rows)))"""
