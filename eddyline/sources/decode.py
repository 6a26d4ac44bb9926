"""Decoders that parse raw feed rows into typed columns, for both batch and streaming DataFrames.

Decoders never drop rows or raise on malformed input. They keep the original text in ``raw`` and set
``reject_reason`` to the first failed validation check. A rejected row's typed values are undefined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.parsing import fractional_instant, instant, integer, number
from eddyline.sources.feeds import SENSOR_CELLS, read_feed

# City transfer topics, and the sentinel value they use for a missing account.
CITY_TOPICS = ("London", "NYC", "SF", "Moscow", "Tokyo")
NO_ACCOUNT = -1

# Maps car ad JSON fields to column names.
AD_COLUMNS = {
    "country": "country",
    "uniqueId": "unique_id",
    "urlAnonymized": "url_anonymized",
    "make": "make",
    "model": "model",
    "year": "year",
    "mileage": "mileage",
    "price": "price",
    "doors": "doors",
    "fuel": "fuel",
    "carType": "car_type",
    "transmission": "transmission",
    "color": "color",
    "region": "region",
    "city": "city",
    "date": "ad_date",
    "titleChunk": "title_chunk",
    "contentChunk": "content_chunk",
}

# Fields of a flight record. The short layout omits dep_delay and taxi_out.
FLIGHT_FIELDS = (
    "month",
    "day_of_week",
    "carrier",
    "flight_num",
    "origin",
    "dest",
    "sched_dep",
    "dep_delay",
    "taxi_out",
    "arr_delay",
    "distance",
)
FULL_LAYOUT, SHORT_LAYOUT = 11, 9

LAST_EPOCH_MS = 253402300799999
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def accepted(decoded: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return decoded.filter("reject_reason IS NULL").drop("raw", "reject_reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw text and reject reason."""
    return decoded.filter("reject_reason IS NOT NULL").select(
        "seq", "raw", "reject_reason"
    )


def reject_where(decoded: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark otherwise valid rows as rejected when they match a job-specific ``condition``."""
    return decoded.withColumn(
        "reject_reason", F.coalesce("reject_reason", F.when(condition, reason))
    )


def _split_fields(
    df: DataFrame, column: str, separator: str, text: Column | str = "raw"
) -> DataFrame:
    return df.withColumnRenamed(column, "raw").withColumn(
        "_fields", F.split(text, separator)
    )


def _get_field(position: int) -> Column:
    """Return the field at 1-based ``position`` (negative counts from the end); null if missing."""
    index = position - 1 if position > 0 else f"array_size(_fields) - {-position}"
    return F.expr(f"get(_fields, {index})")


def _with_parsed_columns(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns through a single-row generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    split and parse each row once per reference. Filters on generated columns are not pushed down.
    """
    parsed = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    return df.select("*", F.inline(F.array(parsed)))


def _with_reject_reason(df: DataFrame, **reject_rules: str) -> DataFrame:
    """Set ``reject_reason`` to the name of the first matching rule and drop temporary columns."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in reject_rules.items()
    )
    temp_cols = (name for name in df.columns if name.startswith("_"))
    return df.selectExpr("*", f"CASE {cases} END AS reject_reason").drop(*temp_cols)


def decode_city_transfers(
    messages: DataFrame, cities: Sequence[str] = CITY_TOPICS
) -> DataFrame:
    """Parse ``source target amount``. Account IDs stay strings; non-integer amounts become 0."""
    transfers = _split_fields(messages, "payload", " ").withColumns(
        {
            "city": F.col("topic"),
            "ts": F.col("arrived_at"),
            "source": _get_field(1),
            "target": _get_field(2),
            "amount": F.coalesce(integer(_get_field(3)), F.lit(0)),
            "_known": F.col("topic").isin(*cities),
        }
    )
    return _with_reject_reason(
        transfers,
        other_topic="_known IS NOT TRUE",
        field_count="get(_fields, 2) IS NULL",
    ).drop("topic")


def decode_account_transfers(messages: DataFrame) -> DataFrame:
    """Parse city transfers with integer account IDs, so ``007`` and ``7`` are the same account.

    The original ID strings are preserved in ``source_text`` and ``target_text``.
    """
    city_transfers = decode_city_transfers(messages).withColumnsRenamed(
        {"source": "source_text", "target": "target_text"}
    )
    transfers = _with_parsed_columns(
        city_transfers,
        source=integer(F.col("source_text")),
        target=integer(F.col("target_text")),
    )
    is_invalid = F.expr(
        f"(source != {NO_ACCOUNT} AND target != {NO_ACCOUNT}) IS NOT TRUE"
    )
    return reject_where(transfers, is_invalid, "invalid_account")


def decode_timed_transfers(messages: DataFrame) -> DataFrame:
    """Parse ``time;origin;target;amount`` into a timestamp and three integers."""
    transfers = _with_parsed_columns(
        _split_fields(messages, "payload", ";"),
        ts=instant(_get_field(1)),
        origin=integer(_get_field(2)),
        target=integer(_get_field(3)),
        amount=integer(_get_field(4)),
        _short=_get_field(4).isNull(),
    )
    return _with_reject_reason(
        transfers,
        field_count="_short",
        bad_time="ts IS NULL",
        bad_number="origin IS NULL OR target IS NULL OR amount IS NULL",
    )


def decode_points(messages: DataFrame) -> DataFrame:
    """Parse ``epoch_ms,key,value``. The key is any string; the time unit is always milliseconds."""
    points = _with_parsed_columns(
        _split_fields(messages, "payload", ","),
        _epoch_ms=integer(_get_field(1)),
        series_key=_get_field(2),
        reading=number(_get_field(3)),
        _short=_get_field(3).isNull(),
    )
    in_range = F.col("_epoch_ms").between(0, LAST_EPOCH_MS)
    return _with_reject_reason(
        points.withColumn(
            "ts", F.timestamp_millis(F.when(in_range, F.col("_epoch_ms")))
        ),
        field_count="_short",
        bad_time="ts IS NULL",
        bad_number="reading IS NULL",
    )


def decode_controls(messages: DataFrame) -> DataFrame:
    """Parse manually entered ``key amplitude`` messages, using arrival time as the event time."""
    controls = _with_parsed_columns(
        _split_fields(messages, "payload", " ", F.rtrim("raw")),
        ts=F.col("arrived_at"),
        series_key=_get_field(1),
        amplitude=number(_get_field(2)),
        _n_fields=F.array_size("_fields"),
    )
    return _with_reject_reason(
        controls,
        field_count="_n_fields IS DISTINCT FROM 2",
        bad_number="amplitude IS NULL",
    )


def decode_ads(lines: DataFrame) -> DataFrame:
    """Parse one JSON object per line into 18 string columns.

    ``from_json`` ignores trailing content after the first value. To detect it, each line is wrapped
    in an array ending in a sentinel, which is the second element only if nothing trails the value.
    """
    sentinel = F.xxhash64("raw").cast("string")
    wrapped = F.concat(
        F.lit('{"list":['), "raw", F.lit(',{"_marker":"'), sentinel, F.lit('"}]}')
    )
    fields_ddl = ", ".join(f"{name} string" for name in (*AD_COLUMNS, "_marker"))
    parsed = F.from_json(
        wrapped, f"list array<struct<{fields_ddl}>>, corrupt string", STRICT_JSON
    )
    ads = _with_parsed_columns(
        lines.withColumnRenamed("line", "raw").withColumn("_json", parsed),
        _ad=F.get("_json.list", 0),
        _whole=F.isnull("_json.corrupt")
        & (F.get("_json.list", 1)["_marker"] == sentinel),
    ).withColumns(
        {column: F.col(f"_ad.{field}") for field, column in AD_COLUMNS.items()}
    )
    return _with_reject_reason(ads, bad_json="_ad IS NULL OR _whole IS NOT TRUE")


def _parse_minutes(text: Column) -> Column:
    return number(F.when(text == "", "0").otherwise(text))


def decode_flights(lines: DataFrame) -> DataFrame:
    """Parse flight records in the full or short layout. Empty delays default to 0.

    Quotes are stripped from ``line``. The ``*_text`` columns preserve the unparsed field values
    for use in features and prediction messages.
    """
    unquoted_expr = """replace(raw, '"')"""
    is_full_layout = F.array_size("_fields") == FULL_LAYOUT
    flights = _with_parsed_columns(
        _split_fields(
            lines, "line", ",", F.expr(f"trim(TRAILING ',' FROM {unquoted_expr})")
        ),
        layout=F.array_size("_fields"),
        dep_delay=_parse_minutes(F.when(is_full_layout, _get_field(8))),
        taxi_out=_parse_minutes(F.when(is_full_layout, _get_field(9))),
        arr_delay=_parse_minutes(_get_field(-2)),
        distance=number(_get_field(-1)),
    ).withColumns(
        {
            "line": F.expr(unquoted_expr),
            "month": integer(_get_field(1)),
            "day_of_week": integer(_get_field(2)),
            "month_text": _get_field(1),
            "day_of_week_text": _get_field(2),
            "carrier": _get_field(3),
            "flight_num": _get_field(4),
            "origin": _get_field(5),
            "dest": _get_field(6),
            "sched_dep": _get_field(7),
            "arr_delay_text": _get_field(-2),
        }
    )
    return _with_reject_reason(
        flights,
        field_count=f"layout IS NULL OR layout NOT IN ({FULL_LAYOUT}, {SHORT_LAYOUT})",
        bad_number=(
            "distance IS NULL OR arr_delay IS NULL "
            f"OR (layout = {FULL_LAYOUT} AND (dep_delay IS NULL OR taxi_out IS NULL))"
        ),
    )


def decode_sensor_rows(wide_df: DataFrame) -> DataFrame:
    """Parse wide rows into ``ts`` and a float per sensor, keeping the text in ``<sensor>_raw``.

    A reading is null if its value or the row's date cannot be parsed. Unlike the other feeds, no
    rows are rejected, because invalid readings are also counted and indexed.
    """
    timestamped_df = _with_parsed_columns(
        wide_df, ts=fractional_instant(F.col("date_text"))
    ).drop("date_text")
    reading_exprs = {
        column: number(F.expr(f"nvl2(ts, {column}_raw, NULL)"), "float")
        for column in SENSOR_CELLS
    }
    raw_df = timestamped_df.withColumnsRenamed(
        {column: f"{column}_raw" for column in SENSOR_CELLS}
    )
    return _with_parsed_columns(raw_df, **reading_exprs)


def unpivot_sensors(sensor_rows: DataFrame, *suffixes: str) -> DataFrame:
    """Unpivot to long format with ``sensor``, ``reading`` and each ``<sensor>_<suffix>`` value.

    ``ts`` is set to null wherever the reading is null.
    """
    struct_fields = (
        f"'{column.replace('_', '-')}' AS sensor, {column} AS reading"
        + "".join(f", {column}_{suffix} AS {suffix}" for suffix in suffixes)
        for column in SENSOR_CELLS
    )
    structs = ", ".join(f"struct({fields})" for fields in struct_fields)
    id_cols = (
        name for name in sensor_rows.columns if not name.startswith(SENSOR_CELLS)
    )
    long_df = sensor_rows.selectExpr(*id_cols, f"inline(array({structs}))")
    return long_df.withColumn("ts", F.expr("nvl2(reading, ts, NULL)"))


DECODERS = {
    "city_messages": decode_city_transfers,
    "transfer_messages": decode_timed_transfers,
    "point_messages": decode_points,
    "control_messages": decode_controls,
    "ad_lines": decode_ads,
    "flight_lines": decode_flights,
    "flight_messages": decode_flights,
}


def read_decoded(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read and decode all stored rows of a feed."""
    return DECODERS[feed](read_feed(spark, data_dir, feed))


def read_accepted(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read and decode a feed, returning only the valid rows."""
    return accepted(read_decoded(spark, data_dir, feed))
