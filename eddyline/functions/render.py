"""Templates and formatting helpers for alerts, reports and exported records."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message templates. Downstream consumers depend on these exact formats.
RUNNING_ALERT = (
    "POTENTIAL MONEY LAUNDERING: {source_text} -> {target_text} totalling {total} now "
)
WINDOW_ALERT = (
    "TransactionAggregate {{startTimestamp={first_ms}, endTimestamp={last_ms}, "
    "totalAmount={total}:{evidence}}}"
)
WINDOW_ALERT_EVIDENCE = "\nTransaction{{timestamp={epoch_ms}, origin={origin}, target='{target}', amount={amount}}}"
FLIGHT = (
    "Flight{{month='{month_text}', day='{day_of_week_text}', flightNumber='{flight_num}', "
    "time='{sched_dep}', airLine='{carrier}', actualDelay='{arr_delay_text}', "
    "airport='{origin}'}}"
)
PREDICTION = "{flight_text} predicted to be {predicted}"
EVENT = "Event({epoch_ms}, {event_key})"
AD = "CarAd [{fields}]"

# Record formats for the topics and the time-series store.
CITY_TRANSFER_LINE = "{source} {target} {amount}"
TIMED_TRANSFER_LINE = "{time};{origin};{target};{amount}"
POINT_LINE = "{epoch_ms},{series_key},{reading}"
TRANSFER_SERIES_LINE = "{measurement}{tags} amount={amount}i {epoch_seconds}"
POINT_SERIES_LINE = "{measurement}{tags} value={reading} {epoch_ms}"
SCORE_SERIES_LINE = "{measurement}{tags} value={reading},score={score} {epoch_ms}"


def render(template: str, **values: Column) -> Column:
    """Render a ``str.format`` template as a string column, writing nulls as ``null``.

    Placeholders missing from ``values`` resolve to the column of the same name. Uses a single
    ``concat`` because ``format_string`` would reparse the template for every row.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            value = values[name] if name in values else F.col(name)
            parts.append(F.coalesce(value.cast("string"), F.lit("null")))
    return F.concat(*parts)


def format_series_tags(**tags: Column) -> Column:
    """Format line protocol tags as escaped ``,name=value`` pairs, omitting empty tags."""
    rendered = [
        F.when(
            value != "",
            F.concat(F.lit(f",{name}="), F.regexp_replace(value, "[,= ]", r"\\$0")),
        )
        for name, value in tags.items()
    ]
    return F.concat_ws("", *rendered)


def is_single_line(text: Column) -> Column:
    """Return whether ``text`` has no line breaks and can be written as one line of a text file."""
    return ~(text.contains("\n") | text.contains("\r"))
