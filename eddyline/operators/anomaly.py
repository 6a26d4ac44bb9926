"""Rolling anomaly scoring for time series, and reports on scored readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.operators.frames import rolling_quartiles
from eddyline.sources.decode import unpivot_sensors
from eddyline.sources.feeds import SENSOR_CELLS

SENSOR_KEYS = ["site", "sensor"]

# The window frame size, and the interquartile range (IQR) multiples at or above which a value
# scores 0.5 and 1.
FRAME_SIZE = 100
SUSPECT_THRESHOLD = 1.5
ANOMALY_THRESHOLD = 3.0


def iqr_score(value: Column, iqr: Column) -> Column:
    """Score ``value`` as 0, 0.5 or 1 against multiples of ``iqr``; null if ``iqr`` is null or NaN.

    The thresholds apply to the raw value, not its distance from the quartiles, so a low outlier
    scores 0 and a constant positive series scores 1.
    """
    score = (
        F.when(iqr.isNull() | F.isnan(iqr), None)
        .when(value < SUSPECT_THRESHOLD * iqr, 0.0)
        .when(value < ANOMALY_THRESHOLD * iqr, 0.5)
        .otherwise(1.0)
    )
    return score.cast("float")


def _with_score(quartiles_df: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles_df.withColumns(
        {"iqr": iqr, "score": iqr_score(F.col("reading"), iqr)}
    )


def score_series(
    points: DataFrame,
    order_by: Sequence[str],
    frame_size: int = FRAME_SIZE,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add ``q1``, ``q3``, ``iqr`` and ``score`` for each ``reading`` within its ``series_key``.

    Points with a null reading are returned unscored and excluded from all window frames.
    """
    quartiles_df = rolling_quartiles(
        points, ["series_key"], order_by, ["reading"], frame_size, history
    )
    return _with_score(
        quartiles_df.withColumnsRenamed({"reading_q1": "q1", "reading_q3": "q3"})
    )


def score_sensor_rows(
    sensor_rows: DataFrame,
    frame_size: int = FRAME_SIZE,
    history: DataFrame | None = None,
) -> DataFrame:
    """Score decoded wide rows like :func:`score_series`, computing quartiles before unpivoting."""
    wide_df = sensor_rows.drop(*(f"{column}_raw" for column in SENSOR_CELLS))
    quartiles_df = rolling_quartiles(
        wide_df, ["site"], ["seq"], SENSOR_CELLS, frame_size, history
    )
    return _with_score(unpivot_sensors(quartiles_df, "q1", "q3"))


def drop_unscored(scored: DataFrame) -> DataFrame:
    """Drop rows with a null reading or score."""
    return scored.filter("reading IS NOT NULL AND score IS NOT NULL")


def having_score(scored: DataFrame, score: float) -> DataFrame:
    """Return the readings with exactly the given score."""
    return scored.filter(F.col("score") == score)


def score_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the readings in each series, in total and by outcome."""
    outcomes = {
        "n_processed": "true",
        "n_invalid": "reading IS NULL",
        "n_warm_up": "reading IS NOT NULL AND score IS NULL",
        "n_score_zero": "score = 0",
        "n_score_half": "score = 0.5",
        "n_score_one": "score = 1",
    }
    counts = (
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in outcomes.items()
    )
    return scored.groupBy(*keys).agg(*counts)
