"""Training data preparation, scoring and model evaluation for flights."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.functions.render import FLIGHT, PREDICTION, render
from eddyline.operators import evaluation, flights, sampling
from eddyline.operators.batching import MIN_FLIGHTS, TICK
from eddyline.operators.flights import HUBS, NUM_FEATURES
from eddyline.operators.joins import lookup_join
from eddyline.operators.sampling import SAMPLE_SIZE, TRAIN_FRACTION
from eddyline.session import materialize, resolve_output_folder
from eddyline.sinks.models import ModelHistory
from eddyline.sinks.tables import store
from eddyline.sinks.topics import FLIGHTS_TO_SCORE, FLIGHTS_TO_TRAIN
from eddyline.sources.decode import accepted, read_accepted, read_decoded, rejected
from eddyline.sources.feeds import read_feed
from eddyline.streaming.flights import ChangelogScoring, CurrentModels, TrainingBatches
from eddyline.streaming.job import AVAILABLE_NOW, TriggerConfig


def _read_flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_accepted(spark, data_dir, "flight_lines")


def _read_flight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_accepted(spark, data_dir, "flight_messages")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "model_changes")


def _score_with_current_models(
    keyed_flights: DataFrame, changes: DataFrame
) -> DataFrame:
    models = flights.current_models(changes).select("airport", "weights")
    return flights.score(
        flights.with_features(lookup_join(keyed_flights, models, ["airport"]))
    )


def flights_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and on-time flights per origin to show class balance, and flag hub airports."""
    counts = (
        _read_flight_history(spark, data_dir)
        .groupBy("origin")
        .agg(
            F.count("*").alias("n_flights"),
            F.sum(flights.on_time_label()).alias("n_on_time"),
        )
    )
    airports = read_feed(spark, data_dir, "airports").withColumnRenamed(
        "code", "origin"
    )
    is_hub = F.col("origin").isin(*HUBS).alias("is_hub")
    return counts.join(airports, "origin", "left").select(
        "origin", "description", is_hub, "n_flights", "n_on_time"
    )


def publish_flight_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cap: int = 200,
    topics: Sequence[str] = (FLIGHTS_TO_SCORE, FLIGHTS_TO_TRAIN),
) -> DataFrame:
    """Publish each hub's first ``cap`` flights to the scoring topic and the training topic."""
    output = resolve_output_folder(spark, output)
    decoded = read_decoded(spark, data_dir, "flight_lines")
    candidates_and_rejects = flights.select_hub_candidates_and_rejects(
        decoded, ["seq"], cap
    )
    store(rejected(candidates_and_rejects), f"{output}/quarantine")
    keyed_flights = accepted(candidates_and_rejects).selectExpr(
        "origin AS key", "line AS value", "seq"
    )
    messages = sampling.first_n_per_key(keyed_flights, ["key"], ["seq"], cap, "send_no")
    published = store(
        messages.withColumn("topic", F.explode(F.lit(list(topics)))),
        f"{output}/topics",
        ["topic"],
    )
    return published.selectExpr(
        "topic", "seq", "key AS airport", "send_no", "value AS line"
    )


def sample_per_key(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample of up to ``size`` distinct flights per hub."""
    hub_flights = flights.filter_hub_departures(_read_flight_history(spark, data_dir))
    sample = sampling.sample_distinct(hub_flights, ["origin"], "line", size, seed)
    return sample.select("origin", "draw_no", "line")


def train_test_split(
    spark: SparkSession, data_dir: str, train_share: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Assign each hub's earliest flights to the training set and the rest to the test set."""
    hub_flights = flights.filter_hub_departures(
        _read_flight_history(spark, data_dir)
    ).select("seq", "origin")
    return sampling.train_test_split_per_key(
        hub_flights, ["origin"], ["seq"], train_share
    )


def hashed_features(
    spark: SparkSession, data_dir: str, width: int = NUM_FEATURES
) -> DataFrame:
    """Return each historical flight's on-time label and hashed feature vector of size ``width``."""
    examples = flights.with_features(_read_flight_history(spark, data_dir), width)
    return examples.select("seq", "origin", "label", "features")


def buffer_until_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    min_flights: int = MIN_FLIGHTS,
    tick: timedelta = TICK,
) -> DataFrame:
    """Buffer streamed flights per airport; each tick, flush buffers that reach ``min_flights``.

    Writes the flights to the ``batches`` table and returns one summary row per training batch.
    """
    job = TrainingBatches(spark, output, checkpoint, min_flights, tick).run(
        data_dir, pace
    )
    return (
        job.flights.read()
        .groupBy("airport", "batch_no", F.col("handed_at").alias("tick_ts"))
        .agg(
            F.count("*").alias("n_flights"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def latest_by_key(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Apply changelog upserts and deletes to the table of current models."""
    models = CurrentModels(spark, output, checkpoint).run(data_dir, pace).models.read()
    return models.withColumn("usable", flights.has_valid_weights())


def publish_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_publications: int = 3,
) -> DataFrame:
    """Append the changelog to a model history table that supports point-in-time lookups."""
    history = ModelHistory(
        spark, f"{resolve_output_folder(spark, output)}/model_history"
    )
    changes = _changes(spark, data_dir)
    quantiles = [i / n_publications for i in range(1, n_publications + 1)]
    seq_boundaries = changes.agg(F.percentile_approx("seq", quantiles)).first()[0] or []
    # The boundaries are approximate, so the final batch publishes all remaining changes.
    for last_seq in seq_boundaries[:-1]:
        history.publish(changes.filter(F.col("seq") <= last_seq))
        changes = changes.filter(F.col("seq") > last_seq)
    history.publish(changes)
    return history.versions()


def predict_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored feed with each airport's current model and render prediction messages."""
    scored = _score_with_current_models(
        _read_flight_feed(spark, data_dir), _changes(spark, data_dir)
    )
    prediction_text = render(PREDICTION, flight_text=render(FLIGHT)).alias(
        "prediction_text"
    )
    return scored.select("seq", "airport", "probability", "predicted", prediction_text)


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    max_wait: timedelta | None = None,
) -> DataFrame:
    """Score each streamed flight with the changelog stream's model as of the message's arrival.

    Flights are buffered until the changelog catches up, for at most ``max_wait``, which defaults
    to ten seconds for a long-running job. A value of 0 disables waiting.
    """
    job = ChangelogScoring(spark, output, checkpoint, pace.max_wait(max_wait)).run(
        data_dir, pace
    )
    return job.predictions.read().selectExpr(
        "seq", "airport", "model_no AS model_seq", "probability", "predicted"
    )


def accuracy_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction accuracy per airport and model version."""
    versions = materialize(flights.with_versions(_changes(spark, data_dir)))
    scored = flights.score_point_in_time(
        _read_flight_feed(spark, data_dir), versions, "version"
    )
    return evaluation.accuracy(scored, ["airport", "version"])


def auc_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each airport's current model on historical flights.

    Margins are rounded to nine decimal places so that floating-point error does not break ties.
    """
    keyed_flights = _read_flight_history(spark, data_dir).withColumn(
        "airport", F.col("origin")
    )
    scored = _score_with_current_models(keyed_flights, _changes(spark, data_dir))
    return evaluation.exact_auc(scored, ["origin"], F.round("margin", 9))


def auc_by_key_approx(
    spark: SparkSession, data_dir: str, max_error: float = 0.01
) -> DataFrame:
    """Estimate the ROC AUC of each airport's served predictions using sketches."""
    scored = flights.score_point_in_time(
        _read_flight_feed(spark, data_dir), _changes(spark, data_dir)
    )
    return evaluation.approximate_auc(scored, ["airport"], F.col("margin"), max_error)
