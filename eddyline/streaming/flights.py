"""Streaming flight scoring, with model retraining from the same stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.functions.render import FLIGHT, PREDICTION, render
from eddyline.functions.times import time_literal
from eddyline.operators.batching import MIN_FLIGHTS, TICK, plan_batches, with_tick
from eddyline.operators.dedup import keep_last
from eddyline.operators.flights import (
    current_models,
    has_valid_weights,
    predicted_class,
    score,
    with_features,
)
from eddyline.operators.joins import lookup_join
from eddyline.operators.logistic import SHORT_TRAINING, TrainingConfig, fit_by_key
from eddyline.session import cached, materialize
from eddyline.sinks.fan_out import run_parallel_writes
from eddyline.sinks.models import ModelTable
from eddyline.sinks.topics import MODELS, PREDICTIONS, Topics, to_messages
from eddyline.sources.decode import reject_where, decode_flights
from eddyline.streaming.job import BY_ARRIVAL, StreamJob, select_with_quarantine_columns
from eddyline.streaming.state import ChangelogJoiner, EventTimeClock, open_counter_table

FEED = "flight_messages"
MODEL_FEED = "model_changes"
MODEL_KEY = ["airport", "version"]
MODEL_SCHEMA = "airport string, version bigint, weights array<double>"
TRAINED_MODEL_SCHEMA = "version bigint, published_us bigint, weights array<double>"


def _decode_flight_stream(stream: DataFrame, *columns: str) -> DataFrame:
    """Decode flights, rejecting those with no message key to route them to a model or buffer."""
    decoded = reject_where(decode_flights(stream), F.isnull("airport"), "no_airport")
    flights = with_features(decoded).withColumn("flight_text", render(FLIGHT))
    return select_with_quarantine_columns(
        flights, FEED, "airport", "arrived_at", *columns
    )


def _to_prediction_messages(predictions: DataFrame) -> DataFrame:
    return to_messages(predictions, PREDICTIONS, F.col("airport"), render(PREDICTION))


class FlightBuffers:
    """Buffers flights per airport until they are flushed as a training batch."""

    def __init__(self, job: StreamJob, columns: str, min_flights: int, tick: timedelta):
        self._min_flights, self._tick = min_flights, tick
        self._clock = EventTimeClock(job, "arrived_at")
        self._handed_on = open_counter_table(job.state, "n_batches", "airport")
        self.waiting = job.state(
            "waiting", f"seq bigint, airport string, tick_ts timestamp, {columns}"
        )

    def assign(
        self, batch: DataFrame, batch_id: int, after: DataFrame | None = None
    ) -> DataFrame:
        """Return the new and buffered flights, each assigned a training ``batch_no``.

        ``handed_at`` is the tick at which that batch is flushed, or null while it is buffered. If
        an airport has a ``version`` in ``after``, its batch numbers start at ``version + 1``.
        """
        _, now = self._clock.advance(batch_id)
        flights = with_tick(batch, self._tick).unionByName(
            self.waiting.read(before=batch_id), allowMissingColumns=True
        )
        previous_counts = self._handed_on.read(before=batch_id)
        if after is not None:
            previous_counts = self._handed_on.combine(
                previous_counts.union(after.select(*MODEL_KEY))
            )
        flush_ts = F.when(
            F.col("fills") & (F.col("tick_ts") <= time_literal(now)), F.col("tick_ts")
        )
        plan = (
            plan_batches(flights, self._min_flights)
            .withColumn(
                "handed_at",
                F.max(flush_ts).over(Window.partitionBy("airport", "batch_no")),
            )
            .join(previous_counts, "airport", "left")
            .withColumn("batch_no", F.col("batch_no") + F.zeroifnull("n_batches"))
            .drop("fills", "n_batches")
        )
        assigned = lookup_join(flights, plan, ["airport", "tick_ts"])
        self.waiting.replace(assigned.filter("handed_at IS NULL"), batch_id)
        flushed_batches = (
            assigned.filter("handed_at IS NOT NULL")
            .select("airport", "batch_no")
            .distinct()
        )
        self._handed_on.merge(
            flushed_batches.selectExpr("airport", "1L AS n_batches"), batch_id
        )
        return assigned


class TrainingBatches(StreamJob):
    """Writes each airport's flights in training batches of at least ``min_flights`` rows."""

    feeds = (FEED,)
    orders = BY_ARRIVAL
    holds_rows_back = True

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        checkpoint: str | None,
        min_flights: int,
        tick: timedelta,
    ):
        super().__init__(spark, output, checkpoint)
        self.flights = self.table(
            "batches",
            "airport string, batch_no bigint, handed_at timestamp, seq bigint, line string",
        )
        self.buffers = FlightBuffers(self, "line string", min_flights, tick)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _decode_flight_stream(stream, "line")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        assigned = self.buffers.assign(batch, batch_id)
        self.flights.append(assigned.filter("handed_at IS NOT NULL"), batch_id)


class OnlinePredictions(StreamJob):
    """Scores each flight with its airport's latest model and trains a new one per full buffer.

    A flight in an airport's k-th buffer arrived while version k - 1 was the latest, and versions
    are independent. A micro-batch can therefore train all its versions at once and then score all
    its flights at once, however many ticks it spans. It needs only each airport's latest prior
    model, which is stored as state, so its cost does not grow with the model table.
    """

    feeds = (FEED,)
    orders = BY_ARRIVAL
    holds_rows_back = True
    shared_tables = ("models",)

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        model_table: str | None = None,
        training_config: TrainingConfig = SHORT_TRAINING,
        min_flights: int = MIN_FLIGHTS,
        tick: timedelta = TICK,
    ):
        super().__init__(spark, output, checkpoint)
        self.training = training_config
        self.models = ModelTable(spark, model_table or f"{self.output}/models")
        self.predictions = self.table(
            "predictions",
            "seq bigint, airport string, version bigint, label int, probability double, "
            "predicted string",
        )
        self.topics = Topics(spark, self.output)
        self.buffers = FlightBuffers(
            self, "label int, features array<double>", min_flights, tick
        )
        self._initial, self._newest = self.state("initial", MODEL_SCHEMA), self.state(
            "newest", MODEL_SCHEMA
        )
        self._numbers_are_free = False

    def load_models(self, changes: DataFrame) -> None:
        """Load a changelog's valid current models as version 0, before the first run only.

        Airports that already have later versions in the model table resume from their latest.
        """
        if self.is_first_run:
            trained_airports = (
                self.models.read().filter("version > 0").select("airport").distinct()
            )
            valid_models = current_models(changes).filter(has_valid_weights())
            seed_models = valid_models.join(trained_airports, "airport", "left_anti")
            self.models.publish_versions(
                seed_models.selectExpr("*", "0L AS version", "NULL AS n_train")
            )
            self._initial.replace(self.models.newest())
            self._numbers_are_free = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _decode_flight_stream(stream, "label", "features", "flight_text")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        initial_models = self._initial.read()
        previous_models = (
            self._newest.read(batch_id)
            if self._newest.live_commits(batch_id)
            else initial_models
        )
        assigned = self.buffers.assign(batch, batch_id, after=initial_models)
        training_data = assigned.filter("handed_at IS NOT NULL").withColumnRenamed(
            "batch_no", "version"
        )
        trained_models = fit_by_key(training_data, MODEL_KEY, self.training)
        models = previous_models.union(trained_models.select(*previous_models.columns))

        new_flights = assigned.filter(F.col("feed") == FEED).withColumn(
            "version", F.col("batch_no") - 1
        )
        scored = score(lookup_join(new_flights, models, MODEL_KEY)).withColumn(
            "predicted", predicted_class(F.col("probability") > 0.5)
        )
        model_json = F.to_json(F.struct("version", "weights"))
        model_messages = to_messages(
            trained_models, MODELS, F.col("airport"), model_json
        )
        with cached(
            scored.select(*self.predictions.schema.names, "flight_text")
        ) as scored:
            messages = _to_prediction_messages(scored).union(model_messages)
            run_parallel_writes(
                self.spark,
                lambda: self._publish(trained_models, previous_models),
                lambda: self._newest.replace(
                    keep_last(models, ["airport"], ["version"]), batch_id
                ),
                lambda: self.predictions.append(scored, batch_id),
                lambda: self.topics.append(messages, batch_id),
            )

    def _publish(self, trained_models: DataFrame, previous_models: DataFrame) -> None:
        """Write new model versions to the model table.

        After a restart, the table may already hold later versions from this batch or another job.
        """
        if not self._numbers_are_free:
            newer_models = self.models.newest().join(
                previous_models, MODEL_KEY, "left_anti"
            )
            self._numbers_are_free = newer_models.isEmpty()
        if self._numbers_are_free:
            self.models.append_versions(trained_models)
        else:
            self.models.publish_versions(trained_models)


class ModelTrainer(StreamJob):
    """Trains a model per full buffer and publishes it to the model topic with the flush time."""

    feeds = (FEED,)
    orders = BY_ARRIVAL
    holds_rows_back = True

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        checkpoint: str | None = None,
        training_config: TrainingConfig = SHORT_TRAINING,
    ):
        super().__init__(spark, output, checkpoint)
        self.training = training_config
        self.topics = Topics(spark, self.output)
        self.buffers = FlightBuffers(
            self, "label int, features array<double>", MIN_FLIGHTS, TICK
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _decode_flight_stream(stream, "label", "features")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        training_data = self.buffers.assign(batch, batch_id).filter(
            "handed_at IS NOT NULL"
        )
        metadata = {
            "version": F.col("batch_no"),
            "published_us": F.unix_micros("handed_at"),
        }
        trained_models = fit_by_key(
            training_data.withColumns(metadata), ["airport", *metadata], self.training
        )
        model_json = F.to_json(F.struct(*metadata, "weights"))
        self.topics.append(
            to_messages(trained_models, MODELS, F.col("airport"), model_json), batch_id
        )


def decode_trained_models(messages: DataFrame) -> DataFrame:
    """Decode :class:`ModelTrainer` messages, using the publish time as ``arrived_at``."""
    models = messages.select(
        "key", F.from_json("value", TRAINED_MODEL_SCHEMA).alias("model")
    )
    published_at = "timestamp_micros(model.published_us) AS arrived_at"
    return models.selectExpr(
        "key AS airport", "model.version", published_at, "model.weights"
    )


class ChangelogScoring(StreamJob):
    """Scores each flight with the model that was current as of its arrival time.

    Models come from the external trainers' changelog and, if ``with_trainer`` is set, from a third
    stream of :class:`ModelTrainer` messages. The changelog takes precedence on timestamp ties.
    """

    feeds = (FEED, MODEL_FEED)
    orders = BY_ARRIVAL
    holds_rows_back = True

    def __init__(
        self,
        spark: SparkSession,
        output: str | None,
        checkpoint: str | None,
        max_wait: timedelta | None,
        with_trainer: bool = False,
    ):
        super().__init__(spark, output, checkpoint)
        model_schema = "model_source string, model_no bigint, weights array<double>"
        self.predictions = self.table(
            "predictions",
            f"seq bigint, airport string, {model_schema}, label int, probability double, predicted string",
        )
        self.topics = Topics(spark, self.output)
        self._sources = (MODEL_FEED, MODELS) if with_trainer else (MODEL_FEED,)
        flight_schema = "label int, features array<double>, flight_text string"
        self._models = ChangelogJoiner(
            self,
            (FEED, *self._sources),
            "airport",
            flight_schema,
            model_schema,
            max_wait,
        )

    def prepare(
        self,
        flights: DataFrame,
        changes: DataFrame,
        trainer_messages: DataFrame | None = None,
    ) -> DataFrame:
        models = changes.selectExpr(
            "*",
            f"'{MODEL_FEED}' AS feed",
            "'outside' AS model_source",
            "seq AS model_no",
        )
        if trainer_messages is not None:
            trained_models = decode_trained_models(trainer_messages).withColumnRenamed(
                "version", "model_no"
            )
            low_priority_seq = f"{-(2**63)}L + model_no AS seq"
            models = models.unionByName(
                trained_models.selectExpr(
                    "*",
                    f"'{MODELS}' AS feed",
                    "'trainer' AS model_source",
                    low_priority_seq,
                )
            )
        return _decode_flight_stream(
            flights, "label", "features", "flight_text"
        ).unionByName(models.filter("airport IS NOT NULL"), allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        flights, *changes = (
            batch.filter(F.col("feed") == feed) for feed in (FEED, *self._sources)
        )
        scored = materialize(
            score(self._models.join(flights, changes, batch_id)).drop("features")
        )
        run_parallel_writes(
            self.spark,
            lambda: self.predictions.append(scored, batch_id),
            lambda: self.topics.append(_to_prediction_messages(scored), batch_id),
        )


class CurrentModels(StreamJob):
    """Maintains a table of each airport's current model. Every batch commits a full snapshot."""

    feeds = (MODEL_FEED,)

    def __init__(self, spark: SparkSession, output: str | None, checkpoint: str | None):
        super().__init__(spark, output, checkpoint)
        self.models = self.table(
            "current_models", "airport string, seq bigint, weights array<double>"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.models.schema.names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = self.models.read(before=batch_id).union(batch)
        self.models.replace(current_models(changes), batch_id)
