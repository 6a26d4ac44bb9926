"""Initial training of the on-time models on historical data, and retraining from the feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddyline.operators import flights, sampling
from eddyline.operators.batching import MIN_FLIGHTS, with_run_number
from eddyline.operators.evaluation import exact_auc
from eddyline.operators.logistic import (
    FULL_TRAINING,
    SHORT_TRAINING,
    TrainingConfig,
    fit_by_key,
    fit_small_groups,
)
from eddyline.operators.pooled_model import (
    fit_pooled,
    prepare_pooled_examples,
    score_pooled,
)
from eddyline.operators.sampling import SAMPLE_SIZE
from eddyline.session import materialize, resolve_output_folder
from eddyline.sinks.models import ModelTable, PooledModelFolder
from eddyline.sinks.tables import store
from eddyline.sinks.topics import MODELS, Topics
from eddyline.sources.decode import (
    accepted,
    decode_flights,
    read_accepted,
    read_decoded,
    rejected,
)
from eddyline.sources.feeds import read_feed
from eddyline.streaming.flights import (
    ChangelogScoring,
    ModelTrainer,
    OnlinePredictions,
    decode_trained_models,
)
from eddyline.streaming.job import AVAILABLE_NOW, TriggerConfig, run_jobs


def _open_model_table(
    spark: SparkSession, path: str | None, output: str | None = None
) -> ModelTable:
    return ModelTable(spark, path or f"{resolve_output_folder(spark, output)}/models")


def bootstrap_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_table: str | None = None,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
    training: TrainingConfig = SHORT_TRAINING,
) -> DataFrame:
    """Train, evaluate and publish an initial model per hub from a sample of its history.

    Trains on 20% of the sample and computes ROC AUC on the remaining 80%.
    """
    output = resolve_output_folder(spark, output)
    decoded = read_decoded(spark, data_dir, "flight_lines")
    candidates_and_rejects = flights.select_hub_candidates_and_rejects(
        decoded, [sampling.lot("line", seed), "line"], size
    )
    store(rejected(candidates_and_rejects), f"{output}/quarantine")
    sample = sampling.sample_distinct(
        accepted(candidates_and_rejects), ["origin"], "line", size, seed
    ).select(
        "line",
        F.col("draw_no").alias("seq"),
        F.count("*").over(Window.partitionBy("origin")).alias("n_sample"),
    )
    examples = flights.with_features(decode_flights(sample))
    examples = materialize(
        examples.select("origin", "n_sample", "seq", "label", "features")
    )
    is_train = sampling.split_name("seq", "n_sample") == "train"

    models = fit_by_key(examples.filter(is_train), ["origin"], training)
    airport_models = models.withColumnRenamed("origin", "airport")
    _open_model_table(spark, model_table, output).publish_next(airport_models)
    test_predictions = flights.score(examples.filter(~is_train).join(models, "origin"))
    metrics = exact_auc(test_predictions, ["origin", "n_sample"], F.col("margin"))
    return models.join(metrics, "origin").selectExpr(
        "origin",
        "n_sample",
        "n_train",
        "n_on_time + n_late AS n_test",
        "weights",
        "auc",
    )


def train_logistic_by_key(
    spark: SparkSession,
    data_dir: str,
    model_table: str | None = None,
    training: TrainingConfig = FULL_TRAINING,
) -> DataFrame:
    """Train each hub's model to convergence on its full history, and publish it."""
    hub_flights = flights.filter_hub_departures(
        read_accepted(spark, data_dir, "flight_lines")
    )
    models = fit_by_key(flights.with_features(hub_flights), ["origin"], training)
    _open_model_table(spark, model_table).publish_next(
        models.withColumnRenamed("origin", "airport")
    )
    return models


def retrain_by_key(
    spark: SparkSession,
    data_dir: str,
    model_table: str | None = None,
    run_size: int = MIN_FLIGHTS,
    training: TrainingConfig = SHORT_TRAINING,
) -> DataFrame:
    """Replay the stored feed, training a new model for every ``run_size`` flights per airport."""
    airport_flights = read_accepted(spark, data_dir, "flight_messages").filter(
        "airport IS NOT NULL"
    )
    examples = flights.with_features(airport_flights).select(
        "seq", "airport", "label", "features"
    )
    batches = with_run_number(examples, run_size, "version")
    fitted = fit_small_groups(batches, ["airport", "version"], training)
    models = materialize(fitted.filter(F.col("n_train") == run_size))
    _open_model_table(spark, model_table).publish_versions(models)
    return models.select(
        "airport",
        "version",
        "first_seq",
        "last_seq",
        "n_on_time",
        "weights",
        "train_accuracy",
    )


def train_pooled_model(
    spark: SparkSession, data_dir: str, output: str | None = None, penalty: float = 0.02
) -> DataFrame:
    """Train one model on all hubs' earliest flights, save it, and score the held-out flights."""
    hub_flights = flights.filter_hub_departures(
        read_accepted(spark, data_dir, "flight_lines")
    )
    examples = materialize(
        sampling.train_test_split_per_key(
            prepare_pooled_examples(hub_flights), ["origin"], ["seq"]
        )
    )
    train, test = (
        examples.filter(F.col("split_name") == name) for name in ("train", "test")
    )
    model = None if train.isEmpty() else fit_pooled(train, penalty)
    if model is not None:
        PooledModelFolder(
            spark, f"{resolve_output_folder(spark, output)}/pooled_model"
        ).save(model)
    return score_pooled(test, model).select(
        "seq", "origin", "label", "probability", "predicted"
    )


def online_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    model_table: str | None = None,
    training: TrainingConfig = SHORT_TRAINING,
) -> DataFrame:
    """Score streamed flights with each airport's latest model while retraining on the same stream.

    The changelog's current models are loaded as version 0. Every ten seconds, each airport with at
    least 100 new flights gets a new model version trained on only those flights.
    """
    job = OnlinePredictions(spark, output, checkpoint, model_table, training)
    job.load_models(read_feed(spark, data_dir, "model_changes"))
    return job.run(data_dir, pace).predictions.read()


def train_to_topic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    training: TrainingConfig = SHORT_TRAINING,
) -> DataFrame:
    """Train on the flights of the topic ``ml-data-input``, and publish to the model topic.

    The flights in ``data_dir`` stand for that topic. Every ten seconds, an airport with at least
    100 new flights gets a fresh model from exactly those. The result lists the published models.
    """
    trainer = ModelTrainer(spark, output, checkpoint, training).run(data_dir, pace)
    return decode_trained_models(trainer.topics.read())


def score_from_topic(
    spark: SparkSession,
    data_dir: str,
    trainer_output: str,
    output: str | None = None,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    max_wait: timedelta | None = None,
) -> DataFrame:
    """Score the flights of the topic ``raw-airline-data`` with whichever model was published last.

    The flights in ``data_dir`` stand for that topic. The model topic is read from its start and
    then followed: the messages in ``trainer_output``, and the folder's changelog for outside
    trainers. A flight waits until both have caught up with it, or at most for ``max_wait``, which
    is ten seconds by default if the job keeps running.
    """
    scorer = ChangelogScoring(
        spark, output, checkpoint, pace.max_wait(max_wait), with_trainer=True
    )
    model_stream = Topics(spark, trainer_output).subscribe(MODELS)
    return scorer.run_on(
        [*scorer.open_feeds(data_dir, pace), model_stream], pace
    ).predictions.read()


def separate_trainer_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    max_wait: timedelta | None = None,
) -> DataFrame:
    """Run ``train_to_topic`` and ``score_from_topic`` on one feed, linked by the model topic."""
    output = resolve_output_folder(spark, output)
    max_wait = pace.max_wait(max_wait)
    trainer = ModelTrainer(spark, f"{output}/trainer")
    scorer = ChangelogScoring(
        spark, f"{output}/scorer", None, max_wait, with_trainer=True
    )
    run_jobs(
        pace,
        (trainer, trainer.open_feeds(data_dir, pace)),
        (
            scorer,
            [*scorer.open_feeds(data_dir, pace), trainer.topics.subscribe(MODELS)],
        ),
    )
    return scorer.predictions.read()
