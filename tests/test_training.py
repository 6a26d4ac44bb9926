"""Test sampling and training against independent NumPy calculations and held-out accuracy."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from eddyline.operators.logistic import FULL_TRAINING, fit_by_key
from eddyline.operators.pooled_model import prepare_pooled_examples, score_pooled
from eddyline.operators.sampling import sample_distinct
from eddyline.plans import flights, flights_sql, training, training_sql
from eddyline.sinks.models import ModelTable, PooledModelFolder
from eddyline.sinks.topics import Topics
from eddyline.sources.decode import read_accepted
from eddyline.sources.feeds import read_feed
from eddyline.streaming.flights import OnlinePredictions
from eddyline.streaming.job import TriggerConfig
from tests.interruptions import add_feed_part, crashing_once, run_interrupted
from tests.support import assert_results_equal, collect_sorted_rows, sql


def frame(data_dir, query):
    return sql(data_dir, query).to_pandas()


def objective(examples, weights, penalty):
    margin = np.stack(examples.features) @ np.asarray(weights)
    loss = np.mean(np.logaddexp(0, margin) - examples.label.to_numpy() * margin)
    return loss + penalty * np.abs(weights).sum()


def compute_min_objective(examples, penalty):
    """Minimize the objective by bisection coordinate descent, independent of the tested solver."""
    features = np.stack(examples.features)
    labels = examples.label.to_numpy()
    weights = np.zeros(features.shape[1])
    for j in list(range(len(weights))) * 60:
        offset = features @ weights - features[:, j] * weights[j]
        low, high = -50.0, 50.0
        for _ in range(45):
            weights[j] = (low + high) / 2
            residual = (
                1 + np.tanh((offset + features[:, j] * weights[j]) / 2)
            ) / 2 - labels
            increasing = (
                residual @ features[:, j] / len(labels) + penalty * np.sign(weights[j])
                > 0
            )
            low, high = (low, weights[j]) if increasing else (weights[j], high)
    return objective(examples, weights, penalty)


def auc(labels, scores):
    pair_signs = np.sign(
        np.subtract.outer(
            np.asarray(scores[labels == 1]), np.asarray(scores[labels == 0])
        )
    )
    return (pair_signs.mean() + 1) / 2


def rule_accuracy(examples):
    return ((examples.dep_delay > 0) == (examples.label == 0)).mean()


def test_sample_is_independent_of_duplicates_row_order_and_partitioning(spark):
    lines = spark.range(6000).selectExpr(
        "'k' AS key", "string(if(id < 2000, id, 7)) AS line"
    )
    sample = collect_sorted_rows(
        sample_distinct(lines, ["key"], "line", 400, seed=0), "draw_no", "line"
    )
    same_seed_df = sample_distinct(
        lines.distinct().repartition(3), ["key"], "line", 400, seed=0
    )
    other_seed_df = sample_distinct(lines, ["key"], "line", 400, seed=1)
    assert [draw_no for draw_no, _ in sample] == list(range(1, 401))
    assert (
        collect_sorted_rows(same_seed_df, "draw_no", "line")
        == sample
        != collect_sorted_rows(other_seed_df, "draw_no", "line")
    )
    assert all(
        70 < n < 130 for n in Counter(int(line) // 500 for _, line in sample).values()
    )


def test_sample_per_key_returns_distinct_rows_from_each_hub(spark, data_dir):
    population = (
        frame(data_dir, flights_sql.HUB_EXAMPLES).groupby("origin").unquoted.agg(set)
    )
    samples = (
        flights.sample_per_key(spark, data_dir)
        .toPandas()
        .groupby("origin")
        .line.agg(list)
    )
    assert set(samples.index) == set(population.index)
    for origin, lines in samples.items():
        assert (
            len(set(lines) & population[origin])
            == len(lines)
            == min(500, len(population[origin]))
        )


@pytest.mark.parametrize("task_examples", [4096, 40])
def test_fit_converges_on_edge_case_groups(spark, task_examples):
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [np.ones(300), rng.normal(size=(300, 5)) * [1, 40, 0.01, 0, 5]]
    )
    noisy_labels = (features[:, 2] / 20 + rng.logistic(size=300) > 0).astype(int)
    outliers = features.copy()
    outliers[:3, 2] = [1e7, -1e5, 1e4]
    groups = {
        "noisy": (features, noisy_labels),
        "separable": (features, (features[:, 1] > 0).astype(int)),
        "one label": (features, np.ones(300, int)),
        "one example": (features[:1], noisy_labels[:1]),
        "equal columns": (features[:, [0, 0, 2, 2, 2, 1]], noisy_labels),
        "all zero": (features * 0, noisy_labels),
        "outliers": (outliers, noisy_labels),
        "absurd value": (
            np.vstack([features, [1, 0, 1e300, 0, 0, 0]]),
            [*noisy_labels, 1],
        ),
        "contrary outliers": (outliers, np.concatenate([[0, 1, 0], noisy_labels[3:]])),
        "huge with both labels": (
            np.vstack([features, [[1, 0, 1e12, 0, 0, 0]] * 3]),
            [*noisy_labels, 1, 0, 1],
        ),
        "huge and contrary": (
            np.vstack([features, [1, 0, 1e12, 0, 0, 0]]),
            [*noisy_labels, 0],
        ),
    }
    rows = [
        (key, seq, int(label), vector.tolist())
        for key, group in groups.items()
        for seq, (vector, label) in enumerate(zip(*group))
    ]
    examples = spark.createDataFrame(
        rows, "key string, seq int, label int, features array<double>"
    )
    config = replace(FULL_TRAINING, task_examples=task_examples)
    models = fit_by_key(examples, ["key"], config).toPandas().set_index("key")
    assert (
        fit_by_key(examples, ["key"], replace(config, max_passes=3))
        .toPandas()
        .passes.max()
        == 3
    )
    for key, group in examples.toPandas().groupby("key"):
        model = models.loc[key]
        assert model.n_train == len(group)
        assert 1 <= model.passes < FULL_TRAINING.max_passes
        assert model.objective == pytest.approx(objective(group, model.weights, 0.001))
        assert model.objective <= 1.01 * compute_min_objective(group, 0.001), key


def test_hub_models_reach_mllib_objective(spark, data_dir, tmp_path):
    distributed_config = replace(FULL_TRAINING, task_examples=400)
    examples = frame(data_dir, flights_sql.HUB_EXAMPLES)
    for _ in range(2):
        models = training.train_logistic_by_key(
            spark, data_dir, str(tmp_path), distributed_config
        ).toPandas()
    assert dict(zip(models.origin, models.n_train)) == Counter(examples.origin)
    assert (
        collect_sorted_rows(ModelTable(spark, str(tmp_path)).read(), "version")
        == [(1,)] * 15
    )

    largest_hub_df = flights.hashed_features(spark, data_dir).where("origin = 'ATL'")
    mllib = LogisticRegression(
        regParam=0.001, elasticNetParam=1, fitIntercept=False, standardization=False
    ).fit(largest_hub_df.withColumn("features", array_to_vector(F.col("features"))))
    baseline = objective(
        examples[examples.origin == "ATL"], mllib.coefficients.toArray(), 0.001
    )
    assert models.set_index("origin").objective["ATL"] <= 1.005 * baseline


def test_bootstrap_uses_disjoint_train_and_test_splits(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    examples = frame(data_dir, flights_sql.HUB_EXAMPLES)
    sample = flights.sample_per_key(spark, data_dir).toPandas().drop(columns="origin")
    sample = examples.drop_duplicates("unquoted").merge(
        sample, left_on="unquoted", right_on="line"
    )
    models = training.bootstrap_models(spark, data_dir, str(tmp_path)).toPandas()
    assert set(zip(models.n_sample, models.n_train, models.n_test)) == {(500, 100, 400)}
    for model in models.itertuples():
        test = sample[(sample.origin == model.origin) & (sample.draw_no > 100)]
        margins = np.stack(test.features) @ model.weights
        assert model.auc == pytest.approx(auc(test.label.to_numpy(), margins), abs=1e-3)
    train = sample[(sample.origin == models.origin[0]) & (sample.draw_no <= 100)]
    assert objective(train, models.weights[0], 0.01) <= 1.01 * compute_min_objective(
        train, 0.01
    )
    delay_aucs = [
        auc(hub.label, -hub.dep_delay.fillna(0))
        for _, hub in examples.groupby("origin")
    ]
    assert models.auc.mean() >= np.mean(delay_aucs) - 0.1


def test_bootstrap_publishes_only_changed_models(spark, odd_dir, tmp_path):
    for seed in (0, 0, 1):
        training.bootstrap_models(spark, odd_dir, model_table=str(tmp_path), seed=seed)
    versions = ModelTable(spark, str(tmp_path)).read().where("airport = 'ATL'")
    assert collect_sorted_rows(versions, "version") == [(1,), (2,)]


def test_retraining_fits_one_model_per_full_batch(
    spark, data_dir, tmp_path, as_if_large
):
    examples = frame(data_dir, flights_sql.FEED_EXAMPLES).sort_values("seq")
    examples["version"] = examples.groupby("airport").cumcount() // 100 + 1
    batches = {
        key: df
        for key, df in examples.groupby(["airport", "version"])
        if len(df) == 100
    }
    models = training.retrain_by_key(spark, data_dir, str(tmp_path)).toPandas()
    assert collect_sorted_rows(
        ModelTable(spark, str(tmp_path)).read(), "airport", "version"
    ) == sorted(batches)
    assert len(models) == len(batches)
    for model in models.itertuples():
        batch = batches[model.airport, model.version]
        is_correct = (np.stack(batch.features) @ model.weights > 0) == (
            batch.label == 1
        )
        assert (model.first_seq, model.last_seq) == (batch.seq.min(), batch.seq.max())
        assert (model.n_on_time, model.train_accuracy) == (
            batch.label.sum(),
            is_correct.mean(),
        )
    assert (
        models.train_accuracy.mean()
        >= np.mean([*map(rule_accuracy, batches.values())]) - 0.02
    )


def test_retraining_into_shared_table_stores_each_model_exactly_once(
    spark, odd_dir, tmp_path
):
    bootstrapped = training.bootstrap_models(spark, odd_dir, model_table=str(tmp_path))
    for _ in range(2):
        retrained = training.retrain_by_key(spark, odd_dir, str(tmp_path))
    stored = ModelTable(spark, str(tmp_path)).read()
    expected = collect_sorted_rows(
        bootstrapped, "origin", "weights"
    ) + collect_sorted_rows(retrained, "airport", "weights")
    assert collect_sorted_rows(stored, "airport", "weights") == sorted(expected)
    assert len(set(collect_sorted_rows(stored, "airport", "version"))) == len(expected)


def test_pooled_model_ranks_held_out_flights_and_can_be_loaded(
    spark, data_dir, tmp_path
):
    split = frame(data_dir, flights_sql.TRAIN_TEST_SPLIT).drop(columns="origin")
    test = (
        frame(data_dir, flights_sql.HUB_EXAMPLES)
        .merge(split)
        .query("split_name == 'test'")
    )
    result = training.train_pooled_model(spark, data_dir, str(tmp_path))
    scored = result.toPandas()
    assert sorted(zip(scored.seq, scored.label)) == sorted(zip(test.seq, test.label))
    delay_auc = auc(test.label, -test.dep_delay.fillna(0))
    assert auc(scored.label, scored.probability) >= delay_auc - 0.03

    model = PooledModelFolder(spark, str(tmp_path / "pooled_model")).load()
    rescored = score_pooled(
        prepare_pooled_examples(read_accepted(spark, data_dir, "flight_lines")), model
    )
    assert set(collect_sorted_rows(result, "seq", "probability")) < set(
        collect_sorted_rows(rescored.select("seq", "probability"))
    )


def expected_versions(data_dir):
    """Return each flight's model version: its airport's emitted batch count as of arrival."""
    return sql(
        data_dir,
        f"""
        SELECT f.seq, f.airport, coalesce(batch_no, 0) AS version, label
        FROM ({flights_sql.FEED_EXAMPLES}) f
        ASOF LEFT JOIN ({flights_sql.BUFFER_UNTIL_COUNT}) b
            ON f.airport = b.airport AND epoch_us(f.arrived_at) >= epoch_us(b.tick_ts)
        WHERE batch_no > 0
            OR f.airport IN (SELECT airport FROM ({flights_sql.LATEST_BY_KEY}) WHERE usable)""",
    )


def test_online_predictions_use_model_version_as_of_arrival(spark, data_dir, tmp_path):
    result = training.online_predictions(spark, data_dir, str(tmp_path))
    assert_results_equal(
        result.drop("probability", "predicted"), expected_versions(data_dir)
    )

    models = ModelTable(spark, str(tmp_path / "models")).read().toPandas()
    examples = frame(data_dir, flights_sql.FEED_EXAMPLES)
    scored = result.toPandas().merge(examples).merge(models)
    margins = (np.stack(scored.features) * np.stack(scored.weights)).sum(axis=1)
    assert scored.probability.to_numpy() == pytest.approx(
        (1 + np.tanh(margins / 2)) / 2
    )
    retrained = scored[scored.version > 0]
    accuracy = ((retrained.predicted == "on-time") == (retrained.label == 1)).mean()
    assert len(retrained) > 1000 and accuracy >= rule_accuracy(retrained) - 0.05

    batch = (
        frame(data_dir, flights_sql.BUFFER_UNTIL_COUNT).query("batch_no == 2").iloc[0]
    )
    train = examples[examples.seq.between(batch.first_seq, batch.last_seq)]
    train = train[train.airport == batch.airport]
    weights = models.set_index(["airport", "version"]).weights[batch.airport, 2]
    assert objective(train, weights, 0.01) <= 1.01 * compute_min_objective(train, 0.01)


def test_online_predictions_write_no_duplicates_after_restart(spark, odd_dir, tmp_path):
    with crashing_once():
        result = run_interrupted(spark, "online_predictions", tmp_path, "model_changes")
    assert_results_equal(
        result.drop("probability", "predicted"), expected_versions(odd_dir)
    )
    assert_results_equal(result, training.online_predictions(spark, odd_dir))

    batches = collect_sorted_rows(
        sql(odd_dir, flights_sql.BUFFER_UNTIL_COUNT), "airport", "batch_no", "n_flights"
    )
    trained = (
        ModelTable(spark, str(tmp_path / "output/models")).read().where("version > 0")
    )
    assert collect_sorted_rows(trained, "airport", "version", "n_train") == batches
    topic_counts = (
        Topics(spark, str(tmp_path / "output")).read().groupBy("topic").count()
    )
    assert collect_sorted_rows(topic_counts, "count") == [
        (len(batches),),
        (result.count(),),
    ]


def test_online_predictions_continue_from_bootstrapped_models(spark, odd_dir, tmp_path):
    training.bootstrap_models(spark, odd_dir, model_table=str(tmp_path))
    result = training.online_predictions(spark, odd_dir, model_table=str(tmp_path))
    n_batches = len(
        frame(odd_dir, flights_sql.BUFFER_UNTIL_COUNT).query("airport == 'ATL'")
    )
    versions = (
        ModelTable(spark, str(tmp_path)).read().where("airport = 'ATL' AND version > 0")
    )
    assert collect_sorted_rows(versions, "version") == [
        (n,) for n in range(1, n_batches + 2)
    ]
    assert collect_sorted_rows(result.where("airport = 'ATL'"), "version")[0] == (1,)


def test_online_prediction_batches_do_not_read_model_history(
    spark, tmp_path, monkeypatch
):
    for part in range(2):
        add_feed_part(tmp_path, part, "model_changes")
    job = OnlinePredictions(spark)
    job.load_models(read_feed(spark, str(tmp_path), "model_changes"))
    monkeypatch.setattr(ModelTable, "read_commits", None)
    assert job.run(
        str(tmp_path), TriggerConfig(files_per_batch=1, more_to_come=True)
    ).predictions.commits()


def test_separate_scorer_uses_latest_model_from_any_trainer(spark, data_dir, tmp_path):
    published = training.train_to_topic(spark, data_dir, str(tmp_path))
    result = training.score_from_topic(spark, data_dir, str(tmp_path))
    expected = sql(data_dir, training_sql.MODELS_AS_OF_ARRIVAL)
    assert_results_equal(result.select(*expected.column_names), expected)
    trainer_predictions = result.where("model_source = 'trainer'")
    used_models = {
        repr(row)
        for row in collect_sorted_rows(
            trainer_predictions, "airport", "model_no", "weights"
        )
    }
    assert (
        set()
        < used_models
        <= {
            repr(row)
            for row in collect_sorted_rows(published, "airport", "version", "weights")
        }
    )

    scored = trainer_predictions.toPandas().merge(
        frame(data_dir, flights_sql.FEED_EXAMPLES)
    )
    margins = (np.stack(scored.features) * np.stack(scored.weights)).sum(axis=1)
    assert scored.probability.to_numpy() == pytest.approx(
        (1 + np.tanh(margins / 2)) / 2
    )
    assert ((margins > 0) == (scored.label == 1)).mean() >= rule_accuracy(scored) - 0.05


def test_trainer_and_scorer_restarts_preserve_model_assignments(
    spark, odd_dir, tmp_path
):
    with crashing_once():
        result = run_interrupted(spark, "separate_trainer_scoring", tmp_path)
    expected = sql(odd_dir, training_sql.MODELS_AS_OF_ARRIVAL)
    assert_results_equal(result.select(*expected.column_names), expected)
