"""Per-key L1-regularised logistic regression on rows with ``label`` and ``features``."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations_with_replacement

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddyline.functions import newton
from eddyline.operators.flights import NUM_FEATURES, margin
from eddyline.operators.joins import lookup_join
from eddyline.operators.slices import deterministic_uniform
from eddyline.session import cached, materialize

# Pickle the solver by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(newton)

FIT_RESULT_SCHEMA = (
    "weights array<double>, objective double, passes int, train_accuracy double"
)
MODEL_COLUMNS = ["n_train", "weights", "objective", "passes"]


@dataclass(frozen=True)
class TrainingConfig:
    """Regularisation strength and stopping criteria.

    The objective is the mean log loss plus ``penalty`` times the L1 norm of the weights. Training
    stops after ``max_passes``, or once the objective is provably within ``tolerance`` of its
    minimum.

    Keys with at most ``task_examples`` examples are fitted in a single task. Larger keys run up to
    half of their passes on a random sample of that size, and the rest on all their examples.
    """

    penalty: float = 0.01
    max_passes: int = 20
    tolerance: float = 0.005
    task_examples: int = 4096


SHORT_TRAINING = TrainingConfig()
FULL_TRAINING = TrainingConfig(penalty=0.001, max_passes=200)


def fit_small_groups(
    examples_df: DataFrame,
    keys: Sequence[str],
    config: TrainingConfig,
    max_passes: Column | None = None,
) -> DataFrame:
    """Fit groups in parallel, each within a single task. The caller must bound the group size.

    Python workers receive one row per example. With one row per group, an Arrow batch would hold
    thousands of groups and worker memory would grow with the partition size.
    """
    groups_df = examples_df.groupBy(*keys).agg(
        F.count("*").alias("n_train"),
        F.sum("label").alias("n_on_time"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.sort_array(F.collect_list(F.struct("seq", "label", "features"))).alias(
            "examples"
        ),
        (F.lit(config.max_passes) if max_passes is None else max_passes).alias(
            "max_passes"
        ),
    )
    fit_fn = partial(
        newton.fit_groups, penalty=config.penalty, tolerance=config.tolerance
    )
    fields = (
        groups_df.drop("examples", "max_passes").schema.fields
        + StructType.fromDDL(FIT_RESULT_SCHEMA).fields
    )
    exploded_df = groups_df.select(
        "*", F.posexplode("examples").alias("place", "example")
    ).drop("examples")
    return exploded_df.mapInArrow(fit_fn, StructType(fields))


def _compute_moments(
    examples_df: DataFrame, keys: Sequence[str], n_features: int
) -> DataFrame:
    """Compute each key's mean loss, gradient and Hessian at its ``trial`` weights in one pass."""
    feature_pairs = combinations_with_replacement(range(n_features), 2)
    terms = [
        "greatest(-right_by, 0D) + log1p(tail)",
        *(f"residual * x{i}" for i in range(n_features)),
        *(f"curvature * x{i} * x{j}" for i, j in feature_pairs),
    ]
    clip_limit = f"{newton.LARGEST_SLOPE}D"
    margin_cutoff = f"{newton.SETTLED_MARGIN}D"
    return (
        examples_df.withColumn(
            "right_by", F.expr("2 * label - 1") * margin("trial", n_features)
        )
        .selectExpr(
            "*", f"if(right_by < {margin_cutoff}, exp(-abs(right_by)), 0D) AS tail"
        )
        .selectExpr(
            "*",
            "(1 - 2 * label) * if(right_by > 0, tail, 1D) / (1 + tail) AS residual",
            "tail / (1 + tail) / (1 + tail) AS curvature",
            *(
                f"greatest(least(features[{i}], {clip_limit}), -{clip_limit}) AS x{i}"
                for i in range(n_features)
            ),
        )
        .groupBy(*keys)
        .agg(
            F.expr(f"array({', '.join(f'sum({t}) / count(*)' for t in terms)})").alias(
                "moments"
            )
        )
    )


def _run_newton_passes(
    examples_df: DataFrame,
    models_df: DataFrame,
    keys: Sequence[str],
    config: TrainingConfig,
    n_features: int,
) -> list[DataFrame]:
    """Run full-batch Newton iterations until each model converges or reaches ``max_passes``."""
    step_fn = partial(
        newton.step_models, penalty=config.penalty, tolerance=config.tolerance
    )
    active_df = models_df.selectExpr(
        *keys,
        "n_train",
        "transform(weights, w -> 0D) AS weights",
        "double('inf') AS objective",
        "passes",
        "weights AS trial",
        "false AS done",
    )
    finished_dfs = []
    while not active_df.isEmpty():
        trial_df = lookup_join(examples_df, active_df.select(*keys, "trial"), keys)
        moments_df = active_df.join(
            _compute_moments(trial_df, keys, n_features), list(keys)
        )
        updated_df = moments_df.mapInArrow(step_fn, moments_df.schema.toNullable())
        updated_df = materialize(
            updated_df.drop("moments").withColumn("passes", F.col("passes") + 1)
        )
        is_finished = F.col("done") | (F.col("passes") >= config.max_passes)
        finished_dfs.append(updated_df.filter(is_finished))
        active_df = updated_df.filter(~is_finished)
    return finished_dfs


def fit_by_key(
    examples_df: DataFrame,
    keys: Sequence[str],
    config: TrainingConfig,
    n_features: int = NUM_FEATURES,
) -> DataFrame:
    """Fit one model per key and return ``n_train``, ``weights``, ``objective`` and ``passes``.

    Small groups are fitted in a single task. Large groups use distributed aggregation passes over
    all their examples, shuffling only partial sums. They are warm-started from a model fitted on a
    random sample, which saves about half of those passes. ``passes`` counts both phases.
    """
    with cached(examples_df.select(*keys, "seq", "label", "features")) as train_df:
        group_sizes_df = train_df.groupBy(*keys).agg(F.count("*").alias("_size"))
        sample_df = lookup_join(train_df, group_sizes_df, keys).filter(
            deterministic_uniform("seq") * F.col("_size") < config.task_examples
        )
        is_small = F.col("_size") <= config.task_examples
        max_passes = F.when(is_small, config.max_passes).otherwise(
            config.max_passes // 2
        )
        fitted_df = fit_small_groups(sample_df, [*keys, "_size"], config, max_passes)
        fitted_df = materialize(fitted_df.withColumn("n_train", F.col("_size")))
        model_dfs = [fitted_df.filter(is_small)]
        model_dfs += _run_newton_passes(
            train_df, fitted_df.filter(~is_small), keys, config, n_features
        )
    return reduce(
        DataFrame.union, (df.select(*keys, *MODEL_COLUMNS) for df in model_dfs)
    )
