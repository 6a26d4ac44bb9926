"""An on-time model pooled across all airports, built with MLlib so other jobs can load it."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.operators.flights import (
    CATEGORICAL_FEATURES,
    on_time_label,
    predicted_class,
)

NUM_HASH_FEATURES = 2**12

# Clip to these bounds: values beyond them add no signal, and one outlier would distort scaling.
FEATURE_BOUNDS = {"dep_delay": (-60, 60), "taxi_out": (0, 120), "distance": (0, 10_000)}


def prepare_pooled_examples(flights_df: DataFrame) -> DataFrame:
    """Select each flight's categorical features, clipped numeric features and ``label``."""
    clipped_features = (
        F.expr(f"least(greatest(coalesce({name}, 0D), {low}), {high}) AS {name}")
        for name, (low, high) in FEATURE_BOUNDS.items()
    )
    return flights_df.select(
        "seq",
        *CATEGORICAL_FEATURES.values(),
        *clipped_features,
        on_time_label().alias("label"),
    )


def fit_pooled(
    examples_df: DataFrame, penalty: float, max_iterations: int = 30
) -> PipelineModel:
    """Fit an L1-regularised logistic regression on hashed categorical and numeric features."""
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES.values(), *FEATURE_BOUNDS],
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    classifier = LogisticRegression(
        regParam=penalty,
        elasticNetParam=1.0,
        maxIter=max_iterations,
        tol=1e-4,
        family="binomial",
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return Pipeline(stages=[hasher, classifier]).fit(
        examples_df.withMetadata("label", label_metadata)
    )


def score_pooled(examples_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``probability`` and ``predicted``. The probability is 0.5 if ``model`` is None."""
    if model is None:
        scored_df = examples_df.withColumn("probability", F.lit(0.5))
    else:
        scored_df = model.transform(examples_df)
        scored_df = scored_df.withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return scored_df.withColumn(
        "predicted", predicted_class(F.col("probability") > 0.5)
    )
