"""Binary classification metrics for predictions of a 0/1 ``label``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddyline.operators.running import with_running_aggregates, running_sum
from eddyline.session import materialize


def accuracy(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_scored``, ``n_correct`` and ``accuracy`` per key."""
    n_correct = F.count_if(F.expr("(predicted = 'on-time') = (label = 1)"))
    return scored.groupBy(*keys).agg(
        F.count("*").alias("n_scored"),
        n_correct.alias("n_correct"),
        (n_correct / F.count("*")).alias("accuracy"),
    )


def _label_counts() -> list[Column]:
    return [
        F.sum("label").alias("n_on_time"),
        F.sum(1 - F.col("label")).alias("n_late"),
    ]


def _mann_whitney_auc() -> Column:
    """Compute the Mann-Whitney AUC from label counts per distinct score. Ties count as 0.5."""
    u_statistic = F.expr("sum(n_on_time * (_late_so_far - n_late / 2))")
    return F.try_divide(
        u_statistic, F.expr("double(sum(n_on_time)) * sum(n_late)")
    ).alias("auc")


def exact_auc(scored: DataFrame, keys: Sequence[str], score: Column) -> DataFrame:
    """Compute the area under the ROC curve per key. The AUC is null unless both labels occur.

    Pairs are counted without materializing them, using a running total of late flights by score.
    """
    counts_by_score = materialize(
        scored.groupBy(*keys, score.alias("_score")).agg(*_label_counts())
    )
    ranked = with_running_aggregates(
        counts_by_score, keys, ["_score"], _late_so_far=running_sum("n_late")
    )
    return ranked.groupBy(*keys).agg(
        F.sum("n_on_time").alias("n_on_time"),
        F.sum("n_late").alias("n_late"),
        _mann_whitney_auc(),
    )


def approximate_auc(
    scored: DataFrame, keys: Sequence[str], score: Column, max_error: float
) -> DataFrame:
    """Estimate the AUC per key to within ``max_error``, in one pass that shuffles only sketches.

    Each label's scores are summarized by m evenly spaced quantiles, each with a rank error of at
    most 1/(2m). The resulting CDF is within 1/m of the true CDF everywhere, regardless of the
    score distribution or ties, so the AUC error is at most 2/m.
    """
    num_quantiles = int(4 / max_error)
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )
    summaries = scored.groupBy(*keys, "label").agg(
        F.count("*").alias("_n"),
        F.percentile_approx(score, probabilities, 2 * num_quantiles).alias("_scores"),
    )
    counts_by_score = (
        summaries.withColumn("_score", F.explode("_scores"))
        .repartition(*keys)
        .groupBy(*keys, "_score")
        .agg(
            *_label_counts(),
            F.expr("max(label * _n)").alias("_all_on_time"),
            F.expr("max((1 - label) * _n)").alias("_all_late"),
        )
    )
    score_window = Window.partitionBy(*keys).orderBy("_score")
    return (
        counts_by_score.withColumn("_late_so_far", F.sum("n_late").over(score_window))
        .groupBy(*keys)
        .agg(
            F.max("_all_on_time").alias("n_on_time"),
            F.max("_all_late").alias("n_late"),
            _mann_whitney_auc(),
        )
    )
