"""Exact and approximate quartiles over each key's full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.functions.frame_kernels import QUARTILES
from eddyline.operators.running import key_total, with_running_aggregates, running_sum


def exact_quartiles(
    df: DataFrame, keys: Sequence[str], value_col: str, times: str | None = None
) -> DataFrame:
    """Compute ``n_valid``, ``q1`` and ``q3`` of each key's non-null values, at rank p * (n + 1).

    Spark's ``percentile`` would hold a key's full history in one task's memory. Instead, this
    counts each distinct value, derives its rank range from a running sum, and interpolates between
    the values at the target ranks. ``times`` optionally names a column of frequency weights.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).cast("double").alias("_value"))
        .agg(F.sum(times or F.lit(1)).alias("count"))
    )
    ranked_df = with_running_aggregates(
        counts_df,
        keys,
        ["_value"],
        _to=running_sum("count"),
        n_valid=key_total("count"),
    )

    def value_at_rank(rank: str) -> str:
        return f"min(if(_to >= least({rank}, n_valid), _value, NULL))"

    quartiles = []
    for name, p in QUARTILES.items():
        rank = f"least(greatest({p}D * (n_valid + 1), 1), n_valid)"
        lower = value_at_rank(f"floor({rank})")
        upper = value_at_rank(f"floor({rank}) + 1")
        quartile_sql = f"{lower} + ({rank} - floor({rank})) * ({upper} - {lower})"
        quartiles.append(F.expr(quartile_sql).alias(name))
    return ranked_df.groupBy(*keys, "n_valid").agg(*quartiles)


def approximate_quartiles(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_error: float
) -> DataFrame:
    """Estimate each key's quartiles with a mergeable sketch, in one pass and without sorting."""
    values = F.col(value_col).cast("double")
    quartiles = F.percentile_approx(
        values, list(QUARTILES.values()), int(2 / rank_error)
    )
    return (
        df.filter(values.isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_valid"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("q3"),
        )
    )
