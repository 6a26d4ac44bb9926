"""Lifetime transfer totals per account pair, across all cities."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddyline.functions.times import shift
from eddyline.operators.running import (
    latest,
    previous_non_null,
    with_running_aggregates,
    running_sum,
)
from eddyline.session import materialize

PAIR_KEYS = ["source", "target"]


def drop_self_transfers(transfers_df: DataFrame) -> DataFrame:
    """Keep only transfers between two different accounts."""
    return transfers_df.filter("source != target")


def running_totals(transfers_df: DataFrame) -> DataFrame:
    """Add ``total``, the cumulative amount per directed pair, including the current transfer."""
    return with_running_aggregates(
        transfers_df, PAIR_KEYS, ["seq"], total=running_sum("amount")
    )


def threshold_crossings(
    transfers_df: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Return the first crossing and the alert count per threshold and pair.

    Every transfer whose running total exceeds the threshold counts as an alert.
    """
    threshold = F.explode(F.lit(sorted(set(thresholds))).cast("array<bigint>"))
    return (
        running_totals(transfers_df)
        .withColumn("threshold", threshold)
        .withColumn("alert_seq", F.expr("if(total > threshold, seq, NULL)"))
        .groupBy("threshold", *PAIR_KEYS)
        .agg(
            F.min("alert_seq").alias("crossing_seq"),
            F.min_by("ts", "alert_seq").alias("crossing_ts"),
            F.min_by("total", "alert_seq").alias("crossing_total"),
            F.count("alert_seq").alias("n_alerts"),
            F.sum("amount").alias("final_total"),
        )
        .filter("n_alerts > 0")
    )


def session_running_totals(
    transfers_df: DataFrame, session_gap: timedelta
) -> DataFrame:
    """Add ``run_start_seq`` and a ``total`` that resets once a pair is idle for ``session_gap``.

    An input row that already has a ``run_start_seq`` represents an earlier session that is still
    open. Its amount is that session's total so far.
    """
    order_by = ["ts", "seq"]
    cumulative_df = with_running_aggregates(
        transfers_df,
        PAIR_KEYS,
        order_by,
        _sum=running_sum("amount"),
        _before=previous_non_null("ts"),
    )
    is_session_start = F.col("_before").isNull() | (
        F.col("ts") >= shift("_before", session_gap)
    )
    prior_start_cols = (
        ["run_start_seq"] if "run_start_seq" in transfers_df.columns else []
    )
    session_start = F.struct(
        F.coalesce(*prior_start_cols, "seq").alias("seq"),
        F.expr("_sum - amount").alias("base"),
    )
    sessions_df = with_running_aggregates(
        materialize(cumulative_df),
        PAIR_KEYS,
        order_by,
        _run=latest(F.when(is_session_start, session_start)),
    )
    return sessions_df.withColumns(
        {"run_start_seq": F.col("_run.seq"), "total": F.expr("_sum - _run.base")}
    ).drop("_sum", "_before", "_run")
