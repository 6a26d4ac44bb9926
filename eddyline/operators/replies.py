"""Classify search index replies and resolve the outcome of each indexing request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.operators.running import (
    with_running_aggregates,
    running_count,
    running_min,
)
from eddyline.sinks.servers import MALFORMED_DOCUMENT, MAX_RETRIES, QUEUE_FULL


def reply_action() -> Column:
    """Classify a reply as ``delivered``, ``retry``, ``drop`` or ``fail`` from its ``causes``."""
    return (
        F.when(F.zeroifnull(F.array_size("causes")) == 0, "delivered")
        .when(F.array_contains("causes", QUEUE_FULL), "retry")
        .when(F.array_contains("causes", MALFORMED_DOCUMENT), "drop")
        .otherwise("fail")
    )


def deduplicate_replies(log_df: DataFrame) -> DataFrame:
    """Deduplicate the reply log, which has at-least-once delivery, and add ``action``."""
    replies_df = log_df.select("seq", "request_id", "arrived_at", "causes").distinct()
    return replies_df.withColumn("action", reply_action())


def with_attempt_number(replies_df: DataFrame) -> DataFrame:
    """Add ``attempt_no``, numbering each request's replies from 1."""
    return with_running_aggregates(
        replies_df, ["request_id"], ["seq"], attempt_no=running_count()
    )


def resolve_request_outcomes(
    replies_df: DataFrame, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Return one outcome per request: its first non-retry action, or ``pending`` if it has none."""
    first_terminal_seq = running_min(F.expr("if(action != 'retry', seq, NULL)"))
    n_retries = F.count_if(F.col("action") == "retry")
    return (
        with_running_aggregates(
            replies_df, ["request_id"], ["seq"], settled_by=first_terminal_seq
        )
        .filter("settled_by IS NULL OR settled_by = seq")
        .groupBy("request_id")
        .agg(
            F.coalesce(F.min_by("action", "settled_by"), F.lit("pending")).alias(
                "outcome"
            ),
            n_retries.alias("n_retries"),
            (n_retries > max_retries).alias("backoff_exhausted"),
            F.min_by("arrived_at", "settled_by").alias("settled_at"),
        )
    )
