"""Labeling, feature engineering and model scoring for flights."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyline.operators.dedup import keep_last
from eddyline.operators.joins import asof_join
from eddyline.operators.running import with_running_aggregates, running_count
from eddyline.operators.sampling import select_top_n_candidates
from eddyline.session import materialize

# Airports for which a model is trained on the flight history.
HUBS = tuple("SLC SEA EWR MCO BOS CLT LAS PHX SFO IAH LAX DEN DFW ORD ATL".split())

# The size and inputs of the hashed feature vector. Each categorical feature adds 1 at its hashed
# index, and each numeric feature adds its value.
NUM_FEATURES = 6
CATEGORICAL_FEATURES = {
    "day_of_week": "day_of_week_text",
    "carrier": "carrier",
    "origin": "origin",
    "dest": "dest",
}
NUMERIC_FEATURES = {
    "bias": "1D",
    "distance": "distance / 100000",
    "dep_delay": "coalesce(dep_delay, 0D)",
    "taxi_out": "coalesce(taxi_out, 0D)",
}
COMMON_CATEGORY_VALUES = {"day_of_week": range(1, 8), "origin": HUBS, "dest": HUBS}


def filter_hub_departures(flights: DataFrame, hubs: Sequence[str] = HUBS) -> DataFrame:
    """Return the flights that depart from a hub."""
    return flights.filter(F.col("origin").isin(*hubs))


def select_hub_candidates_and_rejects(
    decoded: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return a small superset of each hub's first ``n`` flights, plus all rejected lines.

    Both are materialized in one pass, so sampling and quarantining together read and decode the
    history only once. ``order_by`` may refer to ``seq`` and ``line``.
    """
    is_rejected = F.col("reject_reason").isNotNull()
    selected = decoded.filter(is_rejected | F.col("origin").isin(*HUBS)).select(
        "seq",
        "reject_reason",
        F.when(is_rejected, F.col("raw")).alias("raw"),
        *(F.when(~is_rejected, F.col(name)).alias(name) for name in ("origin", "line")),
        # Put each rejected line in its own group so that it always passes the top-N filter.
        F.when(is_rejected, F.col("seq")).alias("_own"),
    )
    return materialize(
        select_top_n_candidates(selected, ["origin", "_own"], order_by, max(n, 1)).drop(
            "_own"
        )
    )


def on_time_label() -> Column:
    """Return 1 if the flight arrived exactly on time and 0 if it was early or late."""
    return F.expr("int(arr_delay = 0)")


def _slot(token: str, width: int) -> int:
    return (
        int(hashlib.md5(token.encode(), usedforsecurity=False).hexdigest()[:8], 16)
        % width
    )


def _category_feature_index(name: str, width: int) -> Column:
    """Return a categorical feature's index. Common values are hashed up front, not per row."""
    column = CATEGORICAL_FEATURES[name]
    hash_sql = (
        f"int(bigint(conv(left(md5('{name}=' || {column}), 8), 16, 10)) % {width})"
    )
    common_values = COMMON_CATEGORY_VALUES.get(name, ())
    map_entries = ", ".join(
        f"'{value}', {_slot(f'{name}={value}', width)}" for value in common_values
    )
    return F.expr(
        f"coalesce(map({map_entries})[{column}], {hash_sql})"
        if map_entries
        else hash_sql
    )


def with_features(flights: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Add ``label`` and the hashed ``features``.

    A token's index is the first eight hex digits of its MD5 modulo ``width``, so that trainers
    outside Spark can compute the same vector. Values are summed on hash collisions.
    """
    index_columns = {
        f"_{name}_slot": _category_feature_index(name, width)
        for name in CATEGORICAL_FEATURES
    }
    terms_by_index = [
        [f"double({column} <=> {i})" for column in index_columns] for i in range(width)
    ]
    for token, value in NUMERIC_FEATURES.items():
        terms_by_index[_slot(token, width)].append(value)
    features = F.expr(
        f"array({', '.join(' + '.join(terms) for terms in terms_by_index)})"
    )
    return (
        flights.withColumns(index_columns)
        .withColumns({"label": on_time_label(), "features": features})
        .drop(*index_columns)
    )


def has_valid_weights(width: int = NUM_FEATURES) -> Column:
    """Check that ``weights`` contains exactly one finite number per feature."""
    all_finite_sql = " AND ".join(
        f"abs(get(weights, {i})) < double('inf')" for i in range(width)
    )
    return F.expr(f"(array_size(weights) = {width} AND {all_finite_sql}) IS TRUE")


def margin(weights_column: str = "weights", width: int = NUM_FEATURES) -> Column:
    """Return the dot product of weights and features, unrolled to stay in whole-stage codegen."""
    return F.expr(
        " + ".join(
            f"get({weights_column}, {i}) * get(features, {i})" for i in range(width)
        )
    )


def predicted_class(is_on_time: Column) -> Column:
    """Map a boolean prediction to ``on-time`` or ``late``."""
    return F.when(is_on_time, "on-time").otherwise("late")


def score(examples: DataFrame, width: int = NUM_FEATURES) -> DataFrame:
    """Add ``margin``, ``probability`` and ``predicted`` to examples joined with ``weights``.

    Examples with missing or invalid weights cannot be scored and are dropped.
    """
    return (
        examples.filter(has_valid_weights(width))
        .withColumn("margin", margin(width=width))
        .withColumns(
            {
                "probability": F.expr("1 / (1 + exp(-margin))"),
                "predicted": predicted_class(F.expr("nanvl(margin, 0D) > 0")),
            }
        )
    )


def current_models(changes: DataFrame) -> DataFrame:
    """Return each airport's latest model change, unless it is a tombstone (null weights)."""
    latest_changes = keep_last(changes.filter("airport IS NOT NULL"), ["airport"])
    return latest_changes.filter("weights IS NOT NULL")


def with_versions(changes: DataFrame) -> DataFrame:
    """Add ``version``, which numbers all of an airport's changes from 1 in arrival order."""
    keyed_changes = changes.filter("airport IS NOT NULL")
    return with_running_aggregates(
        keyed_changes, ["airport"], ["arrived_at", "seq"], version=running_count()
    )


def score_point_in_time(
    flights: DataFrame, changes: DataFrame, *model_columns: str
) -> DataFrame:
    """Score each flight with its airport's model as of the flight's arrival time."""
    examples = with_features(flights.filter("airport IS NOT NULL"))
    examples = examples.select("seq", "airport", "arrived_at", "label", "features")
    value_columns = ["weights", *model_columns]
    return score(asof_join(examples, changes, ["airport"], "arrived_at", value_columns))
