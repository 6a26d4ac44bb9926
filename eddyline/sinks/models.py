"""Versioned model storage. Published versions are immutable."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.operators.dedup import keep_last
from eddyline.operators.flights import has_valid_weights
from eddyline.operators.joins import lookup_join
from eddyline.operators.running import (
    key_total,
    previous_non_null,
    with_running_aggregates,
    running_count,
)
from eddyline.session import materialize
from eddyline.sinks.tables import CommitFolder, Table
from eddyline.sources.feeds import SCHEMAS

# Floating-point sums are order-dependent, so weights vary by about this much between training runs.
_WITHIN_TOLERANCE = "abs(a - b) <= 1e-6 * (1 + abs(a))"
SAME_WEIGHTS = f"(array_min(zip_with(weights, known, (a, b) -> ({_WITHIN_TOLERANCE}) IS TRUE)) IS TRUE)"


class ModelTable(Table):
    """Table of versioned models produced by the training jobs.

    ``trained_as`` is the version assigned by the training job. It differs from ``version`` only if
    another job had already used that number.
    """

    def __init__(self, spark: SparkSession, path: str):
        model_schema = (
            "airport string, version bigint, weights array<double>, n_train bigint"
        )
        super().__init__(spark, path, f"{model_schema}, trained_as bigint")

    def newest(self, before: int | None = None) -> DataFrame:
        """Return the latest model version for each airport."""
        return keep_last(self.read(before), ["airport"], ["version"])

    def append_versions(self, models: DataFrame) -> None:
        """Append ``models`` without checking for conflicts. Their versions must be unused."""
        self.append_or_compact(models.withColumn("trained_as", F.col("version")))

    def publish_versions(self, models: DataFrame) -> None:
        """Append the versioned ``models`` that are not already in the table.

        New models keep their versions if these exceed the airport's latest version; otherwise they
        are offset to follow it. A model is a duplicate only if both its version and weights match.
        """
        if not self.commits():
            return self.append_versions(models)
        existing = self.read().selectExpr(
            "airport AS of", "trained_as", "weights AS known"
        )
        is_duplicate = F.expr(
            f"airport = of AND version = trained_as AND {SAME_WEIGHTS}"
        )
        new_models = materialize(models.join(existing, is_duplicate, "left_anti"))
        min_versions = new_models.groupBy("airport").agg(
            F.min("version").alias("lowest")
        )
        offsets = min_versions.join(self.newest(), "airport", "left").selectExpr(
            "airport", "greatest(version + 1 - lowest, 0) AS shift"
        )
        version_columns = {
            "trained_as": F.col("version"),
            "version": F.expr("version + shift"),
        }
        models_with_offsets = lookup_join(
            new_models, offsets, ["airport"], row_id="version"
        )
        self.append_or_compact(models_with_offsets.withColumns(version_columns))

    def publish_next(self, models: DataFrame) -> None:
        """Append each airport's model as its next version, unless its weights are unchanged."""
        latest = self.newest().selectExpr("airport", "version", "weights AS known")
        changed = models.join(latest, "airport", "left").filter(f"NOT {SAME_WEIGHTS}")
        self.append_versions(changed.withColumn("version", F.zeroifnull("version") + 1))


class ModelHistory(Table):
    """Changelog of externally trained models, including deletions and invalid models."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SCHEMAS["model_changes"])

    def publish(self, changes: DataFrame) -> None:
        """Append the ``changes`` that have a non-null airport and are not already in the table."""
        self.append(
            changes.filter("airport IS NOT NULL").join(self.read(), "seq", "left_anti")
        )

    def versions(self) -> DataFrame:
        """Return each change with its version number and validity interval.

        Both are derived at read time, so publishing never has to update existing rows.
        """
        changes_with_sort_keys = self.read().selectExpr(
            "*", "~unix_micros(arrived_at) AS _age", "~seq AS _tie"
        )
        ranked_changes = with_running_aggregates(
            changes_with_sort_keys,
            ["airport"],
            ["_age", "_tie"],
            valid_to=previous_non_null("arrived_at"),
            _from_end=running_count(),
            _n=key_total(F.lit(1)),
        )
        state = F.when(F.isnull("weights"), "deleted").when(
            has_valid_weights(), "usable"
        )
        return ranked_changes.select(
            "airport",
            F.expr("_n - _from_end + 1").alias("version"),
            "seq",
            F.col("arrived_at").alias("valid_from"),
            "valid_to",
            "weights",
            state.otherwise("broken").alias("model_state"),
        )


class PooledModelFolder(CommitFolder):
    """Versioned storage for the pooled model that covers all airports."""

    def save(self, model: PipelineModel) -> None:
        """Commit ``model`` as the current version."""
        self.commit(self.next_rewrite(), model.save)

    def load(self) -> PipelineModel | None:
        """Load the current version, or return ``None`` if no model has been saved."""
        commits = self.live_commits()
        return PipelineModel.load(self.folder(commits[-1])) if commits else None
